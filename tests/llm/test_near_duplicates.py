import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rooftally.llm import near_duplicates, queries
from rooftally.llm import rows as row_helpers
from rooftally.llm.minhash import CirculantHasher, MinHashConfig, compute_shingle_sets
from rooftally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from rooftally.operators.tiles import compare_in_tiles
from rooftally.queries.sql import get_query_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    documents,
    preserves_conflicting_columns,
    reference_shingles,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_query_plan


def edited(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def make_near_duplicate_corpus():
    """Build a near-duplicate cluster, a chain of edits, texts sharing a passage, and edge cases."""
    rng = random.Random(1)
    base, passage = prose(rng, 100), prose(rng, 80)
    texts = [edited(rng, base, rng.randrange(9)) for _ in range(90)]
    texts += itertools.accumulate(
        [4] * 25, lambda t, n: edited(rng, t, n), initial=prose(rng, 100)
    )
    overlapping_texts = [
        f"{passage} {prose(rng, rng.randrange(5, 60))}" for _ in range(50)
    ]
    texts += [
        *overlapping_texts,
        *(edited(rng, text, 2) for text in overlapping_texts[:10]),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:5],
        (None, base.upper()),
        (None, "no id"),
        (3, "only the id is shared"),
    ]


def test_shingles_match_reference():
    texts = [*EDGE_CASE_TEXTS, "a b a b a", "B A", "a b c d e f g", None]
    for width in (1, 2, 5):
        actual = [
            set(shingles) for shingles in compute_shingle_sets(pa.array(texts), width)
        ]
        expected = [reference_shingles(text, width) for text in texts]
        for i, j in itertools.product(range(len(texts)), repeat=2):
            assert len(actual[i] & actual[j]) == len(expected[i] & expected[j])


def test_signatures_are_circular_shifts_and_estimate_jaccard_similarity():
    small_hasher = CirculantHasher(MinHashConfig(bands=4, band_rows=4, universe=16))
    first, second = (
        list(small_hasher.signature(np.array([n], np.uint64))) for n in (1, 2)
    )
    assert sorted(first) == list(range(16))
    assert second == list(np.roll(first, -first.index(second[0])))

    hasher = CirculantHasher(MinHashConfig())
    sig_a, sig_b = (
        hasher.signature(np.arange(n, n + 3000, dtype=np.uint64)) for n in (0, 1000)
    )
    assert (sig_a == sig_b).mean() == pytest.approx(0.5, abs=0.09)


def test_duplicate_groups_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    groups_df = find_near_duplicates(
        documents(spark, rows), MinHashConfig(shingle_words=2)
    )
    assert_rows_equal(groups_df, brute_force_duplicate_groups(rows, 2))


def test_finds_all_duplicates_when_all_texts_hash_to_one_bucket(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4000)
    rows = make_near_duplicate_corpus()
    config = MinHashConfig(shingle_words=2, bands=1, band_rows=1, universe=1)
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), config),
        brute_force_duplicate_groups(rows, 2),
    )


def spy_on_tile_comparisons(spark, monkeypatch):
    """Record an accumulator of shuffled shingle sets and the plan of each tiled comparison."""
    calls = []

    def spy(members, weight, compare, ddl):
        num_shuffled = spark.sparkContext.accumulator(0)
        edges_df = compare_in_tiles(
            members, weight, lambda t: num_shuffled.add(len(t)) or compare(t), ddl
        )
        calls.append((num_shuffled, get_query_plan(edges_df)))
        return edges_df

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", spy)
    return calls


def test_shingle_sets_are_reshuffled_at_most_once_for_all_unresolved_bands(
    spark, monkeypatch
):
    calls = spy_on_tile_comparisons(spark, monkeypatch)
    rows = make_near_duplicate_corpus()
    find_near_duplicates(documents(spark, rows), MinHashConfig(shingle_words=2))
    _, (num_reshuffled, _) = calls
    assert 0 < num_reshuffled.value < len(rows) / 2


def test_large_cluster_shingle_sets_are_shuffled_once_and_not_broadcast(
    spark, monkeypatch
):
    calls = spy_on_tile_comparisons(spark, monkeypatch)
    text = F.concat_ws(" ", F.lit(prose(random.Random(3), 300)), "id").alias("text")
    docs = spark.range(15_000).select(F.col("id").alias("doc_id"), text)
    assert_rows_equal(
        find_near_duplicates(docs).groupBy("component_id").count(), [(0, 15_000)]
    )
    ((num_shuffled, plan),) = calls
    assert num_shuffled.value < 15_100
    broadcasts = "".join(re.findall(r"\) BroadcastExchange\n.*", plan))
    assert "node#" in broadcasts and not re.search(r"\bshingles#", broadcasts)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "COPIES_PER_BUNDLE", 2)
    rng = random.Random(2)
    long_text = prose(rng, 450_000)
    short_text = "a b c d e f g h"
    expected = [
        (1, short_text),
        (3, "A B C D E F G other"),
        (5, long_text),
        (7, long_text[:1_000_000] + prose(rng, 200_000)),
        (8, "repeated row"),
        (None, "no id"),
        *[(9, None), (10, "")] * 3,
    ]
    # The first row shares four of five shingles with `short_text`, just meeting the threshold.
    duplicates = [
        (2, f"{short_text} i"),
        (None, short_text),
        (6, f"{long_text} end"),
        *[(8, "repeated row")] * 4,
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_near_duplicate_groups_query_matches_sql(spark, data_dir):
    query = queries.near_duplicate_groups
    assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)
