import dataclasses
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rooftally.llm import queries
from rooftally.llm import rows as row_helpers
from rooftally.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
    with_shard_positions,
)
from rooftally.llm.splitting_tree import sample_hypergeometric, split_quotas
from rooftally.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    uses_python_udf,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, read_table_rows, collect_column


def reference_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in weights if shares[name] > 2 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_near_targets(plan_rows):
    """`plan_rows` holds (source, size, source size, target, times sampled) for each document."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, num_copies in plan_rows:
        sizes[source] += size
        sampled_sizes[source] += size * num_copies
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_mix_targets(sizes)
    for source, _, source_size, target, num_copies in plan_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            num_copies <= 2
            and abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        )


def test_hypergeometric_samples_match_expected_distribution(spark):
    population = 30
    successes = 12
    draws = 20
    num_samples = 20_000
    sample_col = sample_hypergeometric(
        F.lit(population), F.lit(successes), F.lit(draws), F.col("id")
    )
    counts = dict(spark.range(num_samples).groupBy(sample_col).count().collect())
    assert set(counts) <= set(range(2, 13))
    for k in range(2, 13):
        combinations = math.comb(successes, k) * math.comb(
            population - successes, draws - k
        )
        expected = num_samples * combinations / math.comb(population, draws)
        assert abs(counts.get(k, 0) - expected) <= 4 * math.sqrt(expected) + 1

    large_sample_col = sample_hypergeometric(
        F.lit(4 * 10**6), F.lit(10**6), F.lit(2 * 10**6), F.col("id")
    )
    mean, stddev = (
        spark.range(100)
        .select(large_sample_col.alias("n"))
        .agg(F.avg("n"), F.std("n"))
        .first()
    )
    assert abs(mean - 500_000) < 150 and 330 < stddev < 540


def test_split_quotas_covers_each_quota_once_and_balances_shards(spark):
    quotas = {1: 5000, 2: 1, 3: 0, 4: 777, 5: 40}
    quotas_df = create_small_df(spark, quotas.items(), "source_no int, quota bigint")
    ranges = split_quotas(quotas_df, shards=21).collect()
    indices_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, start, count in ranges:
        indices_by_source[source] += range(start, start + count)
        shard_sizes[shard] += count
    assert all(
        sorted(indices_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        set(shard_sizes) == set(range(21))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    counts_per_shard = [row["count"] for row in ranges if row.source_no == 4]
    assert 15 < min(counts_per_shard) < 35 and 39 < max(counts_per_shard) < 60


def test_computes_source_targets_from_named_weights(spark):
    sizes = [("a", 100), ("b", 100), ("c", 700), ("unnamed", 100), ("empty", 0)]
    sources_df = create_small_df(spark, sizes, "source string, source_size bigint")
    mixture = MixtureConfig(
        {"a": 8.0, "b": 3.0, "c": 1.0, "empty": 9.0}, budget=0.5, max_repeats=1.5
    )
    targets_df = compute_source_targets(sources_df, mixture).select("source", "target")
    assert_rows_equal(
        targets_df, [("a", 150), ("b", 150), ("c", 200), ("unnamed", 0), ("empty", 0)]
    )
    capped_df = compute_source_targets(
        sources_df, dataclasses.replace(mixture, budget=9)
    )
    assert sorted(collect_column(capped_df, "target")) == [0, 0, 150, 150, 1050]


def test_mix_matches_plan_for_edge_case_rows(spark, any_size, monkeypatch):
    monkeypatch.setattr(row_helpers, "COPIES_PER_BUNDLE", 30)
    rng = random.Random(1)
    sources = ["Z", "a", "hot", "hot", "hot", "\uff5e", "\U0001f600", "", None]
    rows = [(n, prose(rng, rng.randrange(60)), rng.choice(sources)) for n in range(200)]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [(300, None, "wordless")]
    rows += [(301, prose(rng, 90), None)] * 100
    mixture = dataclasses.replace(
        queries.build_default_mixture(), shards=5, block_words=100
    )

    plan_rows = plan_mix(
        with_conflicting_columns(documents(spark, rows)), mixture
    ).collect()
    assert_rows_equal(
        (row[:3] for row in plan_rows),
        ((n, s, len(words(text))) for n, text, s in rows),
    )
    assert_near_targets([(*row[1:5], len(row.shards)) for row in plan_rows])

    docs = with_conflicting_columns(documents(spark, reversed(rows), partitions=2))
    mixed_df = mix_sources(docs, mixture, shard_column="shard")
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(
        mixed_df, changed=["shard"]
    )
    assert not uses_python_udf(mixed_df)
    actual = mixed_df.select("doc_id", "source", "shard").collect()
    assert_rows_equal(
        actual, ((*row[:2], shard) for row in plan_rows for shard in row.shards)
    )
    shard_groups = [
        list(group) for _, group in itertools.groupby(actual, key=lambda row: row.shard)
    ]
    assert len(shard_groups) == 5
    for group in shard_groups:
        assert (
            sum(prev.source != curr.source for prev, curr in itertools.pairwise(group))
            > 20
        )


def test_skips_oversized_documents_to_meet_target(spark):
    rng = random.Random(2)
    sizes = {
        "a": [200_000] * 2 + [rng.randrange(500, 3000) for _ in range(150)],
        "b": [900, 400],
    }
    rows = [
        (n, "word " * size, source)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    plan_df = plan_mix(
        documents(spark, rows), MixtureConfig({"a": 1000.0, "b": 1.0}, budget=0.38)
    )
    sampled_size = F.sum(F.col("size") * F.size("shards"))
    (_, large_source_total, target), (_, small_source_total, _) = sorted(
        plan_df.groupBy("source").agg(sampled_size, F.max("target")).collect()
    )
    assert large_source_total == pytest.approx(target, rel=0.01)
    # Both documents in the small source exceed its target, but the shorter is closer than zero.
    assert small_source_total == 400


def test_parquet_round_trip_preserves_shards_and_row_order(spark, output):
    docs = documents(spark, ((n, "some words " * 5, "ab"[n % 2]) for n in range(200)))
    mixture = MixtureConfig({"a": 1.0, "b": 1.0}, shards=3, block_words=50)
    mixed_df = mix_sources(docs, mixture, shard_column="planned")
    mixed_df.write.parquet(output)
    written_rows = with_shard_positions(spark.read.parquet(output)).collect()
    assert_rows_equal(with_shard_positions(mixed_df), written_rows)
    assert all(row.shard == row.planned for row in written_rows)
    shard_sizes = Counter(row.shard for row in written_rows)
    expected = [
        (shard, position)
        for shard in range(3)
        for position in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.position) for row in written_rows) == expected


def test_source_mix_query_meets_targets(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    assert not uses_python_udf(mix_df)
    actual = mix_df.collect()
    docs = read_table_rows(data_dir, "documents")
    assert_rows_equal(
        (row[:2] for row in actual),
        ((d["doc_id"], len(words(d["text"]))) for d in docs),
    )
    assert_near_targets(
        [(row.source, *row[1:4], row.taken / row.size) for row in actual]
    )
