import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import queries, selection
from rooftally.llm.hashed_ngrams import NgramChecksums, split_alphanumeric_words
from rooftally.llm.resampling import ResamplingConfig, sample_by_importance, resample
from rooftally.sources.tables import create_small_df
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows, collect_column


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def reference_ngram_checksums(text: str | None, ngram_size: int) -> list[int]:
    words = reference_tokenize(text)
    ngrams = (
        " ".join(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    )
    return [zlib.crc32(ngram.encode()) for ngram in ngrams]


def reference_sample(rows: list[tuple], target_texts: list[str | None]) -> list[tuple]:
    """Compute the expected importance sample for the default config using a full sort."""

    def hash_features(text: str | None) -> list[int]:
        return [
            checksum % 10_000
            for size in (1, 2)
            for checksum in reference_ngram_checksums(text, size)
        ]

    features = [hash_features(text) for _, text in rows]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_features(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    scored_rows = []
    for (doc_id, _), doc_features in zip(rows, features):
        weight = sum(map(log_ratios.get, doc_features)) // max(len(doc_features), 1)
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored_rows.append(
            [doc_id, len(doc_features), weight, weight + gumbel_noise, None]
        )
    eligible_rows = [
        row
        for row, (_, text) in zip(scored_rows, rows)
        if len(reference_tokenize(text)) >= 20
    ]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible_rows[: 25 * len(eligible_rows) // 100], start=1
    ):
        row[4] = rank
    return scored_rows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9é \U0001f600_,\n\x00", max_size=30), max_size=5)
)
def test_ngram_checksums_match_crc32_of_joined_words(texts):
    words = split_alphanumeric_words(pa.array(["cut off", *texts], pa.string())[1:])
    for size, (doc_indices, checksums) in enumerate(
        NgramChecksums().of(words, 3), start=1
    ):
        expected = [
            (i, crc)
            for i, text in enumerate(texts)
            for crc in reference_ngram_checksums(text, size)
        ]
        assert list(zip(doc_indices, checksums)) == expected


@pytest.mark.parametrize("layout", ["shuffled", "sorted", "mostly equal"])
def test_kth_smallest_is_exact_and_prunes_a_quarter_per_iteration(
    spark, monkeypatch, layout
):
    rng = random.Random(1)
    keys = [(rng.randint(-40, 40), rng.getrandbits(63) - 2**62) for _ in range(600)]
    keys = {"sorted": sorted(keys), "mostly equal": keys[:200] + keys[:1] * 400}.get(
        layout, keys
    )
    keys_df = create_small_df(spark, keys[:500], "major int, minor bigint").coalesce(1)
    keys_df = keys_df.union(
        create_small_df(spark, keys[500:], "major int, minor bigint")
    )

    remaining_counts = []
    original_weighted_median = selection.weighted_median

    def spy_weighted_median(medians):
        remaining_counts.append(sum(median.weight for median in medians))
        return original_weighted_median(medians)

    monkeypatch.setattr(selection, "weighted_median", spy_weighted_median)
    monkeypatch.setattr(selection, "LAST_KEYS", 0)
    for rank in (1, 170, 600):
        remaining_counts.clear()
        assert selection.find_kth_smallest(keys_df, rank) == sorted(keys)[rank - 1]
        assert all(
            after <= 0.75 * before
            for before, after in zip(remaining_counts, remaining_counts[1:])
        )
    with pytest.raises(ValueError, match="no rank 601"):
        selection.find_kth_smallest(keys_df, 601)


def test_sample_matches_reference_for_edge_case_duplicate_and_long_rows(
    spark, monkeypatch, any_size
):
    monkeypatch.setattr(selection, "LAST_KEYS", 30)
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "x" * 300_000 + " y", prose(rng, 300_000)]
    texts += [prose(rng, length) for length in [19, 20] * 20] + [prose(rng, 30)] * 150
    rows = [*enumerate(texts, start=-5), (None, texts[-1]), *[(1000, texts[-1])] * 100]
    target_texts = [None, "", *texts[10:20]]
    actual_df = sample_by_importance(
        documents(spark, rows), documents(spark, enumerate(target_texts))
    )
    assert_rows_equal(actual_df, reference_sample(rows, target_texts))


def test_sample_handles_ties_at_cutoff(spark):
    rows = [(1, "word " * 20)] * 10
    actual_df = sample_by_importance(documents(spark, rows), documents(spark, []))
    assert_rows_equal(actual_df, reference_sample(rows, []))
    assert resample(documents(spark, rows), documents(spark, [])).count() == 2
    assert resample(documents(spark, rows[:3]), documents(spark, rows)).isEmpty()


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    rng = random.Random(3)
    rows = [(n, prose(rng, 60, 50).replace("w", "wv"[n % 2])) for n in range(200)]
    target_df = documents(spark, [(n, prose(rng, 2000, 50)) for n in range(10)])
    docs_df = with_conflicting_columns(documents(spark, rows))
    sampled_df = resample(docs_df, target_df, ResamplingConfig(percent=20))
    assert sampled_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
        sampled_df
    )
    doc_ids = collect_column(sampled_df, "doc_id")
    assert len(set(doc_ids)) == 40 and sum(n % 2 == 0 for n in doc_ids) >= 36


def test_importance_sampling_query_matches_reference(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    target_texts = [item["text"] for item in read_table_rows(data_dir, "benchmark")]
    actual_df = queries.importance_draw(spark, data_dir)
    assert {data_type for _, data_type in actual_df.dtypes} == {"bigint"}
    assert_rows_equal(actual_df, reference_sample(rows, target_texts))
