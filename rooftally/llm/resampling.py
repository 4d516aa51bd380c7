"""Sample documents that resemble a target corpus using importance resampling.

Both corpora are modelled as bags of hashed n-grams (Xie et al., "Data Selection for Language Models
via Importance Resampling"). Their log frequency ratios form a fixed-size array that every task uses
to weight its documents. Adding Gumbel noise and taking the top k samples without replacement. The
cutoff is found with a selection algorithm, so only the sampled rows are sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import BatchFunction, iter_slices, with_computed_columns
from rooftally.llm.hashed_ngrams import NgramChecksums, split_alphanumeric_words
from rooftally.llm.rows import join_rows_by_key, pack_rows_with_key, with_copy_numbers
from rooftally.llm.selection import ABOVE, find_kth_smallest, compare_to_pivot
from rooftally.operators.ranking import add_row_numbers
from rooftally.session import run_concurrently
from rooftally.sources.scratch import materialize

# Log ratios, weights and noise are natural logs stored as integer thousandths, so sums are exact.
FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling `percent`% (rounded down) of documents with at least `min_words` words.

    Features are n-grams of up to `max_words` words, bucketed by CRC-32 modulo `buckets`. A
    document's noise is determined by `seed` and its id.
    """

    percent: int = 25
    min_words: int = 20
    max_words: int = 2
    buckets: int = 10_000
    seed: int = 7

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("between 0 and 100 percent can be drawn")


def sample_by_importance(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight`, `score` and `rank` (null if not sampled) per row.

    `weight` is the floored mean log ratio of a text's features, and `score` is weight plus noise.
    Ranks start at 1 and are ordered by descending score, then ascending id (nulls last), then text
    hash. Null texts and texts without words have weight 0. A null id gets the same noise as an
    empty one. Duplicate rows are counted and ranked separately. An empty `docs` returns no rows,
    and an empty `target` is treated as a uniform distribution over the buckets. Only `doc_id` and
    `text` are read, and texts are not truncated.
    """
    ranked = _rank(pack_rows_with_key(docs.select("doc_id", "text")), target, config)
    return ranked.select("key.doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows of `docs` that `sample_by_importance` selects, with all columns unchanged."""
    rows = pack_rows_with_key(docs)
    sampled = _rank(rows, target, config).filter(F.isnotnull("rank"))
    return join_rows_by_key(sampled.select("key", "copies", "copy"), rows).select(
        "row.*"
    )


def compute_bucket_log_ratios(
    corpus: DataFrame, target: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Return each bucket's log frequency ratio of `target` to `corpus`, with add-one smoothing."""
    corpus_counts, target_counts = run_concurrently(
        corpus.sparkSession,
        lambda: count_buckets(corpus, config) + 1.0,
        lambda: count_buckets(target, config) + 1.0,
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def count_buckets(docs: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Count the features in each hash bucket. Each task emits only its pre-aggregated totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = NgramChecksums()
        totals = np.zeros(config.buckets, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                for _, checksums in ngrams.of(
                    split_alphanumeric_words(texts), config.max_words
                ):
                    totals += np.bincount(
                        checksums % config.buckets, minlength=len(totals)
                    )
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "features": totals[nonzero_buckets]}
        )

    partials = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, features bigint"
    )
    aggregated = (
        partials.groupBy("bucket").agg(F.sum("features").alias("features")).toArrow()
    )
    counts = np.zeros(config.buckets, np.int64)
    counts[aggregated["bucket"].to_numpy()] = aggregated["features"].to_numpy()
    return counts


def with_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, max_words: int
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, replacing any existing columns with those names."""

    def make_batch_fn() -> BatchFunction:
        ngrams = NgramChecksums()

        def compute_weights(texts: pa.Array) -> list[np.ndarray]:
            words = split_alphanumeric_words(texts)
            feature_counts, sums = np.zeros((2, len(texts)), np.int64)
            for row_indices, hashes in ngrams.of(words, max_words):
                offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
                feature_counts += np.diff(offsets)
                sums += np.diff(
                    np.r_[0, np.cumsum(log_ratios[hashes % len(log_ratios)])][offsets]
                )
            word_counts = np.bincount(words.owners, minlength=len(texts))
            return [word_counts, feature_counts, sums // np.maximum(feature_counts, 1)]

        return compute_weights

    return with_computed_columns(
        docs, "text", "n_words bigint, n_features bigint, weight bigint", make_batch_fn
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive standard Gumbel noise, floored to thousandths, from the SHA-256 of `<seed>:<id>`."""
    hash_input = F.concat(
        F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))
    )
    hash_value = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast(
        "bigint"
    )
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log((hash_value + 0.5) / 2.0**32)))


def _rank(rows: DataFrame, target: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return `key`, `copy`, `copies`, the metrics and `rank` for each `pack_rows_with_key` row."""
    texts = rows.select("key", "row.text")
    log_ratios = compute_bucket_log_ratios(texts, target, config)
    weighted = with_importance_weights(texts, log_ratios, config.max_words).drop("text")
    score = F.col("weight") + gumbel_noise(F.col("key.doc_id"), config.seed)
    # A composite integer sort key that is unique per row. Ascending order is the sampling order.
    sort_cols = {
        "negated_score": -F.col("score"),
        "is_unnamed": F.isnull("key.doc_id").cast("int"),
        "name": F.coalesce("key.doc_id", F.lit(0)),
        "content": F.col("key.content"),
        "copy": F.col("copy"),
    }
    scored = materialize(
        with_copy_numbers(weighted.withColumn("score", score)).withColumns(sort_cols)
    )

    is_eligible = F.col("n_words") >= config.min_words
    keys = scored.filter(is_eligible).select(*sort_cols)
    is_sampled = F.lit(False)
    if sample_size := config.percent * keys.count() // 100:
        is_sampled = is_eligible & (
            compare_to_pivot(keys.columns, find_kth_smallest(keys, sample_size))
            != ABOVE
        )
    sampled = add_row_numbers(
        scored.filter(is_sampled), [F.col(name) for name in sort_cols], name="rank"
    )
    return sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
