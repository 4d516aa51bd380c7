"""Mix data sources according to target weights, using only built-in Spark functions.

1. Allocate the budget by weight, which gives each source a target word count.
2. Concatenate each source's documents in a seeded random order, repeating for as many epochs as the
   target requires. A document that would exceed the target is skipped in favor of later ones that
   fit. Split this stream into equal-length blocks; the block count is the source's quota.
3. Distribute the quotas across shards with a splitting tree. Each shard takes its own range of a
   permutation of each source's blocks, then shuffles its documents.

Planning uses only ids and sizes. Texts are not shuffled until the final step, in `mix_sources`.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rooftally.functions.logic import map_lookup
from rooftally.llm.rows import join_rows_by_key, pack_rows_with_key, with_copy_numbers
from rooftally.llm.splitting_tree import split_quotas
from rooftally.llm.words import word_count
from rooftally.operators.frames import with_column_no_pushdown, spread_by, union_all
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
BLOCK_STRIDE = 2**31 - 1
MIN_SHARDS, SHARD_WORDS = 64, 2**25
# A source that misses its target by more than this fraction is filled with shorter documents.
TOLERANCE = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture. All sizes are in words.

    `weights` is either a mapping from source to weight or a column expression over `source` and
    `source_size`. Sources without a positive weight are excluded. The total allocation is `budget`
    times the size of all documents, but each source is capped at `max_repeats` times its own size;
    the excess is redistributed to the others by weight. Choose `block_words` so that every source
    has fewer than 2**31 blocks. `shards` defaults to one per `SHARD_WORDS` of output, with a
    minimum of `MIN_SHARDS`.
    """

    weights: Mapping[str, float] | Column
    budget: float = 1.0
    max_repeats: float = 1.0
    shards: int | None = None
    block_words: int = 16_384
    seed: int = 0


class MixtureSample(NamedTuple):
    """Documents with source statistics (`units`) and one row per sampled occurrence (`taken`)."""

    units: DataFrame
    taken: DataFrame
    shards: int


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `shards` for each document.

    `shards` lists the shard of each occurrence of the document in the mix. Documents are never
    split, so a source misses its target by at most half a document, and by at most `TOLERANCE` as
    long as any remaining document fits. Within a source, sample counts differ by at most one. A
    null source is treated as a separate source, a null text has size 0, duplicate rows are separate
    documents, and empty input returns no rows. The result is deterministic for a given set of rows,
    regardless of their order or the session.
    """
    doc_stats, samples, _ = _sample_mixture(pack_rows_with_key(docs), mixture)
    doc_shards = samples.groupBy("key", "copy").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array()).alias("shards")
    plan = doc_stats.join(doc_shards, ["key", "copy"], "left")
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", shards
    )


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig, shard_column: str | None = None
) -> DataFrame:
    """Sample `docs` according to `plan_mix`, partition by shard and shuffle within each shard.

    Partition n holds shard n, so Spark writes it as the file `part-n`. All columns are preserved.
    If `shard_column` is given, it is set to the shard number.
    """
    rows = pack_rows_with_key(docs)
    sample = _sample_mixture(rows, mixture)
    sort_key = F.xxhash64(F.lit(mixture.seed), "key", "copy", "epoch")
    partitioned = join_rows_by_key(sample.taken, rows).repartitionById(
        sample.shards, F.col("shard").cast("int")
    )
    mixed = partitioned.sortWithinPartitions(sort_key)
    if shard_column:
        mixed = mixed.select(
            F.col("row").withField(shard_column, F.col("shard")).alias("row")
        )
    return mixed.select("row.*")


def with_shard_positions(mixed: DataFrame) -> DataFrame:
    """Add each row's `shard` and `position` within it, replacing existing columns of those names.

    `mixed` is the output of `mix_sources`, either passed directly or read back from the Parquet
    files it was written to. Positions are zero-based.
    """
    try:
        file_metadata = mixed.metadataColumn("_metadata")
    except AnalysisException:
        shard, position = (
            F.spark_partition_id(),
            F.monotonically_increasing_id() % 2**33,
        )
    else:
        shard = F.regexp_extract(
            file_metadata["file_name"], r"^part-(\d+)", 1
        ).try_cast("int")
        position = file_metadata["row_index"]
    return mixed.withColumns({"shard": shard, "position": position})


def compute_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a `target` word count to a table with one row per `source` and its `source_size`.

    This is water-filling: repeatedly redistributing the excess converges to a single level of words
    per unit of weight. With sources sorted by the level at which they reach their caps, each gives
    a lower bound: the remaining budget per remaining weight if all preceding sources are capped.
    The final level is the maximum of these bounds.
    """
    weights = mixture.weights
    weight = (
        map_lookup(F.col("source"), weights)
        if isinstance(weights, Mapping)
        else weights
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * mixture.max_repeats
    ).otherwise(0.0)

    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, "weight"), "source")
    remaining_words = F.sum("source_size").over(
        global_window
    ) * mixture.budget - _exclusive_running_sum(cap, cap_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        F.col("weight"), cap_window
    )
    with_levels = weighted.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(cap, F.max("level").over(global_window) * F.col("weight"))
    return with_levels.withColumn("target", target).drop("weight", "level")


def _sample_mixture(rows: DataFrame, mixture: MixtureConfig) -> MixtureSample:
    source_key = F.struct("row.source").alias("origin")
    doc_sizes = with_column_no_pushdown(rows, "size", word_count("row.text")).select(
        "key", source_key, "size"
    )
    docs = materialize(with_copy_numbers(doc_sizes))

    source_totals = docs.groupBy("origin.source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("cells")
    )
    source_columns = {
        "origin": F.struct("source"),
        "source_no": F.row_number().over(Window.orderBy("source")),
        "quota": F.ceil(F.col("target") / mixture.block_words),
    }
    sources = materialize(
        compute_source_targets(source_totals, mixture)
        .withColumns(source_columns)
        .drop("source")
    )
    docs = skew_join(docs, sources, ["origin"], is_stored=True, cheap_rows=True)

    num_shards = mixture.shards or _compute_shard_count(sources)
    block_shards = _assign_blocks_to_shards(sources, num_shards, mixture)
    samples = _assign_blocks(docs, mixture).join(block_shards, ["source_no", "block"])
    return MixtureSample(
        docs, samples.select("key", "copies", "copy", "epoch", "shard"), num_shards
    )


def _compute_shard_count(sources: DataFrame) -> int:
    total_words = sources.agg(F.sum(F.ceil("target"))).first()[0] or 0
    return max(math.ceil(total_words / SHARD_WORDS), MIN_SHARDS)


def _assign_blocks(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return one row per document and `epoch` in which it is sampled, with its `block`.

    Every epoch is complete except the last, which is limited to the remaining budget (`room`).
    """
    last_epoch = F.ceil(F.col("target") / F.col("source_size")) - 1
    last_epoch_budget = F.col("target") - last_epoch * F.col("source_size")
    eligible_docs = (
        docs.filter(F.col("quota") > 0)
        .drop("origin")
        .withColumn("room", last_epoch_budget)
    )
    with_offsets = _with_start_offsets(eligible_docs, F.col("size"), mixture.seed)

    last_block = F.col("quota") - 1
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("start") + F.col("size") / 2
    )
    base_samples = (
        with_offsets.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .filter((F.col("epoch") < last_epoch) | _fits_in_budget())
        .withColumn(
            "block", F.least(F.floor(midpoint / mixture.block_words), last_block)
        )
    )
    fillers = _fill_remaining_budget(with_offsets, mixture.seed).withColumns(
        {"epoch": last_epoch, "block": last_block}
    )
    return union_all([base_samples, fillers])


def _fill_remaining_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Select extra documents to fill the unused part of each source's last-epoch budget (`room`).

    Usually this is the single document whose size is closest to the gap. If the error would still
    exceed `TOLERANCE`, documents that fit are packed into the gap, which leaves a smaller gap for
    the next iteration.
    """
    size = F.col("size")
    budget = F.col("room")
    fillers = []
    while True:
        used_words = F.sum(F.when(_fits_in_budget(), size).otherwise(0))
        gaps = docs.groupBy("source_no").agg((F.max(budget) - used_words).alias("room"))
        unselected = docs.filter(~_fits_in_budget() & (size > 0)).drop("room", "start")
        candidates = skew_join(unselected, gaps, ["source_no"], cheap_rows=True)

        error = F.abs(budget - size)
        tiebreaker = F.xxhash64(F.lit(seed), "key", "copy")
        best_fit = F.min(F.struct(error, tiebreaker, F.struct("*").alias("unit")))[
            "unit"
        ]
        exceeds_tolerance = F.min(F.least(error, budget) / F.col("target")) > TOLERANCE
        best_fits = materialize(
            candidates.groupBy("source_no").agg(
                best_fit.alias("unit"),
                (exceeds_tolerance & F.bool_or(size <= budget)).alias("is_open"),
            )
        )
        fillers.append(
            best_fits.filter(~F.col("is_open"))
            .select("unit.*")
            .filter(size < 2 * budget)
        )
        unfilled_sources = best_fits.filter("is_open").select("source_no")
        if unfilled_sources.isEmpty():
            return union_all(fillers)
        candidates = skew_join(
            candidates, unfilled_sources, ["source_no"], is_stored=True
        )
        docs = _with_start_offsets(
            candidates, F.when(size <= budget, size).otherwise(0), seed
        )
        fillers.append(docs.filter(_fits_in_budget()))


def _fits_in_budget() -> Column:
    return F.col("start") + F.col("size") <= F.col("room")


def _with_start_offsets(docs: DataFrame, length: Column, seed: int) -> DataFrame:
    """Add each document's `start` offset in a random ordering of its source, and materialize.

    The running sum is computed in two levels: within hash buckets (`cell`) and over the bucket
    totals. A source with n rows has sqrt(n) buckets, so no window partition is much larger than
    sqrt(n) rows.
    """
    sort_key = F.xxhash64(F.lit(seed), "key", "copy")
    bucketed = docs.withColumn("cell", F.pmod(sort_key, "cells"))
    bucket_keys = ["source_no", "cell"]
    bucket_offset = _exclusive_running_sum(
        F.col("length"), Window.partitionBy("source_no").orderBy("cell")
    )
    bucket_totals = bucketed.groupBy(bucket_keys).agg(F.sum(length).alias("length"))
    bucket_starts = bucket_totals.select(*bucket_keys, bucket_offset.alias("start"))

    local_offset = _exclusive_running_sum(
        length, Window.partitionBy(bucket_keys).orderBy(sort_key, "key", "copy")
    )
    with_offsets = bucketed.join(bucket_starts, bucket_keys).withColumn(
        "start", F.col("start") + local_offset
    )
    return materialize(with_offsets.drop("cell"))


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, mixture: MixtureConfig
) -> DataFrame:
    """Return the `shard` assigned to each (`source_no`, `block`) pair."""
    quotas = sources.select("source_no", "quota")
    ranges = split_quotas(quotas, num_shards, mixture.seed)
    ranges = skew_join(ranges, quotas, ["source_no"], is_stored=True)
    indices = F.sequence("first", F.col("first") + F.col("count") - 1)
    shift = F.pmod(F.xxhash64(F.lit(mixture.seed), "source_no"), "quota")
    block = (F.col("number") * BLOCK_STRIDE + shift) % F.col("quota")
    exploded = spread_by(ranges, "shard").withColumn("number", F.explode(indices))
    return exploded.select("source_no", block.alias("block"), "shard")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
