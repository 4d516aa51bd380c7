"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.frames import spread_by, union_all
from rooftally.sources.folders import files_within_size_limit
from rooftally.sources.scratch import get_cached_size, materialize
from rooftally.sources.sizes import TableSize, build_size_aggregates

# Applies to the decoded size of the rows, regardless of their size on disk.
BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1000
VALUES_PER_CELL = 32
FILTER_WORDS = 2**21


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
    cheap_rows: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending a hot key of `rows` to a single task.

    The lookup is broadcast if it is small enough. Otherwise `rows` is counted by join key to find
    hot keys. Their rows are broadcast-joined to the matching subset of the lookup, and only the
    other keys are shuffled. If that subset is also too large to broadcast, it falls back to a
    sort-merge join, whose skewed partitions are split by adaptive query execution.

    To compute each side only once, the lookup is materialized before its size is checked and
    `rows` before its keys are counted. Set `is_stored` if the lookup is already materialized, and
    `cheap_rows` if recomputing `rows` costs little more than a scan.
    """
    keys = list(keys)
    if not is_stored:
        lookup = materialize(lookup)
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if not cheap_rows:
        rows = materialize(rows)

    # Equal keys must have the same hash on both sides, even if one side uses a wider type.
    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    hot_key_counts = (
        rows.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS)
    )
    # Any key beyond the limit accounts for under 0.1% of the rows and is shuffled normally.
    hot_keys = [
        row.key
        for row in hot_key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return rows.join(shuffled(lookup), keys, how)

    is_hot = key_hash.isin(hot_keys)
    hot_df = rows.filter(is_hot).join(
        broadcast_if_small(materialize(lookup.filter(is_hot))), keys, how
    )
    return hot_df.unionByName(
        rows.filter(~is_hot).join(shuffled(lookup.filter(~is_hot)), keys, how)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it `is_small`, otherwise a merge hint."""
    return F.broadcast(df) if is_small(df) else shuffled(df)


def is_small(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame's decoded size is at most `BROADCAST_BYTES`.

    Materialized tables use the size cached at write time. Other tables are scanned to compute
    their size, but only if their files are within the limit.
    """
    size = get_cached_size(df)
    if size is None and files_within_size_limit(df, BROADCAST_BYTES):
        size = TableSize(*df.agg(*build_size_aggregates(df.schema)).first())
    return size is not None and size.decoded_bytes(df.schema) <= BROADCAST_BYTES


def shuffled(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not auto-broadcast this side based on its file size."""
    return side.hint("merge")


def bloom_filter_rows(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in the single-column `keys_df`, plus some false positives.

    Broadcasts a blocked Bloom filter (three bits in one word per key) to avoid shuffling `rows`.
    The filter is capped at `FILTER_WORDS` rows; more keys only raise the false positive rate.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function("shiftleft", one, F.shiftright(hashed, shift))
            for shift in (46, 52, 58)
        )
        return F.pmod(hashed, FILTER_WORDS), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    word_index, mask = hash_to_word_and_mask(keys_df[0])
    filter_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    word_index, mask = hash_to_word_and_mask(key)
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(filter_df), might_contain, "left_semi")


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `changes` plus the `target` rows whose key is not in `changes`."""
    unchanged_df = skew_join(
        target, changes.select(*keys).distinct(), keys, "left_anti", cheap_rows=True
    )
    return changes.unionByName(unchanged_df)


def left_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join the distinct rows of the first DataFrame with those of each remaining one.

    A key with many rows in several inputs fans out into a far larger result, so it is partitioned
    over a grid with one axis per input (Afrati and Ullman, "Optimizing Joins in a Map-Reduce
    Environment"). Each row is hashed along its own axis and replicated along the others, leaving
    about `VALUES_PER_CELL` rows of each input per cell. A non-skewed key uses a single cell.
    """
    names = [f"part_{index}" for index in range(len(dfs))]
    union_df = materialize(
        union_all(
            df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))
            for name, df in zip(names, dfs)
        ).distinct()
    )
    grid_shape = F.array(*(F.ceil(F.count(name) / VALUES_PER_CELL) for name in names))
    grids = (
        union_df.groupBy(*keys)
        .agg(grid_shape.alias("grid"))
        .filter(F.array_max("grid") > 1)
    )
    bucket_counts = {
        name: F.greatest(F.get("grid", index), F.lit(1))
        for index, name in enumerate(names)
    }

    replicated_df = skew_join(union_df, grids, keys, "left", cheap_rows=True)
    for name, num_buckets in bucket_counts.items():
        hash_bucket = F.when(
            F.isnotnull(name), F.array(F.pmod(F.xxhash64(name), num_buckets))
        )
        buckets = hash_bucket.otherwise(F.sequence(F.lit(0), num_buckets - 1))
        replicated_df = replicated_df.withColumn(f"{name}_place", F.explode(buckets))

    cell_keys = [*keys, *(f"{name}_place" for name in names)]
    joined_df = (
        spread_by(replicated_df, *cell_keys)
        .groupBy(*cell_keys, "grid")
        .agg(*(F.collect_list(name).alias(name) for name in names))
        .filter(F.size(names[0]) > 0)
    )
    for name, num_buckets in bucket_counts.items():
        # With multiple buckets, an empty list only means the key's rows hashed to other cells.
        joined_df = joined_df.filter((F.size(name) > 0) | (num_buckets == 1))
        joined_df = joined_df.withColumn(name, F.explode_outer(name))
    return joined_df.select(*keys, *(f"{name}.*" for name in names))
