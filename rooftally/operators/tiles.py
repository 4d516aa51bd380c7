"""Tiled pairwise comparison within groups, without materializing a row for each pair."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.operators.frames import spread_by
from rooftally.operators.joins import skew_join

TILE_KEY = ("group", "probe_block", "target_block")


def compare_in_tiles(
    members: DataFrame,
    weight: Column,
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to tiles that cover each probe-target pair in a `group` exactly once.

    `members` must have `group`, `node` (unique within the group), `is_probe` and `is_target`. A
    group's probes and targets are hashed separately into blocks with a total `weight` of about 1.
    A tile pairs one probe block with one target block, so its size is bounded regardless of the
    group size. Within a tile, the two flags indicate which of the two blocks a row belongs to.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight))).alias("probe_blocks"),
        F.ceil(F.sum(F.when(F.col("is_target"), weight))).alias("target_blocks"),
    )
    with_block_counts = skew_join(
        members, block_counts.dropna(), ["group"], cheap_rows=True
    )

    probe_block = F.when(F.col("is_probe"), F.pmod(F.xxhash64("node"), "probe_blocks"))
    target_block = F.when(
        F.col("is_target"), F.pmod(F.xxhash64("node"), "target_blocks")
    )
    probe_tiles = F.transform(
        _index_range("target_blocks"), lambda block: _tile_struct(probe_block, block)
    )
    target_tiles = F.transform(
        _index_range("probe_blocks"), lambda block: _tile_struct(block, target_block)
    )
    tiles = F.array_union(
        F.when(F.col("is_probe"), probe_tiles).otherwise(F.array()),
        F.when(F.col("is_target"), target_tiles).otherwise(F.array()),
    )
    exploded = with_block_counts.select("*", F.inline(tiles)).withColumns(
        {
            "is_probe": probe_block.eqNullSafe(F.col("probe_block")),
            "is_target": target_block.eqNullSafe(F.col("target_block")),
        }
    )
    repartitioned = spread_by(exploded.drop("probe_blocks", "target_blocks"), *TILE_KEY)
    return repartitioned.groupBy(*TILE_KEY).applyInArrow(compare_fn, schema)


def _index_range(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _tile_struct(probe_block: Column, target_block: Column) -> Column:
    return F.struct(
        probe_block.alias("probe_block"), target_block.alias("target_block")
    )
