"""Deduplication, top-N and row numbering that avoid sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.logic import nulls_last_sort_key
from rooftally.operators.frames import unique_column_name
from rooftally.sources.scratch import materialize, get_row_count_upper_bound

ROWS_PER_SLICE = 500_000


def ascending(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def first_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregations: Column,
) -> DataFrame:
    """Return the first row per key by `order` (ascending, nulls last).

    The remaining columns break ties, and `aggregations` are computed over all rows of the group.
    Using an aggregate rather than a window lets every task reduce a hot key to one row before the
    shuffle.
    """
    order_names = [field for field in order if isinstance(field, str)]
    sort_fields = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order_names)),
    ]
    output_cols = {
        field: F.col(f"best.part_{2 * index + 1}").alias(field)
        for index, field in enumerate(sort_fields)
        if isinstance(field, str)
    }
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    first_rows = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(*sort_fields)).alias("best"), *agg_exprs
    )
    return first_rows.select(
        *(output_cols.get(name, name) for name in df.columns), *aggregations
    )


def top_rows(df: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return the first `count` rows, numbered in `rank_no`. Each task emits only its top rows."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, numbered in `rank_no`.

    Spark rewrites the filter as a window group limit that also runs before the shuffle, so each
    task emits at most `count` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def top_rows_with_ties(df: DataFrame, column: str, count: int) -> DataFrame:
    """Return the top `count` rows by descending `column`, plus any rows tied with the last one.

    Only the top values are collected to the driver, so any number of tied rows stays distributed.
    NaN is treated as null.
    """
    top_values = (
        df.select(column).dropna().orderBy(F.desc(column)).limit(count).collect()
    )
    top_array = F.lit([row[0] for row in top_values]).cast(
        f"array<{dict(df.dtypes)[column]}>"
    )
    rank = F.array_position(top_array, F.col(column)).cast("int")
    is_top = (F.col(column) >= F.array_min(top_array)) & ~F.isnan(column)
    return df.filter(is_top).select(rank.alias("rank_no"), "*")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    name: str = "rank_no",
) -> DataFrame:
    """Prepend a 1-based row number column `name`, ordered by `order` within each `keys` group.

    Inputs larger than `ROWS_PER_SLICE` rows are range-partitioned. The partitions are numbered in
    parallel and then offset by the row counts of the preceding partitions.
    """
    materialized = materialize(df)
    num_partitions = required_partition_count(get_row_count_upper_bound(materialized))
    if num_partitions <= 1:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return materialized.select(rank.cast("bigint").alias(name), "*")

    group_col, salt_col, partition_col, offset_col = (
        unique_column_name(df, n) for n in ("group", "copy", "slice", "offset")
    )
    # Salt with the row's file position so that duplicate rows can span multiple partitions.
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = materialized.select(
        "*", null_safe_key(keys).alias(group_col), salt.alias(salt_col)
    )
    partitioned = assign_range_partitions(
        salted, [group_col, *order, salt_col], num_partitions, partition_col
    )
    running_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(partition_col)
    )
    offsets = partitioned.groupBy(group_col, partition_col).count()
    offsets = offsets.select(
        group_col, partition_col, (running_count - F.col("count")).alias(offset_col)
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, partition_col).orderBy(*order)
    )
    rank = (F.col(offset_col) + local_rank).alias(name)
    return (
        partitioned.join(offsets, [group_col, partition_col])
        .select(rank, "*")
        .drop(group_col, salt_col, partition_col, offset_col)
    )


def null_safe_key(keys: Sequence[str]) -> Column:
    """Combine `keys` into one non-null join key, so that groups with null keys still match."""
    return F.struct(*keys) if keys else F.lit(0)


def required_partition_count(rows: int) -> int:
    return math.ceil(rows / ROWS_PER_SLICE)


def assign_range_partitions(
    df: DataFrame,
    order: Sequence[Column | str],
    num_partitions: int,
    name: str = "slice",
) -> DataFrame:
    """Range-partition by `order` and add the partition id as column `name`.

    The result is materialized because Spark's range boundaries vary between runs.
    """
    partitioned = df.repartitionByRange(num_partitions, *order)
    return materialize(partitioned.withColumn(name, F.spark_partition_id()))
