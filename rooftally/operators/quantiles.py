"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.logic import any_of, all_not_null
from rooftally.operators.ranking import (
    null_safe_key,
    assign_range_partitions,
    required_partition_count,
)
from rooftally.sources.scratch import (
    get_cached_size,
    materialize,
    get_row_count_upper_bound,
)

MEDIAN = {"median_value": 0.5}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = MEDIAN,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the row count, null count, min, mean, max and `quantiles` of `column` per group.

    Rows are pre-aggregated into value counts. Spark's `percentile` holds a group's distinct values
    in memory, so counts that exceed one partition are first compacted to an equivalent smaller
    input. The counts are materialized to measure their size, unless `max_rows` already guarantees
    that `df` fits in one partition.
    """
    counts = df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )
    if max_rows is None or required_partition_count(max_rows) > 1:
        counts = materialize(counts)
        max_rows = get_row_count_upper_bound(counts)
    runs = counts.select(
        null_safe_key(keys).alias("group"),
        "value",
        F.col("value").alias("last_value"),
        "weight",
        (F.col("value") * F.col("weight")).alias("total"),
    )
    if (num_partitions := required_partition_count(max_rows)) > 1:
        runs = _compact_runs(runs, quantiles.values(), num_partitions)

    non_null_count = F.coalesce(
        F.sum(F.when(F.isnotnull("value"), F.col("weight"))), F.lit(0)
    )
    percentiles = F.percentile("value", list(quantiles.values()), F.col("weight"))
    grouped = runs.groupBy(*(F.col("group")[key].alias(key) for key in keys))
    return grouped.agg(
        F.sum("weight").alias("row_count"),
        (F.sum("weight") - non_null_count).alias("null_count"),
        F.min("value").alias("min_value"),
        F.try_divide(F.sum("total"), non_null_count).alias("mean_value"),
        F.max("last_value").alias("max_value"),
        *(
            F.get(percentiles, index).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
    keys: Sequence[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Run `summarize` on several columns in one scan, with one row per `column_name` and group."""
    # Group by column index, which is faster to hash and compare than the column name.
    values = df.select(*keys, F.posexplode(F.array(*columns)).alias("place", "value"))
    max_values = max_rows and max_rows * len(columns)
    summary = summarize(values, [*keys, "place"], "value", quantiles, max_values)
    return summary.withColumn("column_name", F.get(F.lit(list(columns)), "place")).drop(
        "place"
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], is_stored: bool = False
) -> dict[str, float]:
    """Return the exact median of each column that has at least one non-null value.

    Set `is_stored` if `df` selects from a materialized table, so that the size recorded at write
    time is used to choose the query plan.
    """
    size = get_cached_size(df) if is_stored else None
    summary = summarize_columns(df, columns, max_rows=size and size.rows)
    return dict(summary.select("column_name", "median_value").dropna().collect())


def _compact_runs(
    runs: DataFrame, probabilities: Iterable[float], num_partitions: int
) -> DataFrame:
    """Collapse each value range with no requested quantile into one row of equal total weight."""
    partitioned = assign_range_partitions(
        runs.filter(all_not_null("value")), ["group", "value"], num_partitions
    )
    ranges = partitioned.groupBy("group", "slice").agg(
        F.min("value").alias("value"),
        F.max("last_value").alias("last_value"),
        F.sum("weight").alias("weight"),
        F.sum("total").alias("total"),
    )
    group_window = Window.partitionBy("group")
    range_end = F.sum("weight").over(group_window.orderBy("slice"))
    last_position = F.sum("weight").over(group_window) - 1
    # A quantile that falls between two ranges needs both of them for interpolation.
    contains_quantile = any_of(
        (last_position * probability).between(
            range_end - F.col("weight") - 1, range_end
        )
        for probability in probabilities
    )
    ranges = ranges.withColumn("wanted", contains_quantile)
    retained_runs = partitioned.join(
        ranges.filter("wanted"), ["group", "slice"], "left_semi"
    )
    compacted = retained_runs.unionByName(
        ranges.filter(~F.col("wanted")).drop("wanted")
    ).drop("slice")
    return compacted.unionByName(runs.filter(F.isnull("value")))
