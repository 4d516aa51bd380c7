"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_aggregate_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build one row per spec, which maps column names to literals or aggregates over all of `df`.

    All rows are computed in a single scan, and are returned even if `df` is empty.
    """
    rows = (
        F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(F.array(*rows).alias("lines")).select(F.inline("lines"))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but block predicate pushdown. Use for expensive values used in filters.

    The optimizer inlines a regular column's expression into the filter, and then into a constraint
    for every combination of aliased inputs. It does not inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to `name` until it is unused in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` at full parallelism before a step that multiplies rows, like explode.

    Adaptive query execution would otherwise size the partitions from the small input.
    """
    return df.repartition(get_parallelism(df), *keys)


def get_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
