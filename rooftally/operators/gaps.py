"""Impute missing values, and drop rows or columns with too many nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import count_nulls, holds
from rooftally.operators.frames import build_aggregate_report, with_column_no_pushdown
from rooftally.operators.quantiles import column_medians
from rooftally.operators.ranking import first_row_per_group

MAX_MISSING_SHARE = 0.3
# Defaults for null counts: every flat has a bathroom, a kitchen and a room, and sellers omit zeros.
DEFAULT_COUNTS = {
    "bathrooms": 1.0,
    "kitchens": 1.0,
    "rooms": 1.0,
    "balconies": 0.0,
    "garages": 0.0,
    "parking_spots": 0.0,
    "floor": 0.0,
}


def fill_implied_counts(
    df: DataFrame, columns: Sequence[str] = tuple(DEFAULT_COUNTS)
) -> DataFrame:
    return df.fillna({name: DEFAULT_COUNTS[name] for name in columns})


def fill_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with its exact median. All-null columns stay null."""
    return df.fillna(column_medians(df, columns))


def fill_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each string column with its mode, breaking ties by the smallest value."""
    return df.fillna(compute_column_modes(df, columns))


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    values_df = df.unpivot([], list(columns), "column_name", "value").dropna()
    counts_df = values_df.groupBy("column_name", "value").count()
    modes_df = first_row_per_group(
        counts_df, ["column_name"], [-F.col("count"), "value"]
    )
    return dict(modes_df.select("column_name", "value").collect())


def add_missing_count(df: DataFrame) -> DataFrame:
    """Add `missing_count`, the number of nulls in the row."""
    return with_column_no_pushdown(df, "missing_count", count_nulls(df.columns))


def is_sparse(num_columns: int, max_share: float = MAX_MISSING_SHARE) -> Column:
    """Whether `missing_count`, as a fraction of `num_columns`, exceeds `max_share`."""
    return F.col("missing_count") / num_columns > max_share


def drop_sparse_rows(df: DataFrame, max_share: float = MAX_MISSING_SHARE) -> DataFrame:
    """Add `missing_count` and drop the rows in which more than `max_share` of columns are null."""
    return add_missing_count(df).filter(~is_sparse(len(df.columns), max_share))


def column_gaps(df: DataFrame, max_share: float = MAX_MISSING_SHARE) -> DataFrame:
    """Report each column's null count and null share, and whether it is within `max_share`."""
    row_count = F.count("*")
    row_specs = (
        {
            "column_name": name,
            "row_count": row_count,
            "null_count": row_count - F.count(name),
        }
        for name in df.columns
    )
    null_share = F.try_divide("null_count", "row_count")
    return build_aggregate_report(df, row_specs).withColumns(
        {"null_share": null_share, "is_kept": ~holds(null_share > max_share)}
    )


def drop_sparse_columns(df: DataFrame, null_report: DataFrame) -> DataFrame:
    """Drop the columns whose `is_kept` is false in a `column_gaps` report."""
    return df.drop(
        *(row.column_name for row in null_report.filter(~F.col("is_kept")).collect())
    )
