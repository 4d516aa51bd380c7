"""Input loaders and reference dates shared by the built-in queries."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.layouts import AlignedFiles, align_files
from rooftally.operators.ranking import top_rows_with_ties
from rooftally.schema import APARTMENT, PROPERTY_KINDS, PropertyKind
from rooftally.sources.tables import nan_as_null, read_raw_table, read_table

# The buyer report date, the last crawl date before it, and the start of the models' test period.
REPORT_DATE = dt.date(2020, 10, 1)
LATEST_CRAWL_DATE = dt.date(2020, 9, 29)
TEST_SPLIT_DATE = dt.date(2020, 9, 1)


def history(
    spark: SparkSession,
    data_dir: str,
    kind: PropertyKind = APARTMENT,
    spread: bool = False,
) -> DataFrame:
    """Load the observations of a property kind, including their load timestamps."""
    return read_table(spark, data_dir, f"{kind.name}_history", spread)


def load_histories(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: history(spark, data_dir, kind) for name, kind in PROPERTY_KINDS.items()
    }


def load_apartments(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load the apartment history without the load timestamp."""
    return history(spark, data_dir, APARTMENT, spread).drop("loaded_at")


def load_apartments_where(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    """Load the apartments matching a numeric predicate, which is pushed down to the scan."""
    return read_table(spark, data_dir, "apartment_history", where=condition).drop(
        "loaded_at"
    )


def load_top_apartments(
    spark: SparkSession, data_dir: str, column: str, n: int
) -> DataFrame:
    """Load the top `n` observations by `column`, including ties, with their rank in `rank_no`."""
    raw_df = read_raw_table(spark, data_dir, "apartment_history")
    return nan_as_null(top_rows_with_ties(raw_df, column, n))


def load_apartments_on(
    spark: SparkSession, data_dir: str, snapshot_date: dt.date
) -> DataFrame:
    return load_apartments(spark, data_dir).filter(
        F.col("snapshot_date") == snapshot_date
    )


def load_records_and_headers(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load the archived drop folder records and the header-to-column mapping."""
    records_df = read_table(spark, data_dir, "snapshot_records", spread)
    return records_df, read_table(spark, data_dir, "csv_headers")


def load_aligned_files(
    spark: SparkSession, data_dir: str, kind: PropertyKind = APARTMENT
) -> AlignedFiles:
    return align_files(*load_records_and_headers(spark, data_dir, spread=True), kind)
