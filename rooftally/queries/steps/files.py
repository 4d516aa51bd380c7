"""Steps that parse incoming CSV records into a typed history and export it back to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import parse_date
from rooftally.functions.text import plain_number
from rooftally.operators import layouts
from rooftally.operators.history import union_histories
from rooftally.plans.files import export_history
from rooftally.plans.shortlist import load_latest_snapshot
from rooftally.queries import inputs
from rooftally.schema import APARTMENT, HOUSE, PROPERTY_KINDS
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.tables import read_table


def dated_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the apartment files used by the buyer report."""
    return load_latest_snapshot(
        *inputs.load_records_and_headers(spark, data_dir), inputs.REPORT_DATE
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's header names with their normalized join key and target column."""
    header_columns_df = layouts.explode_header_columns(
        *inputs.load_records_and_headers(spark, data_dir)
    )
    return header_columns_df.select(
        "file_path", "column_no", "header_name", "key", "column_name"
    )


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positional column mapping for files that cannot be aligned by header name."""
    file_layouts_df = layouts.file_layouts(
        *inputs.load_records_and_headers(spark, data_dir)
    )
    return (
        file_layouts_df.filter(F.col("alignment") == "by_position")
        .select("file_path", F.posexplode("columns").alias("column_no", "column_name"))
        .withColumn("column_no", F.col("column_no") + 1)
    )


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each apartment record; unparseable values become null."""
    numeric_cols = (
        field.name for field in APARTMENT.fields if field.data_type == "double"
    )
    return (
        inputs.load_aligned_files(spark, data_dir)
        .texts()
        .select(
            "file_path",
            "record_no",
            *(plain_number(F.col(name)).alias(name) for name in numeric_cols)
        )
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each apartment record's date from either year-first or day-first format."""
    raw_date = F.col("snapshot_date")
    return (
        inputs.load_aligned_files(spark, data_dir)
        .texts()
        .select(
            "file_path",
            "record_no",
            raw_date.alias("text"),
            parse_date(raw_date).alias("snapshot_date"),
        )
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the files of all layouts and both property kinds, keeping each row's source path."""
    records_df, csv_headers_df = inputs.load_records_and_headers(
        spark, data_dir, spread=True
    )
    return union_histories(
        {
            name: layouts.align_files(records_df, csv_headers_df, kind).rows(
                "file_path"
            )
            for name, kind in PROPERTY_KINDS.items()
        }
    )


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the house history as one CSV snapshot per date and read it back."""
    houses_df = inputs.history(spark, data_dir, HOUSE)
    csv_headers_df = read_table(spark, data_dir, "csv_headers")
    return export_history(houses_df, csv_headers_df, HOUSE, new_scratch_path(spark))
