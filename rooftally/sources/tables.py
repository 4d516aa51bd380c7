"""Schemas and readers for the input tables, each a Parquet file or directory under `data_dir`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.schema import APARTMENT, HOUSE

CAPTURES_SCHEMA = "capture_id bigint, crawl_date date, fetched_at timestamp_ntz, url string, html string"
TABLE_SCHEMAS = {
    "apartment_history": f"{APARTMENT.ddl}, loaded_at timestamp_ntz",
    "house_history": f"{HOUSE.ddl}, loaded_at timestamp_ntz",
    "snapshot_records": (
        "file_path string, record_no bigint, arrived_at timestamp_ntz, record_text string"
    ),
    "csv_headers": "header_name string, kind string, column_name string, column_no int",
    "searches": "search_id bigint, kind string, url_prefix string, max_pages int",
    "result_pages": CAPTURES_SCHEMA,
    "offer_pages": CAPTURES_SCHEMA,
    "page_labels": "page_label string, kind string, list_name string, column_name string",
    "pages": "page_id bigint, url string, html string",
    "corrections": "correction_id bigint, id string, balconies double, noted_at timestamp_ntz",
    "offer_agents": "id string, agent_id bigint",
    "buyer_rules": (
        "buyer_id bigint, area_over double, built_after double, price_under double, "
        "position_under double, needs_parking boolean, blocked_words array<string>"
    ),
}
# By default, a file stream skips late files that are over a week older than the newest file.
KEEP_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, converting NaN to null.

    Set `spread` when per-row processing, such as parsing, costs much more than the read. It
    repartitions a table with fewer splits than cores across all cores; others are not shuffled.

    The NaN conversion blocks predicate pushdown on double columns, so pass such filters as `where`
    to push them down to the scan. `where` is also applied to the raw values, so it must not accept
    null where it rejects NaN, which Spark orders above all numbers.
    """
    df = read_raw_table(spark, data_dir, name)
    df = nan_as_null(df) if where is None else nan_as_null(df.where(where)).where(where)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if spread and df.rdd.getNumPartitions() < num_cores
        else df
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as stored, for callers that handle NaN themselves."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the directory `<data_dir>/<name>.parquet` as a file stream, converting NaN to null."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **KEEP_OLD_FILES_OPTIONS
    )
    return nan_as_null(reader.parquet(f"{data_dir}/{name}.parquet"))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null: it marks missing values here, but Spark sorts it above all numbers."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if data_type == "double"
                else f"`{name}`"
            )
            for name, data_type in df.dtypes
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
