"""Test helpers for building small tables and comparing results."""

import contextlib
import datetime as dt
import io
import itertools
import math
import tracemalloc
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession

from rooftally.schema import APARTMENT, PropertyKind
from rooftally.sources.folders import Folder
from rooftally.sources.tables import TABLE_SCHEMAS, create_small_df

FIRST_TUESDAY = dt.date(2020, 6, 2)
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def week(week_offset: int, days: int = 0) -> dt.date:
    return FIRST_TUESDAY + dt.timedelta(weeks=week_offset, days=days)


def timestamp_at_noon(day: dt.date, minutes: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(12)) + dt.timedelta(minutes=minutes)


def sightings(
    spark: SparkSession, rows: Iterable[dict], kind: PropertyKind = APARTMENT
) -> DataFrame:
    """Build a history DataFrame from partial rows. Omitted columns are null, except `loaded_at`."""
    defaults = dict.fromkeys(kind.columns) | {
        "loaded_at": timestamp_at_noon(FIRST_TUESDAY)
    }
    values = ((defaults | row).values() for row in rows)
    return create_small_df(spark, values, f"{kind.ddl}, loaded_at timestamp_ntz")


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, TABLE_SCHEMAS[name])


def write_tables(spark: SparkSession, data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append rows to the input tables in `data_dir` and return its path as a string."""
    for name, rows in tables.items():
        df = rows if isinstance(rows, DataFrame) else table(spark, name, rows)
        df.coalesce(1).write.mode("append").parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.select(column).collect()]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_peak_memory(func: Callable[[], None]) -> int:
    """Return the peak memory, in bytes, used by the Python objects that `func` allocates."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextlib.contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the IDs of Spark jobs this thread started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextlib.contextmanager
def stop_at_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Fail the enclosed job after it writes rows to a table but before it commits them."""
    original_publish = Folder.publish_text
    commit_counter = itertools.count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.location.endswith(f"/{table_name}") and next(commit_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, ignoring order. Doubles use a 1e-9 tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_equal, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual_df, expected.fetchall())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_numeric_values = [
            repr(value) for value in row if not isinstance(value, int | float)
        ]
        rounded_numbers = [
            float(f"{value:.7g}") for value in row if isinstance(value, int | float)
        ]
        return non_numeric_values, [value is None for value in row], rounded_numbers

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
