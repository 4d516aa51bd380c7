"""Snapshot storage partitioned by kind and date: Parquet for internal jobs, CSV for data exchange."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rooftally.functions.files import NULL_MARKER
from rooftally.schema import (
    PROPERTY_KINDS,
    DataError,
    PropertyKind,
    validate_snapshot_schema,
    text_columns,
)
from rooftally.sources.folders import Folder
from rooftally.sources.stored_table import NULL_PARTITION, StoredTable

# By default, Spark would trim values, escape with a backslash and split records at line breaks.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STORE_COLUMN_TYPES = {
    field.name: field.data_type
    for kind in PROPERTY_KINDS.values()
    for field in kind.fields
}


class SnapshotStore:
    """A single Parquet table for both property kinds; columns outside a kind's schema are null."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, ["kind", "snapshot_date"])

    def write(
        self,
        df: DataFrame,
        kind: PropertyKind,
        snapshot_date: dt.date | None = None,
        label: str | None = None,
    ) -> None:
        """Overwrite the kind's partitions for the dates in `df`, and for `snapshot_date` even if it has no rows."""
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in STORE_COLUMN_TYPES.items()
            if name not in kind.columns
        }
        aligned_df = validate_snapshot_schema(df, kind).withColumns(
            {"kind": F.lit(kind.name), **missing_columns}
        )
        self.table.replace_partitions(
            aligned_df.select("kind", *STORE_COLUMN_TYPES),
            label,
            also=lambda partition: partition
            == {"kind": kind.name, "snapshot_date": str(snapshot_date)},
        )

    def read(self, kind: PropertyKind) -> DataFrame:
        """Read all snapshots for `kind`; raise `DataError` on a schema mismatch."""
        return validate_snapshot_schema(
            self.table.read(lambda partition: partition["kind"] == kind.name), kind
        )

    def contents(self) -> DataFrame:
        """Return the row count, distinct offer count and total asking price of each stored snapshot."""
        return (
            self.table.read()
            .groupBy("kind", "snapshot_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("id").alias("offers"),
                F.sum("total_price").alias("total_price_sum"),
            )
        )


class CsvSnapshotStore:
    """CSV snapshots of one property kind in a drop folder, such as `Data_Case_2020-09-29.csv`.

    Each snapshot is a directory of CSV part files with headers, readable by any CSV reader and by
    the merge jobs. New snapshots are written to a staging directory and then renamed into place.
    Replaced snapshots are archived under `_superseded` for a retention policy to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: PropertyKind,
        header: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._kind = kind
        self._header = list(header or (field.csv_header for field in kind.fields))

    def name(self, snapshot_date: dt.date | str) -> str:
        return f"Data_{self._kind.file_word}_{snapshot_date}.csv"

    def write(self, df: DataFrame, snapshot_date: dt.date | None = None) -> None:
        """Overwrite the snapshots for the dates in `df`, and for `snapshot_date` even if it has no rows."""
        self._publish(
            df, self._folder.glob(self.name(snapshot_date)) if snapshot_date else []
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite all snapshots of this kind."""
        self._publish(df, self._folder.glob(self.name("*")))

    def read(self) -> DataFrame:
        """Read all snapshots. Values round-trip unchanged, except that empty strings and `NA` become null."""
        paths = [
            f"{self._folder.location}/{name}"
            for name in self._folder.glob(self.name("*"))
        ]
        data_types = (field.dataType for field in StructType.fromDDL(self._kind.ddl))
        schema = StructType(list(map(StructField, self._header, data_types)))
        df = self._spark.read.load(paths, "csv", schema, **CSV_OPTIONS).toDF(
            *self._kind.columns
        )
        return df.withColumns(
            {name: F.nullif(name, F.lit("")) for name in text_columns(df)}
        )

    def _publish(self, df: DataFrame, stale_snapshots: Sequence[str]) -> None:
        validated_df = validate_snapshot_schema(df, self._kind).withColumn(
            "day", F.col("snapshot_date")
        )
        output_df = validated_df.toDF(*self._header, "day").hint("rebalance", "day")
        staging_path = f"{self._folder.make_temporary_child('_draft')}/rows"
        output_df.write.options(**CSV_OPTIONS).partitionBy("day").csv(staging_path)

        partition_dirs = self._folder.glob(f"{staging_path}/day=*")
        staged_snapshots = {
            self.name(folder.rpartition("=")[2]): folder for folder in partition_dirs
        }
        if self.name(NULL_PARTITION) in staged_snapshots:
            raise DataError("a row without a snapshot date cannot be published")
        archive_dir = f"_superseded/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        for name in sorted({*staged_snapshots, *stale_snapshots}):
            if self._folder.glob(name):
                # Replace the filename keyword so merge jobs don't pick up the archived snapshot.
                archived_name = name.replace(self._kind.file_word, self._kind.name)
                self._folder.move(name, f"{archive_dir}/{archived_name}")
            if name in staged_snapshots:
                self._folder.move(staged_snapshots[name], name)
