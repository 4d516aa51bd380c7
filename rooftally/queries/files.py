"""Queries on the incoming CSV files and on the snapshots written by this pipeline."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.files import file_name
from rooftally.operators import layouts
from rooftally.operators.frames import union_all
from rooftally.plans.files import (
    export_history,
    merge_files,
    quarantine_values,
    read_drop_folder,
)
from rooftally.plans.history import (
    deduplicate_snapshot,
    get_snapshot_store,
    store_snapshots,
)
from rooftally.plans.pages import Crawls
from rooftally.queries import inputs
from rooftally.schema import APARTMENT, PROPERTY_KINDS, PropertyKind
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.snapshots import CsvSnapshotStore
from rooftally.sources.tables import read_table


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each incoming file's kind, date, layout, record count and delay before loading."""
    return layouts.build_file_inventory(
        *inputs.load_records_and_headers(spark, data_dir, spread=True)
    )


def snapshot_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in header names and positions across the apartment files."""
    return layouts.detect_header_drift(
        *inputs.load_records_and_headers(spark, data_dir), APARTMENT
    )


def snapshot_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the values in apartment files that fail to parse as numbers or dates."""
    records_df, csv_headers_df = inputs.load_records_and_headers(
        spark, data_dir, spread=True
    )
    return quarantine_values(
        records_df, csv_headers_df, APARTMENT, new_scratch_path(spark)
    )


def snapshot_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the apartment history as dated CSV snapshots and read it back."""
    apartments_df = inputs.load_apartments(spark, data_dir)
    csv_headers_df = read_table(spark, data_dir, "csv_headers")
    return export_history(
        apartments_df, csv_headers_df, APARTMENT, new_scratch_path(spark)
    )


def snapshot_store_overwrite(
    spark: SparkSession, data_dir: str, rerun_date: dt.date = inputs.LATEST_CRAWL_DATE
) -> DataFrame:
    """Store both property kinds, deduplicate one apartment snapshot and return the store contents."""
    output_path = new_scratch_path(spark)
    for kind in PROPERTY_KINDS.values():
        store_snapshots(inputs.history(spark, data_dir, kind), kind, output_path)
    snapshot_store = get_snapshot_store(spark, output_path)
    deduplicate_snapshot(snapshot_store, APARTMENT, rerun_date)
    return snapshot_store.contents()


def publish_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every crawl's snapshots of both kinds as CSV and merge them like incoming files.

    The latest snapshot of each kind is published twice to simulate a rerun.
    """
    crawls = Crawls(spark, data_dir)
    drop_folder = new_scratch_path(spark)
    output_path = new_scratch_path(spark)
    csv_headers_df = read_table(spark, data_dir, "csv_headers")
    for kind in PROPERTY_KINDS.values():
        snapshots_df = crawls.snapshots(kind)
        csv_store = CsvSnapshotStore(
            spark, drop_folder, kind, layouts.get_current_header(csv_headers_df, kind)
        )
        csv_store.write(snapshots_df)
        if latest_date := snapshots_df.agg(F.max("snapshot_date")).first()[0]:
            csv_store.write(
                snapshots_df.filter(F.col("snapshot_date") == latest_date), latest_date
            )

    def merge_published_files(kind: PropertyKind) -> DataFrame:
        merged_df = merge_files(
            read_drop_folder(drop_folder, csv_headers_df, kind),
            output_path,
            keep=["file_path"],
        )
        snapshot_name = file_name("file_path").alias("snapshot_name")
        return merged_df.select(
            F.lit(kind.name).alias("kind"), snapshot_name, *kind.columns
        )

    return union_all(map(merge_published_files, PROPERTY_KINDS.values()))
