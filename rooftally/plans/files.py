"""Jobs that merge delivered CSV files into a history table and export a history back to CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import all_not_null
from rooftally.operators.deliveries import Delivery, open_delivery
from rooftally.operators.layouts import align_files, get_current_header
from rooftally.schema import PropertyKind
from rooftally.session import run_concurrently
from rooftally.sources.drop_folder import list_drop_folder
from rooftally.sources.folders import Folder
from rooftally.sources.snapshots import CsvSnapshotStore
from rooftally.sources.stored_table import store


def read_drop_folder(
    folder: str,
    csv_headers: DataFrame,
    kind: PropertyKind,
    path_filter: Column | None = None,
    strict: bool = False,
) -> Delivery:
    """Recursively read the CSV files for `kind` under `folder`.

    `path_filter` is a predicate on `file_path`; files that fail it are not opened. With `strict`,
    an unreadable file raises `DataError` instead of being rejected.
    """
    spark = csv_headers.sparkSession
    all_files = list_drop_folder(spark, folder, kind)
    selected_files = all_files if path_filter is None else all_files.filter(path_filter)
    return open_delivery(
        selected_files, Folder(spark, folder).location, csv_headers, kind, strict
    )


def merge_files(delivery: Delivery, output: str, keep: Sequence[str] = ()) -> DataFrame:
    """Write the files to a typed history table partitioned by date, plus a table of rejects.

    `keep` lists source record columns to carry through to the rows, such as `file_path`.
    """
    valid_df, rejected_df = delivery.rows_and_rejects(*keep)
    history, _ = run_concurrently(
        valid_df.sparkSession,
        lambda: store(
            valid_df, f"{output}/{delivery.kind.name}_history", ["snapshot_date"]
        ),
        lambda: store(rejected_df, f"{output}/{delivery.kind.name}_rejects"),
    )
    return history


def quarantine_values(
    records: DataFrame, csv_headers: DataFrame, kind: PropertyKind, output: str
) -> DataFrame:
    """Write the values that become null during the merge because they are not valid numbers or dates."""
    errors = align_files(records, csv_headers, kind).value_errors()
    return store(errors, f"{output}/{kind.name}_value_errors")


def export_history(
    history: DataFrame, csv_headers: DataFrame, kind: PropertyKind, output: str
) -> DataFrame:
    """Write one CSV snapshot per date in the current layout, and return the rows read back."""
    store(history.filter(F.isnull("snapshot_date")), f"{output}/{kind.name}_undated")
    header = get_current_header(csv_headers, kind)
    snapshot_store = CsvSnapshotStore(
        history.sparkSession, f"{output}/export", kind, header
    )
    snapshot_store.replace(history.filter(all_not_null("snapshot_date")))
    return snapshot_store.read()
