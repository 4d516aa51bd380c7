"""Incremental ingestion of newly delivered CSV files into the history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.deliveries import REJECT_SCHEMA, Delivery, open_delivery
from rooftally.schema import PropertyKind
from rooftally.sources.drop_folder import list_hidden_files, watch_drop_folder
from rooftally.sources.folders import Folder
from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import create_small_df
from rooftally.streaming.job import IncrementalJob


class SnapshotIngest(IncrementalJob):
    """Ingest each file of the given `kind` in `folder` exactly once, adding a `file_path` column.

    A CSV stream uses one schema for all files and cannot handle header drift. Spark's file stream
    is therefore used only to discover new files. Each batch is then read the same way as a folder
    in a batch merge: with the CSV reader, once per distinct header layout.
    """

    def __init__(
        self, folder: str, csv_headers: DataFrame, kind: PropertyKind, output: str
    ):
        spark = csv_headers.sparkSession
        super().__init__(spark, f"{output}/ingested_{kind.name}", ["snapshot_date"])
        self.rejects = StoredTable(spark, f"{output}/ingested_{kind.name}_rejects")
        self._folder = Folder(spark, folder).location
        self._csv_headers = csv_headers
        self._kind = kind

    def ingest(self, files_per_batch: int = 10_000) -> None:
        """Ingest all unprocessed files and record hidden files as rejects."""
        self.catch_up(
            watch_drop_folder(self._spark, self._folder, self._kind, files_per_batch)
        )
        if hidden_files := list_hidden_files(self._spark, self._folder, self._kind):
            reported = self.rejects.read().filter(F.col("reason") == "hidden_file")
            unreported = hidden_files.join(reported, "file_path", "left_anti").select(
                hidden_files.columns
            )
            if rejected_files := self._open(unreported).refused:
                self.rejects.append(
                    create_small_df(self._spark, rejected_files, REJECT_SCHEMA)
                )

    def _fold(self, batch: DataFrame, label: str) -> None:
        valid_df, rejects_df = self._open(batch).rows_and_rejects("file_path")
        if not self.rejects.has_applied(label):
            self.rejects.append(rejects_df, label)
        self.result.append(valid_df, label)

    def _open(self, file_listing: DataFrame) -> Delivery:
        return open_delivery(file_listing, self._folder, self._csv_headers, self._kind)
