"""Base class for streaming jobs, providing query startup and idempotent restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import create_small_df

ID_BUCKETS = 32


def with_id_bucket(df: DataFrame) -> DataFrame:
    """Add a hash `bucket` of `id`, so small batches can prune state tables partitioned by it."""
    return df.withColumn("bucket", F.pmod(F.xxhash64("id"), ID_BUCKETS))


class IncrementalJob(ABC):
    """Incrementally merge a stream into the table at `path`, checkpointing to `<path>_checkpoint`.

    On restart, Spark replays the unfinished batch with the same batch ID. Each table commits that
    ID atomically with its rows, so the replay completes the batch without double counting.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._checkpoint = f"{path}_checkpoint"
        self.result = self._committed_last = StoredTable(spark, path, partition_by)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last call, then stop."""
        writer = stream.writeStream.foreachBatch(self.apply).trigger(availableNow=True)
        writer.option("checkpointLocation", self._checkpoint).start().awaitTermination()
        if not self.result.exists():
            self._fold(
                create_small_df(self._spark, [], stream.schema.toDDL()), "nothing yet"
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if not self._committed_last.has_applied(label):
            self._fold(batch, label)

    def read(self) -> DataFrame:
        return self.result.read()

    @abstractmethod
    def _fold(self, batch: DataFrame, label: str) -> None:
        """Commit the batch under `label` to each table that has not yet applied it.

        `_committed_last` must be written last. It is `result` by default; a job points it at a
        state table if that state must stay unchanged until the result is committed.
        """
