"""Jobs that maintain history tables across incremental loads, redeliveries and reruns."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import week_start
from rooftally.functions.logic import all_not_null
from rooftally.operators.change_feed import apply_changes, compute_weekly_changes
from rooftally.operators.history import (
    OBSERVATION_KEY,
    merge_states,
    redeliver,
    observations_to_states,
)
from rooftally.schema import APARTMENT, DataError, PropertyKind
from rooftally.sources.scratch import materialize
from rooftally.sources.snapshots import SnapshotStore
from rooftally.sources.stored_table import StoredTable, store

DELTAS_PER_COMPACTION = 16


def get_snapshot_store(spark: SparkSession, output: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{output}/snapshots")


def store_snapshots(history: DataFrame, kind: PropertyKind, output: str) -> None:
    """Write a history to the snapshot store, quarantining rows without a date."""
    store(history.filter(F.isnull("snapshot_date")), f"{output}/{kind.name}_undated")
    dated_df = history.filter(all_not_null("snapshot_date"))
    get_snapshot_store(history.sparkSession, output).write(dated_df, kind)


def deduplicate_snapshot(
    snapshot_store: SnapshotStore, kind: PropertyKind, day: dt.date
) -> None:
    """Remove duplicate rows from one snapshot, leaving the other snapshots unchanged."""
    snapshot_store.write(
        snapshot_store.read(kind).filter(F.col("snapshot_date") == day).distinct(),
        kind,
        day,
    )


class MergedHistory:
    """A date-partitioned apartment history where redelivered observations replace earlier ones."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(spark, f"{output}/merged_history", ["snapshot_date"])
        self._set_aside = f"{output}/unkeyed"

    def start_from(self, history: DataFrame) -> None:
        self.table.replace(
            history.select(*APARTMENT.columns, F.lit("kept").alias("origin"))
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert a delivery into its date partitions. Rows missing an id or date go to `unkeyed`."""
        delivery = materialize(delivery.select(APARTMENT.columns))
        store(
            delivery.filter(F.isnull("id") | F.isnull("snapshot_date")), self._set_aside
        )
        self.table.update(delivery.filter(all_not_null(*OBSERVATION_KEY)), redeliver)


class ChangeFeed:
    """Weekly snapshots of a property kind, stored as changes (see `compute_weekly_changes`)."""

    def __init__(
        self, spark: SparkSession, output: str, kind: PropertyKind = APARTMENT
    ):
        self.table = StoredTable(spark, f"{output}/{kind.name}_changes", ["week_start"])
        self._kind = kind

    def replace(self, history: DataFrame) -> None:
        """Rebuild the feed from the full history, which also picks up late-arriving rows."""
        self.table.replace(compute_weekly_changes(history.select(self._kind.columns)))

    def extend(self, sightings: DataFrame) -> None:
        """Idempotently add the complete weeks in `sightings`, without needing the full history.

        The feed is overwritten from the first input week onward, so the input must not end before
        the feed's last week.
        """
        if not self.table.exists():
            self.replace(sightings)
            return
        week = week_start("snapshot_date")
        first_week, last_week = sightings.agg(F.min(week), F.max(week)).first()
        if first_week is None:
            return
        if any(
            partition["week_start"] > str(last_week)
            for partition in self.table.partitions()
        ):
            raise DataError(
                f"the feed goes on after the week of {last_week}; replace it as a whole"
            )

        baseline_date = first_week - dt.timedelta(days=1)
        baseline = materialize(
            self.snapshot(baseline_date).withColumn(
                "snapshot_date", F.lit(baseline_date)
            )
        )
        changes = compute_weekly_changes(
            sightings.select(self._kind.columns).unionByName(baseline)
        )
        self.table.replace_partitions(
            changes.filter(F.col("week_start") >= first_week),
            also=lambda partition: partition["week_start"] >= str(first_week),
        )

    def snapshot(self, day: dt.date) -> DataFrame:
        """Reconstruct the latest snapshot as of the week of `day` by replaying the feed."""
        return apply_changes(
            self.table.read(lambda partition: partition["week_start"] <= str(day))
        )


class CurrentOffers:
    """A merge-on-read table holding the latest known state of each offer.

    Merging states is commutative and associative, so a batch only appends the states of its own
    offers, at a cost independent of the table size. The table is compacted every
    `DELTAS_PER_COMPACTION` batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(spark, f"{output}/current_offers")

    def apply_weekly_loads(self, delivery: DataFrame, name: str | None = None) -> None:
        """Apply a delivery as one batch per week of `loaded_at`, oldest first.

        Deliveries may be split arbitrarily and arrive in any order, but must not partially overlap.
        Batches that were already applied are skipped. A batch is identified by its delivery's
        `name` or, if there is none, by a checksum of its rows, so pass `name` if two distinct
        deliveries can have identical content.
        """
        states = observations_to_states(delivery)
        loads = materialize(
            states.withColumn("load", week_start("loaded_at")), ["load"]
        )
        if not self.table.exists():
            self.table.replace(states.limit(0))

        row_hash = F.xxhash64(F.to_json(F.struct(*states.columns)), "loaded_at")
        batch_checksums = loads.groupBy("load").agg(F.sum(row_hash.cast("decimal(28)")))
        applied_labels = set(self.table.labels())
        for week, checksum in sorted(batch_checksums.collect()):
            if (label := f"{week} {name or checksum}") not in applied_labels:
                self._append(loads.filter(F.col("load") == week).drop("load"), label)

    def read(self) -> DataFrame:
        return merge_states(self.table.read()).drop("loaded_at")

    def _append(self, batch: DataFrame, label: str) -> None:
        self.table.append(merge_states(batch), label)
        if len(self.table.folders()) > DELTAS_PER_COMPACTION:
            self.table.replace(merge_states(self.table.read()))
