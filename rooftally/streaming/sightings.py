"""Streaming jobs over the apartment history, whose rows can arrive weeks late."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import week_start
from rooftally.functions.logic import all_not_null
from rooftally.operators.frames import union_all
from rooftally.operators.history import (
    OBSERVATION_KEY,
    MAX_LISTING_GAP_DAYS,
    sessionize_listings,
)
from rooftally.operators.shortlist import BuyerRules
from rooftally.schema import APARTMENT
from rooftally.sources.scratch import materialize
from rooftally.sources.stored_table import StoredTable
from rooftally.streaming.job import IncrementalJob, with_id_bucket


class WeeklyTotals(IncrementalJob):
    """Aggregate the distinct row count, distinct offer count and mean total price per week.

    Duplicates can arrive at any time, so row hashes are stored per week for deduplication.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/totals", ["week_start"])
        self._seen = StoredTable(spark, f"{output}/seen_rows", ["week_start"])

    def _fold(self, batch: DataFrame, label: str) -> None:
        week = week_start("snapshot_date").alias("week_start")
        dated_df = batch.filter(all_not_null("snapshot_date"))
        deduped_df = materialize(
            dated_df.select(week, _row_digest(), "id", "total_price").distinct()
        )
        affected_weeks = self._seen.partitions_of(deduped_df)
        if not self._seen.has_applied(label):
            seen_df = self._seen.read_like(deduped_df, affected_weeks)
            self._seen.append(
                deduped_df.join(seen_df, ["week_start", "digest"], "left_anti"), label
            )
        totals = (
            self._seen.read(affected_weeks)
            .groupBy("week_start")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("id").alias("offers"),
                F.avg("total_price").alias("mean_total_price"),
            )
        )
        self.result.replace_partitions(totals, label)


def _row_digest() -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0, so equal values serialize and hash identically.
    columns = (
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.data_type == "double"
            else field.name
        )
        for field in APARTMENT.fields
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("digest")


class ShortlistAlerts(IncrementalJob):
    """Emit an alert when an offer first matches the rules, and for each new low price after that.

    Batches must arrive in `loaded_at` order. The state is one row per offer with its minimum price
    so far. Alerts are append-only and never reread, so batch cost does not grow with the history.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: BuyerRules = BuyerRules()
    ):
        super().__init__(spark, f"{output}/alerts")
        self._lows = self._committed_last = StoredTable(
            spark, f"{output}/lows", ["bucket"]
        )
        self._rules = rules

    def _fold(self, batch: DataFrame, label: str) -> None:
        prices = (
            batch.filter(F.isnotnull("id") & self._rules.are_met())
            .groupBy("id", F.col("loaded_at").alias("alerted_at"))
            .agg(F.min("total_price").alias("total_price"))
        )
        # An all-time low is also a new low within its hour, so prefilter hourly to reduce id skew.
        hourly_lows = _filter_new_low_prices(
            prices, "id", F.to_date("alerted_at"), F.hour("alerted_at")
        )
        hourly_lows = materialize(hourly_lows)
        batch_lows = _get_min_prices(hourly_lows)
        stored_lows = self._lows.read_like(
            batch_lows, self._lows.partitions_of(with_id_bucket(hourly_lows))
        )
        if not self.result.has_applied(label):
            alerts = _filter_new_low_prices(
                union_all([hourly_lows, stored_lows.drop("bucket")]), "id"
            )
            self.result.append(alerts.filter(all_not_null("alerted_at")), label)
        self._lows.replace_partitions(
            _get_min_prices(batch_lows.unionByName(stored_lows)), label
        )


def _get_min_prices(prices: DataFrame) -> DataFrame:
    return with_id_bucket(
        prices.groupBy("id").agg(F.min("total_price").alias("total_price"))
    )


def _filter_new_low_prices(prices: DataFrame, *partition_by: Column | str) -> DataFrame:
    """Keep rows priced below all earlier rows in their group. Null timestamps sort first."""
    window = Window.partitionBy(*partition_by).orderBy(F.asc_nulls_first("alerted_at"))
    previous_min = F.min("total_price").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return prices.withColumn("previous_price", previous_min).filter(
        F.isnull("previous_price") | (F.col("total_price") < F.col("previous_price"))
    )


class ListingSpells(IncrementalJob):
    """Sessionize each offer into continuous listing periods (spells), partitioned by end month.

    A batch reprocesses only the months that its earliest date can affect. Late rows can therefore
    extend or merge spells, while spells that ended earlier are not reread.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/spells", ["last_month"])

    def read(self) -> DataFrame:
        return self.result.read().drop("dates", "last_month")

    def _fold(self, batch: DataFrame, label: str) -> None:
        observations = materialize(batch.select(OBSERVATION_KEY).dropna().distinct())
        lookback_month = F.trunc(
            F.date_sub(F.min("snapshot_date"), MAX_LISTING_GAP_DAYS), "month"
        )
        first_affected_month = str(
            observations.agg(lookback_month).first()[0] or dt.date.max
        )

        def is_affected(partition: dict[str, str]) -> bool:
            return partition["last_month"] >= first_affected_month

        if self.result.exists():
            existing_spells = self.result.read(is_affected)
            observations = observations.union(
                existing_spells.select("id", F.explode("dates"))
            )
        spells = sessionize_listings(observations).withColumn(
            "last_month", F.trunc("last_seen", "month")
        )
        self.result.replace_partitions(spells, label, also=is_affected)
