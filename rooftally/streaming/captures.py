"""Streaming jobs that track offer prices and crawl progress as pages are captured."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key, seconds_between
from rooftally.functions.logic import holds, all_not_null
from rooftally.functions.text import plain_number
from rooftally.operators.extraction import offer_fields, extract_page_links
from rooftally.operators.frames import union_all
from rooftally.operators.joins import upsert_by_key
from rooftally.operators.ranking import first_row_per_group
from rooftally.sources.scratch import materialize
from rooftally.sources.stored_table import StoredTable
from rooftally.streaming.job import IncrementalJob, with_id_bucket

PRICE_KEY = ["id", "crawl_date"]


class OfferPrices(IncrementalJob):
    """Track each apartment's minimum price per crawl, and its change since the previous crawl.

    A batch of offer pages reads only the crawls from its earliest crawl date onward, plus one
    latest-price row per offer, so its cost does not grow with the crawl history.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/prices", ["crawl_date"])
        self._captures = StoredTable(spark, f"{output}/priced_captures", ["crawl_date"])
        self._latest = self._committed_last = StoredTable(
            spark, f"{output}/latest", ["bucket"]
        )

    def _fold(self, batch: DataFrame, label: str) -> None:
        fields = offer_fields(
            batch.select("crawl_date", "capture_id", "html"), ["euro_prices"]
        )
        min_price = F.array_min(F.transform("euro_prices", plain_number)).alias("price")
        capture_prices = fields.select(
            "crawl_date", "capture_id", "id", min_price
        ).dropna()
        capture_prices = materialize(capture_prices.distinct())
        if not self._captures.has_applied(label):
            self._captures.append(capture_prices, label)

        updates = materialize(
            self._captures.read(self._captures.partitions_of(capture_prices))
            .groupBy(PRICE_KEY)
            .agg(
                F.min("price").alias("price"),
                F.count_distinct("capture_id").alias("captures"),
            )
            .join(capture_prices.select(PRICE_KEY).distinct(), PRICE_KEY, "left_semi")
        )
        new_prices = with_id_bucket(updates.drop("captures"))
        latest_prices = self._latest.read_like(
            new_prices, self._latest.partitions_of(new_prices)
        )
        if not self.result.has_applied(label):
            self.result.replace_partitions(
                self._revised_crawls(updates, latest_prices), label
            )
        # A crawl's minimum price can only decrease, so within a crawl the lower price is newer.
        order_by = [latest_first_sort_key("crawl_date"), "price"]
        self._latest.replace_partitions(
            first_row_per_group(
                new_prices.unionByName(latest_prices), ["id"], order_by
            ),
            label,
        )

    def _revised_crawls(
        self, updates: DataFrame, latest_prices: DataFrame
    ) -> DataFrame:
        """Recompute all crawls from the earliest date in `updates` onward.

        Later crawls are included because a retried capture also affects the next crawl's price
        change. An offer's baseline is the `previous_price` of its first row in this range, or its
        latest price if it has no such row.
        """
        start_date = str(updates.agg(F.min("crawl_date")).first()[0] or dt.date.max)
        existing = self.result.read_like(
            _with_price_changes(updates),
            lambda partition: partition["crawl_date"] >= start_date,
        )
        baselines = existing.groupBy("id").agg(
            F.min_by("previous_price", "crawl_date").alias("price")
        )
        fallback_baselines = latest_prices.filter(
            F.col("crawl_date") < start_date
        ).select("id", "price")
        merged = upsert_by_key(existing.select(updates.columns), updates, PRICE_KEY)
        return _with_price_changes(
            union_all([merged, baselines, fallback_baselines])
        ).filter(all_not_null("crawl_date"))


def _with_price_changes(prices: DataFrame) -> DataFrame:
    """Add `previous_price` and `is_reduced`. Rows with a null `crawl_date` sort first."""
    previous_price = F.lag("price").over(Window.partitionBy("id").orderBy("crawl_date"))
    return prices.withColumns(
        {
            "previous_price": previous_price,
            "is_reduced": holds(F.col("price") < previous_price),
        }
    )


def crawl_events(result_pages: DataFrame, offer_pages: DataFrame) -> DataFrame:
    """Union two streams into events recording when a URL was linked and when it was captured."""
    link_events = extract_page_links(
        result_pages.select("crawl_date", "fetched_at", "html")
    )
    capture_events = offer_pages.filter(all_not_null("html")).select(
        "crawl_date",
        F.col("url").alias("website"),
        F.col("fetched_at").alias("captured_at"),
    )
    return union_all(
        [link_events.withColumnRenamed("fetched_at", "linked_at"), capture_events]
    )


class CrawlProgress(IncrementalJob):
    """Track the capture time and latency of every link in `crawl_events`.

    Link and capture events are combined by aggregation rather than a join. They can therefore
    arrive in any order, and a promoted offer's many links and captures cause no join fan-out.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/progress", ["crawl_date"])

    def read(self) -> DataFrame:
        return self.result.read().filter(all_not_null("linked_at"))

    def _fold(self, batch: DataFrame, label: str) -> None:
        updates = materialize(_aggregate_earliest_events(batch))
        self.result.update(
            updates,
            lambda old, new: _aggregate_earliest_events(old.unionByName(new)),
            label,
        )


def _aggregate_earliest_events(events: DataFrame) -> DataFrame:
    earliest = events.groupBy("crawl_date", "website").agg(
        F.min("linked_at").alias("linked_at"), F.min("captured_at").alias("captured_at")
    )
    wait_seconds = seconds_between(F.col("linked_at"), F.col("captured_at"))
    return earliest.withColumn("wait_seconds", wait_seconds)
