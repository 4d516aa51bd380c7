"""Track offers over time using weekly snapshot history.

The data may be heavily skewed on id. Every window partitioned by id therefore runs after an
aggregation to at most one row per id and day, which bounds the partition size by the date range.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key, week_start
from rooftally.functions.logic import count_nulls, all_not_null
from rooftally.operators.frames import union_all
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import first_row_per_group

OBSERVATION_KEY = ["id", "snapshot_date"]
STATE_COLUMNS = ("total_price", "usable_area", "title", "website")
# A single missed crawl does not end a listing session.
MAX_LISTING_GAP_DAYS = 14


def union_histories(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Union the histories of several property kinds, adding a `kind` column."""
    return union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in histories.items()
    )


def filter_new_offers_since(history: DataFrame, start_date: dt.date) -> DataFrame:
    """Return the dated observations of offers first seen on or after `start_date`."""
    existing_ids = (
        history.filter(F.col("snapshot_date") < start_date).select("id").distinct()
    )
    recent_df = history.filter(
        (F.col("snapshot_date") >= start_date) & F.isnotnull("id")
    )
    return skew_join(recent_df, existing_ids, ["id"], "left_anti")


def redeliver(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the delivered rows into the stored rows by offer id and snapshot date.

    Delivered rows get an `origin` of `replaced` or `inserted`; remaining stored rows keep theirs.
    Both inputs are scanned twice, for keys and then for rows, so they should be materialized.
    """
    is_delivered = F.col("is_delivered")
    is_redelivered = F.col("came_again")
    combined_df = union_all(
        df.withColumn("is_delivered", F.lit(flag))
        for df, flag in ((stored, False), (delivered, True))
    )
    # The overlapping keys determine the outcome for every row, so one join handles both inputs.
    in_both_inputs = F.bool_or(is_delivered) & F.bool_or(~is_delivered)
    grouped = combined_df.filter(all_not_null(*OBSERVATION_KEY)).groupBy(
        OBSERVATION_KEY
    )
    overlap_df = grouped.agg(in_both_inputs.alias("came_again")).filter(is_redelivered)
    flagged_df = skew_join(
        combined_df, overlap_df, OBSERVATION_KEY, "left", cheap_rows=True
    )
    origin = (
        F.when(~is_delivered, F.col("origin"))
        .when(is_redelivered, "replaced")
        .otherwise("inserted")
    )
    upserted_df = flagged_df.filter(is_delivered | is_redelivered.isNull())
    return upserted_df.withColumn("origin", origin).select(stored.columns)


def deduplicate_by_offer_week(history: DataFrame) -> DataFrame:
    """Keep the row with the fewest nulls per offer and week, breaking ties by latest load."""
    columns = history.drop("loaded_at").columns
    observations = history.filter(all_not_null(*OBSERVATION_KEY)).withColumns(
        {"week_start": week_start("snapshot_date"), "gaps": count_nulls(columns)}
    )
    order_by = ["gaps", latest_first_sort_key("loaded_at")]
    deduped_df = first_row_per_group(
        observations, ["id", "week_start"], order_by, source_rows=F.count("*")
    )
    return deduped_df.select(*columns, "week_start", "source_rows")


def backfill_websites(history: DataFrame) -> DataFrame:
    """Fill null URLs from the offer's nearest date that has one, recorded in `source_date`.

    Ties are broken by the earlier date, then by the smallest URL.
    """
    daily_df = (
        history.filter(all_not_null(*OBSERVATION_KEY))
        .groupBy(OBSERVATION_KEY)
        .agg(
            F.min("website").alias("website"),
            F.bool_or(F.isnull("website")).alias("has_gap"),
        )
    )
    dated_website = F.when(F.isnotnull("website"), F.struct("snapshot_date", "website"))
    offer_window = Window.partitionBy("id")
    daily_df = daily_df.withColumns(
        {
            "before": F.last(dated_website, True).over(
                offer_window.orderBy("snapshot_date")
            ),
            "after": F.last(dated_website, True).over(
                offer_window.orderBy(F.desc("snapshot_date"))
            ),
        }
    )
    days_back = F.datediff("snapshot_date", "before.snapshot_date")
    days_ahead = F.datediff("after.snapshot_date", "snapshot_date")
    nearest = F.coalesce(
        F.when(days_ahead < days_back, F.col("after")), "before", "after"
    )
    lookup_df = (
        daily_df.filter("has_gap")
        .select(*OBSERVATION_KEY, nearest.alias("source"))
        .dropna()
    )
    filled_df = skew_join(
        history, lookup_df, OBSERVATION_KEY, "left", cheap_rows=True
    ).withColumns(
        {
            "website": F.coalesce("website", "source.website"),
            "source_date": F.when(F.isnull("website"), F.col("source.snapshot_date")),
        }
    )
    return filled_df.select(*history.columns, "source_date")


def build_price_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each offer's minimum daily price."""
    daily_prices = (
        history.filter(all_not_null(*OBSERVATION_KEY, "total_price"))
        .groupBy(OBSERVATION_KEY)
        .agg(F.min("total_price").alias("total_price"))
    )
    date_window = Window.partitionBy("id").orderBy("snapshot_date")
    is_change = ~F.col("total_price").eqNullSafe(F.lag("total_price").over(date_window))
    versions = (
        daily_prices.withColumn("is_change", is_change)
        .withColumn("version_no", F.count_if("is_change").over(date_window).cast("int"))
        .groupBy("id", "version_no", "total_price")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    version_window = Window.partitionBy("id").orderBy("version_no")
    return versions.select(
        "id",
        "version_no",
        "valid_from",
        "last_seen",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        "total_price",
        F.lag("total_price").over(version_window).alias("previous_price"),
    )


def compute_weekly_prices(history: DataFrame) -> DataFrame:
    """Return the minimum positive total price per `id` and `week_start` as `price`."""
    return (
        history.filter(all_not_null(*OBSERVATION_KEY))
        .filter(F.col("total_price") > 0)
        .groupBy("id", week_start("snapshot_date").alias("week_start"))
        .agg(F.min("total_price").alias("price"))
    )


def observations_to_states(history: DataFrame) -> DataFrame:
    """Convert each observation to an offer state row with an observation count of one."""
    return history.filter(all_not_null(*OBSERVATION_KEY)).select(
        "id",
        F.col("snapshot_date").alias("first_seen"),
        F.col("snapshot_date").alias("last_seen"),
        F.lit(1).cast("bigint").alias("sightings"),
        *STATE_COLUMNS,
        "loaded_at",
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge the states into one row per id. The merge is commutative and associative.

    Values come from the latest observation, so late-arriving data never overwrites newer data.
    """
    merged_df = first_row_per_group(
        states,
        ["id"],
        [
            latest_first_sort_key("last_seen"),
            latest_first_sort_key("loaded_at"),
            *STATE_COLUMNS,
        ],
        earliest=F.min("first_seen"),
        total=F.sum("sightings"),
    )
    aggregated_columns = {"first_seen": F.col("earliest"), "sightings": F.col("total")}
    return merged_df.withColumns(aggregated_columns).select(states.columns)


def sessionize_listings(
    observations: DataFrame, max_gap_days: int = MAX_LISTING_GAP_DAYS
) -> DataFrame:
    """Group each offer's observations into continuous listing sessions with their `dates`."""
    date_window = Window.partitionBy("id").orderBy("snapshot_date")
    gap_days = F.datediff("snapshot_date", F.lag("snapshot_date").over(date_window))
    return (
        observations.select(OBSERVATION_KEY)
        .dropna()
        .distinct()
        .withColumn("is_return", gap_days > max_gap_days)
        .withColumn("spell", F.count_if("is_return").over(date_window))
        .groupBy("id", "spell")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.datediff(F.max("snapshot_date"), F.min("snapshot_date")).alias(
                "days_online"
            ),
            F.count("*").alias("dates_seen"),
            F.collect_list("snapshot_date").alias("dates"),
        )
        .drop("spell")
    )


def build_crawl_calendar(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, off-schedule and late-loaded rows per kind and week, including empty weeks."""
    week = week_start("snapshot_date")
    weekly_counts = (
        union_histories(histories)
        .filter(all_not_null("snapshot_date"))
        .groupBy("kind", week.alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("snapshot_date") != week).alias("off_day_rows"),
            F.count_if(F.datediff("loaded_at", "snapshot_date") > 1).alias("late_rows"),
        )
    )
    all_weeks = F.sequence(
        F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAY")
    )
    # The weekly counts are small enough to pack into one row, so gap filling needs only one scan.
    packed_df = weekly_counts.agg(
        all_weeks.alias("span"),
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.struct("kind", "week_start"), F.struct(*weekly_counts.columns)
                )
            )
        ).alias("counts"),
    )
    running_window = Window.partitionBy("kind").orderBy("week_start")
    non_empty_week = F.when(F.col("row_count") > 0, F.col("week_start"))
    return (
        packed_df.withColumn("kind", F.explode(F.lit(list(histories))))
        .withColumn("week_start", F.explode("span"))
        .withColumn("found", F.try_element_at("counts", F.struct("kind", "week_start")))
        .select(
            "kind",
            "week_start",
            "found.row_count",
            "found.off_day_rows",
            "found.late_rows",
        )
        .fillna(0)
        .withColumn("latest_filled_week", F.max(non_empty_week).over(running_window))
    )


def compute_offer_churn(history: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned offers per week, skipping weeks with no crawl."""
    last_online = F.lag("week_start").over(
        Window.partitionBy("id").orderBy("week_start")
    )
    transitions = (
        history.select("id", week_start("snapshot_date").alias("week_start"))
        .dropna()
        .distinct()
        .withColumn("last_online", last_online)
        .groupBy("week_start", "last_online")
        .count()
    )
    weekly_counts = transitions.groupBy("week_start").agg(
        F.sum("count").alias("online_offers"),
        F.sum(F.when(F.isnull("last_online"), F.col("count")).otherwise(0)).alias(
            "new_offers"
        ),
        F.max(F.struct("last_online", "count")).alias("latest_move"),
    )
    week_window = Window.orderBy("week_start")
    is_from_previous_week = F.col("latest_move.last_online") == F.lag(
        "week_start"
    ).over(week_window)
    retained_count = F.when(
        is_from_previous_week, F.col("latest_move.count")
    ).otherwise(0)
    return weekly_counts.select(
        "week_start",
        "online_offers",
        "new_offers",
        retained_count.alias("staying_offers"),
        (F.col("online_offers") - F.col("new_offers") - retained_count).alias(
            "returned_offers"
        ),
        (F.lag("online_offers", 1, 0).over(week_window) - retained_count).alias(
            "gone_offers"
        ),
    )
