"""Market prices and time on market by week, district and plot size, deduplicated by offer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key, week_start
from rooftally.functions.listing import (
    has_price_and_area,
    price_per_sqm,
    parse_town_and_district,
)
from rooftally.functions.logic import all_not_null
from rooftally.functions.text import first_digit_run
from rooftally.operators.history import (
    OBSERVATION_KEY,
    MAX_LISTING_GAP_DAYS,
    sessionize_listings,
    union_histories,
    compute_weekly_prices,
)
from rooftally.operators.quantiles import summarize, summarize_columns
from rooftally.operators.ranking import first_row_per_group

ROLLUP_LEVELS = ("town", "district", "rooms")
LAND_BUCKET_SQM = 250


def weekly_price_trend(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each kind's weekly median price per square metre and its ratio to the prior one."""
    prices = (
        union_histories(histories)
        .filter(all_not_null(*OBSERVATION_KEY))
        .filter(has_price_and_area())
        .groupBy("kind", week_start("snapshot_date").alias("week_start"), "id")
        .agg(F.min(price_per_sqm()).alias("price_per_sqm"))
    )
    previous_median = F.lag("median_value").over(
        Window.partitionBy("kind").orderBy("week_start")
    )
    return summarize(prices, ["kind", "week_start"], "price_per_sqm").select(
        "kind",
        "week_start",
        F.col("row_count").alias("offers"),
        F.col("median_value").alias("median_price_per_sqm"),
        F.try_divide("median_value", previous_median).alias("ratio_to_previous"),
    )


def district_price_rollup(history: DataFrame) -> DataFrame:
    """Roll up latest prices per square metre by town, district and rooms, including totals."""
    observations = (
        history.filter(all_not_null("website") & has_price_and_area())
        .withColumns(
            {"price_per_sqm": price_per_sqm(), **parse_town_and_district("website")}
        )
        .select("id", "snapshot_date", "price_per_sqm", *ROLLUP_LEVELS)
        .filter(all_not_null("id", "town"))
    )
    latest_offers = first_row_per_group(
        observations,
        ["id"],
        [latest_first_sort_key("snapshot_date"), "price_per_sqm", *ROLLUP_LEVELS],
    )
    # Expand the grouping sets manually instead of using `rollup`, so that the medians can be
    # computed in slices.
    expanded_df = latest_offers.withColumn(
        "level_no", F.explode(F.lit(list(range(len(ROLLUP_LEVELS) + 1))))
    )
    expanded_df = expanded_df.withColumns(
        {
            name: F.when(F.col("level_no") >= depth, F.col(name))
            for depth, name in enumerate(ROLLUP_LEVELS, start=1)
        }
    )
    return summarize(expanded_df, ["level_no", *ROLLUP_LEVELS], "price_per_sqm").select(
        "level_no",
        *ROLLUP_LEVELS,
        F.col("row_count").alias("offers"),
        F.col("mean_value").alias("mean_price_per_sqm"),
        F.col("median_value").alias("median_price_per_sqm"),
    )


def summarize_house_prices_by_plot(
    houses: DataFrame, bucket_sqm: int = LAND_BUCKET_SQM
) -> DataFrame:
    """Compute median latest house prices per plot size bucket of `bucket_sqm` square metres."""
    observations = houses.filter(all_not_null(*OBSERVATION_KEY, "total_price")).select(
        *OBSERVATION_KEY,
        "total_price",
        first_digit_run("land_area").alias("land"),
        "usable_area",
    )
    order_by = [
        latest_first_sort_key("snapshot_date"),
        "total_price",
        "land",
        "usable_area",
    ]
    latest_offers = first_row_per_group(observations, ["id"], order_by).select(
        F.try_multiply(F.floor(F.col("land") / bucket_sqm), F.lit(bucket_sqm)).alias(
            "land_from"
        ),
        F.col("total_price").alias("price"),
        F.when(F.col("usable_area") > 0, price_per_sqm()).alias("price_per_sqm"),
    )
    measures = ["price", "price_per_sqm"]
    medians = (
        F.max(F.when(F.col("column_name") == name, F.col("median_value"))).alias(
            f"median_{name}"
        )
        for name in measures
    )
    summary = summarize_columns(latest_offers, measures, keys=["land_from"])
    return summary.groupBy("land_from").agg(
        F.max("row_count").alias("offers"), *medians
    )


def weekly_price_changes(history: DataFrame) -> DataFrame:
    """Count weekly price cuts and increases on existing offers, with the median relative cut.

    An offer's minimum weekly price is compared with that of its previous week with a price.
    """
    previous_price = F.lag("price").over(Window.partitionBy("id").orderBy("week_start"))
    changes = (
        compute_weekly_prices(history)
        .withColumn("cut", 1 - F.col("price") / previous_price)
        .filter(all_not_null("cut"))
        .withColumn("direction", F.signum("cut"))
    )
    is_cut = F.col("direction") > 0
    is_increase = F.col("direction") < 0
    return (
        summarize(changes, ["week_start", "direction"], "cut")
        .groupBy("week_start")
        .agg(
            F.sum("row_count").alias("known_offers"),
            F.sum(F.when(is_cut, F.col("row_count")).otherwise(0)).alias("cut_offers"),
            F.sum(F.when(is_increase, F.col("row_count")).otherwise(0)).alias(
                "raised_offers"
            ),
            F.max(F.when(is_cut, F.col("median_value"))).alias("median_cut"),
        )
    )


def time_on_market(history: DataFrame) -> DataFrame:
    """Estimate the share of new offers still online after each number of whole weeks.

    Uses the Kaplan-Meier estimator, treating open listing sessions as right-censored. Averaging
    only completed sessions would underestimate the duration, as the longest are still open.
    Sessions that may have started before the history begins are excluded, as their age is unknown.
    """
    min_date, max_date = history.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    # A session is only known to have ended once the maximum gap has passed with no observation.
    follow_up_days = (
        F.datediff(F.lit(max_date), "first_seen") - MAX_LISTING_GAP_DAYS - 1
    )
    has_ended = F.col("days_online") <= follow_up_days
    duration_weeks = F.floor(F.least("days_online", follow_up_days) / 7).cast("int")
    durations = (
        sessionize_listings(history)
        .filter(
            (F.datediff("first_seen", F.lit(min_date)) > MAX_LISTING_GAP_DAYS)
            & (follow_up_days >= 0)
        )
        .groupBy(duration_weeks.alias("weeks_online"))
        .agg(F.count("*").alias("spells"), F.count_if(has_ended).alias("ended_spells"))
    )
    at_risk_count = F.sum("spells").over(Window.orderBy(F.desc("weeks_online")))
    survival_rate = 1 - F.col("ended_spells") / F.col("watched_spells")
    return durations.select(
        "weeks_online", at_risk_count.alias("watched_spells"), "ended_spells"
    ).withColumn(
        "share_still_online",
        F.product(survival_rate).over(Window.orderBy("weeks_online")),
    )
