"""Approximate statistics from fixed-size sketches, for tables where exact ones are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import week_start
from rooftally.functions.logic import all_not_null
from rooftally.functions.text import distinct_words
from rooftally.operators.frames import build_aggregate_report
from rooftally.schema import numeric_columns

# Rank error is 0.01% for reported quantiles, and 0.1% for medians used only in modelling.
QUANTILE_ACCURACY = 10_000
MEDIAN_ACCURACY = 1000
# 2 ** 14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_quantiles(
    df: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Estimate quantiles of all numeric columns in one scan, shuffling only a sketch per column."""
    row_specs = (
        {
            "column_name": name,
            "value_count": F.count(name),
            "estimates": F.percentile_approx(
                name, list(probabilities), QUANTILE_ACCURACY
            ),
        }
        for name in numeric_columns(df)
    )
    return (
        build_aggregate_report(df, row_specs)
        .select(
            "*", F.posexplode(F.lit(list(probabilities))).alias("place", "probability")
        )
        .withColumn("estimate", F.get("estimates", "place"))
        .select("column_name", "probability", "value_count", "estimate")
    )


def estimate_distinct_offers(history: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct offer counts.

    Builds one HyperLogLog sketch per week, so the windows merge sketches rather than raw ids.
    """
    weekly_sketches = (
        history.filter(all_not_null("id", "snapshot_date"))
        .groupBy(week_start("snapshot_date").alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("id"), DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )
    window = Window.orderBy(F.unix_date("week_start"))
    sketch_union = F.hll_union_agg("ids")
    return weekly_sketches.select(
        "week_start",
        "row_count",
        F.hll_sketch_estimate("ids").alias("week_offers"),
        F.hll_sketch_estimate(sketch_union.over(window.rangeBetween(-21, 0))).alias(
            "four_week_offers"
        ),
        F.hll_sketch_estimate(sketch_union.over(window)).alias("offers_so_far"),
    )


def find_frequent_title_words(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the words that appear in at least `min_share` of the titles, with their title counts.

    Map-side aggregation means only the vocabulary is shuffled. That is as cheap as a sketch, so
    the counts are exact.
    """
    titles = df.select("title").dropna()
    return (
        titles.select(F.explode(distinct_words("title")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(
            F.try_divide("estimated_rows", titles.agg(F.count("*")).scalar())
            >= min_share
        )
    )
