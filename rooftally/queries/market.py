"""Queries on market prices and locations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import market, places
from rooftally.queries import inputs
from rooftally.schema import HOUSE


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly median price per square metre for apartments and houses."""
    return market.weekly_price_trend(inputs.load_histories(spark, data_dir))


def district_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price per square metre by town, district and rooms, with subtotals and a grand total."""
    return market.district_price_rollup(inputs.load_apartments(spark, data_dir))


def house_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median house prices by plot size."""
    return market.summarize_house_prices_by_plot(inputs.history(spark, data_dir, HOUSE))


def nearest_comparables(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: dt.date = inputs.LATEST_CRAWL_DATE,
) -> DataFrame:
    """Find each offer's five nearest neighbours with the same room count, with relative prices."""
    return places.find_nearest_comparables(
        inputs.load_apartments_on(spark, data_dir, snapshot_date)
    )


def villa_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas where a high share of apartments are in villas."""
    return places.find_villa_zones(inputs.load_apartments(spark, data_dir))


def weekly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price cuts and increases per week and report the typical size of a cut."""
    return market.weekly_price_changes(inputs.load_apartments(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly new offers are delisted, indicating how long a shortlist stays valid."""
    return market.time_on_market(inputs.load_apartments(spark, data_dir))


def underpriced_offers(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: dt.date = inputs.LATEST_CRAWL_DATE,
) -> DataFrame:
    """Find offers priced well below their nearest comparables per square metre."""
    return places.find_underpriced_offers(
        nearest_comparables(spark, data_dir, snapshot_date)
    )
