"""Pipeline steps for the buyer's report, each applied to the full apartment history."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import listing
from rooftally.operators import shortlist
from rooftally.operators.history import OBSERVATION_KEY
from rooftally.plans.pages import Crawls
from rooftally.queries.inputs import REPORT_DATE, load_apartments
from rooftally.schema import APARTMENT


def impute_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the report's living area: the usable area, falling back to the built area."""
    living_area = listing.living_area().alias("living_area")
    return load_apartments(spark, data_dir).select(
        *OBSERVATION_KEY, "usable_area", "built_area", living_area
    )


def floor_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of floors above each apartment."""
    floors_above = listing.floors_below_top().alias("floor_position")
    return load_apartments(spark, data_dir).select(
        *OBSERVATION_KEY, "height_regime", "floor", floors_above
    )


def price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's total price per usable square metre; null if the area is 0."""
    unit_price = listing.price_per_sqm().alias("price_per_sqm")
    return load_apartments(spark, data_dir).select(
        *OBSERVATION_KEY, "total_price", "usable_area", unit_price
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the usable area, then add the floor position and price per square metre."""
    return (
        load_apartments(spark, data_dir)
        .withColumn("usable_area", listing.living_area())
        .withColumn("floor_position", listing.floors_below_top())
        .withColumn("price_per_sqm", listing.price_per_sqm())
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns for every observation."""
    return shortlist.select_report_columns(derive_columns(spark, data_dir))


def attach_live_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to their offer's links on the report date; null if the offer is offline."""
    links = Crawls(spark, data_dir, REPORT_DATE).links(APARTMENT)
    return shortlist.join_live_links(load_apartments(spark, data_dir), links)


def filter_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations with a URL that contains no blocklisted suburb."""
    is_in_city = shortlist.BuyerRules().conditions()["place"]
    return (
        load_apartments(spark, data_dir)
        .filter(is_in_city)
        .select(*OBSERVATION_KEY, "website")
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all observations by ascending price per square metre, nulls last."""
    return shortlist.rank_offers(select_columns(spark, data_dir))


def top_k_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest observations per square metre, without applying the buyer's rules."""
    return shortlist.rank_offers(
        select_columns(spark, data_dir), shortlist.SHORTLIST_LENGTH
    )
