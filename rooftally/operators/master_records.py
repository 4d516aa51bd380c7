"""Build one master record per flat from all of its offer ids and observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key, week_start
from rooftally.functions.logic import all_not_null
from rooftally.operators.duplicates import group_duplicate_offers
from rooftally.operators.history import OBSERVATION_KEY
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

MAJORITY_VOTE_COLUMNS = (
    "rooms",
    "bathrooms",
    "kitchens",
    "balconies",
    "floor",
    "built_area",
    "usable_area",
    "construction_year",
)


def consolidate_flats(history: DataFrame) -> DataFrame:
    """Return each flat's offer count, date range, attributes and latest weekly minimum price.

    Attributes are resolved by majority vote across offer ids, with ties broken by the latest and
    then the smallest value. An offer counts once per value however long it stays online.
    Observations are pre-aggregated by id before being joined to their flat.
    """
    flat_mapping = materialize(group_duplicate_offers(history).drop("group_size"))
    valid_df = history.filter(all_not_null(*OBSERVATION_KEY))
    observations = valid_df.withColumn("week", week_start("snapshot_date"))

    price_sort_key = F.struct(
        latest_first_sort_key("week").alias("age"), "total_price", "id"
    )
    offer_stats = observations.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.min(F.when(F.col("total_price") > 0, price_sort_key)).alias("best"),
    )
    flat_stats = (
        offer_stats.join(flat_mapping, "id")
        .groupBy("flat_id")
        .agg(
            F.count("*").alias("offers"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("best").alias("best"),
        )
    )
    master_df = flat_stats.join(
        _resolve_by_majority_vote(observations, flat_mapping), "flat_id", "left"
    )
    best_offer_columns = {
        "best_total_price": F.col("best.total_price"),
        "best_id": F.col("best.id"),
    }
    return master_df.withColumns(best_offer_columns).drop("best")


def _resolve_by_majority_vote(
    observations: DataFrame, flat_mapping: DataFrame
) -> DataFrame:
    unpivoted_df = observations.unpivot(
        OBSERVATION_KEY, list(MAJORITY_VOTE_COLUMNS), "fact", "value"
    ).dropna()
    offer_values = unpivoted_df.groupBy("id", "fact", "value").agg(
        F.max("snapshot_date").alias("last_seen")
    )
    sort_key = F.struct(-F.col("votes"), latest_first_sort_key("last_seen"), "value")
    return (
        skew_join(offer_values, flat_mapping, ["id"], is_stored=True)
        .groupBy("flat_id", "fact", "value")
        .agg(F.count("*").alias("votes"), F.max("last_seen").alias("last_seen"))
        .groupBy("flat_id")
        .pivot("fact", list(MAJORITY_VOTE_COLUMNS))
        .agg(F.min(sort_key)["value"])
    )
