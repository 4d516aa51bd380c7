"""Detect duplicate offers that describe the same flat under different ids.

Each offer is linked only to the smallest id sharing each of its match keys, so the number of edges
grows linearly with the number of relistings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import all_not_null
from rooftally.operators.components import label_components
from rooftally.operators.gaps import fill_implied_counts
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

FLAT_MATCH_KEY = ("latitude", "longitude", "rooms", "usable_area", "floor")


def group_duplicate_offers(history: DataFrame) -> DataFrame:
    """Group the ids that ever shared an exact `FLAT_MATCH_KEY` value, directly or transitively.

    Returns each `id` with `flat_id`, the smallest id in its group, and `group_size`.
    """
    matchable_df = fill_implied_counts(history, ["floor"]).filter(
        all_not_null("id", *FLAT_MATCH_KEY)
    )
    match_key = F.struct(*FLAT_MATCH_KEY).alias("key")
    keys_df = materialize(
        matchable_df.select(F.col("id").alias("node"), match_key).distinct()
    )
    min_ids_df = keys_df.groupBy("key").agg(
        F.when(F.count("*") > 1, F.min("node")).alias("other")
    )
    links = skew_join(
        keys_df, min_ids_df.filter(all_not_null("other")), ["key"], cheap_rows=True
    )

    nodes = history.select("id", F.col("id").alias("node")).dropna().distinct()
    labelled_df = label_components(nodes, links.select("node", "other"), F.col("id"))
    return labelled_df.drop("node").withColumnRenamed("group_label", "flat_id")
