"""Segment the market with k-means on area, price per square metre and construction year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import latest_first_sort_key
from rooftally.functions.listing import has_price_and_area, price_per_sqm
from rooftally.operators.outliers import compute_column_stats
from rooftally.operators.ranking import first_row_per_group
from rooftally.sources.scratch import materialize

CONSTRUCTION_YEAR_RANGE = (1800, 2021)


def segment_offers(
    history: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster offers by their latest valid record and assign each a 1-based `segment_no`."""
    value_columns = ["total_price", "usable_area", "construction_year"]
    valid_df = (
        history.filter(
            has_price_and_area()
            & F.col("construction_year").between(*CONSTRUCTION_YEAR_RANGE)
        )
        .select("id", "snapshot_date", *value_columns)
        .dropna()
    )
    latest_df = first_row_per_group(
        valid_df, ["id"], [latest_first_sort_key("snapshot_date"), *value_columns]
    )
    unit_price = price_per_sqm().alias("price_per_sqm")
    offers = materialize(
        latest_df.select("id", "usable_area", "construction_year", unit_price)
    )

    features = {
        "size": F.log("usable_area"),
        "price_level": F.log("price_per_sqm"),
        "year": F.col("construction_year"),
    }
    features_df = offers.withColumns(features)
    column_stats = compute_column_stats(features_df, list(features))
    if not any(stats.varies for stats in column_stats.values()):
        return offers.withColumn("segment_no", F.lit(1))

    z_scores = (
        F.coalesce(stats.z_score(name), F.lit(0.0))
        for name, stats in column_stats.items()
    )
    scaled_df = features_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01).fit(scaled_df)
    return model.transform(scaled_df).select(
        *offers.columns, (F.col("prediction") + 1).alias("segment_no")
    )
