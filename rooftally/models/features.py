"""Build feature vectors from uncleaned listing rows. No feature is derived from a price."""

import math

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import (
    extract_area_from_title,
    compute_grid_cell,
    place_name,
)
from rooftally.functions.text import distinct_words, first_digit_run, trim_white_space
from rooftally.operators.frames import spread_by
from rooftally.operators.plausibility import VALID_RANGES, null_if_out_of_range
from rooftally.sources.scratch import materialize

NUM_HASH_FEATURES = 2**16
# Scaling keeps the area coefficient small, so regularization aimed at rare features barely affects it.
AREA_SCALE = 100
MAP_CELLS_PER_DEGREE = 100


def add_features(df: DataFrame, with_building_type: bool) -> DataFrame:
    """Add `log_area` and `traits`, an array of `name=value` attribute tokens and title words.

    Out-of-range values are treated as missing, and missing values get their own token.
    """
    areas = {
        "usable": null_if_out_of_range("usable_area"),
        "title": extract_area_from_title(),
        "total": null_if_out_of_range("total_usable_area"),
        "built": null_if_out_of_range("built_area"),
    }
    year = null_if_out_of_range("construction_year")
    text_columns = ["compartments", "comfort", "structure", "vat"]
    if with_building_type:
        text_columns.append("building_type")
    count_columns = ("rooms", "bathrooms", "balconies", "parking_spots")
    categorical_features = {
        "area_from": F.coalesce(
            *(F.when(area.isNotNull(), name) for name, area in areas.items())
        ),
        "decade": F.floor(year / 10),
        "floor": F.col("floor"),
        "storeys": first_digit_run(F.substring_index("height_regime", "P", -1)),
        "garage": F.col("garages") > 0,
        "place": place_name("website"),
        "cell": F.concat_ws("/", *compute_grid_cell(MAP_CELLS_PER_DEGREE).values()),
        **{name: null_if_out_of_range(name) for name in count_columns},
        **{name: F.lower(trim_white_space(name)) for name in text_columns},
    }
    tokens = F.array(
        *(_feature_token(name, value) for name, value in categorical_features.items())
    )
    return df.withColumns(
        {
            "log_area": F.log(F.coalesce(*areas.values())),
            "traits": F.concat(tokens, distinct_words(F.coalesce("title", F.lit("")))),
        }
    )


def build_training_set(
    df: DataFrame, label: Column, with_building_type: bool
) -> DataFrame:
    """Return the `add_features` columns and `label`, materialized for iterative training.

    Rows are deduplicated, so an unchanged offer counts once across all snapshots and copies.
    """
    undated_df = df.drop("snapshot_date", "loaded_at")
    deduplicated_df = spread_by(undated_df.distinct(), *undated_df.columns)
    features_df = add_features(deduplicated_df, with_building_type)
    return materialize(features_df.select("log_area", "traits", label.alias("label")))


def fit_encoders(
    train_df: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> list[Transformer]:
    """Return stages that encode the `add_features` columns as `features`, fitted on `train_df` only.

    Tokens are hashed into `num_features` buckets, so none is dropped however large the vocabulary.
    The log area, imputed with its median when null, is encoded as the frequency of one extra term.
    This avoids a `VectorAssembler`, which would add metadata for every bucket to every query plan.
    """
    median = train_df.agg(F.percentile_approx("log_area", 0.5)).first()[0] or 0.0
    min_log_area = math.log(VALID_RANGES["usable_area"][0])
    count_expr = (
        f"int(round((coalesce(log_area, {median}) - {min_log_area}) * {AREA_SCALE}))"
    )
    terms_sql = f"SELECT *, concat(traits, array_repeat('area=', {count_expr})) AS terms FROM __THIS__"
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    )
    return [SQLTransformer(statement=terms_sql), hashing_tf]


def _feature_token(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))
