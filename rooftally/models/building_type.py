"""Classify an apartment's building as a block or a villa when the hand-written rules cannot."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.text import trim_white_space
from rooftally.models.features import add_features, fit_encoders, build_training_set
from rooftally.operators.history import filter_new_offers_since
from rooftally.schema import APARTMENT_BLOCK, VILLA
from rooftally.sources.scratch import new_scratch_path

RIDGE_PENALTY = 0.05
MAX_ITERATIONS = 25


def predict_building_types(history: DataFrame, split_date: dt.date) -> DataFrame:
    """Predict the building type of unlabeled rows and of offers first seen on or after `split_date`.

    The model trains only on labeled rows before that date. The later offers are returned with their
    `known_type` and serve as a holdout set for evaluating the predictions.
    """
    trimmed_type = trim_white_space("building_type")
    df = history.withColumn(
        "known_type", F.when(trimmed_type.isin(APARTMENT_BLOCK, VILLA), trimmed_type)
    )
    is_labeled = F.isnotnull("known_type")
    train_df = df.filter(is_labeled & (F.col("snapshot_date") < split_date))
    scoring_df = df.filter(~is_labeled).unionByName(
        filter_new_offers_since(df, split_date).filter(is_labeled)
    )
    return _predict_villa_probabilities(train_df, scoring_df).select(
        "id",
        "snapshot_date",
        "known_type",
        F.when(F.col("villa_probability") > 0.5, VILLA)
        .otherwise(APARTMENT_BLOCK)
        .alias("predicted_type"),
        "villa_probability",
    )


def _predict_villa_probabilities(
    train_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Add `villa_probability` to `scoring_df`. Class weights are balanced because villas are rare."""
    is_villa = F.col("label") == 1
    label = (F.col("known_type") == VILLA).cast("double")
    examples = build_training_set(train_df, label, with_building_type=False)
    villa_count, block_count = examples.agg(
        F.count_if(is_villa), F.count_if(~is_villa)
    ).first()
    if not (villa_count and block_count):
        return scoring_df.withColumn(
            "villa_probability", F.lit(1.0 if villa_count else 0.0)
        )

    weighted_df = examples.withColumn(
        "weight", F.when(is_villa, block_count / villa_count).otherwise(1.0)
    )
    classifier = LogisticRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = Pipeline(stages=[*fit_encoders(examples), classifier]).fit(weighted_df)
    model.stages[-1] = _strip_training_summary(
        scoring_df.sparkSession, model.stages[-1]
    )
    predictions = model.transform(add_features(scoring_df, with_building_type=False))
    return predictions.withColumn(
        "villa_probability", vector_to_array("probability")[1]
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which cannot be serialized for tasks once it has observed
    a write.
    """
    path = new_scratch_path(spark)
    model.save(path)
    return LogisticRegressionModel.load(path)
