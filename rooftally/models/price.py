"""Predict asking prices by ridge regression of log price on area, attributes, location and title."""

import datetime as dt
import math
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import all_of, holds
from rooftally.models.features import add_features, fit_encoders, build_training_set
from rooftally.operators.estimates import MEDIAN_ACCURACY
from rooftally.operators.history import filter_new_offers_since
from rooftally.operators.quantiles import column_medians, summarize_columns
from rooftally.sources.scratch import materialize

# Regularization strength in rows, so a feature takes effect after a few examples at any table size.
REGULARIZATION_ROWS = 2
MAX_ITERATIONS = 50
# Prices off the median by more than these factors (per square metre, overall) are treated as typos.
OUTLIER_FACTOR_PER_SQM = 4
OUTLIER_FACTOR = 20


class BacktestResult(NamedTuple):
    predictions: DataFrame
    errors: DataFrame


def fit_price_model(df: DataFrame) -> PipelineModel | None:
    """Fit the model on rows with a positive, finite price. Return `None` if there are none."""
    priced_df = df.filter((F.col("price") > 0) & (F.col("price") < math.inf))
    train_df = build_training_set(priced_df, F.log("price"), with_building_type=True)
    log_prices = {
        OUTLIER_FACTOR: F.col("label"),
        OUTLIER_FACTOR_PER_SQM: F.col("label") - F.col("log_area"),
    }
    row_count, *medians = train_df.agg(
        F.count("*"),
        *(
            F.percentile_approx(log_price, 0.5, MEDIAN_ACCURACY)
            for log_price in log_prices.values()
        ),
    ).first()
    if medians[0] is None:
        return None
    is_inlier = all_of(
        ~holds(F.abs(log_price - F.lit(median)) > math.log(factor))
        for (factor, log_price), median in zip(log_prices.items(), medians)
    )
    weighted_df = train_df.withColumn("weight", F.when(is_inlier, 1.0).otherwise(1e-6))
    regression = LinearRegression(
        regParam=REGULARIZATION_ROWS / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
    )
    return Pipeline(stages=[*fit_encoders(train_df), regression]).fit(weighted_df)


def predict_prices(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add `predicted_price` in euros before tax. The column is null if `model` is `None`."""
    if model is None:
        return df.withColumn("predicted_price", F.lit(None).cast("double"))
    predictions = model.transform(add_features(df, with_building_type=True))
    return predictions.select(*df.columns, F.exp("prediction").alias("predicted_price"))


def backtest(history: DataFrame, split_date: dt.date) -> BacktestResult:
    """Train on snapshots before `split_date` and evaluate on offers first seen on or after it.

    `errors` compares the model with a baseline of usable area times median price per square metre.
    """
    is_valid = (F.col("price") > 0) & (F.col("usable_area") > 0)
    train_df = history.filter(is_valid & (F.col("snapshot_date") < split_date))
    test_df = filter_new_offers_since(history, split_date).filter(is_valid)
    predictions = materialize(
        predict_prices(fit_price_model(train_df), test_df).select(
            "id", "snapshot_date", "usable_area", "price", "predicted_price"
        )
    )

    unit_prices = train_df.select((F.col("price") / F.col("usable_area")).alias("rate"))
    median_unit_price = column_medians(unit_prices, ["rate"]).get("rate")
    estimates = {
        "model": F.col("predicted_price"),
        "baseline": F.col("usable_area") * F.lit(median_unit_price),
    }
    relative_errors = predictions.withColumns(
        {
            name: F.abs(estimate / F.col("price") - 1)
            for name, estimate in estimates.items()
        }
    )
    errors = summarize_columns(relative_errors, list(estimates)).select(
        F.col("column_name").alias("predictor"),
        F.col("row_count").alias("test_rows"),
        F.col("median_value").alias("median_relative_error"),
    )
    return BacktestResult(predictions, errors)
