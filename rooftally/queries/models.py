"""Queries that fit a model to the apartment history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rooftally.models import building_type, coordinates, regression, segments
from rooftally.plans import prediction
from rooftally.queries import inputs
from rooftally.sources.scratch import new_scratch_path


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear regression coefficients of log price on size, age, comfort and parking."""
    return regression.fit_price_regression(inputs.load_apartments(spark, data_dir))


def repeat_offer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly repeat-sales index of asking prices, which controls for listing mix."""
    return regression.compute_repeat_sales_index(
        inputs.load_apartments(spark, data_dir)
    )


def price_model_backtest(
    spark: SparkSession, data_dir: str, split_date: dt.date = inputs.TEST_SPLIT_DATE
) -> DataFrame:
    """Return asking and predicted prices for offers first seen after the training period."""
    apartments_df = inputs.load_apartments(spark, data_dir)
    return prediction.backtest_price_model(
        apartments_df, split_date, new_scratch_path(spark)
    )


def predict_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each observation with a missing price."""
    apartments_df = inputs.load_apartments(spark, data_dir)
    model_path = prediction.train_price_model(apartments_df, new_scratch_path(spark))
    return prediction.predict_unpriced_rows(apartments_df, model_path).select(
        "id",
        "snapshot_date",
        "usable_area",
        "vat",
        "predicted_price",
        "predicted_total_price",
    )


def predict_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict latitude and longitude for each observation with missing coordinates."""
    return coordinates.predict_coordinates(
        inputs.load_apartments(spark, data_dir)
    ).select(
        "id",
        "snapshot_date",
        "title",
        "website",
        "predicted_latitude",
        "predicted_longitude",
    )


def predict_building_type(
    spark: SparkSession, data_dir: str, split_date: dt.date = inputs.TEST_SPLIT_DATE
) -> DataFrame:
    """Classify unlabelled observations and offers unseen in training as block or villa."""
    apartments_df = inputs.load_apartments(spark, data_dir)
    return building_type.predict_building_types(apartments_df, split_date)


def offer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer to one of six market segments by size, price level and age."""
    return segments.segment_offers(inputs.load_apartments(spark, data_dir))
