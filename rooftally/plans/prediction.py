"""Jobs that train and save the price model and use it to predict missing prices."""

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import WITHOUT_VAT, total_price
from rooftally.models.price import backtest, fit_price_model, predict_prices
from rooftally.sources.stored_table import store


def train_price_model(history: DataFrame, output: str) -> str | None:
    """Fit and save a new model version. Return its path, or `None` if no rows have a price."""
    model = fit_price_model(history)
    if model is None:
        return None
    path = f"{output}/price_models/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return path


def predict_unpriced_rows(history: DataFrame, model_path: str | None) -> DataFrame:
    """Return the rows without a price, with the saved model's predictions before and after tax."""
    model = PipelineModel.load(model_path) if model_path else None
    predictions = predict_prices(model, history.filter(F.isnull("price")))
    price_with_tax = total_price(
        F.col("predicted_price"), F.coalesce("vat", F.lit(WITHOUT_VAT))
    )
    return predictions.withColumn("predicted_total_price", price_with_tax)


def backtest_price_model(
    history: DataFrame, split_date: dt.date, output: str
) -> DataFrame:
    """Write the backtest errors for the model and the baseline, and return the predictions."""
    predictions, errors = backtest(history, split_date)
    store(errors, f"{output}/backtest_errors")
    return predictions
