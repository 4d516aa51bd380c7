"""Least-squares regressions that aggregate in Spark and solve the normal equations on the driver."""

import itertools
import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.listing import has_price_and_area
from rooftally.functions.logic import holds, all_not_null
from rooftally.functions.text import trim_white_space
from rooftally.operators.history import compute_weekly_prices
from rooftally.operators.plausibility import BOUNDS, is_plausible
from rooftally.sources.tables import create_small_df

AGE_REFERENCE_YEAR = 2020
# Terms are considered collinear if their correlation matrix has an eigenvalue below this.
SINGULARITY_THRESHOLD = 1e-11


def fit_least_squares(
    df: DataFrame, target: Column, terms: Mapping[str, Column]
) -> DataFrame:
    """Fit ordinary least squares with an intercept and return `term`, `coefficient` and `row_count`.

    Means and covariances are computed in a single scan. All coefficients are null if the solution
    is not unique.
    """
    names = [*terms, "target"]
    numeric_df = df.select(
        [value.cast("double") for value in (*terms.values(), target)]
    ).toDF(*names)
    moments = numeric_df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.min(name) < F.max(name) for name in terms)).alias("varies"),
        F.array(*map(F.avg, names)).alias("means"),
        F.array(
            *(
                F.covar_pop(*pair)
                for pair in itertools.combinations_with_replacement(names, 2)
            )
        ).alias("covariances"),
    ).first()

    coefficients = [None] * len(names)
    if all(moments.varies):
        covariance = np.zeros((len(names), len(names)))
        upper_indices = np.triu_indices(len(names))
        covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
        stddevs = np.sqrt(np.diag(covariance)[:-1])
        correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
        if (
            np.isfinite(covariance).all()
            and np.linalg.eigvalsh(correlation)[0] > SINGULARITY_THRESHOLD
        ):
            slopes = (
                np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
            )
            coefficients = [moments.means[-1] - slopes @ moments.means[:-1], *slopes]
    rows = zip(["intercept", *terms], coefficients, itertools.repeat(moments.rows))
    return create_small_df(
        df.sparkSession, rows, "term string, coefficient double, row_count bigint"
    )


def fit_price_regression(history: DataFrame) -> DataFrame:
    """Regress log total price on area, rooms, age, comfort and parking."""
    bounded_columns = ["rooms", "construction_year"]
    valid_df = history.filter(all_not_null(*bounded_columns)).filter(
        has_price_and_area()
        & is_plausible([bound for bound in BOUNDS if bound.column in bounded_columns])
    )
    terms = {
        "log_area": F.log("usable_area"),
        "rooms": F.col("rooms"),
        "age": AGE_REFERENCE_YEAR - F.col("construction_year"),
        "is_lux": holds(trim_white_space("comfort") == "lux"),
        "has_parking": holds(F.col("parking_spots") > 0),
    }
    return fit_least_squares(valid_df, F.log("total_price"), terms)


def compute_repeat_sales_index(history: DataFrame) -> DataFrame:
    """Compute a weekly price index (first week = 100) from price changes within each offer.

    Uses the Bailey-Muth-Nourse repeat-sales regression. It needs only a count and a sum per pair of
    weeks, so the data collected to the driver is bounded by the number of week pairs. The index is
    null for weeks that no chain of offers connects to the first week.
    """
    offer_window = Window.partitionBy("id").orderBy("week")
    week_pair_stats = (
        compute_weekly_prices(history)
        .withColumnRenamed("week_start", "week")
        .select(
            "week",
            F.lag("week").over(offer_window).alias("earlier_week"),
            F.log(F.col("price") / F.lag("price").over(offer_window)).alias("change"),
        )
        .groupBy("week", "earlier_week")
        .agg(F.count("change").alias("pairs"), F.sum("change").alias("total"))
        .collect()
    )

    week_to_index = {
        week: i for i, week in enumerate(sorted({row.week for row in week_pair_stats}))
    }
    pair_counts, change_sums = np.zeros((2, len(week_to_index), len(week_to_index)))
    for row in week_pair_stats:
        if row.pairs:
            cell = week_to_index[row.week], week_to_index[row.earlier_week]
            pair_counts[cell], change_sums[cell] = row.pairs, row.total
    effects = _solve_week_effects(
        pair_counts + pair_counts.T, change_sums.sum(axis=1) - change_sums.sum(axis=0)
    )
    rows = (
        (week, None if math.isnan(effect) else 100 * math.exp(effect), int(count))
        for week, effect, count in zip(week_to_index, effects, pair_counts.sum(axis=1))
    )
    return create_small_df(
        history.sparkSession,
        rows,
        "week_start date, price_index double, pair_count bigint",
    )


def _solve_week_effects(pair_counts: np.ndarray, net_change: np.ndarray) -> np.ndarray:
    """Solve the normal equations with the first week fixed at 0. Disconnected weeks get NaN."""
    is_first = is_connected = np.arange(len(net_change)) == 0
    while (
        is_reachable := is_connected | (pair_counts @ is_connected > 0)
    ).sum() > is_connected.sum():
        is_connected = is_reachable
    is_estimated = is_connected & ~is_first
    laplacian = np.diag(pair_counts.sum(axis=1)) - pair_counts
    effects = np.where(is_first, 0.0, np.nan)
    effects[is_estimated] = np.linalg.solve(
        laplacian[np.ix_(is_estimated, is_estimated)], net_change[is_estimated]
    )
    return effects
