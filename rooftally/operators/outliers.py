"""Z-score standardization and three-sigma outlier filtering."""

import itertools
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import all_of, count_true, holds, all_not_null
from rooftally.operators.frames import build_aggregate_report
from rooftally.sources.scratch import materialize

SIGMA_THRESHOLD = 3.0
# Prevents floating-point error from dropping a value that lies exactly on the threshold.
LIMIT_TOLERANCE_FACTOR = 1 + 1e-12


class ColumnStats(NamedTuple):
    """The mean and sample standard deviation of a column; `None` where undefined."""

    mean: float | None
    sd: float | None

    @property
    def varies(self) -> bool:
        return bool(self.sd) and math.isfinite(self.sd)

    def reach(self, sigmas: float) -> float:
        return sigmas * self.sd * LIMIT_TOLERANCE_FACTOR

    def z_score(self, column: str) -> Column:
        return (
            (F.col(column) - self.mean) / self.sd
            if self.varies
            else F.lit(None).cast("double")
        )

    def admits(self, column: str, sigmas: float = SIGMA_THRESHOLD) -> Column:
        """Return a null-safe inlier predicate. Nulls fail, but all rows pass if not `varies`."""
        if not self.varies:
            return F.lit(True)
        return holds(F.abs(F.col(column) - self.mean) <= self.reach(sigmas))


class ClippingIteration(NamedTuple):
    rows_in: int
    rows_removed: int
    spreads: dict[str, ColumnStats]


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute each column's mean and standard deviation in one scan, collecting a single row."""
    agg_exprs = (
        F.array(F.avg(name), _stable_stddev(name, F.stddev_samp(name)))
        for name in columns
    )
    return {
        name: ColumnStats(*values)
        for name, values in zip(columns, df.agg(*agg_exprs).first())
    }


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a z-score column `z_<column>` for each of `columns`."""
    column_stats = compute_column_stats(df, columns)
    return df.withColumns(
        {f"z_{name}": stats.z_score(name) for name, stats in column_stats.items()}
    )


def is_inlier(
    column_stats: Mapping[str, ColumnStats], sigmas: float = SIGMA_THRESHOLD
) -> Column:
    return all_of(stats.admits(name, sigmas) for name, stats in column_stats.items())


def drop_outliers(
    df: DataFrame, columns: Sequence[str], sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Keep the rows within `sigmas` standard deviations of the mean in all `columns`."""
    return df.filter(is_inlier(compute_column_stats(df, columns), sigmas))


def explain_outliers(
    df: DataFrame, column_stats: Mapping[str, ColumnStats]
) -> DataFrame:
    """Report how many rows fail each column's outlier check, and how many fail only that check."""
    failures = df.select(
        [(~stats.admits(name)).alias(name) for name, stats in column_stats.items()]
    )
    failures = failures.withColumn(
        "is_single", count_true(map(F.col, column_stats)) == 1
    )
    report_rows = (
        {
            "column_name": name,
            "mean_value": F.lit(stats.mean).cast("double"),
            "sd_value": F.lit(stats.sd).cast("double"),
            "rows_failing": F.count_if(name),
            "rows_failing_alone": F.count_if(F.col(name) & F.col("is_single")),
        }
        for name, stats in column_stats.items()
    )
    return build_aggregate_report(failures, report_rows)


def clip_until_converged(
    df: DataFrame, columns: Sequence[str], sigmas: float = SIGMA_THRESHOLD
) -> tuple[DataFrame, list[ClippingIteration]]:
    """Repeat sigma clipping until no rows are removed, as extreme outliers mask smaller ones.

    Returns the remaining rows and the statistics of each iteration. Iterations read only the
    materialized counts of distinct value combinations, so they share a single scan of the input.
    """
    non_null_df = df.filter(all_not_null(*columns))
    value_counts = materialize(
        non_null_df.groupBy(*columns).agg(F.count("*").alias("weight"))
    )
    bounds = dict.fromkeys(columns, (-math.inf, math.inf))
    stats_history = [_compute_weighted_stats(value_counts, columns)]
    while len(stats_history) < 2 or stats_history[-1][0] < stats_history[-2][0]:
        for name, stats in stats_history[-1][1].items():
            if stats.varies:
                (low, high), max_deviation = bounds[name], stats.reach(sigmas)
                bounds[name] = max(low, stats.mean - max_deviation), min(
                    high, stats.mean + max_deviation
                )
        within_bounds = all_of(
            F.col(name).between(*limits) for name, limits in bounds.items()
        )
        stats_history.append(
            _compute_weighted_stats(value_counts.filter(within_bounds), columns)
        )
    iterations = [
        ClippingIteration(rows_before, rows_before - rows_after, column_stats)
        for (rows_before, column_stats), (rows_after, _) in itertools.pairwise(
            stats_history
        )
    ]
    return non_null_df.filter(within_bounds), iterations


def _compute_weighted_stats(
    value_counts: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, ColumnStats]]:
    """Return the row count and weighted stats, in two passes to avoid catastrophic cancellation."""
    weight = F.col("weight")
    row_count, *means = value_counts.agg(
        F.coalesce(F.sum(weight), F.lit(0)),
        *(F.sum(weight * F.col(name)) / F.sum(weight) for name in columns),
    ).first()
    variances = (
        F.try_divide(
            F.sum(weight * (F.col(name) - F.lit(mean)) ** 2), F.sum(weight) - 1
        )
        for name, mean in zip(columns, means)
    )
    stddevs = value_counts.agg(
        *map(_stable_stddev, columns, map(F.sqrt, variances))
    ).first()
    return row_count, dict(zip(columns, map(ColumnStats, means, stddevs)))


def _stable_stddev(column: str, computed: Column) -> Column:
    """Force a constant column's standard deviation to 0, as rounding error can make it nonzero."""
    return computed * (F.min(column) < F.max(column)).cast("int")
