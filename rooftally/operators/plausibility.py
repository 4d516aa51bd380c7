"""Manually chosen bounds on counts and years, outlier audits and manual corrections."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import all_of, all_not_null
from rooftally.operators.frames import build_aggregate_report
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import ascending, add_row_numbers


class UpperBound(NamedTuple):
    """An upper bound on a column. Null values pass the check."""

    column: str
    limit: float
    inclusive: bool = False

    def is_met(self) -> Column:
        value = F.col(self.column)
        return value.isNull() | (
            value <= self.limit if self.inclusive else value < self.limit
        )


# Rows outside these bounds contain a typo or describe a whole building.
BOUNDS = (
    UpperBound("bathrooms", 6, inclusive=True),
    UpperBound("kitchens", 3),
    UpperBound("rooms", 15, inclusive=True),
    UpperBound("construction_year", 2022),
)
# Values above these thresholds are flagged for review.
SUSPICIOUS_THRESHOLDS = {
    "bathrooms": 2,
    "kitchens": 2,
    "rooms": 2,
    "balconies": 2,
    "construction_year": 2022,
}
AUDIT_BOUNDS = tuple(
    UpperBound(name, limit, inclusive=True)
    for name, limit in SUSPICIOUS_THRESHOLDS.items()
)
# Valid value ranges for a single apartment, used for repairs and model features.
VALID_RANGES = {
    "bathrooms": (0, 6),
    "kitchens": (0, 2),
    "rooms": (1, 15),
    "balconies": (0, 6),
    "parking_spots": (0, 6),
    "built_area": (10, 1000),
    "usable_area": (10, 1000),
    "total_usable_area": (10, 1000),
    "construction_year": (1800, 2022),
    "price": (3000, 10_000_000),
}


def is_plausible(bounds: Sequence[UpperBound] = BOUNDS) -> Column:
    return all_of(bound.is_met() for bound in bounds)


def is_suspicious(column: str) -> Column:
    return F.col(column) > SUSPICIOUS_THRESHOLDS[column]


def null_if_out_of_range(column: str) -> Column:
    """Return the column's value, or null if it is outside its range in `VALID_RANGES`."""
    return F.when(F.col(column).between(*VALID_RANGES[column]), F.col(column))


def build_bounds_funnel(
    df: DataFrame, bounds: Sequence[UpperBound] = BOUNDS
) -> DataFrame:
    """Count the rows and offers that each bound removes when the bounds are applied in order."""
    steps = dict(enumerate(bounds, start=1))
    first_failure = F.coalesce(
        *(
            F.when(
                ~bound.is_met(),
                F.struct(
                    F.lit(step).alias("step"), F.col(bound.column).alias("value"), "id"
                ),
            )
            for step, bound in steps.items()
        )
    )
    step_stats = (
        df.select(first_failure.alias("failure"))
        .groupBy("failure.step")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("failure.id").alias("offers"),
            F.max("failure.value").alias("worst"),
        )
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    failed_step = F.col("step")
    report_rows = (
        {
            "step_no": step,
            "column_name": bound.column,
            "rows_in": sum_if("rows", failed_step.isNull() | (failed_step >= step)),
            "rows_removed": sum_if("rows", failed_step == step),
            "offers_removed": sum_if("offers", failed_step == step),
            "worst_value": F.max(F.when(failed_step == step, F.col("worst"))),
        }
        for step, bound in steps.items()
    )
    return build_aggregate_report(step_stats, report_rows)


def audit_extremes(
    df: DataFrame, bounds: Sequence[UpperBound] = AUDIT_BOUNDS
) -> DataFrame:
    """Return the rows that violate each bound, ranked per column by descending value."""

    def build_violation(bound: UpperBound) -> Column:
        name = F.lit(bound.column).alias("column_name")
        value = F.col(bound.column)
        return F.when(~bound.is_met(), F.struct(name, value.alias("found_value")))

    violations = F.array_compact(F.array(*map(build_violation, bounds)))
    violations_df = df.select(F.inline(violations), "id", "snapshot_date")
    order = [F.desc("found_value"), *ascending("id", "snapshot_date")]
    ranked = add_row_numbers(violations_df, order, ["column_name"])
    return ranked.select("column_name", "rank_no", "found_value", "id", "snapshot_date")


def get_flagged_rows(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the rows with a suspicious balcony count whose offer appears in `corrections`."""
    flagged_ids = corrections.select("id").distinct()
    suspicious_df = df.filter(is_suspicious("balconies"))
    return skew_join(suspicious_df, flagged_ids, ["id"], "left_semi", cheap_rows=True)


def correct_balconies(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite suspicious balcony counts with the offer's latest non-null correction.

    The added `correction_id` column identifies the correction that was applied.
    """
    latest_corrections = (
        corrections.filter(all_not_null("balconies"))
        .groupBy("id")
        .agg(F.max(F.struct("noted_at", "correction_id", "balconies")).alias("note"))
    )
    correction = F.when(is_suspicious("balconies"), F.col("note"))
    corrected = skew_join(
        df, latest_corrections, ["id"], "left", cheap_rows=True
    ).withColumns(
        {
            "balconies": F.coalesce(correction["balconies"], "balconies"),
            "correction_id": correction["correction_id"],
        }
    )
    return corrected.select(*df.columns, "correction_id")
