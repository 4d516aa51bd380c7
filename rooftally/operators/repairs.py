"""Suggest corrections for likely typos in counts, areas, years and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import (
    extract_area_from_title,
    extract_rooms_from_title,
)
from rooftally.functions.logic import any_of
from rooftally.operators.estimates import MEDIAN_ACCURACY
from rooftally.operators.frames import with_column_no_pushdown
from rooftally.operators.joins import skew_join
from rooftally.operators.plausibility import VALID_RANGES, null_if_out_of_range
from rooftally.sources.scratch import materialize

AREA_COLUMNS = ("built_area", "usable_area", "total_usable_area")
AREA_DEPENDENT_COLUMNS = ("built_area", "total_usable_area", "rooms", "price")
# Columns not inferable from the rest of the row, and those that distinguish apartments sharing an id.
HISTORY_LOOKUP_COLUMNS = (
    "bathrooms",
    "kitchens",
    "balconies",
    "parking_spots",
    "construction_year",
)
FLAT_ATTRIBUTES = ("rooms", "usable_area", "floor")
# A value is inconsistent with its row if it differs from the expected value by more than this factor.
CONTRADICTION_FACTOR = 3.5
# A repair candidate must be within this factor of the expected value.
MATCH_FACTORS = {"price": 2.0, **dict.fromkeys(AREA_COLUMNS, 1.15)}
COUNT_MATCH_FACTOR = 1.25
# Repair types, ordered from the most to the least common typo.
REPAIR_TYPES = (
    "drop_sign",
    "add_century",
    "move_decimal_point",
    "drop_digit",
    "swap_digits",
    "use_next_key",
)
KEYBOARD_DIGITS = "1234567890"


def suggest_repairs(history: DataFrame) -> DataFrame:
    """Return one row per out-of-range or inconsistent value, with a suggested correction.

    Expected values are inferred from the rest of the row: the title often repeats the room count
    and area, the areas are correlated, and the price scales with the area. For the other counts
    and the year, the expected value is the mode of the apartment's other records, falling back to
    the median for its room count. Candidates are one typo away from the original value and must be
    close to the expected value. The candidate with the most common typo is chosen, and `repair`
    holds its repair type. If none qualifies, the expected value is suggested as an `estimate`.
    """
    medians = _compute_market_medians(history)
    with_area = with_column_no_pushdown(history, "size", _estimate_area(medians))
    expected = medians | {
        name: F.col("size") * medians[name] for name in AREA_DEPENDENT_COLUMNS
    }
    expected["usable_area"] = F.col("size")
    expected["rooms"] = F.coalesce(extract_rooms_from_title(), expected["rooms"])
    anomaly_flags = {
        name: _is_suspicious(name, expected[name]) for name in VALID_RANGES
    }
    findings = (
        F.when(anomaly_flags[name], _finding_struct(name, expected[name]))
        for name in VALID_RANGES
    )
    key_cols = F.struct(*FLAT_ATTRIBUTES).alias("flat"), F.round(
        null_if_out_of_range("rooms")
    ).alias("rooms")
    anomalies = (
        with_column_no_pushdown(with_area, "has_doubts", any_of(anomaly_flags.values()))
        .filter("has_doubts")
        .select(
            "id",
            "snapshot_date",
            *key_cols,
            F.inline(F.array_compact(F.array(*findings))),
        )
    )
    anomalies = _add_expected_from_history(
        materialize(anomalies), history.select("id", *key_cols, *HISTORY_LOOKUP_COLUMNS)
    )

    def score_candidate(candidate: Column) -> Column:
        value = candidate["value"]
        error_ratio = _symmetric_ratio(value, F.col("expected"))
        is_match = value.between(F.col("low"), F.col("high")) & (
            error_ratio <= F.col("match_factor")
        )
        return F.when(
            is_match,
            F.struct(candidate["rarity"], error_ratio, candidate.alias("candidate")),
        )

    best_candidate = F.array_min(
        F.transform(_repair_candidates(F.col("found_value")), score_candidate)
    )["candidate"]
    clamped_expected = F.least(F.greatest(F.round("expected"), "low"), "high")
    estimate = F.when(F.isnotnull("expected"), clamped_expected)
    return anomalies.withColumn("best", best_candidate).select(
        "id",
        "snapshot_date",
        "column_name",
        "found_value",
        F.coalesce("best.value", estimate).alias("suggested_value"),
        F.coalesce("best.repair", F.lit("estimate")).alias("repair"),
    )


def _add_expected_from_history(anomalies: DataFrame, history: DataFrame) -> DataFrame:
    """Set `expected` to the apartment's historical mode, or else the median for its room count."""
    cleaned = history.withColumns(
        {name: null_if_out_of_range(name) for name in HISTORY_LOOKUP_COLUMNS}
    )
    unpivoted = cleaned.unpivot(
        ["id", "flat", "rooms"], list(HISTORY_LOOKUP_COLUMNS), "column_name", "value"
    )
    unpivoted = unpivoted.filter(F.isnotnull("value"))
    median = F.percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("usual")
    medians_by_rooms = unpivoted.groupBy("rooms", "column_name").agg(median)

    join_keys = ["id", "flat", "column_name"]
    matched = skew_join(
        unpivoted,
        anomalies.select(join_keys).distinct(),
        join_keys,
        "left_semi",
        cheap_rows=True,
    )
    modes = matched.groupBy(join_keys).agg(
        F.mode("value", deterministic=True).alias("own")
    )
    enriched = skew_join(anomalies, modes, join_keys, "left", cheap_rows=True)
    enriched = skew_join(enriched, medians_by_rooms, ["rooms", "column_name"], "left")
    return enriched.withColumn("expected", F.coalesce("own", "usual", "expected"))


def _compute_market_medians(history: DataFrame) -> dict[str, Column]:
    """Compute each column's market-wide median, per usable square metre if it is area-dependent."""
    measures = {name: null_if_out_of_range(name) for name in VALID_RANGES}
    area = measures["usable_area"]
    measures |= {
        name: F.try_divide(measures[name], area) for name in AREA_DEPENDENT_COLUMNS
    }
    medians = history.agg(
        *(
            F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)
            for value in measures.values()
        )
    ).first()
    return {
        name: F.lit(median).cast("double") for name, median in zip(measures, medians)
    }


def _estimate_area(medians: dict[str, Column]) -> Column:
    """Return the area from the title, or else the median implied area, which is robust to one typo."""
    implied_areas = (
        F.try_divide(null_if_out_of_range(name), medians[name])
        for name in AREA_DEPENDENT_COLUMNS
    )
    sorted_areas = F.sort_array(
        F.array_compact(F.array(null_if_out_of_range("usable_area"), *implied_areas))
    )
    return F.coalesce(
        extract_area_from_title(),
        F.get(sorted_areas, F.shiftright(F.size(sorted_areas) - 1, 1)),
    )


def _is_suspicious(name: str, expected: Column) -> Column:
    value = F.col(name)
    is_out_of_range = ~value.between(*VALID_RANGES[name])
    is_too_high = value > expected * CONTRADICTION_FACTOR
    if name in MATCH_FACTORS:
        return is_out_of_range | is_too_high | (value * CONTRADICTION_FACTOR < expected)
    return (is_out_of_range | is_too_high) if name == "rooms" else is_out_of_range


def _finding_struct(name: str, expected: Column) -> Column:
    low, high = map(float, VALID_RANGES[name])
    return F.struct(
        F.lit(name).alias("column_name"),
        F.col(name).alias("found_value"),
        expected.alias("expected"),
        F.lit(low).alias("low"),
        F.lit(high).alias("high"),
        F.lit(MATCH_FACTORS.get(name, COUNT_MATCH_FACTOR)).alias("match_factor"),
    )


def _symmetric_ratio(value: Column, other: Column) -> Column:
    return F.exp(F.abs(F.log(value) - F.log(other)))


def _repair_candidates(value: Column) -> Column:
    """Return an array of candidates one typo away from `value`, each with its repair type."""
    digits = F.abs(value).try_cast("bigint").cast("string")
    positions = F.sequence(F.lit(1), F.coalesce(F.length(digits), F.lit(1)))

    def build_candidate(repair_type: str, candidate: Column) -> Column:
        return F.struct(
            candidate.try_cast("double").alias("value"),
            F.lit(repair_type).alias("repair"),
            F.lit(REPAIR_TYPES.index(repair_type)).alias("rarity"),
        )

    def build_digit_candidates(position: Column) -> Column:
        digit, pair = (F.substr(digits, position, F.lit(length)) for length in (1, 2))
        left_keys = KEYBOARD_DIGITS[:-1]
        right_keys = KEYBOARD_DIGITS[1:]
        adjacent_keys = F.translate(digit, left_keys, right_keys), F.translate(
            digit, right_keys, left_keys
        )
        return F.array(
            build_candidate("drop_digit", F.overlay(digits, F.lit(""), position, 1)),
            build_candidate(
                "swap_digits", F.overlay(digits, F.reverse(pair), position)
            ),
            *(
                build_candidate("use_next_key", F.overlay(digits, key, position))
                for key in adjacent_keys
            ),
        )

    is_two_digit_year = (F.col("column_name") == "construction_year") & value.between(
        0, 99
    )
    century = F.when(value + 2000 <= F.col("high"), 2000).otherwise(1900)
    measure = F.when(F.col("column_name").isin(*MATCH_FACTORS), value)
    scaled_values = [
        scaled
        for scale in (10, 100, 1000)
        for scaled in (measure * scale, measure / scale)
    ]
    whole_value_candidates = F.array(
        build_candidate("drop_sign", -value),
        build_candidate("add_century", F.when(is_two_digit_year, value + century)),
        *(
            build_candidate("move_decimal_point", F.round(scaled))
            for scaled in scaled_values
        ),
    )
    return F.concat(
        whole_value_candidates,
        F.flatten(F.transform(positions, build_digit_candidates)),
    )
