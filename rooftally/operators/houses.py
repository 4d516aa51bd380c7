"""Cleaning pipeline for house observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.text import first_digit_run
from rooftally.operators.cleaning import CleaningResult, is_held_out, trim_text
from rooftally.operators.gaps import compute_column_modes
from rooftally.operators.plausibility import BOUNDS, UpperBound, is_plausible
from rooftally.operators.quantiles import column_medians

# Defaults for nulls: every house has at least one of the first three, and sellers omit zeros.
DEFAULT_VALUES = {
    **dict.fromkeys(("bathrooms", "kitchens", "rooms"), 1.0),
    **dict.fromkeys(
        ("balconies", "terraces", "terraces_area", "garages", "parking_spots"), 0.0
    ),
}
MEDIAN_COLUMNS = (
    "footprint_area",
    "developed_area",
    "usable_area",
    "land_area",
    "construction_year",
    "height_regime",
)
MODE_COLUMNS = ("structure", "roof_cover", "vat", "building_type")


def clean_houses(
    houses: DataFrame, bounds: Sequence[UpperBound] = BOUNDS
) -> CleaningResult:
    """Trim text, remove out-of-bounds rows, hold out rows missing price or location, and impute.

    Imputed values are computed from all plausible rows, including the holdout. A ground-floor-only
    house (`P`) has height 0. `removed_by` names the column of the first violated bound.
    """
    ground_floor_height = F.when(F.isnotnull("height_regime"), 0.0)
    normalized_df = trim_text(houses).withColumns(
        {
            "land_area": first_digit_run("land_area"),
            "height_regime": F.coalesce(
                first_digit_run("height_regime"), ground_floor_height
            ),
        }
    )
    plausible_df = normalized_df.filter(is_plausible(bounds))
    numeric_fills = DEFAULT_VALUES | column_medians(plausible_df, MEDIAN_COLUMNS)
    categorical_fills = compute_column_modes(plausible_df, MODE_COLUMNS)
    first_violation = F.coalesce(
        *(F.when(~bound.is_met(), bound.column) for bound in bounds), F.lit("")
    )
    return CleaningResult(
        clean=plausible_df.filter(~is_held_out()).fillna(
            numeric_fills | categorical_fills
        ),
        holdout=plausible_df.filter(is_held_out()),
        removed=normalized_df.filter(~is_plausible(bounds)).withColumn(
            "removed_by", first_violation
        ),
    )
