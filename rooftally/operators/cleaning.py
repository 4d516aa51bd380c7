"""Cleaning pipelines for apartment sightings, from basic normalization to a model-ready table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import all_not_null
from rooftally.functions.text import first_digit_run, trim_blanks, trim_white_space
from rooftally.operators import categories, gaps
from rooftally.operators.outliers import ColumnStats, compute_column_stats, is_inlier
from rooftally.operators.plausibility import (
    BOUNDS,
    UpperBound,
    correct_balconies,
    is_plausible,
)
from rooftally.operators.quantiles import column_medians
from rooftally.schema import APARTMENT, numeric_columns, text_columns
from rooftally.sources.scratch import materialize

# Cleaning excludes the address, which is missing from older snapshots.
CLEANED_COLUMNS = [
    name for name in APARTMENT.columns if name not in APARTMENT.late_columns
]
MEDIAN_COLUMNS = (
    "built_area",
    "usable_area",
    "total_usable_area",
    "construction_year",
    "height_regime",
)
MODE_COLUMNS = ("structure", "building_type", "vat")
SIZE_AND_PRICE_COLUMNS = (
    "bathrooms",
    "kitchens",
    "rooms",
    "built_area",
    "usable_area",
    "total_usable_area",
    "parking_spots",
    "price",
)


def trim_text(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    trim: Callable[[str], Column] = trim_white_space,
) -> DataFrame:
    """Trim the given columns, or all string columns by default."""
    return df.withColumns({name: trim(name) for name in columns or text_columns(df)})


def read_heights(df: DataFrame) -> DataFrame:
    """Extract the first number from `height_regime` values such as `S+P+4E`."""
    return df.withColumn("height_regime", first_digit_run("height_regime"))


def is_held_out() -> Column:
    """Whether price or location is missing. These targets are predicted rather than imputed."""
    return F.isnull("price") | F.isnull("latitude")


def apply_basic_cleaning(df: DataFrame) -> DataFrame:
    """Trim text, rank categories, parse heights and fill implied values. No rows are dropped."""
    return (
        trim_text(df, trim=trim_blanks)
        .transform(categories.recode_layouts, categories.DETAILED_LAYOUT_SYNONYMS)
        .transform(categories.rank_levels, categories.DETAILED_LEVELS)
        .transform(read_heights)
        .transform(gaps.fill_implied_counts, ["garages", "parking_spots"])
        .transform(categories.label_central_villas)
    )


@dataclass(frozen=True)
class StatisticalCleaner:
    """Imputes missing values and drops three-sigma outliers using table-level statistics.

    The statistics are a few scalars per column, so applying them is a projection and a filter.
    """

    medians: dict[str, float]
    spreads: dict[str, ColumnStats]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        outlier_columns: Sequence[str] | None = None,
        is_stored: bool = False,
    ) -> "StatisticalCleaner":
        """Compute medians from all rows, and outlier statistics from the imputed non-holdout rows.

        `outlier_columns` lists the columns to check for outliers; the default is all numeric ones.
        Set `is_stored` if `df` comes from `materialize`, to avoid measuring it again.
        """
        medians = column_medians(read_heights(df), MEDIAN_COLUMNS, is_stored)
        imputed_df = cls(medians, {}).filled(df)
        return cls(
            medians,
            compute_column_stats(
                imputed_df, outlier_columns or numeric_columns(imputed_df)
            ),
        )

    def filled(self, df: DataFrame) -> DataFrame:
        """Return the non-holdout rows with heights parsed and missing values imputed."""
        return gaps.fill_implied_counts(read_heights(df.filter(~is_held_out()))).fillna(
            self.medians
        )

    def clean(self, df: DataFrame, fill_categories: bool = True) -> DataFrame:
        """Impute missing values, drop holdout rows and outliers, and rank the categories.

        If `fill_categories` is false, text is not trimmed and missing categories stay null.
        """
        cleaned_df = self.filled(df).filter(is_inlier(self.spreads))
        cleaned_df = categories.recode_layouts(
            trim_text(cleaned_df) if fill_categories else cleaned_df
        )
        if fill_categories:
            cleaned_df = categories.cross_fill_categories(cleaned_df)
        return categories.rank_levels(cleaned_df)

    def outliers(self, df: DataFrame, also: Column | bool = False) -> DataFrame:
        """Return the original, unimputed rows that `clean` drops as outliers or that match `also`."""
        flagged_df = df.withColumns(
            {"unfilled": F.struct(*df.columns), "is_picked": F.lit(also)}
        )
        imputed_df = gaps.fill_implied_counts(read_heights(flagged_df)).fillna(
            self.medians
        )
        is_outlier = ~is_held_out() & ~is_inlier(self.spreads)
        return imputed_df.filter(F.col("is_picked") | is_outlier).select("unfilled.*")


def clean_statistically(df: DataFrame, is_stored: bool = False) -> DataFrame:
    return StatisticalCleaner.fit(df, is_stored=is_stored).clean(df)


class CleaningResult(NamedTuple):
    """Each input row is in exactly one output. `removed` records the reason in `removed_by`."""

    clean: DataFrame
    holdout: DataFrame
    removed: DataFrame


def apply_all_rules(
    df: DataFrame, corrections: DataFrame, bounds: Sequence[UpperBound] = BOUNDS
) -> CleaningResult:
    """Apply corrections, validate, infer building types, impute and drop outliers, in that order.

    Only size and price are checked for outliers: a rare feature, such as a garage, is not an error.
    """
    corrected_df = gaps.add_missing_count(
        correct_balconies(df, corrections).select(CLEANED_COLUMNS)
    )
    is_sparse = gaps.is_sparse(len(CLEANED_COLUMNS))
    reason = F.when(is_sparse, "sparse_row").when(~is_plausible(bounds), "bounds")
    flagged_df = corrected_df.select(*CLEANED_COLUMNS, reason.alias("removed_by"))
    is_invalid = all_not_null("removed_by")
    # Exclude invalid rows from the mode computation, then restore their original values.
    imputed_df = (
        flagged_df.withColumn("as_read", F.struct(*MODE_COLUMNS))
        .transform(categories.infer_building_types)
        .transform(trim_text, MODE_COLUMNS)
        .withColumns({name: F.when(~is_invalid, F.col(name)) for name in MODE_COLUMNS})
        .transform(gaps.fill_modes, MODE_COLUMNS)
    )
    restore_exprs = {
        name: F.when(is_invalid, F.col("as_read")[name]).otherwise(F.col(name))
        for name in MODE_COLUMNS
    }
    restored_df = imputed_df.withColumns(restore_exprs).select(flagged_df.columns)
    valid_df = imputed_df.filter(~is_invalid).select(CLEANED_COLUMNS)
    cleaner = StatisticalCleaner.fit(valid_df, SIZE_AND_PRICE_COLUMNS)

    # Materialize all excluded rows in one pass, so `holdout` and `removed` do not rescan the input.
    excluded_df = materialize(
        cleaner.outliers(restored_df, also=is_invalid | is_held_out())
    )
    is_valid_holdout = ~is_invalid & is_held_out()
    return CleaningResult(
        clean=cleaner.clean(valid_df),
        holdout=excluded_df.filter(is_valid_holdout).drop("removed_by"),
        removed=excluded_df.filter(~is_valid_holdout).fillna({"removed_by": "outlier"}),
    )
