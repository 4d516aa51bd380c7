"""Queries that clean the apartment history or report on the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import (
    categories,
    cleaning,
    gaps,
    outliers,
    plausibility,
    repairs,
)
from rooftally.operators.cleaning import (
    CLEANED_COLUMNS,
    MODE_COLUMNS,
    SIZE_AND_PRICE_COLUMNS,
)
from rooftally.operators.plausibility import BOUNDS, UpperBound
from rooftally.operators.profiling import compare_variants
from rooftally.plans import cleaning as jobs
from rooftally.queries import inputs
from rooftally.schema import HOUSE, numeric_columns
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.stored_table import store
from rooftally.sources.tables import read_table


def clean_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every cleaning rule to the history, from manual corrections to outlier removal."""
    apartments_df = inputs.load_apartments(spark, data_dir, spread=True)
    corrections_df = read_table(spark, data_dir, "corrections")
    return jobs.clean_by_all_rules(
        apartments_df, corrections_df, new_scratch_path(spark)
    )


def clean_houses(
    spark: SparkSession, data_dir: str, bounds: Sequence[UpperBound] = BOUNDS
) -> DataFrame:
    """Normalize and impute the plausible house observations that have a price and coordinates."""
    return jobs.clean_houses(
        inputs.history(spark, data_dir, HOUSE), new_scratch_path(spark), bounds
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite implausible balcony counts in the history with manual corrections."""
    corrections_df = read_table(spark, data_dir, "corrections")
    corrected_df = plausibility.correct_balconies(
        inputs.load_apartments(spark, data_dir), corrections_df
    )
    return store(corrected_df, new_scratch_path(spark))


def drop_sparse_rows(
    spark: SparkSession,
    data_dir: str,
    max_missing_share: float = gaps.MAX_MISSING_SHARE,
) -> DataFrame:
    """Drop observations with too many nulls and add a null count to each remaining row."""
    df = inputs.load_apartments(spark, data_dir).select(CLEANED_COLUMNS)
    return gaps.drop_sparse_rows(df, max_missing_share)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns have too many nulls to keep after sparse rows are dropped."""
    return jobs.drop_sparse_rows_and_columns(
        inputs.load_apartments(spark, data_dir), new_scratch_path(spark)
    )


def impute_text_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing material, building type and tax flag values with the column mode."""
    trimmed_df = cleaning.trim_text(
        inputs.load_apartments(spark, data_dir), MODE_COLUMNS
    )
    return gaps.fill_modes(trimmed_df, MODE_COLUMNS)


def infer_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's building type, inferred from year and title where missing."""
    inferred_df = categories.infer_building_types(
        inputs.load_apartments(spark, data_dir)
    )
    return inferred_df.select(
        "id", "snapshot_date", "title", "construction_year", "building_type", "rule_no"
    )


def standardized_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the size and price columns of each observation."""
    df = inputs.load_apartments(spark, data_dir).select(
        "id", "snapshot_date", *SIZE_AND_PRICE_COLUMNS
    )
    return outliers.standardize(df, SIZE_AND_PRICE_COLUMNS).drop(
        *SIZE_AND_PRICE_COLUMNS
    )


def threshold_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and offers removed by each plausibility bound."""
    return plausibility.build_bounds_funnel(inputs.load_apartments(spark, data_dir))


def outlier_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by the three-sigma filter, broken down by the columns responsible."""
    df = inputs.load_apartments(spark, data_dir)
    cleaner = cleaning.StatisticalCleaner.fit(df)
    return outliers.explain_outliers(cleaner.filled(df), cleaner.spreads)


def repeated_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-sigma clipping on price and area until convergence and report each iteration."""
    return jobs.clip_prices_and_areas(
        inputs.load_apartments(spark, data_dir), new_scratch_path(spark)
    )


def cleaning_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric columns across the raw, bounds-filtered and statistically cleaned data."""
    df = inputs.load_apartments(spark, data_dir)
    variants = {
        "raw": df,
        "thresholds": df.filter(plausibility.is_plausible()),
        "statistical": cleaning.clean_statistically(df),
    }
    return compare_variants(variants, numeric_columns(df))


def suggest_typo_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely intended value for each implausible count, area, year or price."""
    return repairs.suggest_repairs(inputs.load_apartments(spark, data_dir, spread=True))
