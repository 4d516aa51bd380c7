"""Queries that profile the raw histories before cleaning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import estimates, plausibility, profiling
from rooftally.operators.cleaning import CLEANED_COLUMNS
from rooftally.operators.frames import union_all
from rooftally.queries import inputs
from rooftally.sources.tables import read_table


def masked_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten apartment observations with the sellers' free text masked."""
    apartments_df = inputs.load_apartments(spark, data_dir).select(CLEANED_COLUMNS)
    return profiling.preview(profiling.mask_titles(apartments_df))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position, type, row count, nulls and a sample value per column of both histories."""
    return _profile_histories(spark, data_dir, profiling.profile_columns)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles, mean and null count of each numeric apartment column."""
    return profiling.summarize_numbers(inputs.load_apartments(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column of both histories."""
    return _profile_histories(spark, data_dir, estimates.estimate_quantiles)


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric apartment columns."""
    return profiling.compute_correlations(
        inputs.load_apartments(spark, data_dir, spread=True)
    )


def extreme_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observations with suspicious counts or years, most extreme first, to help set bounds."""
    return plausibility.audit_extremes(inputs.load_apartments(spark, data_dir))


def flagged_offer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rows with an implausible balcony count for offers in the corrections table."""
    corrections_df = read_table(spark, data_dir, "corrections")
    suspicious_df = inputs.load_apartments_where(
        spark, data_dir, plausibility.is_suspicious("balconies")
    )
    return plausibility.get_flagged_rows(suspicious_df, corrections_df)


def priciest_with_ties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` observations by total price, including ties."""
    top_df = inputs.load_top_apartments(spark, data_dir, "total_price", n)
    return top_df.select("rank_no", "id", "snapshot_date", "usable_area", "total_price")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count apartments per layout and per comfort grade, with each level's ordinal rank."""
    return profiling.count_levels(inputs.load_apartments(spark, data_dir))


def unresolved_comfort_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the layouts and comfort grades still missing after imputing each from the other."""
    return profiling.count_unresolved_categories(
        inputs.load_apartments(spark, data_dir)
    )


def compartments_by_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate layout and comfort grade to check if one can be inferred from the other."""
    return profiling.cross_tabulate_categories(inputs.load_apartments(spark, data_dir))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent title words where the building type is missing, as candidates for new rules."""
    missing_type_df = inputs.load_apartments(spark, data_dir).filter(
        F.isnull("building_type")
    )
    return estimates.find_frequent_title_words(missing_type_df)


def _profile_histories(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(df).select(F.lit(f"{kind}_history").alias("table_name"), "*")
        for kind, df in inputs.load_histories(spark, data_dir).items()
    )
