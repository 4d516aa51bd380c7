"""Exploratory queries used to choose plausibility bounds and cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.logic import all_of
from rooftally.operators import categories, outliers, plausibility, profiling, quantiles
from rooftally.operators.history import OBSERVATION_KEY
from rooftally.queries.inputs import (
    load_aligned_files,
    load_apartments,
    load_apartments_where,
    load_top_apartments,
    history,
)
from rooftally.schema import HOUSE, numeric_columns
from rooftally.sources.tables import read_table, create_small_df


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten house observations."""
    return profiling.preview(history(spark, data_dir, HOUSE).select(HOUSE.columns))


def mask_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the sellers' free text in the full apartment history so that it can be shared."""
    return profiling.mask_titles(load_apartments(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the merged apartment files."""
    return profiling.profile_columns(load_aligned_files(spark, data_dir).rows())


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the apartment history."""
    df = load_apartments(spark, data_dir)
    return df.select(numeric_columns(df))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate apartment history rows that were loaded more than once."""
    return load_apartments(spark, data_dir).distinct()


def count_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each apartment column."""
    df = load_apartments(spark, data_dir)
    return df.agg(*(F.count_if(F.isnull(name)).alias(name) for name in df.columns))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per raw layout value, ranking the values that are already canonical."""
    layout_rank = categories.level_rank(
        F.col("compartments"), categories.DETAILED_LAYOUT_LEVELS
    )
    grouped_by_layout = load_apartments(spark, data_dir).groupBy("compartments")
    return grouped_by_layout.agg(
        layout_rank.alias("compartments_rank"), F.count("*").alias("row_count")
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and standard deviation of each numeric apartment column."""
    numeric_df = select_by_type(spark, data_dir)
    medians = quantiles.column_medians(numeric_df, numeric_df.columns)
    stats_by_column = outliers.compute_column_stats(numeric_df, numeric_df.columns)
    return create_small_df(
        spark,
        ((name, medians.get(name), *stats) for name, stats in stats_by_column.items()),
        "column_name string, median_value double, mean_value double, sd_value double",
    )


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with suspiciously many bathrooms and rooms, possibly whole buildings."""
    is_oversized = all_of(map(plausibility.is_suspicious, ["bathrooms", "rooms"]))
    return load_apartments_where(spark, data_dir, is_oversized)


def filter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suspicious balcony counts of offers whose manual correction is still pending."""
    pending_corrections_df = read_table(spark, data_dir, "corrections").filter(
        F.isnull("balconies")
    )
    suspicious_df = load_apartments_where(
        spark, data_dir, plausibility.is_suspicious("balconies")
    )
    return plausibility.get_flagged_rows(
        suspicious_df.select(*OBSERVATION_KEY, "title", "balconies"),
        pending_corrections_df,
    )


def sort_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List house observations whose counts or years exceed apartment bounds, most extreme first."""
    return plausibility.audit_extremes(
        history(spark, data_dir, HOUSE), plausibility.BOUNDS
    )


def top_n_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten observations by usable area, including ties."""
    top_df = load_top_apartments(spark, data_dir, "usable_area", 10)
    return top_df.select("rank_no", *OBSERVATION_KEY, "usable_area", "built_area")
