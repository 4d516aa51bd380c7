"""Individual cleaning rules, each applied to the raw apartment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators import categories, cleaning, gaps, outliers, plausibility
from rooftally.operators.cleaning import MEDIAN_COLUMNS, SIZE_AND_PRICE_COLUMNS
from rooftally.operators.history import OBSERVATION_KEY
from rooftally.queries.inputs import load_apartments
from rooftally.schema import numeric_columns
from rooftally.sources.tables import read_table


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that are missing from older snapshots."""
    return load_apartments(spark, data_dir).select(cleaning.CLEANED_COLUMNS)


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every string column of the history."""
    return cleaning.trim_text(load_apartments(spark, data_dir, spread=True))


def filter_bounds_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations whose counts and year are within the plausibility bounds or null."""
    return load_apartments(spark, data_dir).filter(plausibility.is_plausible())


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations whose title mentions one of the old districts."""
    return _select_apartment_columns(spark, data_dir, "title").filter(
        categories.is_in_old_district()
    )


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations whose comfort grade is still null after imputation from the layout."""
    return impute_cross(spark, data_dir).filter(F.isnull("comfort"))


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observations that are held out because their price or coordinates are missing."""
    df = _select_apartment_columns(spark, data_dir, "price", "latitude")
    return df.withColumn("is_held_out", cleaning.is_held_out())


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for every numeric column."""
    df = load_apartments(spark, data_dir)
    numeric_cols = numeric_columns(df)
    return outliers.standardize(
        df.select(*OBSERVATION_KEY, *numeric_cols), numeric_cols
    ).drop(*numeric_cols)


def filter_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations whose size and price values are all non-null and within three sigmas."""
    return outliers.drop_outliers(
        _select_apartment_columns(spark, data_dir, *SIZE_AND_PRICE_COLUMNS),
        SIZE_AND_PRICE_COLUMNS,
    )


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts with their implied default of one or zero."""
    return gaps.fill_implied_counts(
        _select_apartment_columns(spark, data_dir, *gaps.DEFAULT_COUNTS)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing area, year and height values with the column median."""
    df = cleaning.read_heights(
        _select_apartment_columns(spark, data_dir, *MEDIAN_COLUMNS)
    )
    return gaps.fill_medians(df, MEDIAN_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing material, building type and tax flag with the mode of the untrimmed values."""
    columns = cleaning.MODE_COLUMNS
    return gaps.fill_modes(
        _select_apartment_columns(spark, data_dir, *columns), columns
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim layout and comfort grade values and map them to their canonical names."""
    return categories.normalize_categories(
        _select_apartment_columns(spark, data_dir, *categories.LEVELS)
    )


def impute_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute layout and comfort grade from each other."""
    return categories.cross_fill_categories(recode_values(spark, data_dir))


def apply_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ordinal ranks for layout and comfort grade; unknown levels become null."""
    return categories.rank_levels(recode_values(spark, data_dir))


def infer_type_central(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with no building type or year that are labelled as villas by district."""
    df = _select_apartment_columns(
        spark, data_dir, "title", "construction_year", "building_type"
    )
    return categories.label_central_villas(df, only_matches=True)


def infer_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlabelled observations by rule and inferred building type, including unmatched ones."""
    missing_type_df = load_apartments(spark, data_dir).filter(F.isnull("building_type"))
    grouped_by_rule = categories.infer_building_types(missing_type_df).groupBy(
        "rule_no", "building_type"
    )
    return grouped_by_rule.agg(F.count("*").alias("row_count"))


def override_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and corrected balcony counts for rows changed by manual corrections."""
    df = _select_apartment_columns(spark, data_dir, "balconies").withColumn(
        "stated", F.col("balconies")
    )
    corrected_df = plausibility.correct_balconies(
        df, read_table(spark, data_dir, "corrections")
    )
    return corrected_df.filter(F.col("balconies") != F.col("stated"))


def _select_apartment_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_apartments(spark, data_dir).select(*OBSERVATION_KEY, *columns)
