"""Data profiling: previews, column profiles, summary statistics, counts and correlations."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.logic import map_lookup, all_not_null
from rooftally.operators import categories
from rooftally.operators.frames import build_aggregate_report, union_all
from rooftally.operators.quantiles import MEDIAN, QUARTILES, summarize_columns
from rooftally.operators.ranking import ascending, top_rows
from rooftally.schema import numeric_columns
from rooftally.sources.tables import create_small_df

TITLE_MASK = "Lorem Ipsum"


def mask_titles(df: DataFrame) -> DataFrame:
    """Mask the free-text titles, which may contain names of people or agencies."""
    return df.withColumn("title", F.lit(TITLE_MASK))


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows by date and id, breaking ties on the other columns for determinism."""
    sort_keys = ["snapshot_date", "id"]
    return top_rows(df, ascending(*sort_keys, *df.drop(*sort_keys).columns), num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's position, type, row count, null count and minimum in a single scan."""
    row_count = F.count("*")
    report_rows = (
        {
            "column_name": name,
            "column_no": position,
            "data_type": data_type.removesuffix("_ntz"),
            "row_count": row_count,
            "null_count": row_count - F.count(name),
            "sample_value": F.min(name).cast("string"),
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return build_aggregate_report(df, report_rows)


def summarize_numbers(df: DataFrame) -> DataFrame:
    """Compute the min, max, exact quartiles, mean and null count of every numeric column."""
    summary = compare_variants({"all": df}, numeric_columns(df), QUARTILES)
    stat_cols = (
        "min_value",
        "q1",
        "median_value",
        "mean_value",
        "q3",
        "max_value",
        "null_count",
    )
    return summary.select("column_name", *stat_cols)


def compare_variants(
    variants: Mapping[str, DataFrame],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Return one summary row per table variant and column, including for empty variants."""
    combined = union_all(
        df.select(F.lit(name).alias("variant_name"), *columns)
        for name, df in variants.items()
    )
    report_keys = create_small_df(
        combined.sparkSession,
        itertools.product(variants, columns),
        "variant_name string, column_name string",
    )
    summary = summarize_columns(combined, columns, quantiles, ["variant_name"])
    stat_cols = (
        "row_count",
        "null_count",
        "min_value",
        *quantiles,
        "mean_value",
        "max_value",
    )
    return (
        report_keys.join(summary, report_keys.columns, "left")
        .fillna({"row_count": 0, "null_count": 0})
        .select(*report_keys.columns, *stat_cols)
    )


def count_levels(df: DataFrame) -> DataFrame:
    """Count rows per layout and per comfort grade.

    Missing and unknown values are grouped into a null level, which is numbered last.
    """
    level_structs = []
    for name, levels in categories.LEVELS.items():
        rank = categories.level_rank(F.col(name), levels)
        level_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(rank, F.lit(len(levels) + 1)).alias("level_no"),
                F.when(rank.isNotNull(), F.col(name)).alias("level_name"),
            )
        )
    return (
        _count_category_pairs(df)
        .select(F.inline(F.array(*level_structs)), "count")
        .groupBy("column_name", "level_no", "level_name")
        .agg(F.sum("count").alias("row_count"))
    )


def count_unresolved_categories(df: DataFrame) -> DataFrame:
    """Return one row counting null layouts and comfort grades before and after cross-filling."""
    flagged = df.withColumns(
        {f"{name}_missing": F.isnull(name) for name in categories.LEVELS}
    )
    filled = categories.cross_fill_categories(categories.normalize_categories(flagged))
    return filled.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(f"{name}_missing").alias(f"{name}_missing")
            for name in categories.LEVELS
        ),
        *(
            F.count_if(F.isnull(name)).alias(f"{name}_unresolved")
            for name in categories.LEVELS
        ),
    )


def cross_tabulate_categories(df: DataFrame) -> DataFrame:
    """Cross-tabulate row counts by layout and comfort grade.

    `agreement` is the fraction of each layout's rows whose grade maps to that layout.
    """
    layouts = create_small_df(
        df.sparkSession, zip(categories.LAYOUT_LEVELS), "compartments string"
    )
    comfort, count = F.col("comfort"), F.col("count")
    pairs = _count_category_pairs(df).filter(comfort.isin(*categories.COMFORT_LEVELS))
    is_match = map_lookup(comfort, categories.COMFORT_TO_LAYOUT) == F.col(
        "compartments"
    )
    return (
        union_all(
            [
                layouts,
                pairs.filter(F.col("compartments").isin(*categories.LAYOUT_LEVELS)),
            ]
        )
        .groupBy("compartments")
        .agg(
            *(
                F.sum(F.when(comfort == grade, count).otherwise(0)).alias(
                    f"comfort_{grade}"
                )
                for grade in categories.COMFORT_LEVELS
            ),
            F.try_divide(
                F.sum(F.when(is_match, count).otherwise(0)), F.sum(count)
            ).alias("agreement"),
        )
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each numeric column pair, excluding nulls pairwise."""
    columns = numeric_columns(df)
    column_pairs = create_small_df(
        df.sparkSession,
        (
            (*first, *second)
            for first, second in itertools.combinations(enumerate(columns), 2)
        ),
        "place_a int, column_a string, place_b int, column_b string",
    )
    value_pairs = (
        df.select(F.array(*columns).alias("values"))
        .select(F.posexplode("values").alias("place_a", "a"), "values")
        .filter(all_not_null("a"))
        .select("place_a", "a", F.posexplode("values").alias("place_b", "b"))
        .filter(F.isnotnull("b") & (F.col("place_a") < F.col("place_b")))
    )
    # The built-in `corr` fails on a constant column when ANSI mode is on.
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    clamped = F.signum(coefficient) * F.least(F.abs(coefficient), F.lit(1.0))
    correlations = value_pairs.groupBy("place_a", "place_b").agg(
        F.count("*").alias("row_count"), F.when(both_vary, clamped).alias("correlation")
    )
    return (
        column_pairs.join(correlations, ["place_a", "place_b"], "left")
        .fillna({"row_count": 0})
        .select("column_a", "column_b", "row_count", "correlation")
    )


def _count_category_pairs(df: DataFrame) -> DataFrame:
    """Count rows per category pair before normalizing, so each raw pair is trimmed only once."""
    return categories.normalize_categories(df.groupBy(*categories.LEVELS).count())
