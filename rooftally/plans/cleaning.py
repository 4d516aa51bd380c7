"""Jobs that clean listing observations and write the results. Each returns its main table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.operators import cleaning, gaps, houses
from rooftally.operators.cleaning import CLEANED_COLUMNS, CleaningResult, is_held_out
from rooftally.operators.outliers import clip_until_converged
from rooftally.operators.plausibility import BOUNDS, UpperBound, is_plausible
from rooftally.schema import HOUSE
from rooftally.session import run_concurrently
from rooftally.sources.scratch import materialize
from rooftally.sources.stored_table import store
from rooftally.sources.tables import create_small_df

CLIPPING_LOG_SCHEMA = (
    "round_no int, rows_in bigint, rows_removed bigint, "
    "price_mean double, price_sd double, area_mean double, area_sd double"
)


def clean_basic(sightings: DataFrame, output: str) -> DataFrame:
    return store(
        cleaning.apply_basic_cleaning(sightings.select(CLEANED_COLUMNS)),
        f"{output}/tidy",
    )


def clean_thresholds(
    sightings: DataFrame, output: str, bounds: Sequence[UpperBound] = BOUNDS
) -> DataFrame:
    plausible_df = sightings.select(CLEANED_COLUMNS).filter(is_plausible(bounds))
    return store(plausible_df, f"{output}/plausible")


def split_holdout(sightings: DataFrame, output: str) -> DataFrame:
    """Write rows missing a price or position to `holdout`, and the rest to `remaining`."""
    df = sightings.select(CLEANED_COLUMNS)
    holdout_df, _ = run_concurrently(
        df.sparkSession,
        lambda: store(df.filter(is_held_out()), f"{output}/holdout"),
        lambda: store(df.filter(~is_held_out()), f"{output}/remaining"),
    )
    return holdout_df


def clean_statistical(sightings: DataFrame, output: str) -> DataFrame:
    """Write imputed rows without outliers to `clean`, and unimputed held-out rows to `holdout`.

    The input is scanned four times, so it is first materialized in columnar format. No other copy
    of it is made.
    """
    df = materialize(sightings.select(CLEANED_COLUMNS))
    clean_df, _ = run_concurrently(
        df.sparkSession,
        lambda: store(
            cleaning.clean_statistically(df, is_stored=True), f"{output}/clean"
        ),
        lambda: store(df.filter(is_held_out()), f"{output}/holdout"),
    )
    return clean_df


def clean_by_all_rules(
    sightings: DataFrame, corrections: DataFrame, output: str
) -> DataFrame:
    """Write each input row to one of `clean`, `holdout` or `removed` under `all_rules`."""
    return _store_cleaning_result(
        cleaning.apply_all_rules(sightings, corrections), f"{output}/all_rules"
    )


def clean_houses(
    sightings: DataFrame, output: str, bounds: Sequence[UpperBound] = BOUNDS
) -> DataFrame:
    """Write each house observation to one of `clean`, `holdout` or `removed` under `houses`."""
    result = houses.clean_houses(sightings.select(HOUSE.columns), bounds)
    return _store_cleaning_result(result, f"{output}/houses")


def drop_sparse_rows_and_columns(
    sightings: DataFrame, output: str, max_missing_share: float = gaps.MAX_MISSING_SHARE
) -> DataFrame:
    """Drop sparse rows, then sparse columns, and write the result. Return the column report."""
    df = gaps.drop_sparse_rows(
        sightings.select(CLEANED_COLUMNS), max_missing_share
    ).drop("missing_count")
    report = store(gaps.column_gaps(df, max_missing_share), f"{output}/column_gaps")
    store(gaps.drop_sparse_columns(df, report), f"{output}/dense")
    return report


def clip_prices_and_areas(sightings: DataFrame, output: str) -> DataFrame:
    """Write the rows left by iterative three-sigma clipping. Return one log row per iteration."""
    clipped_df, iterations = clip_until_converged(sightings, ["price", "usable_area"])
    store(clipped_df, f"{output}/clipped")
    log_rows = (
        (round_no, rows_in, rows_removed, *stats["price"], *stats["usable_area"])
        for round_no, (rows_in, rows_removed, stats) in enumerate(iterations, start=1)
    )
    return create_small_df(sightings.sparkSession, log_rows, CLIPPING_LOG_SCHEMA)


def _store_cleaning_result(result: CleaningResult, output_dir: str) -> DataFrame:
    store(result.removed, f"{output_dir}/removed")
    store(result.holdout, f"{output_dir}/holdout")
    return store(result.clean, f"{output_dir}/clean")
