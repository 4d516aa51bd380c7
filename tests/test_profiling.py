import itertools

import pandas as pd
import pytest

from rooftally.operators import estimates, plausibility, profiling, shortlist
from rooftally.queries import profiling as queries
from rooftally.queries.history import approx_distinct_offers
from rooftally.queries.sql import load_sql
from rooftally.queries.steps.inspection import profile_table
from rooftally.schema import APARTMENT
from rooftally.sources.tables import create_small_df
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_query_plan,
    sightings,
    collect_column,
    week,
)


def read_pandas_table(data_dir, table_name="apartment_history"):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def test_column_profiles_match_pandas(spark, data_dir):
    profiles = queries.column_profile(spark, data_dir).collect()
    assert {profile.data_type for profile in profiles} == {
        "string",
        "double",
        "date",
        "timestamp",
    }
    for table_name in ("apartment_history", "house_history"):
        pdf = read_pandas_table(data_dir, table_name)
        table_profiles = [
            profile for profile in profiles if profile.table_name == table_name
        ]
        assert [
            (profile.column_no, profile.column_name) for profile in table_profiles
        ] == [*enumerate(pdf, start=1)]
        for profile in table_profiles:
            column = pdf[profile.column_name]
            assert (profile.row_count, profile.null_count) == (
                len(pdf),
                column.isna().sum(),
            )
            assert profile.sample_value == str(column.dropna().min())


def test_profile_counts_nulls_in_merged_files(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        pdf = connection.sql(load_sql("apartment_file_rows")).df()[APARTMENT.columns]
    result = profile_table(spark, data_dir).select(
        "column_name", "row_count", "null_count"
    )
    assert_rows_equal(
        result, ((name, len(pdf), int(pdf[name].isna().sum())) for name in pdf)
    )


def test_blank_strings_are_not_null_and_all_null_column_has_no_sample(spark):
    df = create_small_df(
        spark, [("", None), (None, None), (" ", None)], "text string, number double"
    )
    expected = [("text", 1, "string", 3, 1, ""), ("number", 2, "double", 3, 3, None)]
    assert_rows_equal(profiling.profile_columns(df), expected)


def test_correlations_match_pandas(spark, data_dir):
    numeric_pdf = read_pandas_table(data_dir).select_dtypes(float)
    expected = (
        (a, b, len(numeric_pdf[[a, b]].dropna()), numeric_pdf[a].corr(numeric_pdf[b]))
        for a, b in itertools.combinations(numeric_pdf, 2)
    )
    assert_rows_equal(queries.numeric_correlations(spark, data_dir), expected)


def test_correlation_is_null_without_variance_in_pairwise_complete_rows(spark):
    rows = [(1, 0.1, 3, None), (2, 0.1, 2, None), (3, 0.1, 1, None), (None, 7, None, 1)]
    df = create_small_df(spark, rows, "a double, b double, c double, d double")
    expected = [
        ("a", "c", 3, -1),
        ("a", "d", 0, None),
        ("b", "d", 1, None),
        ("c", "d", 0, None),
    ]
    assert_rows_equal(
        profiling.compute_correlations(df),
        [*expected, ("a", "b", 3, None), ("b", "c", 3, None)],
    )


def test_reports_return_zero_counts_for_empty_table(spark):
    empty_df = sightings(spark, [])
    assert (
        collect_column(profiling.summarize_numbers(empty_df), "null_count") == [0] * 15
    )
    assert (
        collect_column(profiling.cross_tabulate_categories(empty_df), "comfort_lux")
        == [0] * 3
    )
    assert (
        collect_column(plausibility.build_bounds_funnel(empty_df), "rows_in") == [0] * 4
    )
    assert (
        collect_column(
            shortlist.build_rule_funnel(empty_df, shortlist.BuyerRules()), "rows_left"
        )
        == [0] * 6
    )
    assert_rows_equal(profiling.count_unresolved_categories(empty_df), [(0,) * 5])


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_query_plan(queries.category_counts(spark, data_dir))
    assert "ReadSchema: struct<compartments:string,comfort:string>" in plan


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    tables = {
        name: read_pandas_table(data_dir, name)
        for name in ("apartment_history", "house_history")
    }
    rows = queries.approx_numeric_quartiles(spark, data_dir).collect()
    assert len(rows) == 3 * sum(
        pdf.select_dtypes(float).shape[1] for pdf in tables.values()
    )
    for name, column, probability, count, estimate in rows:
        values = tables[name][column].dropna()
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (probability + 0.001) * count + 1
        assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_approx_distinct_offers_are_within_five_percent(spark, data_dir):
    pdf = read_pandas_table(data_dir).dropna(subset=["id", "snapshot_date"])
    weeks = pd.to_datetime(pdf.snapshot_date).dt.to_period("W-MON").dt.start_time
    rows = approx_distinct_offers(spark, data_dir).collect()
    assert len(rows) == weeks.nunique()
    for week_start, row_count, *approx_counts in rows:
        age_days = (pd.Timestamp(week_start) - weeks).dt.days
        exact_counts = [
            pdf.id[age_days.between(0, days)].nunique()
            for days in (0, 21, age_days.max())
        ]
        assert row_count == (age_days == 0).sum()
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_quartiles_handle_small_and_all_null_columns(spark):
    df = create_small_df(
        spark, ((v, None) for v in [1, 2, 2, 3, 1e300, None]), "a double, b double"
    )
    result = estimates.estimate_quantiles(df).drop("probability")
    assert_rows_equal(
        result, [("a", 5, 2), ("a", 5, 2), ("a", 5, 3), *[("b", 0, None)] * 3]
    )


def test_four_week_window_uses_calendar_weeks(spark):
    ids_by_week = {0: ["a", "a", "", None], 3: ["a", "b"], 4: ["c"]}
    rows = [
        {"id": offer_id, "snapshot_date": week(n, 1)}
        for n in ids_by_week
        for offer_id in ids_by_week[n]
    ]
    result = estimates.estimate_distinct_offers(
        sightings(spark, [*rows, {"id": "undated"}])
    )
    assert_rows_equal(
        result, [(week(0), 3, 2, 2, 2), (week(3), 2, 2, 3, 3), (week(4), 1, 1, 3, 4)]
    )
