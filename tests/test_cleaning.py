import numpy as np
import pytest

from rooftally.operators import categories, cleaning, gaps, outliers, plausibility
from rooftally.plans import cleaning as jobs
from rooftally.queries.cleaning import repeated_sigma_clipping
from rooftally.queries.inputs import load_apartments
from rooftally.queries.sql import load_sql
from rooftally.schema import APARTMENT_BLOCK, VILLA
from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import read_table, create_small_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at_noon,
    sightings,
    table,
    read_table_rows,
    collect_column,
    week,
)


def read_output_table(spark, output, name):
    return StoredTable(spark, f"{output}/{name}").read()


def test_basic_cleaning(spark, output):
    rows = [
        {
            "id": " a\n",
            "compartments": " vagon\t",
            "comfort": "lux",
            "height_regime": "2S+P+10E",
        },
        {
            "id": "b",
            "compartments": "circular",
            "comfort": "1\xa0",
            "structure": " ",
            "garages": 1,
        },
        {"id": "c", "compartments": "Decomandat", "title": "Ultracentral"},
        {"id": "d", "title": "Semicentral"},
        {"id": "e", "title": "Andrei Mureşanu"},
        {"id": "f", "title": "Gruia", "construction_year": 1900},
    ]
    clean_df = jobs.clean_basic(sightings(spark, rows), output)
    assert_rows_equal(
        clean_df.filter("id <= 'c'").selectExpr(
            *"id compartments compartments_rank comfort comfort_rank height_regime".split(),
            *"structure garages parking_spots".split(),
        ),
        [
            ("a", "nedecomandat", 4, "lux", 1, 2, None, 0, 0),
            ("b", "circular", 2, None, None, None, "", 1, 0),
            ("c", None, None, None, None, None, None, 0, 0),
        ],
    )
    assert_rows_equal(clean_df.select("id", "building_type").dropna(), [("c", VILLA)])
    assert clean_df.count() == len(rows)


def test_bounds_are_inclusive_and_keep_nulls(spark, output):
    boundary_row = {
        "id": "edge",
        "bathrooms": 6,
        "kitchens": 2,
        "rooms": 15,
        "construction_year": 2021,
    }
    out_of_bounds_rows = [
        {name: value + 1} for name, value in boundary_row.items() if name != "id"
    ]
    df = sightings(spark, [boundary_row, {"id": "missing"}, *out_of_bounds_rows])
    assert_rows_equal(
        jobs.clean_thresholds(df, output).select("id"), [("edge",), ("missing",)]
    )
    assert (
        jobs.clean_thresholds(
            df, output, [plausibility.UpperBound("rooms", 15)]
        ).count()
        == 4
    )


def test_holdout_split_preserves_all_rows(spark, output):
    rows = [
        {"price": 1, "latitude": 1},
        {"price": 1, "longitude": 1},
        {"latitude": 1},
        {},
        {},
    ]
    history_df = sightings(spark, rows)
    holdout_df = jobs.split_holdout(history_df, output)
    assert holdout_df.count() == 4
    combined_df = holdout_df.union(read_output_table(spark, output, "remaining"))
    assert_rows_equal(combined_df, history_df.select(cleaning.CLEANED_COLUMNS))


def test_statistical_cleaning_matches_sql_on_full_history(spark, data_dir, output):
    clean_df = jobs.clean_statistical(load_apartments(spark, data_dir), output)
    input_cte = (
        "WITH input AS (SELECT * EXCLUDE (website, loaded_at) FROM apartment_history)"
    )
    assert_matches_sql(
        clean_df, f"{input_cte} FROM ({load_sql('statistically_clean')})", data_dir
    )
    assert (
        read_output_table(spark, output, "holdout").filter("bathrooms IS NULL").count()
        > 0
    )


def test_medians_include_holdout_rows(spark):
    rows = [
        {"usable_area": area, "price": 1, "latitude": 1} for area in (1, 2, 3, None)
    ]
    clean_df = cleaning.clean_statistically(
        sightings(spark, [*rows, {"usable_area": 10}])
    )
    assert sorted(collect_column(clean_df, "usable_area")) == [1, 2, 2.5, 3]


def test_category_imputation_is_optional(spark):
    pairs = [(None, "lux"), ("vagon\xa0", None), ("other", None), (None, None)]
    rows = [
        {"compartments": a, "comfort": b, "price": 1, "latitude": 1} for a, b in pairs
    ]
    cleaner = cleaning.StatisticalCleaner({}, {})
    history_df = sightings(spark, rows)
    filled_df, unfilled_df = (
        cleaner.clean(history_df, fill).select("compartments", "comfort").dropna("all")
        for fill in (True, False)
    )
    assert_rows_equal(filled_df, [("decomandat", "lux"), ("nedecomandat", "3")])
    assert_rows_equal(unfilled_df, [(None, "lux")])


def test_three_sigma_bound_is_inclusive_and_skips_constant_columns(spark):
    values = [0.3, -0.3, None, *[0.0] * 17]
    df = create_small_df(
        spark, ((v, 0.1, None) for v in values), "a double, same double, none double"
    )
    inliers_df = outliers.drop_outliers(df.repartition(7), df.columns)
    assert_rows_equal(inliers_df, df.dropna(subset="a"))


def test_all_rules_account_for_every_row(spark, data_dir, output):
    history_df = load_apartments(spark, data_dir)
    clean_df = jobs.clean_by_all_rules(
        history_df, read_table(spark, data_dir, "corrections"), output
    )
    removal_reasons = collect_column(
        read_output_table(spark, output, "all_rules/removed"), "removed_by"
    )
    assert set(removal_reasons) == {"sparse_row", "bounds", "outlier"}
    holdout_df = read_output_table(spark, output, "all_rules/holdout")
    assert (
        clean_df.count() + holdout_df.count() + len(removal_reasons)
        == history_df.count()
    )


def test_holdout_and_removed_rows_are_computed_in_one_pass(spark, output):
    complete_row = {
        name: "1" if dtype == "string" else 1
        for name, dtype in sightings(spark, []).dtypes
        if dtype in ("string", "double")
    }
    rows = [complete_row] * 20 + [
        complete_row | {"id": None, "structure": None, "price": 1000, "rooms": None},
        complete_row | {"id": None, "structure": None, "price": None},
        {"structure": " raw "},
        *[complete_row | {"structure": " raw ", "kitchens": 9, "price": None}] * 25,
    ]
    sightings(spark, rows).write.parquet(output)
    history_df = spark.read.parquet(output)
    clean_df, holdout_df, removed_df = cleaning.apply_all_rules(
        history_df, table(spark, "corrections", [])
    )
    assert clean_df.count() == 20
    assert_rows_equal(holdout_df.select("id", "structure"), [(None, "1")])
    assert_rows_equal(
        removed_df.select("id", "structure", "vat", "rooms", "removed_by"),
        [
            (None, "1", "1", None, "outlier"),
            (None, " raw ", None, None, "sparse_row"),
            *[("1", " raw ", "1", 1, "bounds")] * 25,
        ],
    )
    assert set(holdout_df.inputFiles()) == set(removed_df.inputFiles())
    assert set(removed_df.inputFiles()).isdisjoint(history_df.inputFiles())


def test_all_rules_accept_empty_history(spark):
    result = cleaning.apply_all_rules(
        sightings(spark, []), table(spark, "corrections", [])
    )
    assert [df.count() for df in result] == [0, 0, 0]


def test_null_ratio_threshold_is_inclusive(spark):
    rows = [
        [None] * null_count + [1] * (10 - null_count)
        for null_count in (0, 0, 0, 0, 0, 0, 1, 2, 3, 4)
    ]
    df = create_small_df(spark, rows, ", ".join(f"c{i} int" for i in range(10)))
    assert max(collect_column(gaps.drop_sparse_rows(df), "missing_count")) == 3
    assert gaps.drop_sparse_columns(df, gaps.column_gaps(df)).columns == df.columns[1:]
    assert_rows_equal(
        gaps.column_gaps(df.limit(0)), ((name, 0, 0, None, True) for name in df.columns)
    )


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    df = create_small_df(
        spark, ((v, None) for v in ["b", "b", "B", "B", "", None]), "a string, b string"
    )
    assert gaps.fill_modes(df, ["a", "b"]).collect()[-1] == ("B", None)


def test_building_type_is_inferred_from_first_matching_rule(spark):
    cases = {
        ("central penthouse", 1971, None): (APARTMENT_BLOCK, 1),
        ("CENTRU, bloc de apartamente", 1970, None): (VILLA, 2),
        ("semicentral casa/vila, bloc de apartamente", None, None): (
            APARTMENT_BLOCK,
            3,
        ),
        ("penthouse in casa / vila", None, None): (VILLA, 3),
        ("Penthouse", None, None): (APARTMENT_BLOCK, 4),
        (None, None, None): (None, None),
        ("penthouse", 2000, " "): (" ", None),
    }
    df = create_small_df(
        spark, cases, "title string, construction_year double, building_type string"
    )
    assert [row[2:] for row in categories.infer_building_types(df).collect()] == [
        *cases.values()
    ]


def test_latest_non_null_correction_applies_only_to_suspicious_counts(spark, any_size):
    earlier_ts = timestamp_at_noon(week(0))
    later_ts = timestamp_at_noon(week(1))
    corrections = [
        (1, "a", 1, earlier_ts),
        (2, "a", 0, earlier_ts),
        (3, "a", None, later_ts),
        (4, "other", 1, later_ts),
    ]
    rows = [{"id": "a", "balconies": count} for count in (11, 11, 2, None)] + [
        {"balconies": 9}
    ]
    corrected_df = plausibility.correct_balconies(
        sightings(spark, rows), table(spark, "corrections", corrections)
    )
    expected = [(0, 2), (0, 2), (2, None), (None, None), (9, None)]
    assert_rows_equal(corrected_df.select("balconies", "correction_id"), expected)


def clip_with_numpy(rows):
    values = np.array([(row["price"], row["usable_area"]) for row in rows], dtype=float)
    values = values[~np.isnan(values).any(axis=1)]
    pass_stats = []
    while not pass_stats or pass_stats[-1][2]:
        mean = values.mean(axis=0)
        std = values.std(axis=0, ddof=1)
        is_inlier = (abs(values - mean) <= 3 * std).all(axis=1)
        pass_stats.append(
            (
                len(pass_stats) + 1,
                len(values),
                int((~is_inlier).sum()),
                mean[0],
                std[0],
                mean[1],
                std[1],
            )
        )
        values = values[is_inlier]
    return pass_stats


def test_repeated_clipping_matches_numpy_on_full_history(spark, data_dir):
    expected = clip_with_numpy(read_table_rows(data_dir, "apartment_history"))
    assert_rows_equal(repeated_sigma_clipping(spark, data_dir), expected)


def test_repeated_clipping_removes_outliers_masked_by_larger_outliers(spark, output):
    prices = [*range(1000, 1030), 1e5, 1e10, 1e18, None]
    rows = [{"price": price, "usable_area": 50} for price in prices]
    assert_rows_equal(
        jobs.clip_prices_and_areas(sightings(spark, rows), output),
        clip_with_numpy(rows),
    )
    assert (
        sorted(collect_column(read_output_table(spark, output, "clipped"), "price"))
        == prices[:30]
    )


@pytest.mark.parametrize("count, mean", [(0, None), (1, 5)])
def test_clipping_stops_after_one_pass_with_fewer_than_two_rows(
    spark, output, count, mean
):
    df = sightings(spark, [{"price": 5, "usable_area": 5}] * count)
    assert_rows_equal(
        jobs.clip_prices_and_areas(df, output), [(1, count, 0, mean, None, mean, None)]
    )
