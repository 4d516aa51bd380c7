"""Test individual steps on three input rows against hand-computed results."""

import datetime as dt

import pytest

from rooftally.queries.steps import cleaning, inspection, values
from rooftally.schema import APARTMENT
from tests.support import assert_rows_equal, timestamp_at_noon, sightings, write_tables

DAY = dt.date(2020, 9, 29)
SAMPLE_APARTMENT = {
    "id": "XA",
    "snapshot_date": DAY,
    "title": " ŞARM \t în\nCentru ",
    "compartments": "semidecomandat",
    "height_regime": "2S+P+10E",
    "rooms": 2,
    "vat": "TVA",
    "website": "https://site.example/sale/Baciu/floresti/http://flat-XA",
}
SPARSE_APARTMENT = {
    "compartments": "vagon",
    "height_regime": "P",
    "vat": "Fara TVA",
    "rooms": float("nan"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    history_df = sightings(
        spark,
        [
            SAMPLE_APARTMENT,
            SAMPLE_APARTMENT | {"loaded_at": timestamp_at_noon(DAY)},
            SPARSE_APARTMENT,
        ],
    )
    captures = [(7, DAY, timestamp_at_noon(DAY), "/flat-XA", "<p>")]
    tables = {"apartment_history": history_df, "offer_pages": captures}
    return write_tables(spark, tmp_path_factory.mktemp("steps"), **tables)


@pytest.mark.parametrize(
    "step, columns, of_flat, of_bare",
    [
        (values.lowercase, ["lower_title"], [" şarm \t în\ncentru "], [None]),
        (values.regex_replace, ["one_line"], ["ŞARM în Centru"], [None]),
        (values.regex_detect, ["in_baciu", "in_floresti"], [False, True], [None, None]),
        (
            values.strip_prefix,
            ["path"],
            ["/sale/Baciu/floresti/http://flat-XA"],
            [None],
        ),
        (values.conditional, ["vat_rate"], [0.19], [0.0]),
        (values.stamp_date, ["age_days"], [2], [None]),
    ],
)
def test_value_steps(spark, folder, step, columns, of_flat, of_bare):
    assert_rows_equal(step(spark, folder).select(columns), [of_flat, of_flat, of_bare])


def test_regex_all_extracts_every_number_from_height_regime(spark, folder):
    numbers_df = values.regex_all(spark, folder).select("place", "number")
    assert_rows_equal(numbers_df, [(0, "2"), (1, "10")] * 2)


def test_drops_selects_and_renames_columns(spark, folder):
    remaining_columns = cleaning.drop_columns(spark, folder).columns
    assert [name for name in APARTMENT.columns if name not in remaining_columns] == [
        "website"
    ]
    numeric_df = inspection.select_by_type(spark, folder)
    assert [data_type for _, data_type in numeric_df.dtypes] == ["double"] * 15
    assert_rows_equal(numeric_df.select("rooms"), [(2,), (2,), (None,)])
    renamed_df = values.rename_column(spark, folder).select("snapshot_date", "website")
    assert_rows_equal(renamed_df, [(DAY, "/flat-XA")])


def test_deduplicates_rows_and_counts_missing_values_and_categories(spark, folder):
    assert_rows_equal(
        inspection.distinct_rows(spark, folder).select("id"), [("XA",), (None,)]
    )
    missing_counts_df = inspection.count_missing(spark, folder).select(
        "id", "vat", "rooms", "price"
    )
    assert_rows_equal(missing_counts_df, [(1, 0, 1, 3)])
    category_counts_df = inspection.count_by_category(spark, folder)
    assert_rows_equal(
        category_counts_df, [("semidecomandat", 3, 2), ("vagon", None, 1)]
    )
