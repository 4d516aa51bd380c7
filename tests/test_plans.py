"""Check query plans for predicate pushdown and redundant recomputation."""

import re

import pytest

from rooftally.operators import joins
from rooftally.queries.catalog import get_all_queries
from rooftally.queries.shortlists import shortlist_top10
from rooftally.queries.sql import get_query_sql
from tests.support import (
    assert_matches_sql,
    timestamp_at_noon,
    get_query_plan,
    sightings,
    collect_column,
    week,
    write_tables,
)
from tests.test_shortlist import QUALIFYING_APARTMENT

NUMERIC_VALUES = {
    "bathrooms": 3,
    "rooms": 3,
    "balconies": 3,
    "usable_area": 80,
    "total_price": 80_000,
}


@pytest.fixture(scope="module")
def tables_with_nan(spark, tmp_path_factory):
    valid_row = (
        QUALIFYING_APARTMENT
        | NUMERIC_VALUES
        | {"id": "numbers", "snapshot_date": week(0)}
    )
    nan_row = (
        valid_row | dict.fromkeys(NUMERIC_VALUES, float("nan")) | {"id": "missing"}
    )
    return write_tables(
        spark,
        tmp_path_factory.mktemp("nan"),
        apartment_history=sightings(spark, [valid_row, nan_row]),
        corrections=[
            (1, "numbers", None, timestamp_at_noon(week(0))),
            (2, "missing", None, timestamp_at_noon(week(0))),
        ],
    )


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("filter_compare", "GreaterThan(bathrooms,2.0)"),
        ("filter_ids", "GreaterThan(balconies,2.0)"),
        ("flagged_offer_rows", "GreaterThan(balconies,2.0)"),
        ("priciest_with_ties", "GreaterThanOrEqual(total_price,80000.0)"),
        ("top_n_with_ties", "GreaterThanOrEqual(usable_area,80.0)"),
        ("weekly_shortlists", "LessThan(total_price,100000.0)"),
    ],
)
def test_numeric_filters_are_pushed_down_and_treat_nan_as_null(
    spark, tables_with_nan, name, pushed
):
    result = get_all_queries()[name](spark, tables_with_nan)
    assert re.search(rf"PushedFilters: .*{re.escape(pushed)}", get_query_plan(result))
    assert collect_column(result, "id") == ["numbers"]


def test_shortlist_does_not_reparse_records_when_links_exceed_broadcast_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    shortlist_df = shortlist_top10(spark, data_dir)
    assert "record_text" not in get_query_plan(shortlist_df)
    assert_matches_sql(shortlist_df, get_query_sql(shortlist_top10), data_dir)
