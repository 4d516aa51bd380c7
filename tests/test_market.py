import pytest

from rooftally.operators import market, places
from rooftally.queries.market import time_on_market
from rooftally.schema import APARTMENT_BLOCK, VILLA
from tests.support import assert_rows_equal, sightings, collect_column, week


def test_censored_offers_do_not_bias_time_on_market(spark):
    # Eight offers are listed each week, and half of those remaining are delisted after each of
    # their first three weeks. Crawls end in week 11, so offers still online are right-censored.
    lifetimes = [0, 0, 0, 0, 1, 1, 2, 30]
    rows = [
        {"id": f"{start_week} {i}", "snapshot_date": week(start_week + age)}
        for start_week in range(-5, 12)
        for i, lifetime in enumerate(lifetimes)
        for age in range(lifetime + 1)
        if 0 <= start_week + age <= 11
    ]
    survival_df = market.time_on_market(sightings(spark, [*rows, *rows, {}])).orderBy(
        "weeks_online"
    )
    assert collect_column(survival_df, "share_still_online") == pytest.approx(
        [1 / 2, 1 / 4, *[1 / 8] * 4]
    )
    assert market.time_on_market(sightings(spark, [])).isEmpty()


def test_survival_curve_is_non_increasing(spark, data_dir):
    shares = collect_column(
        time_on_market(spark, data_dir).sort("weeks_online"), "share_still_online"
    )
    assert 1 >= shares[0] > shares[-1] >= 0 and shares == sorted(shares, reverse=True)


def test_rollup_distinguishes_null_rooms_from_subtotal(spark):
    offer = {"usable_area": 1, "website": "https://site.example/sale/Town/Old/flat"}
    rows = [
        offer | {"id": "a", "total_price": 1},
        offer | {"id": "a", "total_price": 10, "snapshot_date": week(0)},
        offer | {"id": "b", "total_price": 30, "rooms": 2},
        offer
        | {
            "id": "c",
            "total_price": 99,
            "website": "https://site.example/sale/town/flat",
        },
    ]
    assert_rows_equal(
        market.district_price_rollup(sightings(spark, rows)),
        [
            (3, "town", "old", None, 1, 10, 10),
            (3, "town", "old", 2, 1, 30, 30),
            (2, "town", "old", None, 2, 20, 20),
            (1, "town", None, None, 2, 20, 20),
            (0, None, None, None, 2, 20, 20),
        ],
    )


def test_diagonally_adjacent_villa_cells_form_one_zone(spark):
    villa_coords = [(0.5, -0.5), (-0.5, 0.5), (1.5, -1.5), (3.5, -1.5), (2.5, -1.5)]
    offers = [(f" {VILLA}", *coords) for coords in villa_coords] + [
        (APARTMENT_BLOCK, *villa_coords[-1])
    ] * 4
    offers += [(APARTMENT_BLOCK, *villa_coords[0])] * 3
    rows = [
        {"id": str(i), "building_type": building_type, "latitude": y, "longitude": x}
        for i, (building_type, y, x) in enumerate(offers)
    ]
    expected_zone = [
        (*cell, 1, -1, 0, 3) for cell in [(0, -1, 4), (-1, 0, 1), (1, -2, 1)]
    ]
    zones_df = places.find_villa_zones(sightings(spark, rows * 2), cells_per_degree=1)
    assert_rows_equal(zones_df, [*expected_zone, (3, -2, 1, 1, 3, -2, 1)])
