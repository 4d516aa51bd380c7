import random

from rooftally.operators.buyers import buyer_shortlists
from rooftally.operators.shortlist import (
    BuyerRules,
    join_live_links,
    rank_offers,
    filter_eligible_offers,
)
from rooftally.queries.inputs import LATEST_CRAWL_DATE, load_apartments
from rooftally.queries.sql import load_sql
from rooftally.sources.tables import read_table, create_small_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    sightings,
    collect_column,
    write_tables,
)

QUALIFYING_APARTMENT = {
    "usable_area": 80,
    "construction_year": 2011,
    "parking_spots": 0,
    "total_price": 80_000,
    "height_regime": "P+4E",
    "floor": 5,
    "website": "/city/Baciu",
}


def test_rules_reject_boundary_and_null_values(spark):
    boundary_values = {
        "usable_area": 60,
        "construction_year": 2010,
        "total_price": 100_000,
        "floor": 1,
    }
    overrides = [
        *boundary_values.items(),
        *dict.fromkeys(QUALIFYING_APARTMENT).items(),
        ("website", "/baciu/"),
    ]
    df = sightings(
        spark,
        [
            QUALIFYING_APARTMENT | {"id": "fits"},
            *(QUALIFYING_APARTMENT | dict([item]) for item in overrides),
        ],
    )
    assert collect_column(df.filter(BuyerRules().are_met()), "id") == ["fits"]
    unrestricted_rules = BuyerRules(None, None, False, None, None, ())
    assert df.filter(unrestricted_rules.are_met()).count() == len(overrides) + 1


def test_offline_offers_are_kept_with_null_link(spark, any_size):
    snapshot_df = sightings(
        spark, [{"id": offer_id, "website": "old"} for offer_id in ("a", "b", None) * 2]
    )
    links_df = create_small_df(
        spark, [("a", "1"), ("a", "2"), (None, "3")], "id string, website string"
    )
    joined_df = join_live_links(snapshot_df, links_df).select("id", "website")
    assert_rows_equal(joined_df, [("a", "1"), ("a", "2"), ("b", None), (None, None)])


def test_only_live_offers_are_ranked_once_per_link(spark, any_size):
    rows = [
        QUALIFYING_APARTMENT | {"id": "a"},
        QUALIFYING_APARTMENT
        | {"id": "a", "website": "differs only in its old address"},
        QUALIFYING_APARTMENT
        | {"id": "a", "title": "differs in a column that is not shown"},
        QUALIFYING_APARTMENT | {"id": "b", "usable_area": None, "built_area": 100},
        QUALIFYING_APARTMENT | {"id": "offline"},
    ]
    links = [("a", "/1"), ("b", "/3"), ("b", "/2"), ("b", "/sopor"), (None, "/4")]
    links = create_small_df(spark, links, "id string, website string")
    offers_df = filter_eligible_offers(sightings(spark, rows), links, BuyerRules())
    expected = [
        (1, "b", 800, "/2"),
        (2, "b", 800, "/3"),
        (3, "a", 1000, "/1"),
        (4, "a", 1000, "/1"),
    ]
    for top_n in (None, 3):
        ranked_df = rank_offers(offers_df, top_n).select(
            "rank_no", "id", "price_per_sqm", "website"
        )
        assert_rows_equal(ranked_df, expected[:top_n])


def test_buyer_shortlists_match_brute_force_sql(spark, tmp_path, any_size):
    choice = random.Random(1).choice
    rows = [
        {
            "id": choice(["hot", f"offer {n}", choice([None, f"offer {n - 1}"])]),
            "snapshot_date": LATEST_CRAWL_DATE,
            "usable_area": choice([None, 0, 50, 60, 61, 200]),
            "built_area": choice([None, 70]),
            "construction_year": choice([None, 1900, 2010, 2011]),
            "total_price": choice([None, -1, 50_000, 74_999, 75_000, 900_000]),
            "parking_spots": choice([None, 0]),
            "height_regime": choice([None, "P+4E"]),
            "floor": choice([1, 4]),
            "website": choice([None, "/a.b", "/axb"]),
        }
        for n in range(3000)
    ]
    rule_options = (
        [None, 10, 60],
        [None, 1800, 2010],
        [None, 0, 75_000, 1e9],
        [None, 3],
        [True, False],
    )
    keyword_options = [None, [], [None], ["a.b", None], [""]]
    buyers = [
        (buyer_id, *map(choice, rule_options), choice(keyword_options))
        for buyer_id in range(60)
    ]
    data_dir = write_tables(
        spark, tmp_path, apartment_history=sightings(spark, rows), buyer_rules=buyers
    )
    shortlists_df = buyer_shortlists(
        load_apartments(spark, data_dir), read_table(spark, data_dir, "buyer_rules")
    )
    assert_matches_sql(shortlists_df, load_sql("buyer_shortlists"), data_dir)
