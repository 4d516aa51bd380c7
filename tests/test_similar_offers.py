import itertools
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rooftally.operators import similar_offers
from rooftally.operators.similar_offers import MATCH_COLUMNS, match_similar_offers
from rooftally.queries import history as queries
from tests.support import assert_rows_equal, sightings, table, read_table_rows, week

BASE_APARTMENT = {
    "title": None,
    "snapshot_date": week(0),
    "latitude": 46.0,
    "longitude": 23.0,
    "rooms": 2,
    "floor": None,
    "usable_area": 50,
    "price": 90_000,
    "construction_year": 2020,
    "height_regime": "P+4E",
}


def brute_force_links(rows, agents):
    """Map each complete offer's id to the ids it matches by comparing all pairs."""
    latest_by_id = {}
    agents_by_offer = defaultdict(set)
    units_by_location = defaultdict(set)
    filled_rows = (row | {"floor": row["floor"] or 0} for row in rows)
    required_columns = ("id", "snapshot_date", *MATCH_COLUMNS)
    complete_rows = [
        row for row in filled_rows if None not in map(row.get, required_columns)
    ]
    complete_rows.sort(
        key=lambda row: (week(0) - row["snapshot_date"], *map(row.get, MATCH_COLUMNS))
    )
    for row in complete_rows:
        if row["usable_area"] > 0 and row["price"] > 0:
            latest_by_id.setdefault(row["id"], row)
    for row in latest_by_id.values():
        units_by_location[row["latitude"], row["longitude"]].add(
            (row["rooms"], row["floor"])
        )
        row["words"] = set(re.findall(r"[^\W\d_]+", (row["title"] or "").lower()))
        storeys = re.findall(r"\d+", row["height_regime"] or "")
        row["building"] = row["construction_year"], storeys[:1]
    for offer_id, agent_id in agents:
        agents_by_offer[offer_id] |= {agent_id} - {None}

    def is_within_tolerance(a, b, max_metres, *tolerances):
        lat_diff, lon_diff = (a[axis] - b[axis] for axis in ("latitude", "longitude"))
        return math.hypot(lat_diff * 111_200, lon_diff * 76_600) <= max_metres and all(
            abs(a[name] - b[name]) <= tolerance * min(a[name], b[name])
            for name, tolerance in zip(("usable_area", "price"), tolerances)
        )

    def is_match(a, b):
        has_precise_locations = all(
            len(units_by_location[o["latitude"], o["longitude"]]) < 10 for o in (a, b)
        )
        has_similar_titles = 2 * len(a["words"] & b["words"]) > len(
            a["words"] | b["words"]
        )
        return not agents_by_offer[a["id"]] & agents_by_offer[b["id"]] and (
            (has_precise_locations and is_within_tolerance(a, b, 75, 0.02, 0.08))
            or (
                has_similar_titles
                and a["building"] == b["building"]
                and is_within_tolerance(a, b, 150, 0.05, 0.15)
            )
        )

    links = {offer_id: set() for offer_id in latest_by_id}
    for a, b in itertools.combinations(latest_by_id.values(), 2):
        if a["rooms"] == b["rooms"] and a["floor"] == b["floor"] and is_match(a, b):
            links[a["id"]].add(b["id"])
            links[b["id"]].add(a["id"])
    return links


def assert_groups_match_links(actual_df, links):
    groups = {offer_id: {offer_id} for offer_id in links}
    for offer_id, linked_ids in links.items():
        merged = groups[offer_id].union(*map(groups.get, linked_ids))
        groups |= dict.fromkeys(merged, merged)
    rows = actual_df.collect()
    assert_rows_equal(
        (row[:3] for row in rows),
        ((offer_id, min(ids), len(ids)) for offer_id, ids in groups.items()),
    )
    assert all(row.match_id in (links[row.id] or {None}) for row in rows)


def match(spark, rows, agents=()):
    return match_similar_offers(
        sightings(spark, rows), table(spark, "offer_agents", agents)
    )


def test_groups_match_brute_force_on_full_dataset(spark, data_dir):
    agents = [tuple(row.values()) for row in read_table_rows(data_dir, "offer_agents")]
    links = brute_force_links(read_table_rows(data_dir, "apartment_history"), agents)
    assert any(links.values())
    assert_groups_match_links(queries.match_similar_offers(spark, data_dir), links)


def test_groups_match_brute_force_in_dense_area(spark, any_size, monkeypatch):
    monkeypatch.setattr(similar_offers, "OFFERS_PER_BLOCK", 16)
    rng = random.Random(1)

    def make_offer(index):
        has_precise_location = rng.random() < 0.7
        return BASE_APARTMENT | {
            "id": f"ad {index % 300}",
            "title": rng.choice([None, " ".join(rng.sample("abcdef", 4))]),
            "snapshot_date": rng.choice([week(0), week(1), week(1), None]),
            "latitude": 46 + has_precise_location * rng.uniform(0, 0.002),
            "longitude": 23 + has_precise_location * rng.uniform(0, 0.002),
            "floor": rng.choice([None, 0, 0, rng.randrange(30)]),
            "usable_area": rng.uniform(50, 55),
            "price": rng.uniform(80_000, 110_000),
            "construction_year": rng.choice([None, 1970, 2020]),
        }

    rows = [
        *map(make_offer, range(400)),
        BASE_APARTMENT | {"id": None},
        BASE_APARTMENT | {"id": "free", "price": 0},
    ]
    agents = [
        (f"ad {rng.randrange(320)}", rng.choice([None, 1, 1, 2, 3])) for _ in range(400)
    ]
    links = brute_force_links(rows, agents)
    assert 50 < sum(map(bool, links.values())) < len(links) - 50
    assert_groups_match_links(
        match(spark, rows * 2, [*agents, *agents, (None, 1)]), links
    )


def test_placeholder_location_detection_counts_distinct_apartments_not_offers(spark):
    def make_offers(prefix, latitude, count):
        return [
            BASE_APARTMENT | {"id": f"{prefix} {n:03}", "latitude": latitude}
            for n in range(count)
        ]

    def make_upper_floor_offers(latitude, count):
        return [
            row | {"floor": n + 1}
            for n, row in enumerate(make_offers(f"up {latitude}", latitude, count))
        ]

    rows = [
        *make_offers("nine", 41, 9),
        *make_offers("ten", 42, 10),
        *make_offers("hundred", 43, 100),
    ]
    rows += [
        *make_offers("tower", 44, 2),
        *make_upper_floor_offers(44, 8),
        *make_offers("lost", 45, 2),
        *make_upper_floor_offers(45, 9),
    ]
    groups_df = match(spark, rows).filter("group_size > 1").groupBy("flat_id").count()
    assert_rows_equal(
        groups_df,
        [("nine 000", 9), ("ten 000", 10), ("hundred 000", 100), ("tower 000", 2)],
    )


@pytest.mark.parametrize("agent, group_size", [("id", 3000), ("7", 1)])
def test_near_identical_offers_skip_pairwise_comparison(
    spark, monkeypatch, agent, group_size
):
    original_compare = similar_offers._compare
    role_counts = []

    def compare_spy(members_df, match_rule):
        role_counts.extend(
            members_df.agg(F.count_if("is_probe"), F.count_if("is_target")).first()
        )
        return original_compare(members_df, match_rule)

    monkeypatch.setattr(similar_offers, "_compare", compare_spy)
    history_df = sightings(
        spark,
        (BASE_APARTMENT | {"id": str(n), "price": 90_000 + n} for n in range(3000)),
    )
    agents_df = spark.range(3000).selectExpr(
        "string(id) AS id", f"bigint({agent}) AS agent_id"
    )
    group_sizes_df = (
        match_similar_offers(history_df, agents_df).groupBy("group_size").count()
    )
    assert_rows_equal(group_sizes_df, [(group_size, 3000)])
    assert min(role_counts) == 0
