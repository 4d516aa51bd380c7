import random

import pytest

from rooftally.operators import history
from rooftally.plans import history as jobs
from rooftally.sources.stored_table import StoredTable, store
from rooftally.sources.tables import create_small_df
from tests.support import (
    assert_rows_equal,
    timestamp_at_noon,
    get_query_plan,
    sightings,
    stop_at_commit,
    collect_column,
    week,
)


def make_history_row(offer_id, week_number, loaded=None, **fields):
    loaded_at = timestamp_at_noon(week(week_number if loaded is None else loaded))
    return {
        "id": offer_id,
        "snapshot_date": week(week_number),
        "loaded_at": loaded_at,
        **fields,
    }


def test_website_backfill_uses_nearest_date_and_prefers_earlier_on_ties(
    spark, any_size
):
    rows = [make_history_row("a", n) for n in (0, 1, 3, 4, 9)] + [
        make_history_row("b", 0),
        make_history_row(None, 1),
        {"id": "a"},
    ]
    rows += [
        make_history_row("a", 1, website="z"),
        make_history_row("a", 1, website="early"),
        make_history_row("a", 5, website="late"),
    ]
    filled_df = history.backfill_websites(sightings(spark, rows))
    assert_rows_equal(
        filled_df.select("snapshot_date", "website", "source_date").dropna(),
        [(week(n), "early", week(1)) for n in (0, 1, 3)]
        + [(week(n), "late", week(5)) for n in (4, 9)],
    )
    websites = collect_column(filled_df, "website")
    assert (len(websites), websites.count(None), websites.count("z")) == (
        len(rows),
        3,
        1,
    )


def test_only_price_changes_create_new_versions(spark):
    prices = [(0, 10), (0, 99), (5, 10), (6, 9), (7, None), (8, 10)]
    rows = [
        make_history_row("a", week_number, total_price=price)
        for week_number, price in prices
    ]
    assert_rows_equal(
        history.build_price_versions(sightings(spark, rows)),
        [
            ("a", 1, week(0), week(5), week(6), 10, None),
            ("a", 2, week(6), week(6), week(8), 9, 10),
            ("a", 3, week(8), week(8), None, 10, 9),
        ],
    )


def test_missed_crawl_does_not_count_as_churn(spark):
    ids_by_week = {0: "ab", 2: "ac", 3: "bd"}
    rows = [
        make_history_row(offer_id, week_number)
        for week_number, offer_ids in ids_by_week.items()
        for offer_id in offer_ids * 2
    ]
    expected = [
        (week(0), 2, 2, 0, 0, 0),
        (week(2), 2, 1, 1, 0, 1),
        (week(3), 2, 1, 0, 1, 2),
    ]
    assert_rows_equal(history.compute_offer_churn(sightings(spark, rows)), expected)


def test_merge_is_atomic_and_idempotent(spark, output):
    existing_rows = [
        make_history_row("a", 0, price=1),
        make_history_row("a", 0, price=2),
        make_history_row("a", 1),
        make_history_row(None, 0),
        {"id": "a"},
    ]
    updates_df = sightings(
        spark,
        [make_history_row("a", 0, price=3)] * 2
        + [make_history_row("b", 2), make_history_row(None, 0, price=4)],
    )
    merged_history = jobs.MergedHistory(spark, output)
    merged_history.start_from(sightings(spark, existing_rows))
    with stop_at_commit("merged_history"):
        merged_history.merge(updates_df)
    assert merged_history.table.read().count() == len(existing_rows)

    merged_history.merge(updates_df)
    result_df = merged_history.table.read().select(
        "id", "snapshot_date", "price", "origin"
    )
    unchanged_rows = [
        ("a", week(1), None, "kept"),
        (None, week(0), None, "kept"),
        ("a", None, None, "kept"),
    ]
    assert_rows_equal(
        result_df,
        [
            *unchanged_rows,
            *[("a", week(0), 3, "replaced")] * 2,
            ("b", week(2), None, "inserted"),
        ],
    )
    assert collect_column(StoredTable(spark, f"{output}/unkeyed").read(), "price") == [
        4
    ]

    merged_history.merge(updates_df)
    assert_rows_equal(
        merged_history.table.read().select("id", "snapshot_date", "price"),
        result_df.drop("origin"),
    )


def test_upsert_matches_only_exact_non_null_keys(spark, any_size):
    day = week(0)
    ddl = "id string, snapshot_date date, price int"
    unmatched_keys = [
        ("A", day),
        ("a ", day),
        ("a", week(1)),
        (None, day),
        ("a", None),
        (None, None),
    ]
    unchanged_rows = [(*key, 1, "kept") for key in unmatched_keys * 4] + [
        ("b", day, 1, "inserted")
    ]
    existing_rows = (
        unchanged_rows + [("a", day, 1, "kept")] * 5 + [("", day, None, "inserted")]
    )
    updated_rows = [("a", day, 2)] * 2 + [("", day, 2)]
    new_rows = [("b", week(1), 2), (None, day, 2), ("a", None, 2)] * 2
    existing_df = create_small_df(spark, existing_rows, f"{ddl}, origin string")
    updates_df = create_small_df(spark, updated_rows + new_rows, ddl)

    assert_rows_equal(
        history.redeliver(existing_df, updates_df),
        unchanged_rows
        + [(*row, "replaced") for row in updated_rows]
        + [(*row, "inserted") for row in new_rows],
    )
    assert_rows_equal(
        history.redeliver(existing_df, updates_df.limit(0)), existing_rows
    )
    assert_rows_equal(
        history.redeliver(existing_df.limit(0), updates_df),
        ((*row, "inserted") for row in updated_rows + new_rows),
    )


def test_upsert_reuses_one_broadcast_for_both_joins(spark, output):
    ddl = "id string, snapshot_date date"
    existing_df = create_small_df(
        spark, [("a", week(0), "kept")], f"{ddl}, origin string"
    )
    updates_df = create_small_df(spark, [("a", week(0)), ("b", week(0))], ddl)
    plan = get_query_plan(
        history.redeliver(
            store(existing_df, f"{output}/old"), store(updates_df, f"{output}/new")
        )
    )
    assert (plan.count(") Scan parquet"), plan.count(") BroadcastExchange")) == (3, 1)


@pytest.mark.parametrize("deltas", [1000, 2])
def test_current_offers_handle_late_data_failures_and_replays(
    spark, output, monkeypatch, deltas
):
    monkeypatch.setattr(jobs, "DELTAS_PER_COMPACTION", deltas)
    rows = [make_history_row(f"other {n}", 0) for n in range(20)] + [
        make_history_row(None, 0),
        {"id": "a"},
    ]
    rows += [
        make_history_row("a", 1, total_price=9, title="older"),
        make_history_row("a", 2),
        make_history_row("a", 2, total_price=7),
    ]
    offers = jobs.CurrentOffers(spark, output)
    with stop_at_commit("current_offers", after=2):
        offers.apply_weekly_loads(sightings(spark, rows))
    offers.apply_weekly_loads(sightings(spark, rows))

    folders_before = set(offers.table.folders())
    offers.apply_weekly_loads(
        sightings(spark, [*rows, make_history_row("a", 0, loaded=3, total_price=1)])
    )
    folders_after = set(offers.table.folders())
    assert (
        folders_before < folders_after
        if deltas == 1000
        else len(folders_after) <= deltas
    )
    assert_rows_equal(
        offers.read().filter("id = 'a'"),
        [("a", week(0), week(2), 4, 7, None, None, None)],
    )
    assert offers.read().count() == 21


def test_split_out_of_order_and_duplicate_batches_match_single_load(spark, output):
    rng = random.Random(1)
    rows = [
        make_history_row(
            rng.choice("abcde"),
            rng.randrange(3),
            rng.randrange(2),
            total_price=rng.randrange(9),
        )
        for _ in range(60)
    ]
    full_load, incremental_load = (
        jobs.CurrentOffers(spark, f"{output}/{name}") for name in "12"
    )
    full_load.apply_weekly_loads(sightings(spark, rows))
    for batch in (rows[40:], rows[:1], rows[1:40], rows[:39:-1]):
        incremental_load.apply_weekly_loads(sightings(spark, batch))
    assert_rows_equal(incremental_load.read(), full_load.read())
    assert sum(collect_column(incremental_load.read(), "sightings")) == 60


def test_identical_batches_are_distinguished_by_name(spark, output):
    offers = jobs.CurrentOffers(spark, output)
    for batch_name in ("first", "second", "first"):
        offers.apply_weekly_loads(
            sightings(spark, [make_history_row("a", 0)]), batch_name
        )
    assert collect_column(offers.read(), "sightings") == [2]
