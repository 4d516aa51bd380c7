import random
from collections import Counter

import pytest

from rooftally.operators import change_feed
from rooftally.operators.change_feed import compute_weekly_changes
from rooftally.plans.history import ChangeFeed
from rooftally.schema import DataError
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal, sightings, week

PRICES_SCHEMA = "id string, snapshot_date date, price double"

# Week 2 has no crawl, and the week 4 snapshot is identical to week 3.
PRICES_BY_DATE = {
    week(0): [("a", 100)] * 5 + [("b", 50), (None, 1)],
    week(1, days=1): [("a", 100)] * 2 + [("b", None), ("c", 7)],
    week(3): [("a", 100)] * 2 + [("A", 100)],
    week(4): [("a", 100)] * 2 + [("A", 100)],
    None: [("undated", 1)],
}
EXPECTED_CHANGES = [
    (week(0), "a", 100, 5, "listed"),
    (week(0), "b", 50, 1, "listed"),
    (week(0), None, 1, 1, None),
    (week(1), "a", 100, -3, "edited"),
    (week(1), "b", 50, -1, "edited"),
    (week(1), "b", None, 1, "edited"),
    (week(1), "c", 7, 1, "listed"),
    (week(1), None, 1, -1, None),
    (week(3), "A", 100, 1, "listed"),
    (week(3), "b", None, -1, "delisted"),
    (week(3), "c", 7, -1, "delisted"),
]


def history(spark, days):
    rows = (
        {"snapshot_date": day, "id": o, "price": p}
        for day in days
        for o, p in PRICES_BY_DATE[day]
    )
    return sightings(spark, rows)


def test_changes_count_duplicates_and_handle_missed_crawl(spark, any_size):
    df = history(spark, PRICES_BY_DATE).select("id", "snapshot_date", "price")
    assert_rows_equal(compute_weekly_changes(df), EXPECTED_CHANGES)
    assert_rows_equal(compute_weekly_changes(df.limit(0)), [])


@pytest.mark.parametrize("span", [1, 3, change_feed.WEEKS_PER_SPAN])
def test_changes_match_naive_diff_of_consecutive_snapshots(spark, monkeypatch, span):
    monkeypatch.setattr(change_feed, "WEEKS_PER_SPAN", span)
    rng = random.Random(5)
    days = [week(n) for n in range(30) if n % 7 != 3]
    offer_ids = [None, "", "a", "A", "a ", *"bcdefg"]
    prices = [None, 0.0, -0.0, 7.5]
    rows = [
        (rng.choice(offer_ids), day, rng.choice(prices))
        for day in days
        for _ in range(20)
    ]
    rows += [("lasting", day, 1.0) for day in days * 3]

    expected, previous = [], Counter()
    for day in days:
        current = Counter(
            (offer_id, price)
            for offer_id, snapshot_date, price in rows
            if snapshot_date == day
        )
        previous_ids, current_ids = (
            {offer_id for offer_id, _ in snapshot} for snapshot in (previous, current)
        )
        for offer_id, price in previous | current:
            change_type = (
                "listed"
                if offer_id not in previous_ids
                else "edited" if offer_id in current_ids else "delisted"
            )
            if delta := current[offer_id, price] - previous[offer_id, price]:
                expected.append(
                    (
                        day,
                        offer_id,
                        price,
                        delta,
                        None if offer_id is None else change_type,
                    )
                )
        previous = current
    assert_rows_equal(
        compute_weekly_changes(
            create_small_df(spark, rows, PRICES_SCHEMA).repartition(3)
        ),
        expected,
    )


def test_unchanged_rows_are_grouped_per_span_not_per_week(spark, monkeypatch):
    df_class, group_counts = type(spark.range(0)), []
    original_group_by = df_class.groupBy

    def spy_group_by(df, *keys):
        group_counts.append(df.select(*keys).distinct().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    rows = [
        (f"offer {n}", week(week_number), 1.0)
        for n in range(20)
        for week_number in range(32)
    ]
    assert (
        compute_weekly_changes(create_small_df(spark, rows, PRICES_SCHEMA)).count()
        == 20
    )
    assert 0 < max(group_counts) < len(rows) / 4


def test_incremental_feed_reconstructs_every_snapshot(spark, output, monkeypatch):
    monkeypatch.setattr(change_feed, "COPIES_PER_BUNDLE", 2)
    first_date, second_date, *later_dates, _ = PRICES_BY_DATE
    feed = ChangeFeed(spark, output)
    for days in ([first_date], [second_date], [None], [second_date, *later_dates]):
        feed.extend(history(spark, days))
    stored_df = feed.table.read().select(
        "week_start", "id", "price", "delta", "change_type"
    )
    assert_rows_equal(stored_df, EXPECTED_CHANGES)

    for as_of_date, crawl_date in [
        (first_date, first_date),
        (week(2), second_date),
        (week(9), week(4)),
    ]:
        assert_rows_equal(
            ChangeFeed(spark, output).snapshot(as_of_date).select("id", "price"),
            PRICES_BY_DATE[crawl_date],
        )
    assert_rows_equal(feed.snapshot(week(-1)), [])
    with pytest.raises(DataError):
        feed.extend(history(spark, [second_date]))
