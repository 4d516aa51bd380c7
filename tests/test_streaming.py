"""Run each streaming job on batched input, interrupting and restarting it during the second batch."""

import pytest

from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import read_table_stream
from rooftally.streaming import job as jobs
from rooftally.streaming.captures import CrawlProgress, OfferPrices, crawl_events
from rooftally.streaming.sightings import ListingSpells, ShortlistAlerts, WeeklyTotals
from tests.small_site import make_offer_page, make_result_page
from tests.support import (
    assert_rows_equal,
    timestamp_at_noon,
    sightings,
    stop_at_commit,
    table,
    week,
    write_tables,
)
from tests.test_shortlist import QUALIFYING_APARTMENT


@pytest.fixture
def follow(spark, tmp_path, output):
    def run(job_type, failing_table, batches, combine=lambda stream: stream):
        for batch_index, tables in enumerate(batches):
            data_dir = write_tables(spark, tmp_path, **tables)
            stream = combine(
                *(read_table_stream(spark, data_dir, name) for name in tables)
            )
            if batch_index == 1:
                with stop_at_commit(failing_table):
                    job_type(spark, output).catch_up(stream)
            job_type(spark, output).catch_up(stream)
        return job_type(spark, output).read()

    return run


def make_history_batches(spark, *batches):
    return [{"apartment_history": sightings(spark, rows)} for rows in batches]


def test_weekly_totals_count_duplicate_rows_once(spark, follow):
    row = {"id": "a", "snapshot_date": week(0), "total_price": 10, "floor": 0.0}
    first_batch = [row, row, {"id": "undated"}, {"snapshot_date": week(5)}]
    late_batch = [
        row | {"loaded_at": timestamp_at_noon(week(9)), "floor": -0.0},
        row | {"total_price": 20},
    ]
    totals_df = follow(
        WeeklyTotals, "totals", make_history_batches(spark, first_batch, late_batch)
    )
    assert_rows_equal(totals_df, [(week(0), 2, 1, 15), (week(5), 1, 0, None)])


def test_late_row_merges_two_listing_spells(spark, follow):
    def make_rows(*days):
        return [{"id": "a", "snapshot_date": day} for day in days]

    first_batch = make_rows(week(0), week(8), week(12), week(14, 1), None)
    spells_df = follow(
        ListingSpells,
        "spells",
        make_history_batches(spark, first_batch, make_rows(week(10), week(12)), []),
    )
    expected = [
        (week(0), week(0), 0, 1),
        (week(8), week(12), 28, 3),
        (week(14, 1), week(14, 1), 0, 1),
    ]
    assert_rows_equal(spells_df.drop("id"), expected)


@pytest.mark.parametrize("stopped_at", ["alerts", "lows"])
def test_emits_alerts_only_for_new_lowest_prices(spark, follow, stopped_at):
    def make_rows(*price_events):
        return [
            QUALIFYING_APARTMENT
            | {
                "id": "a",
                "loaded_at": timestamp_at_noon(week(0), minutes),
                "total_price": price,
            }
            for minutes, price in price_events
        ]

    first_batch = make_rows(
        (0, 200_000), (1, 90), (1, 95), (2, 90), (70, 99), (71, 92), (72, 80)
    )
    alerts_df = follow(
        ShortlistAlerts,
        stopped_at,
        make_history_batches(
            spark, first_batch, make_rows((80, 85), (81, 80), (82, 70))
        ),
    )
    expected = [(1, 90, None), (72, 80, 90), (82, 70, 80)]
    assert_rows_equal(
        alerts_df,
        (
            ("a", timestamp_at_noon(week(0), minutes), *prices)
            for minutes, *prices in expected
        ),
    )


def test_replaying_a_batch_is_idempotent(spark, output):
    job = ListingSpells(spark, output)
    batch_df = sightings(spark, [{"id": "a", "snapshot_date": week(0)}])
    job.apply(batch_df, 0)
    folders = job.result.folders()
    job.apply(batch_df, 0)
    assert job.result.folders() == folders


def test_late_retry_updates_previous_price_of_next_crawl(follow):
    def make_capture(capture_id, week_number, *prices):
        return (
            capture_id,
            week(week_number),
            timestamp_at_noon(week(week_number)),
            "/XA",
            make_offer_page("XA", prices=prices),
        )

    first_batch = [
        make_capture(1, 0, 100, 120),
        make_capture(2, 2, 90),
        make_capture(3, 1, "on request"),
    ]
    batches = [
        {"offer_pages": first_batch},
        {"offer_pages": [first_batch[1], make_capture(4, 0, 80)]},
    ]
    expected = [("XA", week(0), 80, 2, None, False), ("XA", week(2), 90, 1, 80, False)]
    assert_rows_equal(follow(OfferPrices, "prices", batches), expected)


def test_compares_prices_across_missed_crawls_and_failure_after_result_commit(follow):
    def make_crawl(week_number, **prices):
        pages = (
            make_offer_page(offer_id, prices=[price])
            for offer_id, price in prices.items()
        )
        return [
            (
                week_number,
                week(week_number),
                timestamp_at_noon(week(week_number)),
                "/",
                html,
            )
            for html in pages
        ]

    crawls = [
        make_crawl(0, XA=100, XB=50, XC=7),
        make_crawl(3, XA=90, XB=60),
        make_crawl(2, XA=80, XC=6, XD=1),
    ]
    expected = [
        ("XA", week(0), 100, 1, None, False),
        ("XA", week(2), 80, 1, 100, True),
        ("XA", week(3), 90, 1, 80, False),
        ("XB", week(0), 50, 1, None, False),
        ("XB", week(3), 60, 1, 50, False),
        ("XC", week(0), 7, 1, None, False),
        ("XC", week(2), 6, 1, 7, True),
        ("XD", week(2), 1, 1, None, False),
    ]
    batches = [{"offer_pages": pages} for pages in crawls]
    assert_rows_equal(follow(OfferPrices, "latest", batches), expected)


@pytest.mark.parametrize("job_type", [ShortlistAlerts, OfferPrices])
def test_state_read_per_batch_stays_constant(spark, output, monkeypatch, job_type):
    def make_batch(batch_id):
        offer_ids = [f"X{n}" for n in range(1000)]
        price = 90_000 - batch_id
        day = week(batch_id)
        if job_type is ShortlistAlerts:
            row = QUALIFYING_APARTMENT | {
                "loaded_at": timestamp_at_noon(day),
                "total_price": price,
            }
            return sightings(spark, (row | {"id": offer_id} for offer_id in offer_ids))
        pages = (
            (
                batch_id,
                day,
                timestamp_at_noon(day),
                "/",
                make_offer_page(offer_id, prices=[price]),
            )
            for offer_id in offer_ids
        )
        return table(spark, "offer_pages", pages)

    def read_spy(stored_table, *args):
        rows_read[-1] += (df := original_read(stored_table, *args)).count()
        return df

    job = job_type(spark, output)
    original_read = StoredTable.read
    rows_read = []
    monkeypatch.setattr(jobs, "ID_BUCKETS", 2)
    monkeypatch.setattr(StoredTable, "read", read_spy)
    for batch_id in range(4):
        rows_read.append(0)
        job.apply(make_batch(batch_id), batch_id)
    assert rows_read[1] == rows_read[2] == rows_read[3] <= 2000
    assert job.read().count() == 4000


def test_link_and_page_can_arrive_in_either_order(follow):
    def timestamp_at(minutes):
        return timestamp_at_noon(week(0), minutes)

    def make_capture(minutes, url, html):
        return minutes, week(0), timestamp_at(minutes), url, html

    first_batch = {
        "result_pages": [make_capture(0, "/search", make_result_page("/a", "/failed"))],
        "offer_pages": [
            make_capture(1, "/b", ""),
            make_capture(2, "/failed", None),
            make_capture(3, "/stray", ""),
        ],
    }
    second_batch = {
        "result_pages": [make_capture(4, "/search", make_result_page("/a", "/b"))],
        "offer_pages": [make_capture(5, "/a", ""), make_capture(6, "/a", "")],
    }
    progress_df = follow(
        CrawlProgress, "progress", [first_batch, second_batch], crawl_events
    )
    expected = [
        ("/a", timestamp_at(0), timestamp_at(5), 300),
        ("/b", timestamp_at(4), timestamp_at(1), -180),
        ("/failed", timestamp_at(0), None, None),
    ]
    assert_rows_equal(progress_df.drop("crawl_date"), expected)
