from collections import Counter

from rooftally.plans.history import get_snapshot_store
from rooftally.plans.weekly import (
    RESULT_TABLES,
    count_outputs,
    run_week,
    get_weekly_output_table,
)
from rooftally.queries.history import weekly_run
from rooftally.queries.sql import load_sql
from rooftally.schema import APARTMENT, HOUSE
from tests import plain_crawl, small_site
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    timestamp_at_noon,
    sightings,
    stop_at_commit,
    week,
    write_tables,
)


def test_weekly_row_counts_match_reference_sql(spark, data_dir):
    apartment_rows = plain_crawl.snapshot(data_dir, APARTMENT)
    house_counts = Counter(
        row["snapshot_date"] for row in plain_crawl.snapshot(data_dir, HOUSE)
    )
    from_clauses = (
        "input WHERE snapshot_date = $day",
        "input",
        f"({load_sql('within_bounds')})",
        f"({load_sql('statistically_clean')})",
        "input WHERE price IS NULL OR latitude IS NULL",
        f"({load_sql('rule_verdicts')}) WHERE snapshot_date = $day AND list_bool_and(passes)",
    )
    count_sql = "WITH input AS (FROM snapshots WHERE snapshot_date <= $day) SELECT count(*) FROM "
    expected = []
    with connect_duckdb(data_dir) as connection:
        connection.register("snapshots", sightings(spark, apartment_rows).toArrow())
        for day in house_counts:
            apartment_count, *other_counts = (
                connection.execute(count_sql + from_clause, {"day": day}).fetchall()[0][
                    0
                ]
                for from_clause in from_clauses
            )
            expected.append((day, apartment_count, house_counts[day], *other_counts))
    assert_rows_equal(weekly_run(spark, data_dir), expected)


def test_interrupted_run_resumes_and_revision_overwrites_only_its_date(
    spark, tmp_path, output
):
    data_dir = write_tables(spark, tmp_path, **small_site.make_crawl_tables())
    tables = [
        get_weekly_output_table(spark, output, name)
        for name in ("links", *RESULT_TABLES)
    ]
    tables.append(get_snapshot_store(spark, output).table)

    def list_folders():
        return {folder for table in tables for folder in table.folders()}

    with stop_at_commit("snapshots", after=1):
        run_week(spark, data_dir, output, week(0))
    committed_before_failure = list_folders()
    for day in (week(0), week(1), week(1)):
        run_week(spark, data_dir, output, day)
    assert (
        len(committed_before_failure) == 2 and committed_before_failure < list_folders()
    )
    first_week_counts = (week(0), 80, 1, 80, 80, 72, 7, 76)
    assert_rows_equal(
        count_outputs(spark, output, [week(0), week(1)]),
        [first_week_counts, (week(1), 1, 0, 81, 81, 72, 8, 1)],
    )

    retry_capture = (
        99,
        week(1),
        timestamp_at_noon(week(1, 2)),
        small_site.address("XA"),
        small_site.make_offer_page("XA"),
    )
    write_tables(spark, tmp_path, offer_pages=[retry_capture])
    folders_before = list_folders()
    run_week(spark, data_dir, output, week(1), revision=2)
    assert folders_before & list_folders() == {
        folder for folder in folders_before if folder.endswith(str(week(0)))
    }
    assert_rows_equal(
        count_outputs(spark, output, [week(1)]), [(week(1), 2, 0, 82, 82, 72, 9, 2)]
    )
