import itertools

import pytest

from rooftally.cli import main, parse_args
from rooftally.queries.sql import load_sql
from rooftally.sources.stored_table import StoredTable
from tests.support import (
    assert_matches_sql,
    sightings,
    read_table_rows,
    week,
    write_tables,
)


@pytest.fixture(scope="module")
def drop_folder(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    records = read_table_rows(data_dir, "snapshot_records")
    records.sort(key=lambda record: (record["file_path"], record["record_no"]))
    for file_path, lines in itertools.groupby(
        records, lambda record: record["file_path"]
    ):
        (folder / file_path).parent.mkdir(exist_ok=True)
        (folder / file_path).write_bytes(
            "".join(f"{line['record_text']}\n" for line in lines).encode()
        )
    return str(folder)


def test_shortlist_from_files_with_rule_overrides(spark, data_dir, drop_folder, output):
    path_args = ["--data", data_dir, "--drop-folder", drop_folder, "--output", output]
    main(
        [
            "shortlist",
            *path_args,
            "--date",
            "2020-10-01",
            "--rules",
            '{"price_under": 90000}',
        ]
    )
    ranked_df = StoredTable(spark, f"{output}/ranked_offers").read().drop("rank_no")
    sql = f"SELECT * EXCLUDE (rank_no) FROM ({load_sql('shortlist_full')})"
    assert_matches_sql(ranked_df, f"{sql} WHERE total_price < 90000", data_dir)


def test_merge_house_files(spark, data_dir, drop_folder, output):
    path_args = ["--data", data_dir, "--drop-folder", drop_folder, "--output", output]
    main(["merge", *path_args, "--kind", "house"])
    sql = f"SELECT * EXCLUDE (file_path) FROM ({load_sql('house_file_rows')})"
    assert_matches_sql(
        StoredTable(spark, f"{output}/house_history").read(), sql, data_dir
    )


def test_query_result_is_printed_and_stored(spark, data_dir, output, capsys):
    main(["query", "threshold_funnel", "--data", data_dir, "--output", output])
    assert "rows_removed" in capsys.readouterr().out
    assert StoredTable(spark, f"{output}/threshold_funnel").read().count() == 4


def test_two_streams_can_share_an_output_folder(spark, tmp_path, output, capsys):
    history_df = sightings(
        spark, [{"id": "XA", "snapshot_date": week(0), "total_price": 12_345}]
    )
    data_dir = write_tables(spark, tmp_path, apartment_history=history_df)
    for stream, expected_text in (
        ("spells", "XA|2020-06-02|2020-06-02"),
        ("weekly-totals", "12345.0"),
    ):
        main(["follow", stream, "--data", data_dir, "--output", output])
        assert expected_text in capsys.readouterr().out


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        parse_args(["query", "nothing", "--data", "in", "--output", "out"])
