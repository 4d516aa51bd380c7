"""Tests for reading, merging and exporting CSV snapshots. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re
from pathlib import Path

import pytest

from rooftally.operators.layouts import align_files, build_file_inventory
from rooftally.operators.plausibility import is_plausible
from rooftally.plans.files import export_history, merge_files, read_drop_folder
from rooftally.plans.shortlist import is_latest_file
from rooftally.schema import APARTMENT, DataError
from rooftally.sources import csv_files
from rooftally.sources.scratch import materialize
from rooftally.sources.snapshots import CsvSnapshotStore
from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import read_table
from rooftally.streaming.ingest import SnapshotIngest
from tests.support import (
    assert_rows_equal,
    timestamp_at_noon,
    get_query_plan,
    sightings,
    stop_at_commit,
    table,
    collect_column,
    week,
)

CURRENT_HEADERS = {field.name: field.csv_header for field in APARTMENT.fields}
OLD = {name: header for name, header in CURRENT_HEADERS.items() if name != "website"}
MULTILINE_TITLE = ' two\r\nlines, "quoted" \\'
RAW_CSV_VALUES = {
    "title": '" two\r\nlines, ""quoted"" \\"',
    "snapshot_date": "2/6/2020",
    "rooms": "2+1",
    "construction_year": "1999",
    "website": "https://site.example",
    "total_price": "1e+05",
    "longitude": "",
}


def make_csv_content(headers: dict[str, str], *ids: str) -> str:
    records = [
        [{"id": offer_id, **RAW_CSV_VALUES}.get(name, "NA") for name in headers]
        for offer_id in ids
    ]
    return "".join(",".join(record) + "\n" for record in [headers.values(), *records])


SAMPLE_FILES = {
    "a/Apartamente_2020-06-02.csv": make_csv_content(
        CURRENT_HEADERS, "today", "today", "too,long"
    )
    + "short\n",
    "a/Apartamente_2020_06_09.csv": make_csv_content(
        OLD | {"construction_year": "An construcţie"}, "old"
    ),
    "b c+ă[%]/Apartamente_turned.csv": make_csv_content(
        dict(reversed(CURRENT_HEADERS.items())), "turned"
    ),
    "Apartamente_garbled.csv": make_csv_content(
        OLD | {"construction_year": "An construcÅ£ie"}, "garbled"
    ),
    "Apartamente_unknown.csv": make_csv_content(
        {"id": "ID", "title": "Title"}, "unknown"
    ),
    "Apartamente_header_only.csv": make_csv_content(CURRENT_HEADERS),
    "Apartamente/Case.csv": make_csv_content(CURRENT_HEADERS, "house"),
    "a/_Apartamente_hidden.csv": make_csv_content(CURRENT_HEADERS, "hidden"),
    ".old/a/Apartamente.csv": make_csv_content(CURRENT_HEADERS, "in a hidden folder"),
    "notes.txt": "one, two\n",
}


def line(offer_id: str, **fields: str) -> str:
    """Build a CSV record in the current layout, without quoting or escaping its fields."""
    return (
        ",".join({"id": offer_id, **fields}.get(name, "NA") for name in CURRENT_HEADERS)
        + "\n"
    )


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_sample_files(folder: Path, names) -> str:
    return write_files(folder, {name: SAMPLE_FILES[name] for name in names})


@pytest.fixture(scope="module")
def drop_folder(tmp_path_factory):
    return write_sample_files(tmp_path_factory.mktemp("drop"), SAMPLE_FILES)


@pytest.fixture(scope="module")
def records(spark):
    """Return the non-hidden sample files as archived records.

    Records are split on LF but not CRLF, which only occurs inside the title.
    """
    visible_files = (name for name in SAMPLE_FILES if not re.search(r"(^|/)[_.]", name))
    records_by_file = {
        name: re.split(r"(?<!\r)\n", SAMPLE_FILES[name])[:-1] for name in visible_files
    }
    rows = (
        (name, n, None, text)
        for name in records_by_file
        for n, text in enumerate(records_by_file[name], start=1)
    )
    return materialize(table(spark, "snapshot_records", rows))


@pytest.fixture(scope="module")
def csv_headers(spark, data_dir):
    return read_table(spark, data_dir, "csv_headers")


def test_all_layouts_merge_into_one_schema(spark, drop_folder, csv_headers, output):
    merged_df = merge_files(
        read_drop_folder(drop_folder, csv_headers, APARTMENT), output
    )
    base_row = {
        "title": MULTILINE_TITLE,
        "snapshot_date": week(0),
        "construction_year": 1999,
        "total_price": 1e5,
    }
    row_with_website = base_row | {"website": RAW_CSV_VALUES["website"]}
    expected = [
        row_with_website | {"id": offer_id} for offer_id in ("today", "today", "turned")
    ]
    expected += [base_row | {"id": offer_id} for offer_id in ("old", "garbled")]
    assert_rows_equal(merged_df, sightings(spark, expected).drop("loaded_at"))
    assert_rows_equal(
        StoredTable(spark, f"{output}/apartment_rejects").read().drop("record_text"),
        [
            ("a/Apartamente_2020-06-02.csv", 4, "wrong_field_count"),
            ("a/Apartamente_2020-06-02.csv", 5, "wrong_field_count"),
            ("Apartamente_unknown.csv", 1, "unknown_layout"),
            ("a/_Apartamente_hidden.csv", 0, "hidden_file"),
            (".old/a/Apartamente.csv", 0, "hidden_file"),
        ],
    )


def test_files_and_archived_records_produce_same_rows(
    records, drop_folder, csv_headers
):
    archived_df = align_files(records, csv_headers, APARTMENT).rows("file_path")
    assert_rows_equal(
        read_drop_folder(drop_folder, csv_headers, APARTMENT).rows("file_path"),
        archived_df,
    )


def test_csv_is_parsed_in_one_pass_without_shuffle_or_materialization(
    drop_folder, csv_headers
):
    df = (
        read_drop_folder(drop_folder, csv_headers, APARTMENT)
        .rows()
        .filter(is_plausible())
    )
    assert len(df.inputFiles()) == 5 and all(
        drop_folder in uri for uri in df.inputFiles()
    )
    plan = get_query_plan(df)
    assert len(re.findall(r"\(\d+\) Scan csv", plan)) == 3 and "Exchange" not in plan


def test_well_formed_fields_round_trip(csv_headers, tmp_path):
    rng = random.Random(1)
    values = [
        "".join(rng.choices(' #,,""\n\r\\\tăx', k=rng.randint(1, 9)))
        for _ in range(6000)
    ]
    rows = [
        values[i : i + len(CURRENT_HEADERS)]
        for i in range(0, len(values), len(CURRENT_HEADERS))
    ]
    content = io.StringIO()
    csv.writer(content, lineterminator="\n").writerows(
        [CURRENT_HEADERS.values(), *rows]
    )
    folder = write_files(tmp_path, {"Apartamente.csv": content.getvalue()})
    assert_rows_equal(
        read_drop_folder(folder, csv_headers, APARTMENT).texts().drop("file_path"), rows
    )


def test_multiline_quoted_field_of_any_length_parses_as_one_record(
    csv_headers, tmp_path
):
    titles = {
        f"{line_count} of {len(text)}": text * line_count
        for line_count in (3, 9990, 10_010, 60_000)
        for text in ("a,b,c\n", line("like a record"))
    }
    body = "".join(
        line(offer_id, title=f'"{title}"') for offer_id, title in titles.items()
    )
    folder = write_files(
        tmp_path, {"Apartamente.csv": make_csv_content(CURRENT_HEADERS) + body}
    )
    valid_df, rejects_df = read_drop_folder(
        folder, csv_headers, APARTMENT
    ).rows_and_rejects()
    assert (
        dict(valid_df.select("id", "title").collect()) == titles
        and rejects_df.isEmpty()
    )


@pytest.mark.parametrize("between", [1, 10_010])
def test_unclosed_quote_is_rejected_with_all_consumed_lines(
    csv_headers, tmp_path, between
):
    consumed_lines = line("swallowed") * between
    unclosed_line = line("broken", title='"never, closed')
    bodies = {
        "Apartamente_to_the_end.csv": unclosed_line + consumed_lines,
        "Apartamente_last_field.csv": line("broken", longitude='"23') + consumed_lines,
        "Apartamente_same_field.csv": unclosed_line
        + consumed_lines
        + line("x", title='"a"')
        + line("after"),
        "Apartamente_other_field.csv": unclosed_line
        + consumed_lines
        + line("x", vat='"TVA"')
        + line("after"),
    }
    prefix = make_csv_content(CURRENT_HEADERS) + line("before", title='tv 27" nou')
    folder = write_files(
        tmp_path, {name: prefix + body for name, body in bodies.items()}
    )
    valid_df, rejects_df = read_drop_folder(
        folder, csv_headers, APARTMENT
    ).rows_and_rejects()

    assert_rows_equal(
        valid_df.select("id", "title"),
        [("before", 'tv 27" nou')] * 4 + [("after", None)] * 2,
    )
    reasons = [
        "wrong_field_count",
        "unclosed_quote",
        "unclosed_quote",
        "wrong_field_count",
    ]
    actual = (
        (*reject[:3], reject.record_text.count("swallowed"))
        for reject in rejects_df.collect()
    )
    assert_rows_equal(
        actual, ((name, 3, reason, between) for name, reason in zip(bodies, reasons))
    )


def test_part_files_are_read_and_numbered_as_one_logical_file(csv_headers, tmp_path):
    parts = [
        line("a") + "short\n" + line("b"),
        "",
        line("c", title='"two\nlines"') + "last\n",
    ]
    files = {
        f"{name}/part-{part_number}-{name}": make_csv_content(CURRENT_HEADERS) + body
        for name in ("Apartamente.csv", "Apartamente.txt")
        for part_number, body in enumerate(parts)
    }
    delivery = read_drop_folder(write_files(tmp_path, files), csv_headers, APARTMENT)
    valid_df, rejects_df = delivery.rows_and_rejects("file_path")
    for name in ("Apartamente.csv", "Apartamente.txt"):
        assert sorted(
            collect_column(valid_df.filter(valid_df.file_path == name), "id")
        ) == ["a", "b", "c"]
        file_rejects_df = rejects_df.filter(rejects_df.file_path == name).select(
            "record_no", "record_text"
        )
        assert_rows_equal(file_rejects_df, [(3, "short"), (6, "last")])


@pytest.mark.parametrize("headers_per_task", [1000, 2])
def test_reads_csv_variants_from_other_writers(
    csv_headers, tmp_path, monkeypatch, headers_per_task
):
    monkeypatch.setattr(csv_files, "HEADERS_PER_TASK", headers_per_task)
    reversed_headers = dict(reversed(CURRENT_HEADERS.items()))
    valid_csv = (
        make_csv_content(reversed_headers)
        + ",".join(reversed(line("sound").strip().split(",")))
        + "\n"
    )
    files = {
        "Apartamente_windows.csv": "\ufeff" + valid_csv.replace("\n", "\r\n"),
        "Apartamente_packed.csv.gz": gzip.compress(valid_csv.encode()),
        "Apartamente_unended.csv": valid_csv.replace("\n", "\n\n").rstrip(),
        "Apartamente_long_name.csv": valid_csv.replace(
            "Title", '"Ti' + ",\n" * 2000 + 'tle"'
        ),
        "Apartamente_no_header.csv": '"' + "x" * 200_000,
    }
    delivery = read_drop_folder(write_files(tmp_path, files), csv_headers, APARTMENT)
    assert collect_column(delivery.rows(), "id") == ["sound"] * 4
    assert delivery.refused == [("Apartamente_no_header.csv", 1, "unknown_layout", "")]


def test_read_headers_reads_only_start_of_file(spark, tmp_path):
    content = (
        make_csv_content(OLD).encode()
        + random.Random(1).randbytes(500_000).hex("\n", 40).encode()
    )
    # The gzip file is truncated, so reading it to the end would fail.
    folder = write_files(tmp_path, {"cut.csv.gz": gzip.compress(content)[:200_000]})
    headers = csv_files.read_headers(spark, [f"file:{folder}/cut.csv.gz"])
    assert list(headers.values()) == [tuple(OLD.values())]


def test_folder_without_snapshots_returns_no_rows(csv_headers, tmp_path, output):
    delivery = read_drop_folder(
        write_sample_files(tmp_path / "drop", ["notes.txt"]), csv_headers, APARTMENT
    )
    assert (
        merge_files(delivery, output).columns == APARTMENT.columns
        and delivery.rows().isEmpty()
    )


def test_strict_mode_fails_only_on_unknown_layout(csv_headers, tmp_path):
    read_drop_folder(
        write_sample_files(tmp_path, list(SAMPLE_FILES)[:4]),
        csv_headers,
        APARTMENT,
        strict=True,
    )
    with pytest.raises(DataError, match="Apartamente_unknown.csv"):
        read_drop_folder(
            write_sample_files(tmp_path, list(SAMPLE_FILES)[:5]),
            csv_headers,
            APARTMENT,
            strict=True,
        )


def test_filter_does_not_duplicate_parsing_in_query_plan(records, csv_headers):
    df = align_files(records, csv_headers, APARTMENT).rows()
    base_plan = get_query_plan(df)
    filtered_plan = get_query_plan(df.filter(is_plausible()))
    for expression in ("regexp_extract_all(", "transform("):
        assert filtered_plan.count(expression) == base_plan.count(expression) > 0


def test_inventory_reports_every_file(records, csv_headers):
    assert_rows_equal(
        build_file_inventory(records, csv_headers).drop("days_late"),
        [
            ("a/Apartamente_2020-06-02.csv", "apartment", week(0), 25, "by_name", 4, 2),
            ("a/Apartamente_2020_06_09.csv", "apartment", week(1), 24, "by_name", 1, 0),
            ("b c+ă[%]/Apartamente_turned.csv", "apartment", None, 25, "by_name", 1, 0),
            ("Apartamente_garbled.csv", "apartment", None, 24, "by_position", 1, 0),
            ("Apartamente_unknown.csv", "apartment", None, 2, "rejected", 1, 0),
            ("Apartamente_header_only.csv", "apartment", None, 25, "by_name", 0, 0),
            ("Apartamente/Case.csv", "house", None, 25, "rejected", 1, 0),
            ("notes.txt", None, None, 2, "skipped", 0, 0),
        ],
    )


def test_file_with_missing_header_is_rejected(spark, csv_headers):
    path = "Apartamente_2020-06-02.csv"
    record = "," * 24
    records_df = table(
        spark, "snapshot_records", [(path, 2, timestamp_at_noon(week(0, 3)), record)]
    )
    expected = [(path, "apartment", week(0), 0, "rejected", 1, 1, 3)]
    assert_rows_equal(build_file_inventory(records_df, csv_headers), expected)
    assert align_files(records_df, csv_headers, APARTMENT).rows().isEmpty()


def test_date_filter_prunes_files_before_reading(csv_headers, tmp_path):
    folder = write_sample_files(tmp_path, ["a/Apartamente_2020_06_09.csv"])
    (tmp_path / "Apartamente_broken.csv.gz").write_bytes(b"not compressed")
    latest_delivery = read_drop_folder(
        folder, csv_headers, APARTMENT, is_latest_file(week(1, 2))
    )
    assert collect_column(latest_delivery.texts(), "file_path") == [
        "a/Apartamente_2020_06_09.csv"
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, csv_headers, output):
    rng = random.Random(1)
    rows = [
        {
            "id": "".join(rng.choices(' #,"\n\r\\\tăx', k=rng.randint(1, 6))),
            "snapshot_date": week(i % 2),
            "price": rng.random() * 10.0 ** rng.randint(-9, 20),
        }
        for i in range(300)
    ]
    export_history(
        sightings(spark, [{"snapshot_date": week(9)}]), csv_headers, APARTMENT, output
    )
    blank_row = {"snapshot_date": week(0)}
    history_df = sightings(
        spark, [*rows, blank_row | {"id": "", "title": "NA"}, {"id": "undated"}]
    )
    exported_df = export_history(history_df, csv_headers, APARTMENT, output)

    assert_rows_equal(
        exported_df, sightings(spark, [*rows, blank_row]).drop("loaded_at")
    )
    assert collect_column(
        StoredTable(spark, f"{output}/apartment_undated").read(), "id"
    ) == ["undated"]
    for path in exported_df.inputFiles():
        assert "/export/Data_Apartamente_2020-06-" in path
        assert (
            Path(path.removeprefix("file:"))
            .read_text()
            .startswith(make_csv_content(CURRENT_HEADERS))
        )


def test_rewriting_snapshot_overwrites_only_its_date(spark, csv_headers, output):
    snapshot_store = CsvSnapshotStore(spark, output, APARTMENT)
    assert snapshot_store.read().isEmpty()
    snapshot_store.write(
        sightings(spark, [{"id": "old", "snapshot_date": week(n)} for n in range(3)])
    )
    snapshot_store.write(
        sightings(spark, [{"id": MULTILINE_TITLE, "snapshot_date": week(1)}])
    )
    snapshot_store.write(sightings(spark, []), week(2))
    expected = [("old", week(0)), (MULTILINE_TITLE, week(1))]
    assert_rows_equal(snapshot_store.read().select("id", "snapshot_date"), expected)

    (part_file,) = Path(output, "Data_Apartamente_2020-06-09.csv").glob("*.csv")
    with part_file.open(newline="") as file:
        assert [row["ID"] for row in csv.DictReader(file)] == [MULTILINE_TITLE]
    assert len(list(Path(output).glob("_superseded/*/*"))) == 2

    valid_df, rejects_df = read_drop_folder(
        output, csv_headers, APARTMENT
    ).rows_and_rejects("file_path")
    assert_rows_equal(valid_df.select("id", "snapshot_date"), expected)
    assert (
        rejects_df.isEmpty()
        and valid_df.filter(is_latest_file(week(1, 2))).count() == 1
    )


@pytest.mark.parametrize("files_per_batch", [100, 2])
def test_streaming_ingest_matches_batch_read_across_restarts(
    csv_headers, tmp_path, output, files_per_batch
):
    def ingest(names: list[str]) -> SnapshotIngest:
        job = SnapshotIngest(
            write_sample_files(tmp_path / "drop", names), csv_headers, APARTMENT, output
        )
        job.ingest(files_per_batch)
        return job

    ingest(list(SAMPLE_FILES)[-1:])
    with stop_at_commit("ingested_apartment"):
        ingest(list(SAMPLE_FILES)[:2])
    ingest(list(SAMPLE_FILES)[2:-1])
    job = ingest([])
    delivery = read_drop_folder(str(tmp_path / "drop"), csv_headers, APARTMENT)
    valid_df, rejects_df = delivery.rows_and_rejects("file_path")
    assert_rows_equal(job.read(), valid_df)
    assert_rows_equal(job.rejects.read(), rejects_df)
