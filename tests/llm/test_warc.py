import base64
import datetime as dt
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import queries
from rooftally.llm.warc import read_archives, salvage_archives, write_archives
from rooftally.llm.warc_records import READ_BYTES, format_record, salvage
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, table, read_table_rows, write_tables

CAPTURED_AT = dt.datetime(2020, 9, 29, 12, tzinfo=dt.UTC)


def resource(payload: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2020-09-29",
    }
    return format_record(fields, payload)


def salvaged(data: bytes) -> list:
    """Return recovered payloads and corruption reasons, asserting that spans cover each byte once."""
    spans = list(salvage(io.BytesIO(data), 0, len(data)))
    assert [0, *(span.end for span in spans)] == [
        *(span.start for span in spans),
        len(data),
    ]
    span_results = (
        [record.payload for record in span.records] or [span.damage] for span in spans
    )
    return list(itertools.chain.from_iterable(span_results))


def expected_round_trip(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        yield page_id, len(payload), digest, record_type, first_id_by_payload.get(
            payload
        )
        first_id_by_payload.setdefault(payload, page_id)


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 300),
    st.integers(0, 300),
    st.binary(),
)
def test_corrupt_record_does_not_affect_other_records(
    is_compressed, corrupt_index, offset, length, noise
):
    # Simulate corruption by replacing a byte range in one record.
    payloads = [f"payload number {n} ".encode() * 5 for n in range(5)]
    records = [
        gzip.compress(resource(p)) if is_compressed else resource(p) for p in payloads
    ]
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + noise
        + records[corrupt_index][offset + length :]
    )
    recovered = [
        item for item in salvaged(b"".join(records)) if isinstance(item, bytes)
    ]
    assert recovered in (
        payloads,
        payloads[:corrupt_index] + payloads[corrupt_index + 1 :],
    )


@pytest.mark.parametrize(
    "damaged, reason",
    # Simulate each type of corruption.
    [
        (b"x" * (READ_BYTES - 3), "no version line"),
        (resource(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (resource(b"abcdef")[:-7], "block does not end where its length says"),
        (resource(b"abc")[:25], "malformed header"),
        (resource(b"abc").replace(b"Length: 3", b"Length: -3"), "bad content length"),
        (resource(b"abc").replace(b"WARC-Date", b"Date"), "required field missing"),
        (
            gzip.compress(resource(b"abc"), mtime=0)[:-8] + b"12345678",
            "corrupt gzip member",
        ),
        (gzip.compress(b"no record", mtime=0), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_span_reports_failure_reason(damaged, reason):
    data = gzip.compress(resource(b"1") + resource(b"2")) + damaged + resource(b"3")
    truncated_member = gzip.compress(resource(b"4"))[:-1]
    assert salvaged(data + truncated_member) == [
        b"1",
        b"2",
        reason,
        b"3",
        "truncated gzip member",
    ]


def test_block_size_limit_applies_per_record_in_gzip_member(monkeypatch):
    monkeypatch.setattr("rooftally.llm.warc_records.MAX_BLOCK_BYTES", 1000)
    valid_payloads = [b"%d" % n * 300 for n in range(20)]
    data = gzip.compress(
        b"".join(map(resource, [*valid_payloads, b"x" * 1001, *valid_payloads]))
    )
    assert salvaged(data) == [*valid_payloads, "block too large", *valid_payloads]


def test_reports_oversized_header(monkeypatch):
    monkeypatch.setattr("rooftally.llm.warc_records.MAX_HEADER_BYTES", 1000)
    oversized_record = resource(b"1").replace(
        b"WARC-Date", b"Note: " + b"x" * 1000 + b"\r\nWARC-Date"
    )
    assert salvaged(oversized_record + resource(b"2")) == ["header too large", b"2"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_record_nested_in_corrupt_record_stays_quarantined(pack):
    # Simulate corruption by changing one byte of a payload that embeds a complete record.
    corrupt_record = resource(b"look: " + resource(b"quoted")).replace(b"look", b"book")
    data = (
        resource(b"1")
        + corrupt_record
        + resource(b"2")
        + b"junk"
        + corrupt_record
        + resource(b"3")
        + corrupt_record
    )
    digest_error = "wrong block digest"
    assert salvaged(pack(data)) == [
        b"1",
        digest_error,
        b"2",
        "no version line",
        b"3",
        digest_error,
    ]


def test_streams_large_gzip_member_with_bounded_memory():
    data = gzip.compress(resource(b"x" * 2**18) * 400, 1)
    tracemalloc.start()
    try:
        record_count = sum(
            len(span.records) for span in salvage(io.BytesIO(data), 0, len(data))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 400 and peak_bytes < 40 * 2**20


def test_recovers_records_adjacent_to_corrupt_record_in_gzip_member(spark, tmp_path):
    payloads = [random.Random(n).randbytes(READ_BYTES) for n in range(3)]
    # Simulate corruption: junk bytes, a modified block, and a length that overruns the next record.
    corrupt_parts = [
        b"junk",
        resource(b"abc").replace(b"abc", b"abd"),
        resource(b"x" * 500)[:-400],
    ]
    data = gzip.compress(
        b"".join(part + resource(p) for part, p in zip(corrupt_parts, payloads))
        + b"WARC/1."
    )
    reasons = [
        "no version line",
        "wrong block digest",
        "block does not end where its length says",
    ]
    assert salvaged(data) == [*itertools.chain(*zip(reasons, payloads)), reasons[0]]

    (tmp_path / "stream.warc.gz").write_bytes(data)
    expected = [(0, len(data), None, reason) for reason in [*reasons, reasons[0]]]
    expected += [(0, len(data), payload, None) for payload in payloads]
    for split_bytes in (10**9, 5000):
        actual_df = read_archives(spark, str(tmp_path), split_bytes)
        assert_rows_equal(
            actual_df.select("offset", "length", "payload", "damage"), expected
        )


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_preceding_gzip_member_corruption(level):
    payloads = [random.Random(n).randbytes(500).hex().encode() for n in range(40)]
    data = gzip.compress(b"".join(map(resource, payloads)), level)
    next_member = gzip.compress(resource(b"after"))
    # Simulate corruption: a truncated last record, an invalid CRC, and a missing CRC.
    assert salvaged(data[:-200]) == [*payloads[:-1], "truncated gzip member"]
    for trailer in (b"12345678", b""):
        assert salvaged(data[:-8] + trailer + next_member) == [
            *payloads,
            "corrupt gzip member",
            b"after",
        ]


def test_drops_records_without_digest_from_corrupt_gzip_member():
    # Simulate corruption: an invalid CRC, plus a record with no digest to verify it independently.
    record_without_digest = resource(b"2").replace(b"WARC-Block-Digest", b"X-Note")
    data = (
        gzip.compress(resource(b"1") + record_without_digest + resource(b"3"))[:-8]
        + b"12345678"
    )
    assert salvaged(data) == [b"1", "corrupt gzip member", b"3", "corrupt gzip member"]


def test_recovery_is_independent_of_split_size(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = tmp_path / "old archives"
    # One payload is itself an archive; its nested records must not be read as top-level records.
    payloads = [rng.randbytes(rng.randrange(600)) for _ in range(20)] + [
        resource(b"inner") * 9
    ]
    rng.shuffle(payloads)
    archive_dir.mkdir()
    (archive_dir / "empty.warc").touch()
    corrupt_spans = []
    for filename, encode in (("plain.warc", bytes), ("packed.warc.gz", gzip.compress)):
        records = [encode(resource(payload)) for payload in payloads]
        # Simulate corruption at the start, middle and end of the file.
        parts = [
            b"junk",
            b"".join(records[:8]),
            b"\0" * 1500,
            b"".join(records[8:]),
            b"WARC/1.",
        ]
        (archive_dir / filename).write_bytes(b"".join(parts))
        offsets = [0, *itertools.accumulate(map(len, parts))]
        corrupt_spans += [
            (f"file:{archive_dir}/{filename}", offsets[n], len(parts[n]))
            for n in (0, 2, 4)
        ]

    records, quarantine_df = salvage_archives(
        spark, str(archive_dir), str(tmp_path / "salvaged")
    )
    assert_rows_equal(records.select("payload"), zip(payloads * 2))
    assert_rows_equal(quarantine_df.drop("damage"), corrupt_spans)
    unsplit_df, split_df = (
        read_archives(spark, str(archive_dir), size).drop("fields")
        for size in (10**9, 400)
    )
    assert_rows_equal(split_df, unsplit_df)


def test_reports_corruption_after_record_spanning_multiple_splits(spark, tmp_path):
    long_record = resource(random.Random(1).randbytes(2000))
    # Simulate corruption after each long record.
    parts = [long_record, b"junk" * 10, resource(b"short"), long_record, b"junk" * 200]
    (tmp_path / "long.warc").write_bytes(b"".join(parts))
    offsets = itertools.accumulate(map(len, parts), initial=0)
    expected = [
        (offset, len(part), part.startswith(b"junk"))
        for offset, part in zip(offsets, parts)
    ]
    for split_bytes in (300, len(long_record)):
        actual_df = read_archives(spark, str(tmp_path), split_bytes)
        assert_rows_equal(
            actual_df.select("offset", "length", actual_df.damage.isNotNull()), expected
        )


def test_round_trips_edge_case_pages(spark, tmp_path):
    pages = [(n, f"http://a.example/{n}", "<p>the same</p>") for n in range(10, 50)]
    pages += [
        pages[0],
        pages[0],
        pages[1],
        (None, "http://a.example/", "<p>the same</p>"),
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/\r\nContent-Length: 0", "é\0"),
    ]
    pages += [
        (4, "http://a.example/" + "x" * 50_000, "é" * 6_000_000),
        (None, None, "no id"),
    ]
    pages += [
        (5, "http://a.example/", resource(b"inner").decode()),
        (-(2**63), "x", "\r\n\r\n"),
    ]
    pages_df = with_conflicting_columns(table(spark, "pages", pages))
    actual_df = queries.archive_round_trip(
        spark, write_tables(spark, tmp_path, pages=pages_df)
    )
    assert_rows_equal(actual_df, expected_round_trip(pages))


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_writes_expected_files_without_deduplicating_small_payloads(
    spark, output, gzip_level
):
    pages = [
        (n, f"http://a.example/{n} é", html) for n in (2, 1) for html in ("abc", "abcd")
    ]
    pages_df = table(spark, "pages", pages)
    manifest = write_archives(pages_df, output, CAPTURED_AT, 4, gzip_level).collect()
    file_contents = [
        Path(row.file.removeprefix("file:")).read_bytes() for row in manifest
    ]
    assert list(map(len, file_contents)) == [row.bytes for row in manifest]
    text = b"".join(
        map(gzip.decompress if gzip_level else bytes, file_contents)
    ).decode()
    line_counts = Counter(text.split("\r\n"))
    assert (
        line_counts["WARC/1.1"] == line_counts["WARC-Date: 2020-09-29T12:00:00Z"] == 4
    )
    assert (
        line_counts["WARC-Type: response"],
        line_counts["abc"],
        line_counts["abcd"],
    ) == (3, 2, 1)
    assert line_counts["WARC-Refers-To-Target-URI: http://a.example/1%20é"] == 1
    assert sum(line.startswith("WARC-Record-ID") for line in line_counts) == 4
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output, CAPTURED_AT)


def test_round_trips_all_pages(spark, data_dir):
    pages = [tuple(row.values()) for row in read_table_rows(data_dir, "pages")]
    assert_rows_equal(
        queries.archive_round_trip(spark, data_dir), expected_round_trip(pages)
    )
