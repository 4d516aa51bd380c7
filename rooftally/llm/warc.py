"""Write WARC archives, deduplicating payloads with revisit records, and salvage damaged archives."""

import datetime as dt
import io
import itertools
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.llm.files import locate, published
from rooftally.llm.rows import with_copy_numbers
from rooftally.llm.warc_records import (
    Span,
    encode_base32,
    format_record,
    salvage,
    sha1_base32,
)
from rooftally.operators.frames import spread_by
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import first_row_per_group
from rooftally.sources.folders import Folder
from rooftally.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
DEFAULT_TARGET_URI = "about:blank"
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")
SPLIT_BYTES = 256 * 2**20
BATCH_BYTES, BATCH_ROWS = 8 * 2**20, 1000
RECORDS_SCHEMA = (
    "file string, offset bigint, length bigint, damage string, record_type string, "
    "record_id string, refers_to string, url string, page_id bigint, "
    "fields map<string, string>, payload binary, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
) -> DataFrame:
    """Write one record per row of `pages` to a new `folder` on shared storage; return the manifest.

    The payload is `html` encoded as UTF-8, or empty if `html` is null. Among rows with an identical
    payload of at least `min_revisit_bytes`, exactly one is written as a response: the one with the
    smallest `page_id` and then `url`, nulls last. All others, including exact duplicates of that
    row, are written as revisits. Smaller payloads are always written as responses. A null URL is
    written as `about:blank`, and whitespace and control characters in URLs are percent-encoded.
    `page_id` is stored in the `X-Page-Id` header; other columns are ignored.

    Each task writes one file, with one gzip member per record unless `gzip_level` is `None`. Files
    are published atomically, and a retried task reuses the same name. Empty input writes no archives.
    """
    spark = pages.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.last("*"):
        raise FileExistsError(f"{output_folder.location} is not empty")
    location = output_folder.location
    extension = "warc" if gzip_level is None else "warc.gz"
    date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        path = f"{location}/pages-{TaskContext.get().partitionId():06d}.{extension}"
        with published(path) as file:
            for record_count, row in enumerate(itertools.chain([first_row], rows), 1):
                record = _format_page_record(row, date)
                file.write(
                    record
                    if gzip_level is None
                    else zlib.compress(record, gzip_level, 31)
                )
            file_size = file.tell()
        yield pa.record_batch(
            {"file": [path], "records": [record_count], "bytes": [file_size]}
        )

    records_df = _plan_records(pages, min_revisit_bytes)
    manifest_df = records_df.mapInArrow(
        write_partition, "file string, records bigint, bytes bigint"
    )
    manifest_df.write.parquet(f"{location}/manifest")
    return spark.read.parquet(f"{location}/manifest")


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read `.warc` and `.warc.gz` files under `folder`, one row per valid record or corrupt range.

    A corrupt range has its reason in `damage` and, like a record, a `file`, `offset` and `length`.
    Together, records and corrupt ranges cover every byte exactly once. A valid record has passed the
    gzip member, header, length and digest checks. Its `payload_digest` is the base32 SHA-1 of the
    `payload` that was read or, for a revisit, the digest declared in its header.

    Records and corrupt ranges within one gzip member share that member's `offset` and `length`. A
    truncated multi-record member yields the records before the truncation, and a corrupt member
    yields those whose digest matches.

    Files are read in splits, and the result does not depend on `split_bytes`.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in (
                row
                for span in _read_split(**split)
                for row in _rows(split["file"], span)
            ):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _plan_splits(spark, folder, split_bytes).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def salvage_archives(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archives once into the new folder `output`; return valid records and corrupt ranges."""
    partition_col = F.when(F.isnull("damage"), "records").otherwise("quarantine")
    parsed_df = read_archives(spark, folder).withColumn("part", partition_col)
    parsed_df.write.parquet(output, partitionBy="part")
    stored_df = spark.read.schema(parsed_df.schema).parquet(output)
    corrupt_df = stored_df.where(F.col("part") == "quarantine").select(
        "file", "offset", "length", "damage"
    )
    return (
        stored_df.where(F.col("part") == "records").drop("part", "damage"),
        corrupt_df,
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record to write, deduplicating payloads before the shuffle.

    Instead of a `payload`, a revisit row has `first`, which identifies the original response.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.length("payload"), "content": F.unhex(F.sha2("payload", 256))}
    )
    eligible_df = payloads_df.where(F.col("size") >= min_revisit_bytes)
    page_keys = ["page_id", "url"]
    responses_df = first_row_per_group(eligible_df, ["content"], page_keys).withColumn(
        "copy", F.lit(0)
    )

    hashed_df = eligible_df.withColumn("sha1", F.unhex(F.sha1("payload")))
    metadata_df = materialize(hashed_df.drop("payload"))
    originals_df = first_row_per_group(
        metadata_df.select("content", *page_keys),
        ["content"],
        page_keys,
        rows=F.count("*"),
    )
    duplicated_df = originals_df.where(F.col("rows") > 1).select(
        "content", F.struct(*page_keys).alias("first")
    )
    copies_df = with_copy_numbers(
        skew_join(metadata_df, duplicated_df, ["content"], cheap_rows=True)
    )
    revisits_df = copies_df.where(
        (F.struct(*page_keys) != F.col("first")) | (F.col("copy") > 0)
    )
    records_df = responses_df.unionByName(
        revisits_df.drop("copies"), allowMissingColumns=True
    )
    if min_revisit_bytes > 0:
        small_payloads_df = with_copy_numbers(
            payloads_df.where(F.col("size") < min_revisit_bytes)
        ).drop("copies")
        records_df = records_df.unionByName(small_payloads_df, allowMissingColumns=True)
    return records_df


def _format_page_record(row: dict, date: str) -> bytes:
    original = row["first"]
    payload = row["payload"] or b""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            row["content"], row["page_id"], row["url"], row["copy"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _make_target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{encode_base32(row['sha1']) if original else sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "X-Page-Id": row["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                row["content"], original["page_id"], original["url"], 0
            ),
            "WARC-Refers-To-Target-URI": _make_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        fields, HTTP_HEADER_TEMPLATE.format(row["size"]).encode() + payload
    )


def _make_record_id(
    content: bytes, page_id: int | None, url: str | None, copy: int
) -> str:
    """Build a deterministic ID, so revisits can derive their response's ID and reruns are stable."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((content.hex(), page_id, url, copy))).urn}>"


def _make_target_uri(url: str | None) -> str:
    return UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: urllib.parse.quote(match[0]), url or DEFAULT_TARGET_URI
    )


def _plan_splits(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """Return `file`, `start` and `stop` for contiguous splits aligned to record boundaries.

    A split cannot tell on its own whether it starts inside a record, because a payload may contain
    complete records. Every split except the last in its file is therefore scanned first to find its
    actual end: the first valid record past its nominal end. As a result, a corrupt range belongs to
    the same split as the preceding record.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(folder, "binaryFile").where(F.col("length") > 0)
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ranges_df = files_df.select(
        F.col("path").alias("file"), "length", F.explode(start_offsets).alias("start")
    )
    ranges_df = ranges_df.withColumn(
        "stop", F.least(F.col("start") + split_bytes, "length")
    )

    def find_split_end(file: str, length: int, start: int, stop: int) -> int:
        record_offsets = (
            span.start for span in _read_split(file, start, length) if span.records
        )
        return next((offset for offset in record_offsets if offset >= stop), length)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = [find_split_end(**split) for split in batch.to_pylist()]
            yield batch.append_column("reach", pa.array(end_offsets, pa.int64()))

    is_last = F.col("stop") == F.col("length")
    non_final_df = ranges_df.where(~is_last)
    if non_final_df.isEmpty():
        return spread_by(ranges_df.drop("length"), "file")
    scanned_df = spread_by(non_final_df, "file", "start").mapInArrow(
        scan_splits,
        "file string, length bigint, start bigint, stop bigint, reach bigint",
    )
    splits_df = scanned_df.unionByName(
        ranges_df.where(is_last).withColumn("reach", F.col("length"))
    )
    file_window = Window.partitionBy("file").orderBy("start")
    extended_df = splits_df.withColumn("stop", F.max("reach").over(file_window))
    aligned_df = extended_df.select(
        "file", F.lag("stop", 1, 0).over(file_window).alias("start"), "stop"
    )
    return spread_by(aligned_df.where(F.col("start") < F.col("stop")), "file", "stop")


def _read_split(file: str, start: int, stop: int) -> Iterator[Span]:
    file_system, path = locate(file)
    with io.BufferedReader(file_system.open_input_file(path), 2**20) as stream:
        yield from salvage(stream, start, stop)


def _rows(file: str, span: Span) -> Iterator[dict]:
    length = (span.member_end or span.end) - span.start
    location = {"file": file, "offset": span.start, "length": length}
    if span.damage:
        yield location | {"damage": span.damage}
    for record in span.records:
        page_id = record.fields.get("x-page-id", "")
        is_int64 = (
            re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
        )
        yield location | vars(record) | {
            "record_type": record.fields["warc-type"],
            "record_id": record.fields["warc-record-id"],
            "refers_to": record.fields.get("warc-refers-to"),
            "url": record.fields.get("warc-target-uri"),
            "page_id": int(page_id) if is_int64 else None,
        }
