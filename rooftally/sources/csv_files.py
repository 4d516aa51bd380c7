"""Read delivered CSV files: headers from the leading bytes, records with Spark's CSV reader.

Quoted fields may contain line breaks, so files are not splittable and Spark reads each in one task.
Large snapshots should therefore be delivered as directories of part files, each with a header,
which is how this library publishes its own.
"""

import contextlib
import csv
import io
import itertools
import re
import sys
import urllib.parse
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.files import NULL_MARKER
from rooftally.sources.folders import Folder

# Serialize the header reader by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_READ_BYTES = 1024
HEADERS_PER_TASK, HEADERS_PER_THREAD = 1000, 16
# Spark's parser preallocates this many fields and fails the job if a record has more.
MAX_FIELDS = 2**18
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": NULL_MARKER,
    "maxColumns": str(MAX_FIELDS),
    # Keep records with the wrong field count, along with their raw text. This requires parsing all fields.
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "misfit",
    "columnPruning": "false",
    "unescapedQuoteHandling": "STOP_AT_DELIMITER",
}

Header = tuple[str, ...]


def read_headers(spark: SparkSession, locations: Sequence[str]) -> dict[str, Header]:
    """Return the header fields of each file, reading little beyond its first record.

    With more than `HEADERS_PER_TASK` files, headers are read on the executors. Smaller inputs, and
    any files that Arrow cannot open, are read on the driver through the session's Hadoop file system.
    """
    headers = (
        _read_headers_distributed(spark, locations)
        if len(locations) > HEADERS_PER_TASK
        else {}
    )
    if remaining := [location for location in locations if location not in headers]:
        file_system = Folder(spark, remaining[0])

        def read_header(location: str) -> Header:
            with file_system.reading(location) as read_bytes:
                return _read_first_record(read_bytes)

        with ThreadPoolExecutor(
            min(1 + len(remaining) // HEADERS_PER_THREAD, 32)
        ) as pool:
            headers.update(zip(remaining, pool.map(read_header, remaining)))
    return headers


def read_records(
    spark: SparkSession, locations: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV records into the given string `columns`; empty values and `NA` become null.

    Each row includes its source file's `uri` and a `place` that increments by one per record.
    Malformed records have a `reason` and their `record_text`. Empty lines are skipped.
    """
    schema = ", ".join(f"{name} string" for name in (*columns, "misfit"))
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", location) for location in locations
    ]
    raw_df = spark.read.load(escaped_paths, "csv", schema, **READ_OPTIONS)
    reason = F.when(F.isnotnull("misfit"), "wrong_field_count")
    reconstructed_text = F.expr(
        f"array_join(array({', '.join(columns)}), ',', '{NULL_MARKER}')"
    )
    return raw_df.select(
        "*",
        F.col("_metadata.file_path").alias("uri"),
        F.monotonically_increasing_id().alias("place"),
        reason.when(_has_unclosed_quote(columns), "unclosed_quote").alias("reason"),
        F.coalesce("misfit", reconstructed_text).alias("record_text"),
    ).drop("misfit")


def _has_unclosed_quote(columns: Sequence[str]) -> Column:
    """Detect records whose field count is correct only because an unclosed quote spans other records.

    The parser keeps such a field's opening quote and ends the field just after the next field-opening
    quote. If there is no such quote, it is the last field and ends with a complete record line.
    """
    joined_fields = F.expr(f"concat_ws(chr(0), {', '.join(columns)})")
    last_field = F.col(columns[-1])
    delimiter_count = len(columns) - 1
    embedded_record_pattern = (
        rf"(?=[^\n\x00]*+\n)(?=(?:[^,\x00]*+,){{{delimiter_count}}})"
    )
    next_quote_pattern = (
        rf'(?:\A|\x00)"{embedded_record_pattern}[^\x00]*[,\n]"[^,\n\x00]*+(?:\x00|\z)'
    )
    eof_pattern = rf"\n[^,\n]*+(?:,[^,\n]*+){{{delimiter_count}}}\n\z"
    return joined_fields.contains("\n") & (
        joined_fields.rlike(next_quote_pattern) | last_field.rlike(eof_pattern)
    )


def _read_first_record(read_bytes: Callable[[int], bytes]) -> Header:
    """Parse the first record, doubling the buffer until a second record starts or the file ends.

    Return an empty header on a CSV error, such as an oversized unterminated field, or too many fields.
    """
    buffer, records = b"", []
    while len(records) < 2 and (
        chunk := read_bytes(max(len(buffer), INITIAL_READ_BYTES))
    ):
        buffer += chunk
        lines = io.StringIO(buffer.decode("utf-8-sig", "replace"), newline="")
        try:
            records = list(itertools.islice(csv.reader(lines), 2))
        except csv.Error:
            return ()
        if records and len(records[0]) > MAX_FIELDS:
            return ()
    return tuple(records[0]) if records else ()


def _read_headers_distributed(
    spark: SparkSession, locations: Sequence[str]
) -> dict[str, Header]:
    def try_read_header(location: str) -> Header | None:
        with contextlib.suppress(OSError, pa.ArrowException):
            uri = urllib.parse.quote(re.sub(r"\As3a:", "s3:", location), safe=":/@")
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_stream(path) as stream:
                return _read_first_record(stream.read)

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = map(try_read_header, batch["location"].to_pylist())
            yield batch.append_column(
                "header", pa.array(headers, pa.list_(pa.string()))
            )

    files_df = spark.createDataFrame(pa.table({"location": locations}))
    partitioned_df = files_df.repartition(1 + len(locations) // HEADERS_PER_TASK)
    headers_df = partitioned_df.mapInArrow(
        add_headers, "location string, header array<string>"
    ).dropna()
    grouped_df = headers_df.groupBy(F.spark_partition_id(), "header").agg(
        F.collect_list("location")
    )
    headers = {}
    for _, header, group_locations in grouped_df.collect():
        headers |= dict.fromkeys(group_locations, tuple(header))
    return headers
