"""Read delivered snapshot files with different CSV layouts into a single table.

Only the headers are read up front. Spark's CSV reader then loads each layout's files in one scan
with a fixed schema, so the text is parsed once and is never shuffled or copied.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import parse_date
from rooftally.functions.files import normalize_part_file_path
from rooftally.functions.text import plain_number
from rooftally.operators.frames import union_all
from rooftally.operators.joins import skew_join
from rooftally.operators.layouts import file_layouts
from rooftally.schema import DataError, PropertyKind
from rooftally.sources.csv_files import Header, read_headers, read_records
from rooftally.sources.scratch import materialize
from rooftally.sources.tables import create_small_df

REJECT_SCHEMA = "file_path string, record_no bigint, reason string, record_text string"
VALUE_PARSERS = {"double": plain_number, "date": parse_date}


@dataclass(frozen=True)
class Delivery:
    """The delivered files for one property kind, as created by `open_delivery`.

    `records` holds the contents of the readable files, and `refused` lists the files rejected
    entirely, as `REJECT_SCHEMA` rows. Pass `file_path` in `source_columns` to include it in rows.
    """

    kind: PropertyKind
    records: DataFrame
    refused: list[tuple]

    def texts(self) -> DataFrame:
        """Return the accepted records with `file_path` and all snapshot columns as raw strings."""
        return self.records.filter(F.isnull("reason")).select(
            "file_path", *self.kind.columns
        )

    def rows(self, *source_columns: str) -> DataFrame:
        """Return the accepted records as typed rows. Unparseable numbers and dates become null."""
        return self._typed(self.texts()).select(*self.kind.columns, *source_columns)

    def rows_and_rejects(self, *source_columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the output of `rows` and the rejects (`REJECT_SCHEMA`), parsing the input once.

        `record_no` runs consecutively across the parts of a delivered file; the header is record 1.
        """
        is_rejected = F.isnotnull("reason")
        records_df = self.records.withColumn(
            "record_text", F.when(is_rejected, F.col("record_text"))
        )
        parsed_df = materialize(self._typed(records_df))
        valid_df = parsed_df.filter(~is_rejected).select(
            *self.kind.columns, *source_columns
        )

        malformed_df = skew_join(
            parsed_df.filter(is_rejected), _shifts(parsed_df), ["uri"], cheap_rows=True
        )
        record_no = (F.col("place") + F.col("shift")).alias("record_no")
        rejects_df = malformed_df.select(
            "file_path", record_no, "reason", "record_text"
        )
        return valid_df, rejects_df.union(
            create_small_df(parsed_df.sparkSession, self.refused, REJECT_SCHEMA)
        )

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        parsers = (
            (field.name, VALUE_PARSERS.get(field.data_type))
            for field in self.kind.fields
        )
        return raw_df.withColumns(
            {name: parse(F.col(name)) for name, parse in parsers if parse}
        )


def open_delivery(
    listing: DataFrame,
    folder: str,
    csv_headers: DataFrame,
    kind: PropertyKind,
    strict: bool = False,
) -> Delivery:
    """Group the files in `listing`, a file listing of `folder`, by header layout and read them.

    Hidden files and files with an unknown layout are rejected, or raise `DataError` if `strict`.
    """
    spark = csv_headers.sparkSession
    files = listing.collect()
    headers = read_headers(spark, [file.location for file in files if file.location])
    layouts = _resolve_layouts(set(headers.values()), csv_headers, kind)
    paths_by_layout = defaultdict(list)
    rejected_files = set()
    for location, file_path in files:
        if location is None:
            rejected_files.add((file_path, 0, "hidden_file", None))
        elif columns := layouts[headers[location]]:
            paths_by_layout[tuple(columns)].append(location)
        else:
            rejected_files.add(
                (file_path, 1, "unknown_layout", ",".join(headers[location]))
            )
    if strict and rejected_files:
        raise DataError(f"{min(rejected_files)[0]} is hidden or has an unknown layout")

    groups = paths_by_layout or {tuple(kind.columns): []}
    records = union_all(
        read_records(spark, paths, columns) for columns, paths in groups.items()
    )
    missing_columns = dict.fromkeys(
        set(kind.columns) - set(records.columns), F.lit(None).cast("string")
    )
    records = records.withColumns(
        {**missing_columns, "file_path": _relative_path(folder)}
    )
    return Delivery(kind, records, sorted(rejected_files))


def _resolve_layouts(
    headers: Iterable[Header], csv_headers: DataFrame, kind: PropertyKind
) -> dict[Header, list[str] | None]:
    """Map each header to its column names using `file_layouts`."""
    headers_by_name = {
        f"{kind.file_word} {i}": header for i, header in enumerate(headers)
    }
    header_rows = (
        (name, 1, ",".join('"{}"'.format(field.replace('"', '""')) for field in header))
        for name, header in headers_by_name.items()
    )
    ddl = "file_path string, record_no bigint, record_text string"
    layouts_df = file_layouts(
        create_small_df(csv_headers.sparkSession, header_rows, ddl), csv_headers
    )
    return {headers_by_name[row.file_path]: row.columns for row in layouts_df.collect()}


def _relative_path(folder: str) -> Column:
    location = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    return normalize_part_file_path(F.substr(location, F.lit(len(folder) + 2)))


def _shifts(parsed_df: DataFrame) -> DataFrame:
    """Return the offset per `uri` that converts `place` to a record number in the delivered file."""
    part_stats = parsed_df.groupBy("file_path", "uri").agg(
        F.min("place").alias("first_place"), F.count("*").alias("records")
    )
    file_window = Window.partitionBy("file_path").orderBy("uri")
    preceding_records = F.sum("records").over(file_window) - F.col("records")
    return part_stats.select(
        "uri", (preceding_records + 2 - F.col("first_place")).alias("shift")
    )
