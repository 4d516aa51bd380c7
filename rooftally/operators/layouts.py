"""Align CSV files with header drift to the snapshot schema and validate them.

All functions work on archived records: one row per CSV record with `file_path`, `record_no` (the
header is 1), `arrived_at` and `record_text`. `csv_headers` maps header names to schema columns.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import parse_date
from rooftally.functions.files import (
    field_text,
    file_date,
    file_kind,
    header_key,
    split_csv_record,
    unquote,
)
from rooftally.functions.logic import all_not_null
from rooftally.functions.text import plain_number
from rooftally.operators.frames import with_column_no_pushdown
from rooftally.operators.joins import skew_join
from rooftally.schema import PROPERTY_KINDS, DataError, PropertyKind

MAX_HEADER_ALIASES = 100_000


def parse_file_headers(records: DataFrame, csv_headers: DataFrame) -> DataFrame:
    """Return each file's `kind`, header `fields` and the column names they map to (`named`).

    `csv_headers` is a small alias table, so it is inlined as a map literal to avoid a shuffle.
    """
    lookup_key = F.concat("kind", F.lit(" "), header_key("header_name"))
    aliases = (
        csv_headers.select(lookup_key.alias("key"), "column_name")
        .dropna()
        .take(MAX_HEADER_ALIASES + 1)
    )
    if len(aliases) > MAX_HEADER_ALIASES:
        raise DataError(f"csv_headers has more than {MAX_HEADER_ALIASES} rows")
    aliases_json = json.dumps(dict(sorted(aliases, reverse=True)))
    alias_map = F.from_json(F.lit(aliases_json), "map<string, string>")

    def resolve_column_name(field: Column) -> Column:
        return F.try_element_at(
            alias_map, F.concat("kind", F.lit(" "), header_key(field))
        )

    headers = records.filter(F.col("record_no") == 1).withColumn(
        "kind", file_kind("file_path")
    )
    split_df = headers.select(
        "file_path", "kind", split_csv_record("record_text").alias("fields")
    )
    return with_column_no_pushdown(
        split_df, "named", F.transform("fields", resolve_column_name)
    )


def explode_header_columns(records: DataFrame, csv_headers: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the column it maps to, if any."""
    fields_df = parse_file_headers(records, csv_headers).select(
        "*", F.posexplode("fields")
    )
    return fields_df.select(
        "file_path",
        "kind",
        (F.col("pos") + 1).alias("column_no"),
        unquote(F.col("col")).alias("header_name"),
        header_key("col").alias("key"),
        F.get("named", "pos").alias("column_name"),
    )


def file_layouts(records: DataFrame, csv_headers: DataFrame) -> DataFrame:
    """Return each file's `header_fields`, `alignment` and resolved `columns` in field order.

    A header that maps exactly to the snapshot columns is aligned by name. An unrecognized header
    with the expected field count is aligned by position. Any other file is rejected.
    """
    headers = parse_file_headers(records, csv_headers).withColumn(
        "header_fields", F.size("fields")
    )
    expected_columns = F.coalesce(
        *(
            F.when(
                (F.col("kind") == kind.name) & (F.col("header_fields") == len(columns)),
                _array_literal(columns),
            )
            for kind in PROPERTY_KINDS.values()
            for columns in kind.file_layouts
        )
    )
    names_match = F.sort_array("named") == F.sort_array(expected_columns)
    alignment = (
        F.when(expected_columns.isNull(), "rejected")
        .when(names_match, "by_name")
        .otherwise("by_position")
    )
    return headers.select(
        "file_path",
        "header_fields",
        alignment.alias("alignment"),
        F.when(names_match, F.col("named"))
        .otherwise(expected_columns)
        .alias("columns"),
    )


@dataclass(frozen=True)
class AlignedFiles:
    """CSV records of one property kind joined to their file layouts. Built by `align_files`."""

    kind: PropertyKind
    records: DataFrame

    def texts(self) -> DataFrame:
        """Return the accepted records with every snapshot column as a string."""
        select_exprs = (
            f"texts[{index}] AS {name}" for index, name in enumerate(self.kind.columns)
        )
        return self._accepted().selectExpr("file_path", "record_no", *select_exprs)

    def rows(self, *source_columns: str) -> DataFrame:
        """Return the accepted records as typed rows; unparseable numbers and dates are null."""
        return self._typed(self._accepted(), *source_columns)

    def value_errors(self) -> DataFrame:
        """Return the raw values that `rows` fails to parse as numbers or dates."""
        error_exprs = {
            field.name: f"IF({field.name} IS NULL, texts[{index}], NULL) AS {field.name}"
            for index, field in enumerate(self.kind.fields)
            if field.data_type != "string"
        }
        record_key = ["file_path", "record_no"]
        errors_df = self.rows(*record_key, "texts").selectExpr(
            *record_key, *error_exprs.values()
        )
        return errors_df.unpivot(
            record_key, list(error_exprs), "column_name", "raw_value"
        ).dropna()

    def _split(self) -> DataFrame:
        return with_column_no_pushdown(
            self.records, "fields", split_csv_record("record_text")
        )

    def _accepted(self) -> DataFrame:
        return _with_aligned_fields(
            self._split().filter((F.col("record_no") > 1) & _matches_layout())
        )

    def _typed(self, records: DataFrame, *source_columns: str) -> DataFrame:
        # Parse numbers in one array pass: per-column checks generate too much code for the JVM
        # to compile.
        data_types = _array_literal([field.data_type for field in self.kind.fields])
        numbers = F.zip_with(
            "texts",
            data_types,
            lambda text, data_type: F.when(data_type == "double", plain_number(text)),
        )
        snapshot_date = parse_date(
            F.get("texts", self.kind.columns.index("snapshot_date"))
        )
        expr_templates = {"string": "texts[{}]", "double": "numbers[{}]", "date": "day"}
        select_exprs = (
            f"{expr_templates[field.data_type].format(index)} AS {field.name}"
            for index, field in enumerate(self.kind.fields)
        )
        parsed_df = with_column_no_pushdown(records, "numbers", numbers).withColumn(
            "day", snapshot_date
        )
        return parsed_df.selectExpr(*select_exprs, *source_columns)


def align_files(
    records: DataFrame, csv_headers: DataFrame, kind: PropertyKind
) -> AlignedFiles:
    """Select a property kind's files by file name and resolve their layouts."""
    records = records.filter(file_kind("file_path") == kind.name)
    field_indices = F.transform(
        _array_literal(kind.columns),
        lambda name: (F.array_position("columns", name) - 1).cast("int"),
    )
    layouts = file_layouts(records, csv_headers).filter(all_not_null("columns"))
    layouts = layouts.select(
        "file_path", "header_fields", field_indices.alias("places")
    )
    return AlignedFiles(
        kind, skew_join(records, layouts, ["file_path"], "left", cheap_rows=True)
    )


def build_file_inventory(records: DataFrame, csv_headers: DataFrame) -> DataFrame:
    """List each file's kind, date, layout, record counts and delay, including non-snapshots."""
    width_counts = records.groupBy(
        "file_path", F.size(split_csv_record("record_text")).alias("width")
    ).agg(
        F.count_if(F.col("record_no") > 1).alias("records"),
        F.max("arrived_at").alias("arrived_at"),
    )
    kind = file_kind("file_path")
    snapshot_date = file_date("file_path")
    malformed_count = F.when(
        F.col("width") != F.col("header_fields"), F.col("records")
    ).otherwise(0)
    return (
        width_counts.join(file_layouts(records, csv_headers), "file_path", "left")
        .fillna({"header_fields": 0, "alignment": "rejected"})
        .groupBy("file_path", "header_fields", "alignment")
        .agg(
            F.sum("records").alias("data_records"),
            F.sum(malformed_count).alias("bad_records"),
            F.max("arrived_at").cast("date").alias("arrived_on"),
        )
        .select(
            "file_path",
            kind.alias("kind"),
            snapshot_date.alias("file_date"),
            "header_fields",
            F.when(kind.isNull(), "skipped")
            .otherwise(F.col("alignment"))
            .alias("alignment"),
            "data_records",
            "bad_records",
            F.datediff("arrived_on", snapshot_date).alias("days_late"),
        )
    )


def detect_header_drift(
    records: DataFrame, csv_headers: DataFrame, kind: PropertyKind
) -> DataFrame:
    """Report the mapped column, date range and position range of each header name for a kind."""
    snapshot_date = file_date("file_path")
    return (
        explode_header_columns(records, csv_headers)
        .filter(F.col("kind") == kind.name)
        .groupBy("header_name", "column_name")
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.min(snapshot_date).alias("first_file_date"),
            F.max(snapshot_date).alias("last_file_date"),
            F.min("column_no").alias("min_column_no"),
            F.max("column_no").alias("max_column_no"),
        )
    )


def get_current_header(csv_headers: DataFrame, kind: PropertyKind) -> list[str]:
    """Return one header name per snapshot column, preferring the alias used in new files."""
    default_headers = {field.name: field.csv_header for field in kind.fields}
    preferred = F.min(
        F.struct(~F.col("header_name").isin(*default_headers.values()), "header_name")
    )
    configured_headers = (
        csv_headers.filter(
            (F.col("kind") == kind.name) & F.col("column_name").isin(kind.columns)
        )
        .groupBy("column_name")
        .agg(preferred["header_name"])
    )
    return list((default_headers | dict(configured_headers.collect())).values())


def _array_literal(names: list[str]) -> Column:
    """Build a constant array from one literal; a literal per element is slow for wide schemas."""
    return F.split(F.lit(" ".join(names)), " ")


def _with_aligned_fields(records: DataFrame) -> DataFrame:
    """Add `texts`, the record's fields in snapshot column order."""
    aligned_fields = F.transform(
        "places", lambda index: field_text(F.get("fields", index))
    )
    return with_column_no_pushdown(records, "texts", aligned_fields)


def _matches_layout() -> Column:
    """Check the field count against the header; null for rejected files, which have no layout."""
    return F.size("fields") == F.col("header_fields")
