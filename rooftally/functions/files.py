"""Column expressions for parsing snapshot file names and CSV records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.dates import parse_date
from rooftally.schema import PROPERTY_KINDS

NULL_MARKER = "NA"
FILE_DATE_PATTERN = r"([0-9]{4}[-_][0-9]{1,2}[-_][0-9]{1,2})\.csv\z"
PART_FILE_PATTERN = r"(\.csv)/part-[^/]*\z|(?<![^/])([^/]++)/part-[0-9]+-\2\z"
# Matches a field and its trailing comma. An escaped quote (`""`) is matched as two adjacent
# quoted segments.
CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def normalize_part_file_path(path: Column | str) -> Column:
    """Map `x.csv/part-*` and `x/part-<number>-x` to their directory; keep other paths as is."""
    return F.regexp_replace(path, PART_FILE_PATTERN, "$1$2")


def file_name(path: Column | str) -> Column:
    """Return the base name of the path after applying `normalize_part_file_path`."""
    return F.substring_index(normalize_part_file_path(path), "/", -1)


def file_kind(path: Column | str) -> Column:
    """Infer the property kind from the file name; null if the file is not a snapshot."""
    name = file_name(path)
    return F.coalesce(
        *(
            F.when(name.contains(kind.file_word), kind.name)
            for kind in PROPERTY_KINDS.values()
        )
    )


def file_date(path: Column | str) -> Column:
    """Parse the dash- or underscore-separated date suffix of the file name."""
    return parse_date(
        F.translate(F.regexp_extract(file_name(path), FILE_DATE_PATTERN, 1), "_", "-")
    )


def split_csv_record(record: Column | str) -> Column:
    """Split a CSV record into fields, preserving quotes.

    `from_csv` needs the column count up front and cannot distinguish an empty trailing field from
    a missing one.
    """
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_text(field: Column) -> Column:
    """Return the unquoted field value; null if it is empty or the null marker, quoted or not."""
    return F.when(
        ~field.isin("", '""', NULL_MARKER, f'"{NULL_MARKER}"'), unquote(field)
    )


def header_key(header_name: Column | str) -> Column:
    """Lowercase a header and strip non-alphanumerics, so `Built.Area` matches `Built Area`."""
    return F.regexp_replace(F.lower(header_name), r"[^\p{L}\p{Nd}]", "")
