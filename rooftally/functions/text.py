"""Column expressions for trimming strings, searching them and parsing numbers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.logic import any_of

BASIC_WHITESPACE = " \t\r\n"
# Characters with the Unicode White_Space property.
UNICODE_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NUMBER_PATTERN = (
    r"\A[ \t\r\n]*+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?[ \t\r\n]*+\z"
)


def trim_blanks(text: Column | str) -> Column:
    return F.btrim(text, F.lit(BASIC_WHITESPACE))


def trim_white_space(text: Column | str) -> Column:
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first match of `pattern`; null if there is none."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def plain_number(text: Column) -> Column:
    """Parse a decimal number as a double, else null. A bare cast would accept `1d` or `NaN`."""
    return F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double")


def first_digit_run(text: Column | str) -> Column:
    """Extract the first integer in `text`: 64 for `64,5 mp`, 2 for `2S+P+10E`, null for `P`."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("double")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal, case-sensitive `substrings`."""
    return any_of(text.contains(substring) for substring in substrings)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words (runs of letters) in `text`."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
