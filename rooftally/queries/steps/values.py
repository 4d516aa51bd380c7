"""Column-level parsing and transformation steps for text, URLs, dates and prices."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions import listing, text
from rooftally.functions.dates import week_start
from rooftally.operators.history import OBSERVATION_KEY
from rooftally.operators.shortlist import SUBURBS
from rooftally.queries.inputs import REPORT_DATE, load_apartments
from rooftally.sources.tables import read_table


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each title, as is done for keyword matching."""
    return _select_with_derived_columns(
        spark, data_dir, "title", lower_title=F.lower("title")
    )


def trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim `compartments` in two ways: basic whitespace only, and all Unicode whitespace."""
    return _select_with_derived_columns(
        spark,
        data_dir,
        "compartments",
        without_blanks=text.trim_blanks("compartments"),
        without_white_space=text.trim_white_space("compartments"),
    )


def regex_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each title to one line, collapsing runs of basic whitespace to a single space."""
    normalized_title = F.regexp_replace(
        text.trim_blanks("title"), f"[{text.BASIC_WHITESPACE}]+", " "
    )
    return _select_with_derived_columns(
        spark, data_dir, "title", one_line=normalized_title
    )


def regex_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first room count and the first area from each title."""
    title_columns = {
        "stated_rooms": listing.extract_rooms_from_title(),
        "stated_area": listing.extract_area_from_title(),
    }
    return _select_with_derived_columns(spark, data_dir, "title", **title_columns)


def regex_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all numbers from `height_regime`, one per row. Only the first is used as the height."""
    numbers = F.regexp_extract_all("height_regime", F.lit("[0-9]+"), 0)
    apartments = load_apartments(spark, data_dir)
    return apartments.select(
        *OBSERVATION_KEY,
        "height_regime",
        F.posexplode(numbers).alias("place", "number"),
    )


def first_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the building height as the first integer in `height_regime`."""
    return _select_with_derived_columns(
        spark, data_dir, "height_regime", height=text.first_digit_run("height_regime")
    )


def regex_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which blocklisted suburbs appear in each URL."""
    suburb_flags = {
        f"in_{suburb}": F.col("website").rlike(suburb) for suburb in SUBURBS
    }
    return _select_with_derived_columns(spark, data_dir, "website", **suburb_flags)


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the scheme and host from each URL."""
    path = F.regexp_replace("website", "^https?://[^/]*", "")
    return _select_with_derived_columns(spark, data_dir, "website", path=path)


def str_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the town and district from each URL into a place name."""
    return _select_with_derived_columns(
        spark, data_dir, "website", place=listing.place_name("website")
    )


def id_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer ID from each URL, which is the join key between links and offers."""
    return _select_with_derived_columns(
        spark, data_dir, "website", link_id=listing.link_id("website")
    )


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the offer capture log's columns to match the snapshot schema for joining."""
    captures = read_table(spark, data_dir, "offer_pages").drop("html")
    return captures.withColumnsRenamed(
        {"url": "website", "crawl_date": "snapshot_date"}
    )


def conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation's VAT flag to a VAT rate; a null flag gives a null rate."""
    has_vat = F.col("vat") == listing.WITH_VAT
    vat_rate = F.when(has_vat, listing.VAT_RATE).when(~has_vat, 0.0)
    return _select_with_derived_columns(spark, data_dir, "vat", vat_rate=vat_rate)


def total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each observation's VAT-inclusive price from its price and VAT flag."""
    price_with_vat = listing.total_price(F.col("price"), F.col("vat"))
    return _select_with_derived_columns(
        spark, data_dir, "price", "vat", total_price=price_with_vat
    )


def latest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the start date of each observation's crawl week."""
    return _select_with_derived_columns(
        spark, data_dir, week_start=week_start("snapshot_date")
    )


def stamp_date(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Add the run date and each observation's age in days as of that date."""
    age_days = F.datediff(F.lit(as_of), "snapshot_date")
    return _select_with_derived_columns(
        spark, data_dir, run_date=F.lit(as_of), age_days=age_days
    )


def _select_with_derived_columns(
    spark: SparkSession, data_dir: str, *source_columns: str, **derived_columns: Column
) -> DataFrame:
    return (
        load_apartments(spark, data_dir)
        .select(*OBSERVATION_KEY, *source_columns)
        .withColumns(derived_columns)
    )
