"""Jobs that build a buyer's shortlist from the latest delivered snapshot and today's live links."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import week_start
from rooftally.functions.files import file_date
from rooftally.functions.listing import living_area
from rooftally.operators.layouts import align_files
from rooftally.operators.shortlist import (
    BuyerRules,
    join_live_links,
    rank_offers,
    filter_eligible_offers,
)
from rooftally.plans.pages import Crawls
from rooftally.schema import APARTMENT
from rooftally.session import run_concurrently
from rooftally.sources.scratch import materialize
from rooftally.sources.stored_table import store


def is_latest_file(as_of: dt.date) -> Column:
    """Check whether the date in `file_path` is the latest crawl date on or before `as_of`."""
    crawl_date = week_start(as_of)
    # The date check implies the suffix check, but only a predicate this simple can be pushed down
    # to skip row groups.
    suffix = F.concat(F.day(crawl_date).cast("string"), F.lit(".csv"))
    return F.col("file_path").contains(suffix) & (file_date("file_path") == crawl_date)


def load_latest_snapshot(
    records: DataFrame, csv_headers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return the rows of the latest apartment files, without parsing any other file."""
    return align_files(
        records.filter(is_latest_file(as_of)), csv_headers, APARTMENT
    ).rows()


def get_online_status(
    records: DataFrame, csv_headers: DataFrame, crawl: Crawls
) -> DataFrame:
    """Left join the latest snapshot to the links in today's `crawl` and add an `is_online` flag."""
    snapshot = load_latest_snapshot(records, csv_headers, crawl.day)
    with_area = snapshot.withColumn("usable_area", living_area())
    with_links = join_live_links(with_area, crawl.links(APARTMENT))
    return with_links.select(
        *APARTMENT.columns, F.isnotnull("website").alias("is_online")
    )


def shortlist(
    records: DataFrame,
    csv_headers: DataFrame,
    crawl: Crawls,
    rules: BuyerRules = BuyerRules(),
    top_n: int | None = None,
) -> DataFrame:
    """Rank the offers that satisfy `rules` and are live in today's `crawl`, up to `top_n` if set."""
    snapshot, links = run_concurrently(
        crawl.spark,
        lambda: load_latest_snapshot(records, csv_headers, crawl.day),
        lambda: materialize(crawl.links(APARTMENT).select("id", "website")),
    )
    return rank_offers(
        filter_eligible_offers(snapshot, links, rules, is_stored=True), top_n
    )


def write_shortlist(
    snapshot: DataFrame, crawl: Crawls, rules: BuyerRules, output: str
) -> DataFrame:
    """Rank the eligible offers in `snapshot` and write the result (see `shortlist`)."""
    eligible_offers = filter_eligible_offers(snapshot, crawl.links(APARTMENT), rules)
    return store(rank_offers(eligible_offers), f"{output}/ranked_offers")
