"""Crawl tracking: planned result pages, the offer links they contain and the fetch backlog."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.listing import link_id
from rooftally.operators.extraction import LINKS_FIELD, extract_fields, offer_fields
from rooftally.operators.frames import spread_by
from rooftally.operators.joins import skew_join, bloom_filter_rows
from rooftally.sources.folders import files_within_size_limit
from rooftally.sources.scratch import materialize

PAGES_PER_ROW = 1000
# Distinct URLs compress poorly, so files up to this size hold few enough rows to broadcast.
SEARCH_BYTES = 2 * 1024 * 1024
PAGE_NUMBER_DIGITS = 10


def generate_planned_pages(searches: DataFrame) -> DataFrame:
    """Return `search_id`, `page_no`, `kind` and `url` for every result page of every saved search.

    Each search is first split into page ranges, so that a very large one runs across many tasks.
    """
    last_page = F.col("max_pages").cast("bigint")
    range_starts = F.sequence(F.lit(1), last_page, F.lit(PAGES_PER_ROW))
    page_range = F.sequence(
        "start", F.least(F.col("start") + PAGES_PER_ROW - 1, last_page)
    )
    return (
        searches.filter(last_page >= 1)
        .withColumn("start", F.explode(range_starts))
        .transform(spread_by, "search_id", "start")
        .withColumn("page", F.explode(page_range))
        .select(
            "search_id",
            F.col("page").cast("int").alias("page_no"),
            "kind",
            F.concat("url_prefix", F.col("page").cast("string")).alias("url"),
        )
    )


def build_frontier(searches: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Return the planned pages with their fetch count and last successful crawl date."""
    capture_stats = result_pages.groupBy("url").agg(
        F.count_distinct("capture_id").alias("captures"),
        F.max(F.when(F.isnotnull("html"), F.col("crawl_date"))).alias(
            "last_crawl_date"
        ),
    )
    planned_df = generate_planned_pages(searches)
    joined_df = skew_join(planned_df, capture_stats, ["url"], "left").fillna(
        {"captures": 0}
    )
    return joined_df.select(*planned_df.columns, "captures", "last_crawl_date")


def match_searches(captures: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per capture and `kind` of search whose planned pages include its `url`.

    A prefix may end in a digit, so every possible split of the URL into prefix and page number is
    tried. The cost therefore scales with the number of captures, not the searches' page limits.
    """
    page_limits = searches.groupBy("url_prefix", "kind").agg(
        F.max("max_pages").alias("max_pages")
    )
    # If too large to broadcast, materialize so that Spark can split skewed keys in the join.
    page_limits = (
        F.broadcast(page_limits)
        if files_within_size_limit(searches, SEARCH_BYTES)
        else materialize(page_limits)
    )
    page_no = F.right("url", F.col("digits"))
    return (
        captures.withColumn(
            "digits", F.explode(F.sequence(F.lit(1), F.lit(PAGE_NUMBER_DIGITS)))
        )
        .filter(
            page_no.rlike(r"\A[1-9][0-9]*\z") & (F.col("digits") <= F.length("url"))
        )
        .withColumn("url_prefix", F.left("url", F.length("url") - F.col("digits")))
        .join(page_limits, "url_prefix")
        .filter(page_no.try_cast("bigint") <= F.col("max_pages"))
        .select(*captures.columns, "kind")
    )


def extract_offer_links(searches: DataFrame, result_pages: DataFrame) -> DataFrame:
    """Return the distinct offer links per crawl and kind, and how many planned pages list each."""
    pages = result_pages.select("crawl_date", "url", "html")
    page_key, search_key = (
        F.rtrim(name, F.lit(string.digits)) for name in ("url", "url_prefix")
    )
    parsed_df = extract_fields(
        bloom_filter_rows(pages, page_key, searches.select(search_key)), [LINKS_FIELD]
    )
    return (
        match_searches(parsed_df, searches)
        .withColumn("website", F.explode("links"))
        .groupBy("crawl_date", "kind", "website")
        .agg(
            link_id("website").alias("id"), F.count_distinct("url").alias("page_count")
        )
    )


def find_fetch_backlog(links: DataFrame, offer_pages: DataFrame) -> DataFrame:
    """Return the links of started crawls that have no fetched page with an id, and the reason."""
    pages = offer_pages.select(
        "capture_id",
        "crawl_date",
        F.col("url").alias("website"),
        F.isnotnull("html").alias("has_page"),
        "html",
    )
    attempts_df = (
        offer_fields(pages, [])
        .groupBy("crawl_date", "website")
        .agg(
            F.count_distinct("capture_id").alias("attempts"),
            F.bool_or("has_page").alias("has_page"),
            F.bool_or(F.isnotnull("id")).alias("is_done"),
        )
    )
    reason = (
        F.when(F.col("attempts") == 0, "not_fetched")
        .when(F.col("has_page"), "no_id")
        .otherwise("failed")
    )
    # Use a scalar subquery (one date per crawl): a join on date alone sends each crawl to one task.
    started_dates = offer_pages.agg(F.collect_set("crawl_date")).scalar()
    return (
        links.filter(F.array_contains(started_dates, F.col("crawl_date")))
        .join(attempts_df, ["crawl_date", "website"], "left")
        .fillna({"attempts": 0, "is_done": False})
        .filter(~F.col("is_done"))
        .select("crawl_date", "kind", "website", "attempts", reason.alias("reason"))
    )
