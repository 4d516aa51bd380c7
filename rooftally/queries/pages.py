"""Queries on the crawl and its captured pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.markup import PageField, SelectorStep
from rooftally.operators import crawl, page_checks
from rooftally.operators.extraction import extract_fields, by_class
from rooftally.plans import pages as jobs
from rooftally.plans.pages import Crawls
from rooftally.schema import APARTMENT, HOUSE
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.tables import read_table

ARTICLE_FIELDS = (
    PageField("headings", [SelectorStep("article"), SelectorStep("h1")]),
    PageField("ads", [by_class("ad")]),
    PageField(
        "menu_links",
        [SelectorStep("nav"), SelectorStep("li"), SelectorStep("a")],
        "href",
    ),
)


def apartments_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed apartment snapshot for each crawl and also publish it as CSV."""
    return jobs.build_snapshots(
        Crawls(spark, data_dir), APARTMENT, new_scratch_path(spark)
    )


def houses_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed house snapshot for each crawl, parsing prices from display text."""
    return jobs.build_snapshots(Crawls(spark, data_dir), HOUSE, new_scratch_path(spark))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages planned for the saved searches and whether each was captured."""
    crawls = Crawls(spark, data_dir)
    return crawl.build_frontier(
        crawls.searches, read_table(spark, data_dir, "result_pages")
    )


def crawl_offer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct offer links and their IDs from each crawl's planned result pages."""
    return jobs.collect_links(Crawls(spark, data_dir), new_scratch_path(spark))


def offer_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offer links still to be fetched after an interrupted or partially failed crawl."""
    return jobs.write_fetch_list(Crawls(spark, data_dir), new_scratch_path(spark))


def offer_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields from every captured offer page, including broken pages."""
    return jobs.extract_offer_pages(
        Crawls(spark, data_dir), new_scratch_path(spark)
    ).drop("crawl_date")


def offer_attribute_conflicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find offers whose pages have conflicting values for a label; fail on any if `strict`."""
    return page_checks.find_attribute_conflicts(
        Crawls(spark, data_dir).offer_pages, strict
    )


def page_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute labels of each crawl, including new ones that a snapshot would ignore."""
    crawls = Crawls(spark, data_dir)
    return page_checks.detect_label_drift(crawls.offer_pages, crawls.page_labels)


def page_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages in each crawl from which each field can be extracted."""
    return page_checks.compute_field_coverage(Crawls(spark, data_dir).offer_pages)


def offer_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose offer ID differs from the ID in their URL or map."""
    return page_checks.find_id_mismatches(Crawls(spark, data_dir).offer_pages)


def misread_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apartments whose floor is misparsed as a single digit and report the shortlist impact."""
    crawls = Crawls(spark, data_dir)
    return page_checks.find_misparsed_floors(crawls.offer_pages, crawls.page_labels)


def recover_redesigned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover offers missing from snapshots due to the site redesign, using earlier attributes."""
    return jobs.recover_redesigned(Crawls(spark, data_dir), new_scratch_path(spark))


def custom_page_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[PageField] = ARTICLE_FIELDS
) -> DataFrame:
    """Extract user-defined fields from the pages of another site."""
    pages_df = read_table(spark, data_dir, "pages", spread=True)
    return extract_fields(pages_df.select("page_id", "html"), fields)
