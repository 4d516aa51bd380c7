"""Queries that build apartment shortlists for buyers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import buyers, places, shortlist
from rooftally.operators.shortlist import SHORTLIST_LENGTH, BuyerRules
from rooftally.plans import shortlist as jobs
from rooftally.plans.pages import Crawls
from rooftally.queries import inputs
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.stored_table import store
from rooftally.sources.tables import read_table


def shortlist_top10(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = inputs.REPORT_DATE,
    rules: BuyerRules = BuyerRules(),
) -> DataFrame:
    """Return the ten cheapest active apartment offers per square metre that meet the rules."""
    records_df, csv_headers_df = inputs.load_records_and_headers(spark, data_dir)
    current_crawl = Crawls(spark, data_dir, as_of)
    return jobs.shortlist(
        records_df, csv_headers_df, current_crawl, rules, SHORTLIST_LENGTH
    )


def shortlist_full(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = inputs.REPORT_DATE,
    rules: BuyerRules = BuyerRules(),
) -> DataFrame:
    """Return all active apartment offers that meet the rules, cheapest per square metre first."""
    records_df, csv_headers_df = inputs.load_records_and_headers(spark, data_dir)
    current_crawl = Crawls(spark, data_dir, as_of)
    return store(
        jobs.shortlist(records_df, csv_headers_df, current_crawl, rules),
        new_scratch_path(spark),
    )


def offers_online_status(
    spark: SparkSession, data_dir: str, as_of: dt.date = inputs.REPORT_DATE
) -> DataFrame:
    """Join the latest apartment snapshot to the links crawled on `as_of` and flag offline offers."""
    records_df, csv_headers_df = inputs.load_records_and_headers(spark, data_dir)
    return jobs.get_online_status(
        records_df, csv_headers_df, Crawls(spark, data_dir, as_of)
    )


def weekly_shortlists(
    spark: SparkSession, data_dir: str, rules: BuyerRules = BuyerRules()
) -> DataFrame:
    """Return the top ten offers for each past week, with week-over-week rank changes."""
    eligible_df = inputs.load_apartments_where(spark, data_dir, rules.are_met())
    return shortlist.weekly_shortlists(eligible_df, rules)


def shortlist_rule_funnel(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: dt.date = inputs.LATEST_CRAWL_DATE,
    rules: BuyerRules = BuyerRules(),
) -> DataFrame:
    """Report how many candidates each rule excludes and how many dropping it would add."""
    return shortlist.build_rule_funnel(
        inputs.load_apartments_on(spark, data_dir, snapshot_date), rules
    )


def buyer_shortlists(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: dt.date = inputs.LATEST_CRAWL_DATE,
) -> DataFrame:
    """Return each buyer's ten cheapest offers per square metre under their own rules."""
    buyer_rules_df = read_table(spark, data_dir, "buyer_rules")
    return buyers.buyer_shortlists(
        inputs.load_apartments_on(spark, data_dir, snapshot_date), buyer_rules_df
    )


def suburb_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that pass the URL blocklist but whose coordinates lie among blocked offers."""
    return places.find_suburb_blocklist_misses(inputs.load_apartments(spark, data_dir))
