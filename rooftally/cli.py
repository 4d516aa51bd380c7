"""The command line: `python -m rooftally <command> --data <folder> --output <folder>`."""

import argparse
import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators.shortlist import BuyerRules
from rooftally.plans import cleaning
from rooftally.plans.files import merge_files, read_drop_folder
from rooftally.plans.pages import Crawls, build_snapshots
from rooftally.plans.shortlist import is_latest_file, write_shortlist
from rooftally.plans.weekly import count_outputs, run_week
from rooftally.queries.catalog import get_all_queries
from rooftally.schema import APARTMENT, PROPERTY_KINDS
from rooftally.session import build_session
from rooftally.sources.stored_table import store
from rooftally.sources.tables import read_table, read_table_stream
from rooftally.streaming.captures import CrawlProgress, OfferPrices, crawl_events
from rooftally.streaming.ingest import SnapshotIngest
from rooftally.streaming.sightings import ListingSpells, ShortlistAlerts, WeeklyTotals

CLEANING_STRATEGIES = {
    "basic": cleaning.clean_basic,
    "thresholds": cleaning.clean_thresholds,
    "statistical": cleaning.clean_statistical,
    "holdout": cleaning.split_holdout,
}
# Each streaming job with the tables that it watches.
STREAMS = {
    "offer-prices": (OfferPrices, ["offer_pages"]),
    "crawl-progress": (CrawlProgress, ["result_pages", "offer_pages"]),
    "weekly-totals": (WeeklyTotals, ["apartment_history"]),
    "alerts": (ShortlistAlerts, ["apartment_history"]),
    "spells": (ListingSpells, ["apartment_history"]),
}


def weekly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one week from pages to snapshots, cleaned tables and the shortlist."""
    run_week(
        spark,
        options.data,
        options.output,
        options.date,
        options.rules,
        options.revision,
    )
    return count_outputs(spark, options.output, [options.date])


def snapshot(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn captured pages into CSV snapshots."""
    crawls = Crawls(spark, options.data, options.date)
    return build_snapshots(
        crawls, PROPERTY_KINDS[options.kind], options.output, options.strict
    )


def merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the CSV files of a drop folder into one typed history."""
    kind = PROPERTY_KINDS[options.kind]
    csv_headers = _csv_headers(spark, options)
    delivery = read_drop_folder(
        options.drop_folder, csv_headers, kind, strict=options.strict
    )
    return merge_files(delivery, options.output)


def clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean the apartment files of a drop folder."""
    rows = read_drop_folder(
        options.drop_folder, _csv_headers(spark, options), APARTMENT
    ).rows()
    return CLEANING_STRATEGIES[options.recipe](rows, options.output)


def shortlist(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the latest delivered apartments that are still online and meet a buyer's rules."""
    today = Crawls(spark, options.data, options.date)
    csv_headers = _csv_headers(spark, options)
    is_latest = is_latest_file(options.date)
    snapshot = read_drop_folder(
        options.drop_folder, csv_headers, APARTMENT, is_latest
    ).rows()
    return write_shortlist(snapshot, today, options.rules, options.output).orderBy(
        "rank_no"
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append the files that are new in a drop folder to the stored history."""
    csv_headers = _csv_headers(spark, options)
    job = SnapshotIngest(
        options.drop_folder, csv_headers, PROPERTY_KINDS[options.kind], options.output
    )
    job.ingest()
    return job.read()


def follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring a streaming result up to date with the files that are new in the input tables."""
    job_type, tables = STREAMS[options.stream]
    streams = [read_table_stream(spark, options.data, name) for name in tables]
    settings = {"rules": options.rules} if job_type is ShortlistAlerts else {}
    job = job_type(spark, options.output, **settings)
    job.catch_up(crawl_events(*streams) if job_type is CrawlProgress else streams[0])
    return job.read()


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query and store its result under its name."""
    result = get_all_queries()[options.name](spark, options.data)
    return store(result, f"{options.output}/{options.name}")


def parse_args(arguments: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "rooftally", description="Property-listing analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        own.add_argument("--data", required=True, help="the folder of the input tables")
        own.add_argument("--output", required=True, help="the folder for the results")
        return own

    of = {
        command: add(command)
        for command in (
            weekly,
            snapshot,
            merge,
            clean,
            shortlist,
            ingest,
            follow,
            query,
        )
    }
    for command in (merge, clean, shortlist, ingest):
        of[command].add_argument(
            "--drop-folder", required=True, help="the folder of CSV files"
        )
    for command in (snapshot, merge, ingest):
        of[command].add_argument(
            "--kind", choices=PROPERTY_KINDS, default=APARTMENT.name
        )
    for command in (weekly, shortlist):
        of[command].add_argument(
            "--date", type=dt.date.fromisoformat, default=dt.date.today()
        )
    for command in (weekly, shortlist, follow):
        of[command].add_argument(
            "--rules",
            type=lambda text: BuyerRules(**json.loads(text)),
            default=BuyerRules(),
            help='changes to the rules as JSON, such as {"price_under": 120000}',
        )
    of[weekly].add_argument(
        "--revision", type=int, default=1, help="raise it to redo a date"
    )
    of[snapshot].add_argument(
        "--date", type=dt.date.fromisoformat, help="default: all crawls"
    )
    of[snapshot].add_argument(
        "--strict", action="store_true", help="fail on conflicting values"
    )
    of[merge].add_argument(
        "--strict", action="store_true", help="fail on an unknown layout"
    )
    of[clean].add_argument("recipe", choices=CLEANING_STRATEGIES)
    of[follow].add_argument("stream", choices=STREAMS)
    of[query].add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    return parser.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its main result."""
    options = parse_args(arguments)
    options.command(build_session(), options).show()


def _csv_headers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_table(spark, options.data, "csv_headers")
