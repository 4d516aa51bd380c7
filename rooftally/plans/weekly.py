"""Restartable weekly pipeline from crawled pages to snapshots, cleaned tables and the shortlist."""

import datetime as dt
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.assembly import assemble_snapshot, extract_linked_offers
from rooftally.operators.cleaning import (
    CLEANED_COLUMNS,
    clean_statistically,
    is_held_out,
)
from rooftally.operators.frames import union_all
from rooftally.operators.plausibility import is_plausible
from rooftally.operators.shortlist import (
    BuyerRules,
    rank_offers,
    filter_eligible_offers,
)
from rooftally.plans.history import get_snapshot_store
from rooftally.plans.pages import Crawls
from rooftally.schema import APARTMENT, PROPERTY_KINDS
from rooftally.session import run_concurrently
from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import create_small_df

RESULT_TABLES = ("threshold", "statistical", "holdout", "shortlist")


def get_weekly_output_table(spark: SparkSession, output: str, name: str) -> StoredTable:
    """Return the output table for `links` or one of `RESULT_TABLES`, partitioned by run date."""
    return StoredTable(spark, f"{output}/weekly_{name}", ["run_date"])


def run_week(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_date: dt.date,
    rules: BuyerRules = BuyerRules(),
    revision: int = 1,
) -> None:
    """Process the crawl for `run_date` from the tables in `data_dir`.

    Each stage labels its commit with `run_date` and `revision`, so a rerun with the same values
    skips completed stages. A higher `revision` recomputes all stages, for example after late
    retries, and overwrites only this date's outputs.
    """
    commit_label = f"{run_date} revision {revision}"
    crawl = Crawls(spark, data_dir, run_date)

    def is_run_partition(partition: dict[str, str]) -> bool:
        return partition["run_date"] == str(run_date)

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> StoredTable:
        table = get_weekly_output_table(spark, output, name)
        if not table.has_applied(commit_label):
            df = compute().withColumn("run_date", F.lit(run_date))
            table.replace_partitions(df, commit_label, also=is_run_partition)
        return table

    links = run_stage("links", crawl.links).read(is_run_partition)
    get_offers = cache(lambda: extract_linked_offers(crawl.offer_pages, links))
    snapshot_store = get_snapshot_store(spark, output)
    for kind in PROPERTY_KINDS.values():
        if not snapshot_store.table.has_applied(f"{kind.name} {commit_label}"):
            snapshot = assemble_snapshot(get_offers(), links, crawl.page_labels, kind)
            snapshot_store.write(
                snapshot, kind, run_date, f"{kind.name} {commit_label}"
            )

    snapshot_date = F.col("snapshot_date")
    history = (
        snapshot_store.read(APARTMENT)
        .filter(snapshot_date <= run_date)
        .select(CLEANED_COLUMNS)
    )
    latest_df = history.filter(snapshot_date == run_date)
    live_links = links.filter(F.col("kind") == APARTMENT.name)
    stages = {
        "threshold": lambda: history.filter(is_plausible()),
        "statistical": lambda: clean_statistically(history),
        "holdout": lambda: history.filter(is_held_out()),
        "shortlist": lambda: rank_offers(
            filter_eligible_offers(latest_df, live_links, rules, is_stored=True)
        ),
    }
    run_concurrently(
        spark, *(partial(run_stage, name, compute) for name, compute in stages.items())
    )


def count_outputs(
    spark: SparkSession, output: str, run_dates: Sequence[dt.date]
) -> DataFrame:
    """Return the row counts of the snapshots, history and result tables for each completed run."""
    row_counts = _count_stored_rows(spark, output) if run_dates else Counter()
    apartment_counts = {
        day: n for (name, day), n in row_counts.items() if name == APARTMENT.name
    }
    for run_date in run_dates:
        row_counts["history", run_date] = sum(
            n for day, n in apartment_counts.items() if day <= run_date
        )
    output_names = [*PROPERTY_KINDS, "history", *RESULT_TABLES]
    report_rows = (
        (day, *(row_counts[name, day] for name in output_names)) for day in run_dates
    )
    count_columns_ddl = ", ".join(f"{name}_rows bigint" for name in output_names)
    return create_small_df(spark, report_rows, f"run_date date, {count_columns_ddl}")


def _count_stored_rows(
    spark: SparkSession, output: str
) -> Counter[tuple[str, dt.date]]:
    """Count the stored rows by output name and date."""
    snapshots = (
        get_snapshot_store(spark, output).table.read().select("kind", "snapshot_date")
    )
    results = (
        get_weekly_output_table(spark, output, name)
        .read()
        .select(F.lit(name), "run_date")
        for name in RESULT_TABLES
    )
    combined = union_all(df.toDF("name", "day") for df in (snapshots, *results))
    return Counter(
        {
            (name, day): n
            for name, day, n in combined.groupBy(combined.columns).count().collect()
        }
    )
