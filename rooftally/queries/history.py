"""Queries that track offers across weekly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import duplicates, history, master_records, similar_offers
from rooftally.operators.estimates import estimate_distinct_offers
from rooftally.plans.history import ChangeFeed, CurrentOffers, MergedHistory
from rooftally.plans.pages import Crawls
from rooftally.plans.weekly import count_outputs, run_week
from rooftally.queries import inputs
from rooftally.sources.scratch import new_scratch_path
from rooftally.sources.stored_table import store
from rooftally.sources.tables import read_table


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job for every crawl, oldest first, and return its output row counts."""
    output_path = new_scratch_path(spark)
    run_dates = Crawls(spark, data_dir).dates()
    for run_date in run_dates:
        run_week(spark, data_dir, output_path, run_date)
    return count_outputs(spark, output_path, run_dates)


def upsert_files_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming files into the apartment history and return the result."""
    merged_history = MergedHistory(spark, new_scratch_path(spark))
    merged_history.start_from(inputs.load_apartments(spark, data_dir))
    merged_history.merge(inputs.load_aligned_files(spark, data_dir).rows())
    return merged_history.table.read()


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly loads incrementally and return the latest state of each offer."""
    current_offers = CurrentOffers(spark, new_scratch_path(spark))
    current_offers.apply_weekly_loads(inputs.history(spark, data_dir))
    return current_offers.read()


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of weekly inserts and deletes from which any snapshot can be rebuilt."""
    change_feed = ChangeFeed(spark, new_scratch_path(spark))
    change_feed.replace(inputs.load_apartments(spark, data_dir))
    return change_feed.table.read()


def offer_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price history as validity intervals (SCD Type 2)."""
    return store(
        history.build_price_versions(inputs.load_apartments(spark, data_dir)),
        new_scratch_path(spark),
    )


def one_row_per_offer_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by offer and week, keeping the most complete observation."""
    observations_df = inputs.history(spark, data_dir, spread=True)
    return store(
        history.deduplicate_by_offer_week(observations_df),
        new_scratch_path(spark),
        ["week_start"],
    )


def backfill_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing URLs from the nearest observation of the same offer."""
    observations_df = inputs.load_apartments(spark, data_dir).select(
        "id", "snapshot_date", "website"
    )
    return history.backfill_websites(observations_df)


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed crawls, off-schedule rows and late loads per week for both histories."""
    return history.build_crawl_calendar(inputs.load_histories(spark, data_dir))


def weekly_offer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and removed offers in each week."""
    return history.compute_offer_churn(inputs.load_apartments(spark, data_dir))


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offer counts per week, per four weeks and cumulatively."""
    return estimate_distinct_offers(inputs.load_apartments(spark, data_dir))


def same_flat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offer IDs by apartment, transitively linking relistings and coordinate changes."""
    groups_df = duplicates.group_duplicate_offers(
        inputs.load_apartments(spark, data_dir)
    )
    return store(groups_df, new_scratch_path(spark))


def consolidate_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per apartment so that relisted and long-listed ones count once."""
    master_records_df = master_records.consolidate_flats(
        inputs.load_apartments(spark, data_dir)
    )
    return store(master_records_df, new_scratch_path(spark))


def match_similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match offers to identify the same apartment advertised by several agents."""
    agents_df = read_table(spark, data_dir, "offer_agents")
    return similar_offers.match_similar_offers(
        inputs.load_apartments(spark, data_dir), agents_df
    )
