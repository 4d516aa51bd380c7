"""Convert weekly full snapshots to a change feed of added and removed rows, and back.

Most offers are unchanged from week to week, so the feed is much smaller than the snapshots. Each
snapshot is treated as a multiset: the feed tracks row counts and needs no primary key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import week_start
from rooftally.functions.logic import all_not_null
from rooftally.operators.frames import spread_by
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

COPIES_PER_BUNDLE = 10_000
# Longer spans mean fewer groups per long-lived row, but each extra week adds a counter per group.
WEEKS_PER_SPAN = 8


def compute_weekly_changes(sightings: DataFrame) -> DataFrame:
    """Return `week_start`, the value columns, `delta` and `change_type` for each row count change.

    The value columns are all columns except `snapshot_date`; rows with a null date are dropped.
    Each week is compared with the previous non-empty week, so a missed crawl produces no removals.
    `change_type` is `listed` or `delisted` if the row's id appears in only one of the two weeks,
    `edited` if it appears in both, and null if the id is null.
    """
    value_columns = sightings.drop("snapshot_date").columns
    dated_df = sightings.filter(all_not_null("snapshot_date"))
    rows = dated_df.select(
        week_start("snapshot_date").alias("week_start"), *value_columns
    )
    week_no = F.row_number().over(Window.orderBy("week_start"))
    weeks = materialize(
        rows.select("week_start").distinct().withColumn("week_no", week_no)
    )
    numbered_df = skew_join(
        rows, weeks, ["week_start"], is_stored=True, cheap_rows=True
    )

    prev_count = F.col("copies_before")
    curr_count = F.col("copies_now")
    changes = _diff_row_counts(numbered_df, value_columns, weeks).withColumn(
        "delta", curr_count - prev_count
    )

    join_keys = ["week_start", "id"]
    listing_event = (
        F.when(prev_count == 0, "listed")
        .when(curr_count == 0, "delisted")
        .alias("change_type")
    )
    events_df = (
        _diff_row_counts(numbered_df, ["id"], weeks)
        .select(*join_keys, listing_event)
        .dropna()
    )
    joined_df = skew_join(changes, events_df, join_keys, "left")
    change_type = F.coalesce("change_type", F.when(all_not_null("id"), "edited"))
    return joined_df.select(
        "week_start", *value_columns, "delta", change_type.alias("change_type")
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Rebuild a week's snapshot from all `compute_weekly_changes` output up to that week.

    Duplicate rows are preserved. They are generated in chunks, so that no single task has to
    produce every copy of a row.
    """
    value_columns = changes.drop("week_start", "delta", "change_type").columns
    copies = F.col("copies")
    counts_df = (
        changes.groupBy(value_columns)
        .agg(F.sum("delta").alias("copies"))
        .filter(copies > 0)
    )
    chunk_starts = F.sequence(F.lit(1), copies, F.lit(COPIES_PER_BUNDLE))
    chunks_df = spread_by(
        counts_df.withColumn("first", F.explode(chunk_starts)), *value_columns, "first"
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + COPIES_PER_BUNDLE - 1, copies)
    )
    return chunks_df.withColumn("copy", F.explode(copy_numbers)).select(value_columns)


def _diff_row_counts(
    rows: DataFrame, keys: Sequence[str], weeks: DataFrame
) -> DataFrame:
    """Return each week and key whose row count (`copies_now`) differs from `copies_before`.

    Rows are grouped by key and span of weeks, with one counter per week plus one for the week
    before the span. An unchanged row is therefore held in memory and shuffled once per span
    instead of once per week.
    """
    # The last week of a span is also counted in the next span. Span boundaries are staggered by key
    # hash, so that these extra rows do not skew the task that reads a single week.
    week_no = F.col("week_no")
    span_start = F.col("span_start")
    offset = F.pmod(F.xxhash64(*keys), WEEKS_PER_SPAN)
    current_span, next_span = (
        n - (n + offset) % WEEKS_PER_SPAN for n in (week_no, week_no + 1)
    )
    spans = F.explode(F.sequence(current_span, next_span, F.lit(WEEKS_PER_SPAN)))
    count_exprs = (
        F.count_if(week_no == span_start + i - 1).alias(f"copies_{i}")
        for i in range(WEEKS_PER_SPAN + 1)
    )
    counts_df = (
        rows.withColumn("span_start", spans)
        .groupBy(span_start, *keys)
        .agg(*count_exprs)
    )

    count_pairs = (
        F.struct(
            (span_start + i).cast("int").alias("week_no"),
            F.col(f"copies_{i}").alias("copies_before"),
            F.col(f"copies_{i + 1}").alias("copies_now"),
        )
        for i in range(WEEKS_PER_SPAN)
    )
    pairs_df = counts_df.select(*keys, F.inline(F.array(*count_pairs)))
    changed_df = pairs_df.filter(F.col("copies_before") != F.col("copies_now"))
    return skew_join(changed_df, weeks, ["week_no"], is_stored=True)
