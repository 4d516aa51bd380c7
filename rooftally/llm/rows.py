"""Helpers for selecting documents on a narrow projection and joining the full rows back afterwards.

They do not require `doc_id` to be non-null or unique, and do not depend on extra columns' names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import columns_except
from rooftally.operators.frames import spread_by
from rooftally.operators.joins import broadcast_if_small
from rooftally.sources.scratch import materialize

COPIES_PER_BUNDLE = 10_000


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct, with a join `key` shared only by exact duplicates."""
    metadata_json = F.to_json(F.struct(*columns_except(docs, "text")))
    content_hash = F.xxhash64("text", F.isnull("text"), metadata_json)
    key = F.struct(F.col("doc_id"), content_hash.alias("content"))
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number duplicate rows, adding their count as `copies` and a zero-based index as `copy`.

    To avoid skew, duplicates are aggregated and then re-expanded in batches, so a single task
    does not have to process every copy of a row.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    batches = counts.withColumn("bundle", F.explode(_copy_batch_ids()))
    first_copy = F.col("bundle") * COPIES_PER_BUNDLE
    last_copy = F.least(first_copy + COPIES_PER_BUNDLE, "copies") - 1
    partitioned = spread_by(batches, *df.columns, "bundle")
    return partitioned.withColumn(
        "copy", F.explode(F.sequence(first_copy, last_copy))
    ).drop("bundle")


def join_rows_by_key(selected: DataFrame, rows: DataFrame) -> DataFrame:
    """Join `selected` on `key` to the full `row` in `rows`, the output of `pack_rows_with_key`.

    Each selected record must have `copies`, the number of times its key occurs in `rows`, and
    `copy`, the index of the duplicate it represents.
    """
    selected = materialize(selected)
    duplicates = selected.filter(F.col("copies") > 1)
    if duplicates.isEmpty():
        return rows.join(broadcast_if_small(selected), "key")

    # Deduplicate identical rows map-side, then salt the join with the batch id to avoid skew.
    duplicate_keys = broadcast_if_small(
        materialize(duplicates.select("key", "copies").distinct())
    )
    unique_selected = broadcast_if_small(selected.filter(F.col("copies") == 1))
    joined_unique = rows.join(duplicate_keys, "key", "left_anti").join(
        unique_selected, "key"
    )
    deduplicated = rows.join(duplicate_keys, "key").dropDuplicates(["key"])
    salted_rows = deduplicated.withColumn("bundle", F.explode(_copy_batch_ids()))
    salted_selected = duplicates.withColumn(
        "bundle", F.floor(F.col("copy") / COPIES_PER_BUNDLE)
    )
    join_keys = ["key", "bundle"]
    joined_duplicates = spread_by(salted_rows.drop("copies"), *join_keys).join(
        salted_selected, join_keys
    )
    return joined_unique.unionByName(joined_duplicates.drop("bundle"))


def _copy_batch_ids() -> Column:
    return F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_PER_BUNDLE))
