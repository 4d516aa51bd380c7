import itertools
import random

import pytest
from pyspark.sql import functions as F

from rooftally.operators import joins
from rooftally.operators.joins import (
    left_join_all,
    upsert_by_key,
    skew_join,
    bloom_filter_rows,
)
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal, get_query_plan, collect_column


def max_partition_fraction(df):
    sizes = collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, any_size, how):
    rng = random.Random(1)
    keys = [rng.choice([0, 0, None, rng.randrange(30)]) for _ in range(200)]
    df = create_small_df(
        spark, ((key, n % 3) for n, key in enumerate(keys)), "key int, value int"
    )
    lookup_df = create_small_df(
        spark, zip([None, 0, *range(20)], itertools.count()), "key long, note int"
    )
    assert_rows_equal(
        skew_join(df, lookup_df, ["key"], how), df.join(lookup_df, ["key"], how)
    )


def test_skew_join_balances_partitions_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 90_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(90_000).selectExpr("id AS key", "xxhash64(id) AS note")

    joined_df = skew_join(df, lookup_df, ["key"])
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert (
        max_partition_fraction(joined_df)
        < 0.15
        < 0.33
        < max_partition_fraction(df.join(lookup_df, "key"))
    )


def test_skew_join_evaluates_expensive_input_once(spark, any_size):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = (
        spark.range(60)
        .selectExpr("if(id < 20, 0, id) AS key")
        .mapInArrow(count_rows, "key bigint")
    )
    assert skew_join(df, spark.range(50).toDF("key"), ["key"]).count() == 50
    assert row_counter.value == 60


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    keys_df = spark.range(0, 20_000, 20)
    filtered_ids = set(
        collect_column(
            bloom_filter_rows(spark.range(20_000), F.col("id"), keys_df), "id"
        )
    )
    assert filtered_ids >= set(range(0, 20_000, 20)) and len(filtered_ids) < 1400


def test_upsert_by_key_preserves_duplicates_and_null_keys(spark):
    target_df = create_small_df(
        spark, [(1, "old"), (1, "old"), (2, "a"), (None, "b")], "key int, v string"
    )
    updates_df = create_small_df(
        spark, [(1, "new"), (3, "c"), (3, "c")], "key int, v string"
    )
    expected = [(1, "new"), (2, "a"), (None, "b"), (3, "c"), (3, "c")]
    assert_rows_equal(upsert_by_key(target_df, updates_df, ["key"]), expected)


def test_left_join_all_matches_chained_left_joins(spark, any_size):
    rng = random.Random(2)

    def make_random_df(column_name):
        rows = [
            (rng.choice([0, rng.randrange(15)]), rng.choice([None, *range(9)]))
            for _ in range(30)
        ]
        return create_small_df(spark, rows, f"key int, {column_name} int")

    first_df, second_df, third_df = map(make_random_df, "abc")
    expected_df = (
        first_df.join(second_df, "key", "left").join(third_df, "key", "left").distinct()
    )
    assert_rows_equal(
        left_join_all([first_df, second_df, third_df], ["key"]), expected_df
    )


def test_left_join_all_distributes_hot_key_across_partitions(spark):
    dfs = [spark.range(400).selectExpr("0 AS key", f"id AS {name}") for name in "ab"]
    joined_df = left_join_all(dfs, ["key"])
    assert joined_df.distinct().count() == joined_df.count() == 160_000
    assert max_partition_fraction(joined_df) < 0.25


def test_skew_join_supports_computed_array_as_hot_key(spark, any_size):
    df = spark.range(20).selectExpr("array(least(id, 2)) AS key")
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"], cheap_rows=True)
    assert_rows_equal(joined_df, [([0], 1), ([1], 1), *[([2], 18)] * 18])
