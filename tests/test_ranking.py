import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rooftally.operators import ranking
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal, get_query_plan, collect_column


def test_first_row_per_group_sorts_nulls_last_and_keeps_rows_intact(spark):
    rows = [
        ("a", None, "w"),
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 1, "z"),
        (None, None, None),
    ]
    df = create_small_df(spark, rows, "key string, value int, note string")
    result = ranking.first_row_per_group(df, ["key"], ["value"], rows=F.count("*"))
    assert_rows_equal(result, [("a", 1, "z", 4), (None, None, None, 1)])


def test_add_row_numbers_matches_window_row_number(spark, any_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([None, rng.random()]))
        for _ in range(200)
    ]
    df = create_small_df(spark, rows + [("a", 0.5)] * 100, "key string, value double")
    order = [F.desc_nulls_last("value"), F.asc("key")]
    for keys in ([], ["key"]):
        expected = df.select(
            F.row_number().over(Window.partitionBy(keys).orderBy(order)), "*"
        )
        assert_rows_equal(ranking.add_row_numbers(df, order, keys), expected)


def test_add_row_numbers_preserves_columns_that_collide_with_internal_names(
    spark, any_size
):
    names = ["group", "Copy", "copy_", "slice", "offset", "count", "rank_no"]
    df = spark.range(60).select([F.col("id").alias(name) for name in names])
    numbered_df = ranking.add_row_numbers(df, [F.desc("group")], name="place")
    assert numbered_df.columns == ["place", *names]
    assert_rows_equal(numbered_df, ((60 - n, *[n] * len(names)) for n in range(60)))


def test_top_rows_includes_ties_at_cutoff_only_when_requested(spark):
    df = create_small_df(spark, zip([None, 0.0, 1.0, 1.0, 5.0, 5.0]), "value double")
    assert_rows_equal(
        ranking.top_rows_with_ties(df, "value", 3), [(1, 5), (1, 5), (3, 1), (3, 1)]
    )
    assert collect_column(
        ranking.top_rows(df, ranking.ascending("value"), 2), "value"
    ) == [0, 1]
    assert ranking.top_rows_with_ties(df.filter("value IS NULL"), "value", 3).isEmpty()


def test_top_rows_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    assert "Partial" in get_query_plan(
        ranking.top_rows_per_group(df, ["key"], ["id"], 3)
    )
