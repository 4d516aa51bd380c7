from unittest import mock

from pyspark.sql import Observation
from pyspark.sql import functions as F

from rooftally.operators import joins
from rooftally.sources.folders import files_within_size_limit
from rooftally.sources.scratch import (
    get_cached_size,
    materialize,
    get_row_count_upper_bound,
)
from rooftally.sources.tables import create_small_df
from tests.support import jobs_of, get_query_plan


def test_materialize_caches_size_so_no_count_job_runs(spark):
    rows = [(1, "ăb", [1, 2, 3], {"w": ["x", None]}, [("k", "vv")]), (2, *[None] * 4)]
    schema = "n int, `a.b` string, ids array<int>, s struct<w: array<string>>, m map<string, string>"
    materialized_df = materialize(create_small_df(spark, rows, schema))
    with jobs_of(spark) as jobs:
        assert get_row_count_upper_bound(materialized_df) == 2 and joins.is_small(
            materialized_df
        )
    assert not jobs
    size = get_cached_size(materialized_df.filter("n = 1"))
    assert size == (2, 3 + 3 * 8 + (2 * 8 + 1) + (3 * 8 + 3))
    assert size.decoded_bytes(materialized_df.select("n").schema) == 2 * 16


def test_falls_back_to_count_without_cached_size(spark, output):
    with mock.patch.object(Observation, "get", {}):
        no_metrics_df = materialize(spark.range(7))
    spark.range(7).write.parquet(output)
    for df in (no_metrics_df, spark.read.parquet(output)):
        assert (
            get_cached_size(df) is None
            and get_row_count_upper_bound(df) == 7
            and joins.is_small(df)
        )


def test_highly_compressed_table_is_not_broadcast_despite_small_files(spark):
    hashes = F.array_append(
        F.sequence(F.lit(0), F.lit(400).cast("bigint")), F.col("id")
    )
    hashes_df = materialize(spark.range(15_000).select("id", hashes.alias("hashes")))
    assert files_within_size_limit(hashes_df, 8 * 1024 * 1024) and not joins.is_small(
        hashes_df
    )
    assert joins.is_small(hashes_df.select("id"))
    joined_df = joins.skew_join(
        spark.range(100), hashes_df, ["id"], "left", is_stored=True
    )
    assert "Broadcast" not in get_query_plan(joined_df)
