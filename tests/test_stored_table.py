from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rooftally.plans.history import (
    deduplicate_snapshot,
    get_snapshot_store,
    store_snapshots,
)
from rooftally.schema import APARTMENT, HOUSE, DataError
from rooftally.sources.scratch import new_scratch_path, get_checkpoint_dir
from rooftally.sources.stored_table import StoredTable
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal, sightings, week


@pytest.fixture
def days(spark):
    return lambda *rows: create_small_df(spark, rows, "day date, value int")


@pytest.fixture
def stored(spark, days, output):
    table = StoredTable(spark, output, ["day"])
    table.replace(days((week(0), 1), (week(1), 2), (None, 3)), "first")
    return table


def test_replace_partitions_does_not_rewrite_other_partitions(stored, days):
    folders_before = set(stored.folders())
    stored.replace_partitions(days((week(1), 20), (week(2), 30)))
    assert_rows_equal(
        stored.read(), [(week(0), 1), (week(1), 20), (week(2), 30), (None, 3)]
    )
    assert len(folders_before & set(stored.folders())) == 2
    assert set(stored.superseded_folders()) == folders_before - set(stored.folders())


def test_replace_partitions_can_drop_a_partition(stored, days):
    stored.replace_partitions(
        days(), also=lambda partition: partition["day"] == str(week(0))
    )
    assert_rows_equal(stored.read(), [(week(1), 2), (None, 3)])


def test_update_reads_only_affected_partitions(stored, days):
    def sum_by_day(existing_df, updates_df):
        assert_rows_equal(existing_df, [(week(1), 2), (None, 3)])
        return (
            existing_df.union(updates_df)
            .groupBy("day")
            .agg(F.sum("value").cast("int").alias("value"))
        )

    stored.update(days((week(1), 5), (None, 5)), sum_by_day)
    assert_rows_equal(stored.read(), [(week(0), 1), (week(1), 7), (None, 8)])


def test_failed_write_leaves_table_unchanged(stored, days):
    error_expr = F.raise_error("stop").cast("int")
    failing_df = days((week(0), 1)).repartition(1).withColumn("value", error_expr)
    with pytest.raises(Exception, match="stop"):
        stored.replace(failing_df, "second")
    assert_rows_equal(stored.read(), [(week(0), 1), (week(1), 2), (None, 3)])
    assert stored.has_applied("first") and not stored.has_applied("second")


def test_append_rejects_mismatched_columns(stored, days):
    with pytest.raises(ValueError, match="columns"):
        stored.append(days((week(5), 1)).withColumnRenamed("value", "other"))


def test_replace_preserves_unrelated_files(stored, days, output):
    (notes_path := Path(output, "notes.txt")).write_text("mine")
    stored.replace(days())
    assert notes_path.read_text() == "mine"
    assert stored.read().dtypes == days().dtypes and stored.read().isEmpty()


def test_snapshot_rewrite_preserves_other_kind_and_quarantines_undated_rows(
    spark, output
):
    rows = [{"id": "XA", "snapshot_date": week(0)}] * 2 + [{"id": "XB"}]
    for kind in (APARTMENT, HOUSE):
        store_snapshots(sightings(spark, rows, kind), kind, output)
    snapshot_store = get_snapshot_store(spark, output)
    for _ in range(2):
        deduplicate_snapshot(snapshot_store, APARTMENT, week(0))
    expected = [("apartment", week(0), 1, 1, None), ("house", week(0), 2, 1, None)]
    assert_rows_equal(snapshot_store.contents(), expected)
    assert_rows_equal(
        StoredTable(spark, f"{output}/house_undated").read().select("id"), [("XB",)]
    )


def test_snapshot_write_rejects_wrong_column_type(spark, output):
    df = sightings(spark, []).withColumn("price", F.lit("cheap"))
    with pytest.raises(DataError, match="price is string, not double"):
        get_snapshot_store(spark, output).write(df, APARTMENT)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
