"""Tasks that fail partway through and are retried must not lose or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rooftally.operators.ranking import add_row_numbers
from rooftally.sources.stored_table import store
from tests.support import assert_rows_equal

ROW_COUNT = 90


@pytest.fixture
def flaky(spark):
    """Return a DataFrame of `ROW_COUNT` ids whose tasks each fail once after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return spark.range(ROW_COUNT, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_store_writes_each_row_exactly_once(flaky, output):
    stored_df = store(flaky, output)
    assert_rows_equal(stored_df, zip(range(ROW_COUNT)))


def test_row_numbers_have_no_gaps_or_duplicates(flaky, any_size):
    assert_rows_equal(
        add_row_numbers(flaky, [F.asc("id")]), enumerate(range(ROW_COUNT), start=1)
    )
