import random

import numpy as np

from rooftally.operators.quantiles import QUARTILES, column_medians, summarize
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal


def test_summary_statistics_match_numpy(spark, any_size):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(402)],
        "one value dominates": [7.0] * 300
        + [rng.uniform(0, 20) for _ in range(150)]
        + [None] * 9,
        None: [1.0, 2.0, 3.0, 10.0],
        **{
            f"small {size}": [rng.random() for _ in range(size)]
            for size in range(1, 30)
        },
    }
    expected = [("empty", 1, 1, *[None] * 6)]
    for key, values in groups.items():
        non_null_values = [value for value in values if value is not None]
        quartiles = np.quantile(non_null_values, list(QUARTILES.values()))
        min_mean_max = (
            min(non_null_values),
            np.mean(non_null_values),
            max(non_null_values),
        )
        expected.append(
            (key, len(values), values.count(None), *min_mean_max, *quartiles)
        )

    rows = [("empty", None), *((key, value) for key in groups for value in groups[key])]
    df = create_small_df(spark, rows, "key string, value double")
    assert_rows_equal(summarize(df, ["key"], "value", QUARTILES), expected)


def test_column_medians_omits_all_null_columns(spark):
    df = create_small_df(
        spark, [(1.0, None), (2.0, None), (None, None)], "a double, b double"
    )
    assert column_medians(df, ["a", "b"]) == {"a": 1.5}
