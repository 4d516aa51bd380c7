import itertools
import random

from pyspark.sql import functions as F

from rooftally.operators.components import label_components
from rooftally.sources.tables import create_small_df
from tests.support import assert_rows_equal


def test_labels_chains_stars_cycles_and_isolated_nodes(spark, any_size):
    chain, star, cycle = (
        [f"{prefix}{n:03d}" for n in range(size)]
        for prefix, size in zip("csr", (70, 40, 5))
    )
    random.Random(1).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *itertools.pairwise(cycle * 2),
        ("self", "self"),
    ]
    components = [chain, star, cycle, ["self"], ["alone"]]
    labelled_df = label_components(
        create_small_df(spark, zip(itertools.chain(*components)), "node string"),
        create_small_df(spark, edges, "node string, other string"),
        F.col("node"),
    )
    assert_rows_equal(
        labelled_df,
        (
            (node, min(component), len(component))
            for component in components
            for node in component
        ),
    )


def test_nodes_without_edges_form_singleton_components(spark):
    nodes_df = create_small_df(spark, zip("ab"), "node string")
    edges_df = create_small_df(spark, [], "node string, other string")
    assert_rows_equal(
        label_components(nodes_df, edges_df, F.col("node")),
        [("a", "a", 1), ("b", "b", 1)],
    )
