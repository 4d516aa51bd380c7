"""Connected components of an undirected graph given as an edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.graphs import compute_component_labels
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize, get_row_count_upper_bound

LINKS_PER_TASK = 500_000


def label_components(nodes: DataFrame, links: DataFrame, label: Column) -> DataFrame:
    """Add the minimum `label` and the size of its connected component to each row of `nodes`.

    `nodes` has one row per `node`, and `links` holds the edges as `node` and `other`. The new
    columns are `group_label` and `group_size`.
    """
    members_df = materialize(
        nodes.join(connected_components(links), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_stats = members_df.groupBy("component").agg(
        F.min(label).alias("group_label"), F.count("*").alias("group_size")
    )
    return skew_join(members_df, component_stats, ["component"], cheap_rows=True).drop(
        "component"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component` for every linked node. The component id is one of its nodes.

    Uses randomized contraction: each iteration merges every node into the neighbour that ranks
    first in a new pseudo-random order. This removes a constant fraction of the nodes regardless of
    graph shape, so even long paths need only O(log n) iterations (Boegeholz, Brand and Todor,
    "In-database connected component analysis"). Once the edge count is small enough, a single task
    solves the remaining graph.
    """
    links = _deduplicate_edges(links)
    mappings = []
    while get_row_count_upper_bound(links) > LINKS_PER_TASK:
        mapping = materialize(_contract_nodes(links, seed=len(mappings)))
        mappings.append(mapping)
        links = _deduplicate_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(links, mapping), mapping
            )
        )

    components = _solve_in_single_partition(links)
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = skew_join(
            mapping, final_labels, ["component"], "left", cheap_rows=True
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(
        links.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _contract_nodes(links: DataFrame, seed: int) -> DataFrame:
    node_key, other_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("turn"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    candidates_df = links.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(node_key, other_key).alias("first"),
    )
    return candidates_df.groupBy("node").agg(F.min("first")["name"].alias("component"))


def _relabel_and_reverse_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    joined_df = skew_join(links, mapping, ["node"], is_stored=True)
    return joined_df.select(
        F.col("other").alias("node"), F.col("component").alias("other")
    )


def _solve_in_single_partition(links: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = [
            batch[endpoint] for endpoint in ("node", "other") for batch in batches
        ]
        encoded = pa.concat_arrays(endpoints).dictionary_encode()
        src, dst = encoded.indices.to_numpy().reshape(2, -1)
        roots = compute_component_labels(src, dst, len(encoded.dictionary))
        yield pa.record_batch(
            {"node": encoded.dictionary, "component": encoded.dictionary.take(roots)}
        )

    return links.coalesce(1).mapInArrow(
        label_partition, links.toDF("node", "component").schema
    )
