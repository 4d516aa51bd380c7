"""Find near-duplicate embeddings with a random-projection forest and exact cosine verification.

1. Deduplicate identical vectors into one node, with their row count in `copies`.
2. Shuffle each node to its leaves as an id and a bit sketch. Nodes with similar sketches are
   candidates, and each node is assigned to the cluster (`bundle`) of its first candidate.
3. Find candidate cluster pairs within each leaf. Pairs are deduplicated across leaves, so a large
   set of near duplicates is represented by a few clusters rather than by all of its pairs.
4. Fetch vectors only for these nodes. Compare them within each cluster and across candidate cluster
   pairs, so every link is counted once, then compute the connected components of the links.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.graphs import compute_component_labels
from rooftally.llm.batches import (
    BatchFunction,
    to_list_array,
    find_run_starts,
    with_computed_columns,
)
from rooftally.llm.projection_forest import ProjectionForest
from rooftally.llm.sign_sketch import SignSketch
from rooftally.llm.vectors import (
    to_matrix,
    group_by_dimension,
    dot,
    is_valid_vector,
    normalize_rows,
)
from rooftally.operators.components import connected_components
from rooftally.operators.joins import skew_join
from rooftally.operators.ranking import top_rows_per_group
from rooftally.operators.tiles import compare_in_tiles
from rooftally.sources.scratch import materialize, get_row_count_upper_bound

# Approximate number of vectors, and of sketches, per tile block.
BLOCK_ROWS, BLOCK_SKETCHES = 1024, 8192
# Maximum number of cluster leaders in a leaf that exceeds one block.
LEADERS = 256
# Prevents floating-point error from wrongly including a vector in a cluster's core.
ROUNDING_TOLERANCE = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame, forest: ProjectionForest = ProjectionForest()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Two rows are linked if they have the same `label` and `embedding` dimension, and their cosine
    similarity in double precision is at least `forest.min_cosine`. `component_id` is the smallest
    id in the row's connected component, and `kept` is true if that is the row's own id. A row has
    no links if its label is null, or if its vector is null, zero or has a null or non-finite
    element. Duplicate rows are linked to each other. Rows with a null id can be linked but never
    supply the component id: if all ids in a component are null, its `component_id` is null and its
    rows are kept. Other columns are ignored, and empty input returns no rows.

    Sketch filtering adds 10% to the forest's probability of missing a link at the cosine threshold.
    """
    is_valid = F.isnotnull("label") & is_valid_vector("embedding")
    hashes = (F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    fingerprint = F.when(is_valid, F.array(*hashes)).alias("fingerprint")
    space = F.struct("label", F.size("embedding").alias("dimension")).alias("space")
    rows = embeddings.select("vec_id", "embedding", space, fingerprint)

    sketch = SignSketch(forest.min_cosine, forest.miss_chance / 10, seed=forest.seed)
    nodes = materialize(
        _sketch_and_assign_leaves(
            rows.filter(F.isnotnull("fingerprint")), forest, sketch
        )
    )
    leaf_leaders = materialize(_find_leaders(nodes, sketch))
    clusters = materialize(
        leaf_leaders.groupBy("node").agg(F.min("leader").alias("bundle"))
    )
    cluster_pairs = _find_candidate_cluster_pairs(
        skew_join(leaf_leaders, clusters, ["node"], is_stored=True), sketch
    )

    candidate_nodes = nodes.select("fingerprint", "node", "copies").join(
        clusters, "node"
    )
    candidate_rows = skew_join(rows, candidate_nodes, ["fingerprint"], cheap_rows=True)
    members = candidate_rows.select(
        F.col("bundle").alias("group"), "node", "copies", "embedding"
    )
    links = _verify_candidates(
        materialize(members.dropDuplicates(["node"])), cluster_pairs, forest.min_cosine
    )

    components = _assign_component_ids(nodes, materialize(links))
    joined = skew_join(
        rows.select("vec_id", "fingerprint"), components, ["fingerprint"], "left"
    )
    component_id = F.coalesce("smallest_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _sketch_and_assign_leaves(
    rows: DataFrame, forest: ProjectionForest, sketch: SignSketch
) -> DataFrame:
    """Return one `node` per distinct vector, with its `sketch` and `leaves` but not the vector."""

    def make_batch_function() -> BatchFunction:
        get_directions = functools.cache(forest.directions)
        get_planes = functools.cache(sketch.planes)

        def sketch_and_route(batch: pa.StructArray) -> list:
            vectors = batch.field(0)
            depths = batch.field(1).to_numpy()
            sketches = np.zeros((len(batch), 8 * sketch.words), np.uint8)
            assignments = []
            for indices, matrix in group_by_dimension(vectors):
                unit_vectors = normalize_rows(matrix)
                dimension = matrix.shape[1]
                sketches[indices] = sketch.of(unit_vectors, get_planes(dimension))
                for depth in np.unique(depths[indices]):
                    depth_mask = depths[indices] == depth
                    positions, leaves = forest.route(
                        unit_vectors[depth_mask], depth, get_directions(dimension)
                    )
                    assignments.append((indices[depth_mask][positions], leaves))
            row_indices, leaves = map(np.concatenate, zip(*assignments))
            leaves_per_row = to_list_array(
                leaves[np.argsort(row_indices)], np.bincount(row_indices)
            )
            return [list(map(bytes, sketches)), leaves_per_row]

        return sketch_and_route

    depths = rows.groupBy("space").agg(forest.depth(F.count("*")).alias("depth"))
    with_depth = skew_join(rows, depths, ["space"], cheap_rows=True)
    added_schema = "sketch binary, leaves array<bigint>"
    sketched = with_computed_columns(
        with_depth, F.struct("embedding", "depth"), added_schema, make_batch_function
    )
    deduplicated = sketched.groupBy("fingerprint").agg(
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        *(F.any_value(name).alias(name) for name in ("space", "sketch", "leaves")),
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_leaders(nodes: DataFrame, sketch: SignSketch) -> DataFrame:
    """Return one row per leaf (`group`) and node that may have a candidate in that leaf.

    `leader` is the first node with a similar sketch. The choice of leaders does not affect the
    links, so an oversized leaf considers only `LEADERS` nodes as leaders and emits all its nodes.
    """

    def assign_leaders(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node_ids = tile["node"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(tile["is_target"])
        leaders = node_ids.copy()
        keep_mask = is_probe & tile["is_crowded"].to_numpy()
        for rows, is_close in sketch.candidates(tile["sketch"], probes, targets):
            is_close &= rows[:, None] != targets
            has_match = is_close.any(axis=1)
            rows = rows[has_match]
            first_matches = targets[is_close[has_match].argmax(axis=1)]
            leaders[rows], keep_mask[rows] = (
                node_ids[np.minimum(rows, first_matches)],
                True,
            )
        result = tile.select(["group", "node", "sketch"]).append_column(
            "leader", [leaders]
        )
        return result.filter(keep_mask)

    group = F.struct("space.*", "leaf").alias("group")
    leaf_nodes = nodes.withColumn("leaf", F.explode("leaves")).select(
        group, "node", "sketch"
    )
    oversized_leaves = materialize(
        leaf_nodes.groupBy("group").count().filter(F.col("count") > BLOCK_SKETCHES)
    )
    if get_row_count_upper_bound(oversized_leaves):
        oversized_members = skew_join(
            leaf_nodes, oversized_leaves, ["group"], is_stored=True, cheap_rows=True
        )
        eligible_leaders = top_rows_per_group(
            oversized_members.select("group", "node"), ["group"], ["node"], LEADERS
        )
        last_leaders = eligible_leaders.groupBy("group").agg(
            F.max("node").alias("last_leader")
        )
        leaf_nodes = skew_join(
            leaf_nodes, last_leaders, ["group"], "left", cheap_rows=True
        )
    else:
        leaf_nodes = leaf_nodes.withColumn("last_leader", F.lit(None))
    roles = {
        "is_crowded": F.isnotnull("last_leader"),
        "is_probe": F.lit(True),
        "is_target": F.isnull("last_leader") | (F.col("node") <= F.col("last_leader")),
    }
    members = leaf_nodes.withColumns(roles).drop("last_leader")
    schema = f"group {dict(members.dtypes)['group']}, node bigint, sketch binary, leader bigint"
    return compare_in_tiles(members, F.lit(1 / BLOCK_SKETCHES), assign_leaders, schema)


def _find_candidate_cluster_pairs(members: DataFrame, sketch: SignSketch) -> DataFrame:
    """Return the distinct cluster pairs (`host` < `guest`) with candidate nodes in a shared leaf.

    Nodes in a leaf's largest cluster are not compared with each other.
    """

    def find_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("bundle")
        cluster_ids = tile["bundle"].to_numpy()
        pairs = [np.zeros((0, 2), np.int64)]
        probes, targets = (
            np.flatnonzero(tile[role]) for role in ("is_probe", "is_target")
        )
        starts = find_run_starts(cluster_ids[targets])
        for rows, is_close in sketch.candidates(tile["sketch"], probes, targets):
            left, right = np.logical_or.reduceat(is_close, starts, axis=1).nonzero()
            pairs.append(
                np.column_stack(
                    [cluster_ids[rows[left]], cluster_ids[targets[starts[right]]]]
                )
            )
        hosts, guests = np.unique(np.sort(np.vstack(pairs), axis=1), axis=0).T
        return pa.table({"host": hosts, "guest": guests}).filter(hosts != guests)

    cluster_sizes = members.groupBy("group", "bundle").count()
    largest_cluster = F.when(
        F.count("*") > 1, F.max(F.struct("count", "bundle"))["bundle"]
    )
    multi_cluster_leaves = (
        cluster_sizes.groupBy("group").agg(largest_cluster.alias("largest")).dropna()
    )
    roles = {"is_probe": F.col("bundle") != F.col("largest"), "is_target": F.lit(True)}
    with_roles = skew_join(
        members.drop("leader"), multi_cluster_leaves, ["group"]
    ).withColumns(roles)
    schema = "host bigint, guest bigint"
    return compare_in_tiles(
        with_roles, F.lit(1 / BLOCK_SKETCHES), find_pairs, schema
    ).distinct()


def _verify_candidates(
    members: DataFrame, cluster_pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Find the links within each cluster (`group`) and across `cluster_pairs` by exact cosine.

    Returns `node`, `other` and `n_links`. These edges have the same connected components as the
    full set of links, and a node's `n_links` sum to the `copies` of all other nodes linked to it.

    A cluster that exceeds one block usually consists of near duplicates. Its core is the set of
    vectors within half the maximum allowed angle of its centroid. Core vectors are guaranteed to be
    linked to each other, so their pairwise comparisons are skipped.
    """
    hosts_by_guest = cluster_pairs.withColumnRenamed("guest", "group")
    guests = skew_join(members, hosts_by_guest, ["group"], cheap_rows=True).drop(
        "group"
    )
    guest_roles = {"is_probe": F.lit(True), "is_target": F.lit(False)}
    guests = guests.withColumnRenamed("host", "group").withColumns(guest_roles)
    hosts = members.withColumns({"is_probe": F.lit(True), "is_target": F.lit(True)})

    oversized_clusters = materialize(
        members.groupBy("group").count().filter(F.col("count") > BLOCK_ROWS)
    )
    if not get_row_count_upper_bound(oversized_clusters):
        return _compare_vectors(hosts.unionByName(guests), min_cosine)

    oversized_members = skew_join(
        members, oversized_clusters, ["group"], is_stored=True, cheap_rows=True
    )
    with_centroids = skew_join(
        hosts, _compute_centroids(oversized_members), ["group"], "left", cheap_rows=True
    )
    norm_product = F.sqrt(dot("embedding", "embedding")) * F.sqrt(
        dot("centre", "centre")
    )
    min_core_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
    is_core = F.isnotnull("centre") & (
        dot("embedding", "centre") > norm_product * min_core_cosine
    )

    core = materialize(with_centroids.filter(is_core).select("group", "node", "copies"))
    core_stats = core.groupBy("group").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    core_links = skew_join(core, core_stats, ["group"], cheap_rows=True).select(
        "node", "other", (F.col("rows") - F.col("copies")).alias("n_links")
    )
    flagged_hosts = with_centroids.withColumn("is_probe", ~is_core).drop("centre")
    return core_links.unionByName(
        _compare_vectors(flagged_hosts.unionByName(guests), min_cosine)
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    norm = F.sqrt(dot("embedding", "embedding"))
    elements = members.withColumn("length", norm).select("*", F.posexplode("embedding"))
    normalized = F.col("col") / F.col("length")
    sums = elements.groupBy("group", "pos").agg(F.sum(normalized).alias("sum"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    return sums.groupBy("group").agg(centroid.alias("centre"))


def _compare_vectors(members: DataFrame, min_cosine: float) -> DataFrame:
    """Compare all probe-target pairs in each group, returning links as in `_verify_candidates`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        unit_vectors = normalize_rows(to_matrix(tile["embedding"]))
        probes, targets = (
            np.flatnonzero(tile[role]) for role in ("is_probe", "is_target")
        )
        is_link = (unit_vectors[probes] @ unit_vectors[targets].T >= min_cosine) & (
            probes[:, None] != targets
        )
        # Two vectors with both roles are compared twice; count only when the probe id is higher.
        has_both_roles = tile["has_both_roles"].to_numpy()
        is_compared_twice = has_both_roles[probes, None] & has_both_roles[targets]
        is_link &= ~is_compared_twice | (node_ids[probes, None] > node_ids[targets])
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(node_ids), np.int64)
        link_counts[probes] += is_link @ copies[targets]
        link_counts[targets] += copies[probes] @ is_link
        left, right = (
            side[indices]
            for side, indices in zip((probes, targets), np.nonzero(is_link))
        )
        roots = node_ids[compute_component_labels(left, right, len(node_ids))]
        return pa.table(
            {"node": node_ids, "other": roots, "n_links": link_counts}
        ).filter(link_counts > 0)

    with_roles = members.withColumn(
        "has_both_roles", F.col("is_probe") & F.col("is_target")
    )
    schema = "node bigint, other bigint, n_links bigint"
    return compare_in_tiles(with_roles, F.lit(1 / BLOCK_ROWS), compare_tile, schema)


def _assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `fingerprint`, `n_links` and the component's `smallest_id` for nodes with links."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = link_counts.join(
        connected_components(links.select("node", "other")), "node", "left"
    )
    all_nodes = nodes.select("node", "fingerprint", "copies", "first_id")
    members = skew_join(
        all_nodes, linked_nodes, ["node"], "left", cheap_rows=True
    ).select(
        "fingerprint",
        "first_id",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    members = materialize(members.filter(F.col("n_links") > 0))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    labeled = skew_join(members, component_ids, ["component"], cheap_rows=True)
    return labeled.select("fingerprint", "n_links", "smallest_id")
