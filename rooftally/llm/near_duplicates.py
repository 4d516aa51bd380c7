"""Near-duplicate detection: MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

Any two texts that share a band and meet the similarity threshold end up in the same component,
without materializing the candidate pairs:

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is compared with one leader, the most central node in its buckets. This connects most
   components and shuffles each set once.
3. In buckets that still span several components, exact bounds on set sizes and rare shingles prune
   the nodes that cannot match another component. Sets are joined to buckets only after pruning.
4. The remaining overlapping buckets are merged, so a pair is compared once rather than per band.
   Comparisons run in tiles of bounded size, which emit only edges that connect two components.

Texts are never materialized. They are scanned twice: for signatures and for candidate shingle sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import BatchFunction, to_list_array, with_computed_columns
from rooftally.llm.minhash import CirculantHasher, MinHashConfig, compute_shingle_sets
from rooftally.llm.rows import join_rows_by_key, pack_rows_with_key, with_copy_numbers
from rooftally.operators.components import connected_components
from rooftally.operators.joins import broadcast_if_small, skew_join
from rooftally.operators.tiles import compare_in_tiles
from rooftally.sources.scratch import materialize, get_row_count_upper_bound

# Approximate number of shingles per tile block, and the minimum size a set counts as.
BLOCK_SHINGLES, LEAST_SHINGLES = 250_000, 100


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it
    equals the row's own id. Texts that are null or have no words match nothing. Duplicate rows get
    identical results, and sharing an id does not by itself link two rows. Rows with a null id are
    matched but never supply the component id: a component with only null ids has a null
    `component_id`, and its rows are kept. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_duplicate_groups(
        pack_rows_with_key(docs.select("doc_id", "text")), config
    )
    doc_id = F.col("key.doc_id")
    component_id = F.coalesce("first.doc_id", doc_id)
    return members.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per near-duplicate group, preserving all columns.

    Keeps the row with the smallest `doc_id`, nulls last. Ties are broken by row hash, and only one
    copy of identical rows is kept. All rows whose text is null or has no words are kept.
    """
    rows = pack_rows_with_key(docs)
    members = _assign_duplicate_groups(rows, config)
    representatives = members.filter(
        F.isnull("first") | (F.col("key") == F.col("first"))
    )
    numbered = with_copy_numbers(representatives.select("key", "n_shingles"))
    selected_keys = numbered.filter((F.col("copy") == 0) | (F.col("n_shingles") == 0))
    return join_rows_by_key(selected_keys.drop("n_shingles"), rows).select("row.*")


def _assign_duplicate_groups(rows: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's `key`, `n_shingles` and, if it has shingles, its group's `first` key."""
    texts = rows.select("key", "row.text")
    signatures = materialize(_compute_signatures(texts, config))
    # Order keys by doc_id, nulls last.
    rank = F.struct(F.isnull("key.doc_id").alias("is_unnamed"), "key")
    nodes = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min(rank).alias("rank"), F.any_value("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, config)

    linked_nodes = materialize(nodes.select("node", "rank").join(components, "node"))
    min_ranks = linked_nodes.groupBy("component").agg(F.min("rank").alias("first"))
    assignments = skew_join(
        linked_nodes, min_ranks, ["component"], cheap_rows=True
    ).select("node", "first")
    group_keys = nodes.join(assignments, "node", "left").select(
        "fingerprint", F.coalesce("first.key", "rank.key").alias("first")
    )
    return skew_join(
        signatures.drop("buckets"), group_keys, ["fingerprint"], "left", cheap_rows=True
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def make_batch_function() -> BatchFunction:
        hasher = CirculantHasher(config)

        def hash_batch(values: pa.Array) -> list:
            shingle_sets = compute_shingle_sets(values, config.shingle_words)
            buckets = hasher.buckets(shingle_sets).ravel().view(np.int64)
            return [
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                to_list_array(buckets, [config.bands] * len(shingle_sets)),
            ]

        return hash_batch

    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return with_computed_columns(texts, "text", schema, make_batch_function).drop(
        "text"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return `node` and `component` for every node with a verified edge."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("group"))
    shared_buckets = node_buckets.groupBy("group").count().filter(F.col("count") > 1)
    candidates = materialize(
        skew_join(node_buckets, shared_buckets, ["group"], cheap_rows=True)
    )
    # Texts closer to the centre of their cluster share buckets with more other texts.
    centrality = candidates.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidate_nodes = materialize(
        nodes.select("node", "n_shingles", "rank.key").join(centrality, "node")
    )
    shingle_sets = _compute_node_shingles(
        candidate_nodes.drop("centrality"), texts, config
    )
    members = candidates.drop("count").join(
        broadcast_if_small(candidate_nodes.drop("key")), "node"
    )

    components = materialize(
        connected_components(
            _verify_candidates(_build_star_groups(members), shingle_sets, config)
        )
    )
    labelled = members.drop("centrality").join(
        broadcast_if_small(components), "node", "left"
    )
    unresolved = _filter_multi_component_buckets(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    if get_row_count_upper_bound(unresolved):
        unresolved = _filter_multi_component_buckets(
            _prune_candidates(unresolved, shingle_sets, config.min_percent)
        )
    if not get_row_count_upper_bound(unresolved):
        return components
    additional_edges = _verify_candidates(
        _merge_buckets(unresolved), shingle_sets, config
    )
    return connected_components(
        components.toDF("node", "other").union(additional_edges)
    )


def _compute_node_shingles(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return `node` and `shingles` for the materialized `nodes`, looking up each text by `key`."""

    def shingle_batch(values: pa.Array) -> list[pa.Array]:
        shingle_sets = compute_shingle_sets(values, config.shingle_words)
        return [
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                [len(shingles) for shingles in shingle_sets],
            )
        ]

    node_texts = texts.join(broadcast_if_small(nodes), "key").select("node", "text")
    deduplicated = node_texts.dropDuplicates(["node"])
    shingle_sets = with_computed_columns(
        deduplicated, "text", "shingles array<bigint>", lambda: shingle_batch
    )
    return materialize(shingle_sets.drop("text"))


def _build_star_groups(members: DataFrame) -> DataFrame:
    """Build one `group` per leader, with the leader as the probe and its followers as targets."""
    leader_rank = F.struct("centrality", "node", "n_shingles")
    bucket_leaders = members.groupBy("group").agg(F.max(leader_rank).alias("leader"))
    with_leaders = skew_join(members, bucket_leaders, ["group"], cheap_rows=True)
    node_leaders = with_leaders.groupBy("node", "n_shingles").agg(
        F.max("leader").alias("leader")
    )

    def build_endpoint(prefix: str, is_probe: bool) -> Column:
        return F.struct(
            f"{prefix}node", f"{prefix}n_shingles", F.lit(is_probe).alias("is_probe")
        )

    endpoints = F.inline(
        F.array(
            build_endpoint("", is_probe=False), build_endpoint("leader.", is_probe=True)
        )
    )
    followers = node_leaders.filter(F.col("node") != F.col("leader.node"))
    star_groups = followers.select(
        F.col("leader.node").alias("group"), endpoints
    ).distinct()
    return star_groups.withColumns(
        {"component": F.col("node"), "is_target": ~F.col("is_probe")}
    )


def _verify_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges connecting the components of matching probes and targets in each `group`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config.min_percent)

    with_shingles = shingle_sets.join(broadcast_if_small(materialize(members)), "node")
    return compare_in_tiles(
        with_shingles, _block_fraction(), compare_tile, "node bigint, other bigint"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Materialize and return the members of buckets that span more than one component."""
    is_multi_component = (F.min("component") != F.max("component")).alias("is_divided")
    buckets = (
        members.groupBy("group")
        .agg(is_multi_component)
        .filter("is_divided")
        .select("group")
    )
    return materialize(skew_join(members, buckets, ["group"], cheap_rows=True))


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members whose set size and rare shingles rule out a match within their bucket.

    A shingle that occurs in only one component cannot be shared by an unresolved pair, so a node's
    `usable` shingle count is an upper bound on its intersection with any candidate. With that bound,
    the node must reach the similarity threshold against the smallest set in the bucket, and some
    member of the bucket must likewise reach it against this node.
    """
    nodes = materialize(members.select("node", "component").distinct())
    node_shingles = shingle_sets.join(broadcast_if_small(nodes), "node")
    node_shingles = node_shingles.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    is_multi_component = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(is_multi_component)
        .filter("crosses")
        .drop("crosses")
    )
    usable_counts = (
        skew_join(node_shingles, shared_shingles, ["shingle"], cheap_rows=True)
        .groupBy("node")
        .count()
    )
    with_counts = members.join(
        broadcast_if_small(materialize(usable_counts.toDF("node", "usable"))), "node"
    )

    size = F.col("n_shingles")
    max_match_size = F.floor(F.col("usable") * (100 + min_percent) / min_percent) - size
    candidates = with_counts.filter(F.col("usable") * 100 >= size * min_percent)
    bound_aggs = F.min(size).alias("smallest"), F.max(max_match_size).alias(
        "largest_admitted"
    )
    bucket_bounds = candidates.groupBy("group").agg(*bound_aggs)
    with_bounds = skew_join(candidates, bucket_bounds, ["group"], cheap_rows=True)
    is_within_bounds = (max_match_size >= F.col("smallest")) & (
        size <= F.col("largest_admitted")
    )
    return with_bounds.filter(is_within_bounds).select(members.columns)


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge overlapping buckets into one `group` and flag the members as probes and targets.

    Buckets stay separate only if they overlap so little that merging would shuffle more shingles.
    """
    overlaps = connected_components(
        members.select("node", F.col("group").alias("other"))
    )
    labelled = materialize(members.join(overlaps.toDF("node", "merged"), "node"))
    merged_members = labelled.withColumns(
        {"group": F.col("merged"), "is_merged": F.lit(True)}
    ).distinct()
    both_plans = merged_members.unionByName(
        labelled.withColumn("is_merged", F.lit(False))
    )

    group_cols = ["merged", "is_merged", "group"]
    component_sizes = both_plans.groupBy(*group_cols, "component").agg(
        F.sum(_block_fraction()).alias("blocks")
    )
    group_sizes = component_sizes.groupBy(group_cols).agg(
        F.sum("blocks").alias("targets"),
        (F.sum("blocks") - F.max("blocks")).alias("probes"),
        F.max(F.struct("blocks", "component"))["component"].alias("largest"),
    )
    probes = F.col("probes")
    targets = F.col("targets")
    group_sizes = materialize(group_sizes)
    shuffle_cost = F.ceil(probes) * targets + (F.ceil(targets) - 1) * probes
    merge_savings = F.sum(
        F.when(F.col("is_merged"), -shuffle_cost).otherwise(shuffle_cost)
    )
    merge_decisions = group_sizes.groupBy("merged").agg(
        (merge_savings >= 0).alias("is_merged")
    )
    selected_groups = skew_join(
        group_sizes, merge_decisions, ["merged", "is_merged"], cheap_rows=True
    )

    role_cols = {
        "is_probe": F.col("component") != F.col("largest"),
        "is_target": F.lit(True),
    }
    grouped = skew_join(
        both_plans,
        selected_groups.select(*group_cols, "largest"),
        group_cols,
        cheap_rows=True,
    )
    return grouped.withColumns(role_cols).select(*members.columns, *role_cols)


def _block_fraction() -> Column:
    """Return the fraction of a tile block that a member occupies."""
    return F.greatest("n_shingles", F.lit(LEAST_SHINGLES)) / BLOCK_SHINGLES


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return one edge for each merge of two components caused by a matching pair in the tile."""
    shingle_lists = tile["shingles"].combine_chunks()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    encoded = shingle_lists.flatten().dictionary_encode()
    shingle_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
    )
    targets = np.flatnonzero(tile["is_target"].to_numpy())
    components = tile["component"].to_numpy().copy()

    edges = []
    if len(targets):
        target_shingles = np.concatenate([shingle_sets[target] for target in targets])
        offsets = np.cumsum(sizes[targets]) - sizes[targets]
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            probe_mask = np.zeros(len(encoded.dictionary), bool)
            probe_mask[shingle_sets[probe]] = True
            intersection_sizes = np.add.reduceat(
                probe_mask[target_shingles], offsets, dtype=np.int64
            )
            matches = targets[
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[probe] + sizes[targets], min_percent
                )
            ]
            for other in set(components[matches]) - {components[probe]}:
                edges.append((components[probe], other))
                components[components == other] = components[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _meets_jaccard_threshold(
    intersection_size: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    min_percent: int,
) -> Column | np.ndarray:
    """Check `100 * intersection >= min_percent * union`, referencing the intersection only once."""
    return intersection_size * (100 + min_percent) >= size_sum * min_percent
