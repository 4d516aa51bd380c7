from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from rooftally.llm import embedding_duplicates, queries
from rooftally.llm.embedding_duplicates import find_embedding_duplicates
from rooftally.llm.projection_forest import ProjectionForest
from rooftally.llm.sign_sketch import SignSketch
from rooftally.llm.vectors import normalize_rows
from tests.llm.support import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, write_tables


def turned(rng, unit_vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to `unit_vectors`."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(ids, vectors, labels):
    normalized = normalize_rows(vectors.astype(float))
    neighbors = [
        np.flatnonzero((normalized @ v >= 0.93) & (labels == label))
        for v, label in zip(normalized, labels)
    ]
    component_ids = reference_connected_components(
        ids, ((i, j) for i, row in enumerate(neighbors) for j in row)
    )
    link_counts = [len(row) - 1 for row in neighbors]
    return [(*row, row[0] == row[2]) for row in zip(ids, link_counts, component_ids)]


def test_sketch_meets_recall_target_and_rejects_random_pairs():
    rng = np.random.default_rng(3)
    sketch = SignSketch(0.93, miss_chance=0.01)
    unit_vectors = normalize_rows(rng.standard_normal((5000, 64)))
    base_bits, similar_bits = (
        sketch.of(side, sketch.planes(64))
        for side in (unit_vectors, turned(rng, unit_vectors, 0.93))
    )
    assert (
        np.bitwise_count(base_bits ^ similar_bits).sum(axis=1) > sketch.max_distance
    ).sum() <= 50
    assert (
        np.bitwise_count(base_bits[1:] ^ base_bits[:-1]).sum(axis=1).min()
        > sketch.max_distance
    )


def test_forest_meets_recall_target_with_few_false_positives():
    rng = np.random.default_rng(1)
    forest = ProjectionForest(miss_chance=0.01)
    unit_vectors = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack([unit_vectors, turned(rng, unit_vectors, forest.min_cosine)])
    leaves = defaultdict(set)
    for row, leaf in zip(*forest.route(vectors, 12, forest.directions(64))):
        leaves[row].add(leaf)
    assert sum(not leaves[row] & leaves[2000 + row] for row in range(2000)) <= 30
    assert sum(bool(leaves[row] & leaves[row + 1]) for row in range(1999)) <= 60
    assert min(map(len, leaves.values())) >= forest.tree_count(12) > 1


def test_leaf_id_encodes_tree_index_and_path():
    forest = ProjectionForest()
    unit_vectors = normalize_rows(np.random.default_rng(6).standard_normal((300, 16)))
    parents, leaves = (
        list(zip(*forest.route(unit_vectors, depth, forest.directions(16))))
        for depth in (5, 6)
    )
    assert len(set(leaves)) == len(leaves)
    assert {leaf >> 6 for _, leaf in leaves} == set(range(forest.tree_count(6)))
    derived_parents = {
        (row, leaf >> 1) for row, leaf in leaves if leaf >> 6 < forest.tree_count(5)
    }
    assert derived_parents == set(parents)


def test_link_counts_and_components_match_brute_force(spark, any_size, monkeypatch):
    for name, size in {"BLOCK_ROWS": 60, "BLOCK_SKETCHES": 100, "LEADERS": 8}.items():
        monkeypatch.setattr(embedding_duplicates, name, size)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((200, 32)))
    cluster = turned(
        rng, base_vectors[[0] * 200], rng.uniform(0.97, 1, size=(200, 1)) ** 2
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(turned(rng, chain[-1], 0.94))
    above_threshold = turned(rng, base_vectors[10:30], 0.931)
    below_threshold = turned(rng, base_vectors[30:50], 0.929)
    unit_vectors = np.vstack(
        [
            base_vectors,
            cluster,
            *chain,
            above_threshold,
            below_threshold,
            base_vectors[[2] * 70],
        ]
    )
    vectors = (unit_vectors * rng.lognormal(size=(len(unit_vectors), 1))).astype(
        np.float32
    )
    vectors = np.vstack([vectors, vectors[rng.integers(len(vectors), size=300)]])
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    ids = rng.permutation(len(vectors)).tolist()

    df = embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    actual = find_embedding_duplicates(df, ProjectionForest(leaf_size=40))
    assert_rows_equal(actual, brute_force_duplicates(ids, vectors, labels))


def test_duplicate_groups_query_finds_injected_duplicates(spark, tmp_path):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.standard_normal((5000, 64)))
    injected = [
        turned(rng, base_vectors[:150], cosine)
        for cosine in (0.925, 0.935, 0.97, 0.999)
    ]
    cluster = turned(
        rng, base_vectors[[200] * 300], rng.uniform(0.95, 1, size=(300, 1))
    )
    vectors = np.vstack([base_vectors, *injected, cluster]).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors)).tolist()
    df = embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    input_dir = write_tables(spark, tmp_path, embeddings=df)
    actual = queries.embedding_duplicate_groups(spark, input_dir)
    assert_rows_equal(actual, brute_force_duplicates(ids, vectors, labels))


def test_long_chain_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    chain = [normalize_rows(rng.standard_normal((1, 64)))]
    for _ in range(1999):
        chain.append(turned(rng, chain[-1], 0.95))
    vectors = np.vstack([*chain, rng.standard_normal((3000, 64))]).astype(np.float32)
    original_compare = embedding_duplicates._compare_vectors
    group_sizes = []

    def spy_compare(members, min_cosine):
        side_counts = (F.count_if(side) for side in ("is_probe", "is_target"))
        group_sizes.extend(
            row[1:] for row in members.groupBy("group").agg(*side_counts).collect()
        )
        return original_compare(members, min_cosine)

    monkeypatch.setattr(embedding_duplicates, "_compare_vectors", spy_compare)
    actual = find_embedding_duplicates(embeddings(spark, enumerate(vectors.tolist())))
    expected = brute_force_duplicates(list(range(5000)), vectors, np.zeros(5000))
    assert_rows_equal(actual, expected)
    assert expected[1999][2] == 0
    assert sum(probes * targets for probes, targets in group_sizes) < 40 * 2000
    # Almost all vectors without a link are pruned before they are fetched.
    assert sum(targets for _, targets in group_sizes) < 2100


def test_large_exact_duplicate_clusters_avoid_pairwise_comparison(spark):
    # The first two directions are linked; the third is just below the threshold with the second.
    directions = F.lit([[1.0, 0.0], [1.0, 0.3], [1.0, 0.8]])
    embedding = F.get(directions, (F.col("id") % 3).cast("int")).alias("embedding")
    df = spark.range(600_000).select(F.col("id").alias("vec_id"), embedding)
    actual = find_embedding_duplicates(df.withColumn("label", F.lit(0)))
    summary = actual.groupBy("component_id", "n_links").agg(
        F.count("*"), F.count_if("kept")
    )
    assert_rows_equal(summary, [(0, 399_999, 400_000, 1), (2, 199_999, 200_000, 1)])


def test_handles_duplicate_rows_and_invalid_or_isolated_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    isolated = [
        *((10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)),
        (5, [1.0, 1.0, 0.0]),
    ]
    isolated += [
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0], None),
        (8, [1.0, 1.0], 9),
        (None, [1.0, -1.0]),
    ]
    linked = [
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [3e38, 3e38]),
        (None, [1e-40, 1e-40]),
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(embeddings(spark, isolated + linked))
    )
    expected = [(row[0], 0, row[0], True) for row in isolated]
    assert_rows_equal(
        actual, expected + [(row[0], 3, 2, row[0] == 2) for row in linked]
    )
