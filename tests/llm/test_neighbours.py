from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from rooftally.llm import neighbours, queries
from rooftally.llm.collision_index import (
    PAGE_SIZE,
    CollisionCountingConfig,
    CollisionIndex,
    IndexSearcher,
)
from rooftally.llm.neighbours import (
    build_index,
    load_index,
    find_nearest_neighbours,
    search_index,
)
from rooftally.llm.vector_blocks import BlockingConfig, Cone, assign_blocks
from rooftally.llm.vectors import normalize_rows
from tests.llm.support import embeddings, with_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows, collect_column


def search_single_block(vectors, num_queries, floor=-np.inf):
    """Index `vectors` as one block, round-trip it through bytes and query with the first rows."""
    config = CollisionCountingConfig()
    projections = config.lines(vectors.shape[1])
    serialized = CollisionIndex.build(
        np.arange(len(vectors)), vectors, projections
    ).to_bytes()
    searcher = IndexSearcher(CollisionIndex.from_bytes(serialized), projections, config)
    return [
        searcher.search(query_id, vectors[query_id], 20, floor)
        for query_id in range(num_queries)
    ]


def exact_top_k(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    scores[query_id] = -np.inf
    return set(np.argsort(-scores)[:k])


def compute_recall(result_df, vectors, k):
    """Validate ranks and scores, then return the query ids and recall@k. Ids index `vectors`."""
    rows_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        rows_by_query[row.query_id].append(row)
    hits = 0
    for query_id, rows in rows_by_query.items():
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(exact_top_k(vectors, query_id, k) & {row.vec_id for row in rows})
    return set(rows_by_query), hits / (k * len(rows_by_query))


@pytest.mark.parametrize(
    "shape", ["sphere", "clusters", "any_length", "off_centre", "plane"]
)
def test_index_has_high_recall(shape):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((4000, 64))
    vectors = {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clusters": noise[rng.integers(40, size=4000)] + 0.3 * noise,
        "any_length": noise * rng.lognormal(size=(4000, 1)),
        "off_centre": noise + 2,
        "plane": noise[:, :2],
    }[shape]
    results = enumerate(search_single_block(vectors, 100))
    assert (
        sum(len(exact_top_k(vectors, n, 20) & set(result.ids)) for n, result in results)
        >= 0.95 * 2000
    )


def test_search_verifies_small_fraction_of_vectors():
    vectors = normalize_rows(np.random.default_rng(2).standard_normal((8000, 64)))
    results = search_single_block(vectors, 400)
    assert sum(result.verified for result in results) < 0.25 * 400 * len(vectors)
    # No entry is scanned twice, however many times the search radius grows.
    assert max(result.touched for result in results) < 128 * len(vectors)


def test_search_scans_few_entries_when_neighbours_are_close():
    rng = np.random.default_rng(2)
    centres = np.tile(rng.standard_normal((250, 64)), (32, 1))
    vectors = normalize_rows(centres + 0.03 * rng.standard_normal(centres.shape))
    results = search_single_block(vectors, 100)
    assert all(set(result.ids % 250) == {n} for n, result in enumerate(results))
    assert max(result.touched for result in results) < 0.15 * 128 * len(vectors)

    high_floor_results = search_single_block(vectors, 100, floor=1.01)
    assert not any(len(result.ids) for result in high_floor_results)
    assert max(result.touched for result in high_floor_results) < 128 * (
        0.015 * len(vectors) + 2 * PAGE_SIZE
    )


def test_wide_windows_get_exact_collision_counts_from_complement():
    vectors = normalize_rows(np.random.default_rng(6).standard_normal((1003, 64)))
    config = CollisionCountingConfig()
    projections = config.lines(64)
    index = CollisionIndex.build(np.arange(len(vectors)), vectors, projections)
    searcher = IndexSearcher(index, projections, config)
    centres = projections[:, :-1] @ vectors[0]
    window = (searcher._window(centres, 0)[0],) * 2
    counts = np.zeros(len(vectors) + 1, int)
    for radius in (0.05, 0.1, 1.1, 1.2, 2.0):
        next_window = searcher._window(centres, radius)
        counts, num_scanned = searcher._widen(counts, window, next_window)
        expected = Counter(
            row for low, high in zip(*next_window) for row in index.pages[low:high].flat
        )
        assert counts[:-1].tolist() == [expected[row] for row in range(len(vectors))]
        assert num_scanned < 0.35 * index.pages.size
        window = next_window


def test_scores_do_not_exceed_cone_upper_bound():
    rng = np.random.default_rng(4)
    query_vectors = rng.standard_normal((200, 8)) * rng.lognormal(size=(200, 1))
    opposite_vectors = np.array([np.ones(8), -np.ones(8)])
    for vectors in (
        1 + 0.2 * rng.standard_normal((300, 8)),
        query_vectors,
        query_vectors[:1],
        opposite_vectors,
    ):
        cone = Cone(*(np.array([field]) for field in Cone.around(vectors)))
        assert (cone.best_scores(query_vectors) >= query_vectors @ vectors.T).all()


def test_merges_top_k_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 8)
    vectors = np.random.default_rng(3).standard_normal((900, 16)).astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        df.filter("vec_id < 300"), df, 5, blocking=BlockingConfig(200)
    )
    query_ids, recall = compute_recall(result_df, vectors.astype(float), 5)
    assert query_ids == set(range(300)) and recall >= 0.95


def test_saved_index_is_reused_and_prunes_blocks_on_clustered_data(
    spark, output, monkeypatch
):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 32))[rng.integers(20, size=4000)]
    vectors = (centres + 0.15 * rng.standard_normal((4000, 32))).astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    build_index(df, output, blocking=BlockingConfig(block_rows=250, sample_rows=1000))
    block_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(output).glob("blocks/*.npz")
    }

    original_visit = neighbours._visit
    visited_blocks = []

    def spy_visit(queries_df, *args):
        visited_blocks.extend(
            block for blocks in collect_column(queries_df, "blocks") for block in blocks
        )
        return original_visit(queries_df, *args)

    monkeypatch.setattr(neighbours, "_visit", spy_visit)
    result_df = search_index(df.filter("vec_id < 200"), load_index(spark, output), 10)
    assert compute_recall(result_df, vectors.astype(float), 10)[1] >= 0.95
    assert len(block_mtimes) >= 20 and 200 <= len(visited_blocks) < 0.15 * 200 * len(
        block_mtimes
    )
    assert block_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(output).glob("blocks/*.npz")
    }
    with pytest.raises(FileExistsError):
        build_index(df, output)


def test_assign_blocks_bounds_block_size_and_separates_vectors_by_norm(spark):
    rows = [(7, [0.6, 0.8])] * 600 + [(n, [6.0, 8.0]) for n in range(100, 700)]
    assignments = assign_blocks(
        embeddings(spark, rows), BlockingConfig(block_rows=100)
    ).collect()
    block_sizes = Counter(row.block for row in assignments)
    assert block_sizes.total() == 1200 and max(block_sizes.values()) < 140
    assert len({(row.block, row.embedding[0]) for row in assignments}) == len(
        block_sizes
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0])] * 2 + [(3, [2.0, 5.0]), (2, [2.0, -1.0]), (4, [-1.0, 0.0])]
    rows += [(5, [3.0, 0.0])] * 2 + [(20, [1.0, 1.0, 1.0]), (None, [9.0, 9.0])]
    rows += zip(
        range(40, 200, 20), [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    )
    df = with_conflicting_columns(embeddings(spark, rows))
    result_df = find_nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 20)
    expected = [(5, 3.0), (5, 3.0), (2, 2.0), (3, 2.0), (4, -1.0)]
    assert_rows_equal(
        result_df, ((0, rank, *row) for rank, row in enumerate(expected, 1))
    )


def test_identical_vectors_break_ties_by_smallest_id(spark):
    df = embeddings(spark, ((n, [0.1, 0.7, 0.3]) for n in range(400)))
    result_df = find_nearest_neighbours(
        df.filter("vec_id IN (1, 399)"), df, 2, blocking=BlockingConfig(75)
    )
    assert_rows_equal(
        result_df.drop("score"), [(1, 1, 0), (1, 2, 2), (399, 1, 0), (399, 2, 1)]
    )


def test_nearest_embeddings_query_has_high_recall(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    query_ids, recall = compute_recall(
        queries.nearest_embeddings(spark, data_dir), vectors, 20
    )
    assert query_ids == set(range(0, len(rows), 20)) and recall >= 0.9
