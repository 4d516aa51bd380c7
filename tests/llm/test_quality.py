import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rooftally.llm import quality, queries
from rooftally.llm.boosting import BoostingConfig, fit_forest
from rooftally.llm.quality import (
    keep_good_documents,
    score_quality,
    train_quality_model,
)
from rooftally.llm.text_statistics import BYTE_CLASSES, compute_text_statistics
from rooftally.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import read_table_rows, collect_column, write_tables


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def junk(rng, length):
    # Synthetic corrupted text.
    return prose(rng, length).replace(" ", "### ")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [
        (n, (prose if n % 3 else junk)(rng, rng.randrange(20, 300))) for n in range(120)
    ]
    return documents(spark, texts), labels(
        spark, ((n, int(n % 3 > 0)) for n in range(120))
    )


def test_boosting_learns_feature_interaction_and_matches_tree_traversal():
    rng = np.random.default_rng(1)
    rows = rng.uniform(size=(3000, 5))
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 3] > 0.6)
    forest = fit_forest(
        rows[:2000], targets[:2000].astype(float), BoostingConfig(trees=30)
    )
    probs = forest.probabilities(rows[2000:])
    assert ((probs > 0.5) == targets[2000:]).mean() > 0.97

    for row, probability in zip(rows[2000:2020], probs):
        margin = forest.base
        for features, thresholds, leaves in zip(*list(vars(forest).values())[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = ["Go go GO stop!\nGo go GO stop!", *EDGE_CASE_TEXTS]
    batch_stats = compute_text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        single_stats = compute_text_statistics(pa.array([text], pa.string()))
        assert {name: values[i] for name, values in batch_stats.items()} == single_stats
    first_stats = {name: values[0] for name, values in batch_stats.items()}
    assert (
        first_stats["words"],
        first_stats["lines"],
        first_stats["longest_word_bytes"],
    ) == (8, 2, 5)
    assert (first_stats["repeated_word_share"], first_stats["repeated_line_share"]) == (
        6 / 8,
        1 / 2,
    )
    assert first_stats["upper_case_share"] == 6 / 29
    assert not any(values[1] or values[2] for values in batch_stats.values())


def test_predicts_held_out_labels(spark, data_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scores) == len(read_table_rows(data_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, corpus, tmp_path):
    docs, labels_df = corpus
    flipped = [
        (n, q ^ (zlib.crc32(str(n).encode()) % 4 == 2)) for n, q in labels_df.collect()
    ]
    original_dir, flipped_dir = (
        write_tables(spark, tmp_path / name, documents=docs, labels=df)
        for name, df in (("true", labels_df), ("flipped", labels(spark, flipped)))
    )
    scores = [
        sorted(queries.quality_scores(spark, path).collect())
        for path in (original_dir, flipped_dir)
    ]
    assert scores[0] == scores[1]


def test_training_sample_is_bounded_despite_duplicate_rows(spark, corpus, monkeypatch):
    docs, labels_df = corpus
    monkeypatch.setattr(quality, "fit_forest", lambda rows, targets, _: (rows, targets))
    invalid_labels_df = labels(spark, [(None, 1), (5, None), (999, 0)])
    rows, targets = train_quality_model(
        docs.union(docs), labels_df.union(labels_df).union(invalid_labels_df), 40
    )
    assert 39 <= len(rows) == len(targets) == len(np.unique(rows, axis=0)) <= 40


def test_handles_edge_case_rows_and_long_text_with_corrupted_tail(spark, corpus):
    model = train_quality_model(*corpus)
    rng = random.Random(2)
    good_text = prose(rng, 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good_text),
        (20, good_text),
        (20, good_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (30, good_text + junk(rng, 400_000))])
    )

    scored_df = score_quality(docs, model)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert preserves_conflicting_columns(scored_df, changed=["score"])

    filtered_df = keep_good_documents(docs, model)
    ids = collect_column(filtered_df, "doc_id")
    assert (ids.count(None), ids.count(20), ids.count(30)) == (1, 2, 0)
    assert filtered_df.columns == docs.columns and preserves_conflicting_columns(
        filtered_df
    )
    assert keep_good_documents(docs.limit(0), model).isEmpty()


def test_defaults_to_passing_score_without_labels(spark, corpus):
    model = train_quality_model(corpus[0], labels(spark, []))
    assert collect_column(score_quality(corpus[0], model), "score") == pytest.approx(
        [0.75] * 120
    )


def reference_statistics(text):
    data = (text or "").encode()
    stats = {"bytes": len(data)}
    for name, byte_class in BYTE_CLASSES.items():
        stats[f"{name}_share"] = sum(byte in byte_class for byte in data) / max(
            len(data), 1
        )
    tokens = [word.encode() for word in words(text)]
    lines = list(filter(None, data.split(b"\n")))
    for name, segments in (("word", tokens), ("line", lines)):
        stats[f"{name}s"] = len(segments)
        stats[f"mean_{name}_bytes"] = sum(map(len, segments)) / max(len(segments), 1)
        stats[f"longest_{name}_bytes"] = max(map(len, segments), default=0)
    for name, width in (("line", 1), ("word", 1), ("word_pair", 2), ("phrase", 5)):
        segments = lines if name == "line" else tokens
        ngram_counts = Counter(zip(*(segments[offset:] for offset in range(width))))
        total = max(ngram_counts.total(), 1)
        stats[f"repeated_{name}_share"] = (
            ngram_counts.total() - len(ngram_counts)
        ) / total
        stats[f"top_{name}_share"] = (max(ngram_counts.values(), default=1) - 1) / total
    return stats


def test_text_statistics_match_reference():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "Buy now!\n\nBuy now!\n(50% off)",
        *(prose(rng, 200, 6) for _ in range(5)),
    ]
    actual = compute_text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        assert {name: actual[name][i] for name in actual} == pytest.approx(
            reference_statistics(text)
        )


def test_each_split_maximizes_gain_over_bin_edges():
    rng = np.random.default_rng(4)
    config = BoostingConfig(trees=3, depth=2, bins=8)
    rows = rng.standard_normal((300, 3))
    targets = (
        rows[:, 0] + rows[:, 1] * rows[:, 2] + rng.standard_normal(300) > 0
    ).astype(float)
    forest = fit_forest(rows, targets, config)
    candidate_splits = [
        column > edge
        for column in rows.T
        for edge in np.quantile(column, np.arange(1, 8) / 8)
    ]

    def score_nodes(*masks):
        return sum(
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + config.l2)
            for mask in masks
        )

    margins = np.full(len(rows), forest.base)
    for features, thresholds, leaf_values in zip(
        forest.features, forest.thresholds, forest.leaf_values
    ):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians, node_masks = (
            targets - probs,
            probs * (1 - probs),
            [targets >= 0],
        )
        for node in range(3):
            in_node, goes_right = (
                node_masks[node],
                rows[:, features[node]] > thresholds[node],
            )
            node_masks += [in_node & ~goes_right, in_node & goes_right]
            best_score = max(
                score_nodes(in_node & ~split, in_node & split)
                for split in candidate_splits
            )
            expected = (
                best_score
                if best_score - score_nodes(in_node) > config.min_gain
                else score_nodes(in_node)
            )
            assert score_nodes(*node_masks[-2:]) == pytest.approx(expected)
        for leaf_mask, value in zip(node_masks[3:], leaf_values):
            newton_step = residuals[leaf_mask].sum() / (
                hessians[leaf_mask].sum() + config.l2
            )
            assert value == pytest.approx(config.learning_rate * newton_step)
            margins[leaf_mask] += value
