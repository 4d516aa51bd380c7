"""Text quality classification using gradient-boosted trees on document-level statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import to_list_array, with_computed_columns
from rooftally.llm.boosting import BoostingConfig, BoostedTrees, fit_forest
from rooftally.llm.text_statistics import compute_text_statistics
from rooftally.operators.joins import broadcast_if_small
from rooftally.sources.scratch import materialize

MIN_SCORE = 0.7
MAX_TRAINING_ROWS = 50_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a model to predict `quality` (0 or 1) from `text`, joining `labels` on `doc_id`.

    Fits on at most `max_training_rows` labelled documents, sampled by id hash so that reruns are
    deterministic. Null ids and null labels are ignored, multiple labels for a document are
    averaged, and duplicate documents count once. With no labels, the model predicts the prior from
    `config` for every text.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = labels.select("doc_id", "quality").dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample = materialize(mean_labels.orderBy(*sample_order).limit(max_training_rows))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id")

    def extract_features(values: pa.Array) -> list[pa.Array]:
        features = _build_feature_matrix(values)
        return [to_list_array(features.ravel(), [features.shape[1]] * len(features))]

    with_features = with_computed_columns(
        texts, "text", "features array<double>", lambda: extract_features
    )
    examples = (
        with_features.drop("text")
        .distinct()
        .orderBy(*sample_order, "features")
        .limit(max_training_rows)
    )
    table = examples.toArrow()
    features = np.array(list(table["features"].to_numpy()))
    return fit_forest(features, table["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: BoostedTrees, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the probability that the text is high quality.

    The score depends only on the text, and null text is scored as empty. Empty input returns no
    rows. No shuffle is required.
    """

    def score_batch(values: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(_build_feature_matrix(values))]

    return with_computed_columns(docs, text_col, "score double", lambda: score_batch)


def keep_good_documents(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows whose text scores at least `min_score`, leaving columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row")), model, "row.text")
    return scored.filter(F.col("score") >= min_score).select("row.*")


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float64
    )
