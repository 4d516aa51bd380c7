"""Partition a table of vectors into blocks of similar direction and norm.

Directions are clustered into cells, and each cell is split by norm. Each block then fits in a
narrow `Cone`, which gives an upper bound on the score of any of its vectors against a query (Ram
and Gray, "Maximum Inner-Product Search Using Cone Trees").
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.batches import BatchFunction, with_computed_columns
from rooftally.llm.vectors import group_by_dimension, normalize_rows
from rooftally.operators.joins import skew_join
from rooftally.sources.scratch import materialize

# Norms within a band differ by at most this factor.
NORM_BAND_RATIO = 1.05
SAMPLES_PER_CELL, REFINEMENTS = 16, 6
# Prevents floating-point error from pushing an upper bound below the true score.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockingConfig:
    """Settings for building blocks of up to roughly `block_rows` vectors.

    Cells are fitted on a sample of about `sample_rows` vectors, which limits the number of cells.
    This only affects how many blocks a query can prune: every vector is still assigned a block.
    """

    block_rows: int = 8192
    sample_rows: int = 16_384
    seed: int = 0


class Cone(NamedTuple):
    """Bounding cone for vectors within `angle` of the unit vector `axis`, with norm up to `length`.

    The fields may also be arrays with one row per cone.
    """

    axis: np.ndarray
    angle: float | np.ndarray
    length: float | np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Cone":
        unit_vectors = normalize_rows(vectors)
        mean = unit_vectors.mean(axis=0, keepdims=True)
        axis = (
            normalize_rows(mean)
            if np.linalg.norm(mean) > ROUNDING_TOLERANCE
            else unit_vectors
        )[0]
        angle = np.arccos((unit_vectors @ axis).min().clip(-1, 1))
        return cls(axis, angle, np.linalg.norm(vectors, axis=1).max())

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and cone."""
        angles_to_axis = np.arccos((normalize_rows(queries) @ self.axis.T).clip(-1, 1))
        cosines = (
            np.cos((angles_to_axis - self.angle).clip(0, math.pi / 2))
            + ROUNDING_TOLERANCE
        )
        return np.linalg.norm(queries, axis=1, keepdims=True) * self.length * cosines


def assign_blocks(vectors: DataFrame, config: BlockingConfig) -> DataFrame:
    """Return `block`, `vec_id` and `embedding` for valid vectors. Blocks never mix dimensions.

    A norm band too large for one block, such as one with many duplicates, is split across several.
    """
    centroids_by_dim = _fit_centroids(vectors, config)

    def make_batch_function() -> BatchFunction:
        def assign_cells_and_bands(embeddings: pa.ListArray) -> list[np.ndarray]:
            cells, bands = np.zeros((2, len(embeddings)), np.int32)
            for indices, matrix in group_by_dimension(embeddings):
                bands[indices] = np.rint(
                    np.log(np.linalg.norm(matrix, axis=1)) / math.log(NORM_BAND_RATIO)
                )
                if (centroids := centroids_by_dim.get(matrix.shape[1])) is not None:
                    cells[indices] = _find_nearest_centroids(
                        normalize_rows(matrix), centroids
                    )
            return [cells, bands]

        return assign_cells_and_bands

    clustered_df = with_computed_columns(
        vectors, "embedding", "cell int, band int", make_batch_function
    )
    extra_cols = {
        "dimension": F.size("embedding"),
        "row_no": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(clustered_df.withColumns(extra_cols))
    cell_keys = ["dimension", "cell"]

    cell_window = Window.partitionBy(cell_keys)
    bands_df = indexed_df.groupBy(*cell_keys, "band").count()
    bands_df = bands_df.withColumns(
        {
            "start": F.sum("count").over(cell_window.orderBy("band")) - F.col("count"),
            "total": F.sum("count").over(cell_window),
        }
    )
    position = F.col("start") + F.pmod(F.xxhash64("row_no"), "count")
    block_index = F.floor(
        position / F.col("total") * F.ceil(F.col("total") / config.block_rows)
    )
    return skew_join(
        indexed_df, bands_df, [*cell_keys, "band"], cheap_rows=True
    ).select(
        F.concat_ws("-", *cell_keys, block_index).alias("block"), "vec_id", "embedding"
    )


def _fit_centroids(vectors: DataFrame, config: BlockingConfig) -> dict[int, np.ndarray]:
    """Fit centroids for each sampled dimension, targeting two per block its vectors would fill."""
    if (num_vectors := vectors.count()) <= config.block_rows:
        return {}
    sample_key = F.pmod(
        F.xxhash64(F.lit(config.seed), "vec_id", "embedding"), F.lit(num_vectors)
    )
    keyed_df = vectors.select(sample_key.alias("turn"), "embedding")
    sample = (
        keyed_df.filter(F.col("turn") < config.sample_rows)
        .distinct()
        .orderBy("turn")
        .toArrow()
    )
    rng = np.random.default_rng(config.seed)
    centroids_by_dim = {}
    for indices, matrix in group_by_dimension(sample["embedding"].combine_chunks()):
        target_cells = 2 * num_vectors * len(indices) / len(sample) / config.block_rows
        num_cells = math.ceil(min(target_cells, len(indices) / SAMPLES_PER_CELL))
        centroids_by_dim[matrix.shape[1]] = _spherical_kmeans(
            normalize_rows(matrix).astype(np.float32), num_cells, rng
        )
    return centroids_by_dim


def _spherical_kmeans(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most `k` centroids using spherical k-means with farthest-first initialization."""
    seed_indices = [rng.integers(len(unit_vectors))]
    max_similarity = np.full(len(unit_vectors), -1.0)
    while len(seed_indices) < k:
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
        seed_indices.append(max_similarity.argmin())
    centroids = unit_vectors[seed_indices]
    for _ in range(REFINEMENTS):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(
            cluster_sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors
        )
        is_nonzero = np.linalg.norm(cluster_sums, axis=1) > ROUNDING_TOLERANCE
        centroids = (
            normalize_rows(cluster_sums[is_nonzero]) if is_nonzero.any() else centroids
        )
    return centroids


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return (unit_vectors.astype(np.float32) @ centroids.T).argmax(axis=1)
