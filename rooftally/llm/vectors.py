"""Embedding vectors, as column expressions and as matrices inside a task."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(one: Column | str, other: Column | str) -> Column:
    """The inner product in double precision; null if a component is."""
    products = F.zip_with(one, other, lambda left, right: left.cast("double") * right)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def is_valid_vector(vector: Column | str) -> Column:
    """Whether `vector` is there, is not zero, and has only finite components."""
    square = dot(vector, vector)
    return F.coalesce(
        square.between(sys.float_info.min, sys.float_info.max), F.lit(False)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, data_type: type | None = np.float64
) -> np.ndarray:
    """Usable vectors of one length as rows; without a `data_type` they keep their own."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), data_type).reshape(len(vectors), -1)


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length among usable vectors, their places and their matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, to_matrix(vectors.take(rows))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_random_projections(
    count: int, dimension: int, seed: int | list[int]
) -> np.ndarray:
    """Random directions in orthogonal sets, on which counts vary less than on independent ones.

    They are scaled so that a unit vector's projection has variance 1.
    """
    random = np.random.default_rng(seed)
    shape = (dimension, min(dimension, count))
    sets = [
        np.linalg.qr(random.standard_normal(shape)).Q.T
        for _ in range(0, count, dimension)
    ]
    return np.vstack(sets)[:count] * math.sqrt(dimension)
