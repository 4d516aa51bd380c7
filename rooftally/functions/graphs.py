"""Task-local NumPy routines for record linkage: connected components and set intersections."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest id in its connected component, given `src`-`dst` edges."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def count_shared_elements(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the `left` and `right` rows of `sets`."""
    row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())
    element_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids)[element_ids] > 1
    shared_ids, col_indices = np.unique(element_ids[is_shared], return_inverse=True)
    incidence = np.zeros((len(sets), len(shared_ids)), np.float32)
    incidence[row_indices[is_shared], col_indices] = 1
    return incidence[left] @ incidence[right].T
