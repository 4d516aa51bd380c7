"""A forest of random-projection spill trees that routes similar unit vectors to a common leaf.

Each node splits on its own random hyperplane through the origin, and vectors near the hyperplane
spill into both children. Hyperplanes are derived from the seed, so any task can route a vector
independently of the others, and neither the spill fraction nor the probability of separating a
similar pair depends on the data.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.llm.words import extend_hashes, hash_sequences

# Size of the pool of Gaussian directions from which each node picks its hyperplane normal.
NUM_DIRECTIONS = 4096


@dataclass(frozen=True)
class ProjectionForest:
    """A spill tree forest whose depth is chosen to give about `leaf_size` rows per leaf.

    At each node, a `spill` fraction of the vectors goes to both children. The tree count is chosen
    so that a pair with similarity `min_cosine` shares no leaf with probability at most `miss_chance`.
    """

    min_cosine: float = 0.93
    leaf_size: int = 1536
    spill: float = 0.1
    miss_chance: float = 1e-4
    seed: int = 0

    @property
    def margin(self) -> float:
        """The largest absolute projection that spills. Unit vector projections are standard normal."""
        return NormalDist().inv_cdf(0.5 + self.spill / 2)

    def depth(self, row_count: Column) -> Column:
        levels = F.log(row_count / self.leaf_size) / math.log(2 / (1 + self.spill))
        return F.greatest(F.round(levels), F.lit(0)).cast("int")

    def tree_count(self, depth: int) -> int:
        """Return the number of trees needed to meet `miss_chance` at the given depth.

        A node separates a pair only if the gap between their projections spans the whole margin.
        """
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * self.min_cosine)
        if not depth or not distance:
            return 1
        scaled_width = 2 * self.margin / distance
        expected_excess = distance * (
            normal.pdf(scaled_width) - scaled_width * normal.cdf(-scaled_width)
        )
        separation_prob = min(
            2 * normal.pdf(0) * expected_excess / math.sqrt((1 + self.min_cosine) / 2),
            0.5,
        )
        return math.ceil(
            math.log(self.miss_chance)
            / math.log(1 - (1 - separation_prob) ** depth + 1e-12)
        )

    def directions(self, dimension: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (NUM_DIRECTIONS, dimension)
        )

    def route(
        self, unit_vectors: np.ndarray, depth: int, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices in `unit_vectors` and the leaf ids they reach.

        A leaf id is the tree index followed by one bit per branch taken. Unlike hashes, these small
        integers compress well in a shuffle. Ids are unique among leaves of the same `depth`.
        """
        assignments = []
        for tree in range(self.tree_count(depth)):
            row_indices = np.arange(len(unit_vectors))
            paths = np.full(len(unit_vectors), tree, np.int64)
            node_hashes = hash_sequences([paths, self.seed])
            for _ in range(depth):
                projections = (
                    unit_vectors[row_indices] * directions[node_hashes % NUM_DIRECTIONS]
                ).sum(axis=1)
                left = projections <= self.margin
                right = projections > -self.margin
                row_indices = np.r_[row_indices[left], row_indices[right]]
                node_hashes = np.r_[
                    extend_hashes(node_hashes[left], 0),
                    extend_hashes(node_hashes[right], 1),
                ]
                paths = np.r_[2 * paths[left], 2 * paths[right] + 1]
            assignments.append((row_indices, paths))
        row_indices, leaf_ids = map(np.concatenate, zip(*assignments))
        return row_indices, leaf_ids
