"""SimHash bit sketches that prune most dissimilar vector pairs without reading the full vectors.

Each bit records which side of a random hyperplane a vector lies on, so two vectors differ in that
bit with probability angle / pi (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms").
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from rooftally.llm.vectors import generate_random_projections

WORD_BITS = 64
# Number of pairs compared per batch, chosen so that their distances fit in the CPU cache.
PAIRS_PER_STEP = 2**16


@dataclass(frozen=True)
class SignSketch:
    """Sign random projection sketches of `words` * 64 bits.

    A pair with similarity of at least `min_cosine` is pruned with probability at most `miss_chance`.
    """

    min_cosine: float
    miss_chance: float
    words: int = 3
    seed: int = 0

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a pair is still a candidate."""
        num_bits = self.words * WORD_BITS
        flip_prob = math.acos(self.min_cosine) / math.pi
        pmf = (
            math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
            for n in range(num_bits)
        )
        return sum(cdf < 1 - self.miss_chance for cdf in itertools.accumulate(pmf))

    def planes(self, dimension: int) -> np.ndarray:
        return generate_random_projections(
            self.words * WORD_BITS, dimension, [self.seed, self.words]
        )

    def of(self, unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return the sketch of each row of `unit_vectors` as a row of packed bytes."""
        return np.packbits(unit_vectors @ planes.T > 0, axis=1)

    def candidates(
        self, sketches: pa.ChunkedArray, probes: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the row indices in `probes`, each with a mask of candidate `targets`."""
        packed = np.frombuffer(b"".join(sketches.to_numpy()), np.uint64).reshape(
            -1, self.words
        )
        target_words = packed[targets].T.copy()
        batch_size = 1 + PAIRS_PER_STEP // max(len(targets), 1)
        distance_dtype = np.min_scalar_type(self.words * WORD_BITS)
        for start in range(0, len(probes) if len(targets) else 0, batch_size):
            probe_batch = probes[start : start + batch_size]
            distances = np.zeros((len(probe_batch), len(targets)), distance_dtype)
            for probe_word, target_word in zip(packed[probe_batch].T, target_words):
                distances += np.bitwise_count(probe_word[:, None] ^ target_word)
            yield probe_batch, distances <= self.max_distance
