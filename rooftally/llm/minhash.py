"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash")."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rooftally.llm.batches import find_run_starts
from rooftally.llm.words import extend_hashes, hash_sequences, split_words

SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are linked if their sets of shingles (`shingle_words` consecutive words) have a
    Jaccard similarity of at least `min_percent`. A pair with similarity s shares no band with
    probability `(1 - s ** band_rows) ** bands`: by default one in 80,000 at 0.8, and one in 10**8
    at 0.85. Shingle hashes are reduced to `universe` values only to compute the signature.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 7
    universe: int = 2**20
    seed: int = 0


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_size` words.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(texts)
    num_words = len(words.codes)
    hashes = np.pad(words.distinct_hashes[words.codes], (0, shingle_size))
    text_indices = np.pad(words.owners, (0, shingle_size), constant_values=-1)
    shingles = np.zeros(num_words, np.uint64)
    for offset in range(shingle_size):
        is_in_text = text_indices[offset : offset + num_words] == words.owners
        shingles = np.where(
            is_in_text, extend_hashes(shingles, hashes[offset:][:num_words]), shingles
        )
    is_in_text[find_run_starts(words.owners)] = True
    ends = np.cumsum(np.bincount(words.owners[is_in_text], minlength=len(texts)))
    sorted_shingles = map(np.sort, np.split(shingles[is_in_text], ends[:-1]))
    return [
        text_shingles[find_run_starts(text_shingles)]
        for text_shingles in sorted_shingles
    ]


class CirculantHasher:
    """Computes a full MinHash signature from only two permutations of the universe.

    The first permutation shuffles the elements. Coordinate k is the minimum value that the second
    permutation, circularly shifted by k, assigns to any of them. An element's values under all
    shifts are contiguous in memory, so they are read as a sliding window instead of being computed.
    """

    def __init__(self, config: MinHashConfig):
        rng = np.random.default_rng(config.seed)
        num_hashes = config.bands * config.band_rows
        self._settings = config
        self._scatter = rng.permutation(config.universe)
        permutation = rng.permutation(config.universe).astype(np.uint32)
        self._shifts = sliding_window_view(
            np.resize(permutation, config.universe + num_hashes), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self._scatter[shingles % self._settings.universe]
        signature = np.full(self._shifts.shape[1], self._settings.universe, np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_STEP):
            windows = self._shifts[positions[start : start + SHINGLES_PER_STEP]]
            np.minimum(signature, windows.min(axis=0), out=signature)
        return signature

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH buckets: one row per shingle set, with one hash per signature band."""
        bands = self._settings.bands
        signatures = np.array([self.signature(shingles) for shingles in shingle_sets])
        coordinates = np.moveaxis(
            signatures.reshape(len(shingle_sets), bands, -1), 2, 0
        )
        return hash_sequences([*coordinates, np.arange(bands)])
