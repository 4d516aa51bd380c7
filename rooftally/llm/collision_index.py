"""Maximum inner product search (MIPS) within one block of vectors, using collision counting.

Implements query-aware LSH (Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search"). An extra coordinate maps all vectors onto the unit sphere, where a larger
inner product means a smaller distance (Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs").
"""

import io
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rooftally.llm.vectors import generate_random_projections

# Entries per page. Cursors advance by whole pages, so only each page's first value is stored.
PAGE_SIZE = 16
SMALLEST_RADIUS, DIAMETER = 0.01, 2.0
# Without a minimum score, the initial radius is this fraction of the distance to the centroid.
INITIAL_FRACTION = 0.125
# In high dimensions most vectors are nearly equidistant, so a larger radius step would make them
# all candidates.
MAX_STEP_SIZE = 0.1

# Half-open page range [start, stop) of the search window in each projection.
Cursors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Collision counting parameters. A vector collides with a query in each of the `projections`
    where it is within `window` times the radius of the query. The collision threshold is `margin`
    standard deviations below the expected collision count of a vector exactly one radius away.
    If the radius is too small, it grows by a factor of at most `growth` per iteration.
    """

    projections: int = 128
    window: float = 1.4
    margin: float = 1.3
    growth: float = 1.5
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.window / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(self.projections * collision_prob - self.margin * stddev)

    def lines(self, dimension: int) -> np.ndarray:
        """Return the random projection matrix for `dimension` coordinates plus the extra one."""
        return generate_random_projections(self.projections, dimension + 1, self.seed)


class SearchResult(NamedTuple):
    """The top `ids` and their `scores`, with counts of index entries read and vectors scored."""

    ids: np.ndarray
    scores: np.ndarray
    touched: int
    verified: int


@dataclass(frozen=True)
class CollisionIndex:
    """An index over a block of vectors, with one sorted array per projection.

    `pages` holds row indices ordered by projection and then by projected value, and `fences` holds
    the first value of each page. Each projection's last page is padded with the sentinel row index
    `len(ids)`. `scale` is the maximum vector norm, and `middle` is the projected centroid.
    """

    ids: np.ndarray
    vectors: np.ndarray
    pages: np.ndarray
    fences: np.ndarray
    scale: float
    middle: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, projection_matrix: np.ndarray
    ) -> "CollisionIndex":
        vectors_f64 = vectors.astype(np.float64)
        norms = np.linalg.norm(vectors_f64, axis=1)
        scale = norms.max()
        augmented = np.column_stack(
            [vectors_f64 / scale, np.sqrt(1 - (norms / scale) ** 2)]
        )
        projected = (projection_matrix @ augmented.T).astype(np.float32)
        order = np.argsort(projected, axis=1, kind="stable")
        fences = np.take_along_axis(projected, order[:, ::PAGE_SIZE], axis=1)
        padded = np.pad(
            order, [(0, 0), (0, -len(ids) % PAGE_SIZE)], constant_values=len(ids)
        )
        pages = padded.astype(np.min_scalar_type(len(ids))).reshape(-1, PAGE_SIZE)
        return cls(ids, vectors, pages, fences, scale, projected.mean(axis=1))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CollisionIndex":
        return cls(**np.load(io.BytesIO(data)))


class IndexSearcher:
    """Runs queries one at a time against an index built with the same `projection_matrix`."""

    def __init__(
        self,
        index: CollisionIndex,
        projection_matrix: np.ndarray,
        config: CollisionCountingConfig,
    ):
        self._index = index
        self._lines = projection_matrix[:, :-1]
        self._settings = config
        self._threshold = config.threshold
        # Offset each projection's fences into a disjoint range so they form one sorted array.
        self._limit = float(np.abs(index.fences).max()) + 1
        self._shifts = np.arange(len(projection_matrix)) * 2 * self._limit
        self._fences = (index.fences + self._shifts[:, None]).ravel()
        self._first_pages = np.arange(len(projection_matrix)) * index.fences.shape[1]
        self._whole = self._first_pages, self._first_pages + index.fences.shape[1]

    def search(
        self, query_id: int, query: np.ndarray, k: int, min_score: float = -math.inf
    ) -> SearchResult:
        """Return the top `k` vectors that score at least `min_score`, excluding `query_id`.

        The radius grows until it covers `k` verified vectors or all that reach `min_score`. This
        uses virtual rehashing: two cursors move outward in each sorted array, and only the entries
        they pass are added to the collision counts. If a step would pass more entries than remain
        outside the window, the same counts are derived from the outside entries instead.
        """
        index = self._index
        query_norm = np.linalg.norm(query)
        projected_query = self._lines @ (query / query_norm)
        window = (self._window(projected_query, 0)[0],) * 2
        collisions = np.zeros(len(index.ids) + 1, np.intp)
        is_unseen = np.append(index.ids != query_id, False)
        rows = np.zeros(0, np.intp)
        scores = np.zeros(0)
        total_read = 0
        num_verified = 0

        target_radius = self._distance(min_score / query_norm)
        centroid_distance = math.sqrt(np.mean((projected_query - index.middle) ** 2))
        radius = (
            min(target_radius, centroid_distance)
            if target_radius < DIAMETER
            else centroid_distance * INITIAL_FRACTION
        )
        radius = max(radius, SMALLEST_RADIUS)
        while True:
            new_window = self._window(projected_query, radius)
            collisions, num_read = self._widen(collisions, window, new_window)
            candidates = np.flatnonzero((collisions >= self._threshold) & is_unseen)
            is_unseen[candidates] = False
            window = new_window
            total_read = total_read + num_read
            num_verified = num_verified + len(candidates)

            # Unlike a matrix product, this scores identical vectors equally at any row position.
            candidate_scores = (index.vectors[candidates] * query).sum(axis=1)
            meets_min_score = candidate_scores >= min_score
            rows = np.append(rows, candidates[meets_min_score])
            scores = np.append(scores, candidate_scores[meets_min_score])
            top_k = np.lexsort((index.ids[rows], -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                target_radius = self._distance(scores[-1] / query_norm)
            if target_radius <= radius:
                return SearchResult(index.ids[rows], scores, total_read, num_verified)
            radius = min(
                radius * self._settings.growth, radius + MAX_STEP_SIZE, target_radius
            )

    def _widen(
        self, counts: np.ndarray, window: Cursors, new_window: Cursors
    ) -> tuple[np.ndarray, int]:
        """Return the collision counts updated to `new_window` and the number of entries read."""
        is_incremental = _count_pages(new_window) - _count_pages(window) <= len(
            self._index.pages
        ) - _count_pages(new_window)
        inner, outer = (
            (window, new_window) if is_incremental else (new_window, self._whole)
        )
        page_indices = _concat_ranges(
            np.append(outer[0], inner[1]), np.append(inner[0], outer[1])
        )
        entries = self._index.pages.take(page_indices, axis=0).ravel()
        entry_counts = np.bincount(entries, minlength=len(counts))
        return (
            counts + entry_counts if is_incremental else len(self._lines) - entry_counts
        ), len(entries)

    def _window(self, projected_query: np.ndarray, radius: float) -> Cursors:
        half_width = radius * self._settings.window if radius < DIAMETER else math.inf
        bounds = np.clip(
            [projected_query - half_width, projected_query + half_width],
            -self._limit,
            self._limit,
        )
        lows, highs = self._fences.searchsorted(bounds + self._shifts)
        return np.maximum(lows - 1, self._first_pages), highs

    def _distance(self, normalized_score: float) -> float:
        """Convert a score divided by the query norm to a Euclidean distance on the unit sphere."""
        cosine = min(max(float(normalized_score) / float(self._index.scale), -1), 1)
        return math.sqrt(2 - 2 * cosine)


def _count_pages(window: Cursors) -> int:
    return (window[1] - window[0]).sum()


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, stop) into one array."""
    lengths = stops - starts
    ends = lengths.cumsum()
    return np.arange(ends[-1]) + np.repeat(stops - ends, lengths)
