"""Detect periodic runs of words with online dynamic programming over self-alignment diagonals.

Aligning a text with itself gives one diagonal per lag, on which each word is compared with the word
that many positions earlier. `m` consecutive matches at lag `q` form a span of `m + q` words with
period `q`. The scan makes a single pass and visits only matches: each earlier occurrence of the
current word increments the match length at its lag. A diagonal ends when the current word does not
extend it, and is emitted immediately if it is long enough.

Two lossless pruning rules limit the work. Every run has at least `RunCriteria.context` matches, so
a diagonal is tracked only once it has that many. Within a periodic span, multiples of the period
are skipped because they would only find the same span again.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rooftally.llm.words import Pieces


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for a run: at least `min_length` words and `min_repeats` complete periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_length < 1:
            raise ValueError("a run has words, and its period at least twice")

    def needed_matches(self, lags: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_length, self.min_repeats * lags) - lags

    @property
    def context(self) -> int:
        """The minimum number of consecutive matches required for a run, across all lags."""
        return int(self.needed_matches(np.arange(1, self.min_length + 1)).min())


class PeriodicRun(NamedTuple):
    """A run of `length` words starting at word index `start`, with smallest period `period`."""

    start: int
    length: int
    period: int


def find_runs(words: Pieces, criteria: RunCriteria) -> list[PeriodicRun]:
    """Return all runs sorted by start and period. Word indices are global across all texts."""
    ngram_size = criteria.context
    ends, ngram_ids = _find_repeated_contexts(words, ngram_size)
    # Every word in a run is part of a repeated n-gram, so no run crosses a gap between them.
    gaps = (
        np.flatnonzero((np.diff(ends) > ngram_size) | (np.diff(words.owners[ends]) > 0))
        + 1
    )
    runs = []
    for start, stop in itertools.pairwise([0, *gaps, len(ends)]):
        if stop - start > 1:
            runs.extend(
                _scan_diagonals(
                    ends[start:stop], ngram_ids[start:stop], ngram_size, criteria
                )
            )
    return sorted(runs, key=lambda run: (run.start, run.period))


def _find_repeated_contexts(
    words: Pieces, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and ids of the word n-grams that repeat within their own text.

    Prefix doubling keeps ids collision-free: an n-gram's id is the rank of its two halves' ids.
    """
    num_words = len(words.codes)
    ends, current_size = np.arange(num_words), 1
    keys = words.owners.astype(np.int64) * len(words.distinct) + words.codes
    while True:
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        ends = ends[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if current_size == ngram_size:
            return ends, ngram_ids
        step = min(current_size, ngram_size - current_size)
        prefix_ids = np.full(num_words + step, -1)
        prefix_ids[ends + step] = ngram_ids
        has_prefix = prefix_ids[ends] >= 0
        has_prefix[has_prefix] = (
            words.owners[ends[has_prefix]] == words.owners[ends[has_prefix] - step]
        )
        ends = ends[has_prefix]
        current_size = current_size + step
        keys = prefix_ids[ends] * num_words + ngram_ids[has_prefix]


def _scan_diagonals(
    ends: np.ndarray, ngram_ids: np.ndarray, ngram_size: int, criteria: RunCriteria
) -> Iterator[PeriodicRun]:
    """Yield the runs in one contiguous span of repeated n-grams, each as soon as it ends."""
    max_lag = (ends[-1] - ends[0] + ngram_size) // criteria.min_repeats
    occurrences, occurrence_ranges = _index_occurrences(ends, ngram_ids, max_lag)
    min_matches = criteria.needed_matches(np.arange(max_lag + 1))
    match_lengths = np.zeros(max_lag + 1, np.int64)
    active_lags = active_lengths = np.zeros(0, np.int64)

    for position, start, stop in occurrence_ranges:
        if stop > start:
            # Within a periodic span, the latest occurrences are one period apart: skip multiples.
            period = position - occurrences[stop - 1]
            num_multiples = max(match_lengths[period] + 1 - ngram_size, 0) // period
            lags = position - occurrences[start : max(stop - num_multiples, start + 1)]
            lags[-1] = period
        else:
            lags = occurrences[:0]
        lengths = np.maximum(match_lengths[lags] + 1, ngram_size)
        match_lengths[active_lags] = 0
        match_lengths[lags] = lengths

        has_ended = match_lengths[active_lags] == 0
        if has_ended.any():
            is_run = has_ended & (active_lengths >= min_matches[active_lags])
            # Lags are in descending order, so the dict keeps the smallest period for each span.
            period_by_length = dict(
                zip(
                    (active_lengths + active_lags)[is_run].tolist(),
                    active_lags[is_run].tolist(),
                )
            )
            yield from (
                PeriodicRun(position - length, length, lag)
                for length, lag in period_by_length.items()
            )
        active_lags, active_lengths = lags, lengths


def _index_occurrences(
    ends: np.ndarray, ngram_ids: np.ndarray, max_lag: int
) -> tuple[np.ndarray, Iterator[tuple[int, int, int]]]:
    """Return positions sorted by n-gram id, and each visited position's earlier-occurrence slice.

    A position is visited if it or its predecessor has an earlier occurrence within `max_lag`.
    """
    order = np.argsort(ngram_ids, kind="stable")
    keys = ngram_ids * (ends[-1] + max_lag + 1) + ends
    starts, stops = (
        np.searchsorted(keys[order], keys - lookback) for lookback in (max_lag, 0)
    )
    has_earlier = stops > starts
    positions = np.union1d(ends[has_earlier], ends[has_earlier] + 1)
    bounds = np.zeros((2, len(positions)), np.int64)
    bounds[:, np.searchsorted(positions, ends[has_earlier])] = (
        starts[has_earlier],
        stops[has_earlier],
    )
    return ends[order], zip(*(map(int, values) for values in (positions, *bounds)))
