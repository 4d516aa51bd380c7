"""Find the k-th smallest row of a table without a global sort.

Implements the weighted median-of-medians algorithm of Saukas and Song ("Efficient Selection
Algorithms on Distributed Memory Computers"). Each chunk of a partition reports the median and count
of its remaining keys. At least a quarter of all remaining keys lie on each side of the weighted
median of those medians, so each iteration discards a quarter or more, regardless of how the keys
are distributed or ordered.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.sources.scratch import materialize

KEYS_PER_PARTITION = 1_000_000
# At or below this many keys, sort on the driver rather than halving them another ten times.
LAST_KEYS = 1024
# Re-materialize the remaining keys once they have shrunk by this factor relative to those scanned.
REDUCTION_FACTOR = 8
BELOW, EQUAL, ABOVE = -1, 0, 1

Key = tuple[int, ...]


class Median(NamedTuple):
    key: Key
    weight: int


def find_kth_smallest(keys: DataFrame, rank: int) -> Key:
    """Return the row at 1-based `rank` in lexicographic order, counting duplicates separately.

    All columns must be non-null integers, and `keys` is scanned multiple times. Each iteration is
    one scan with no shuffle, and collects at most three rows per chunk to the driver.
    """
    medians = _compute_medians_by_side(keys, F.lit(EQUAL))[EQUAL]
    num_scanned = remaining = _total_weight(medians)
    if not 1 <= rank <= remaining:
        raise ValueError(f"there is no rank {rank} among {remaining} keys")

    while remaining > LAST_KEYS:
        pivot = weighted_median(medians)
        side = compare_to_pivot(keys.columns, pivot)
        by_side = _compute_medians_by_side(keys, side)
        n_below = _total_weight(by_side[BELOW])
        n_equal = _total_weight(by_side[EQUAL])
        if n_below < rank <= n_below + n_equal:
            return pivot
        target_side, rank = (
            (BELOW, rank) if rank <= n_below else (ABOVE, rank - n_below - n_equal)
        )
        keys = keys.filter(side == target_side)
        medians = by_side[target_side]
        remaining = _total_weight(medians)
        if LAST_KEYS < remaining <= num_scanned / REDUCTION_FACTOR:
            keys = materialize(keys.hint("rebalance"))
            num_scanned = remaining
    return sorted(map(tuple, keys.collect()))[rank - 1]


def weighted_median(medians: Sequence[Median]) -> Key:
    """Return the smallest key whose cumulative weight is at least half of the total."""
    ordered = sorted(medians)
    total = _total_weight(medians)
    cumulative = itertools.accumulate(median.weight for median in ordered)
    return next(
        median.key for median, weight in zip(ordered, cumulative) if 2 * weight >= total
    )


def compare_to_pivot(columns: Sequence[str], pivot: Key) -> Column:
    """Compare `columns` with `pivot` lexicographically, returning `BELOW`, `EQUAL` or `ABOVE`."""
    side = F.when(F.lit(False), EQUAL)
    for name, value in zip(columns, pivot, strict=True):
        side = side.when(F.col(name) < value, BELOW).when(F.col(name) > value, ABOVE)
    return side.otherwise(EQUAL)


def _total_weight(medians: Sequence[Median]) -> int:
    return sum(median.weight for median in medians)


def _compute_medians_by_side(keys: DataFrame, side: Column) -> dict[int, list[Median]]:
    """Compute per-chunk medians by side, so one scan gives both the counts and the next pivot."""
    chunk_size = KEYS_PER_PARTITION

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.array([column.to_numpy() for column in batch.columns], np.int64)
            )
            if sum(array.shape[1] for array in buffer) >= chunk_size:
                yield np.hstack(buffer)
                buffer = []
        if buffer:
            yield np.hstack(buffer)

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ordered = chunk[:, np.lexsort(chunk[::-1])]
            sides, starts, weights = np.unique(
                ordered[0], return_index=True, return_counts=True
            )
            medians = ordered[1:, starts + (weights - 1) // 2].T.tolist()
            yield pa.record_batch(
                {
                    "side": sides,
                    "key": pa.array(medians, pa.list_(pa.int64())),
                    "weight": weights,
                }
            )

    medians_df = keys.select(side, "*").mapInArrow(
        compute_medians, "side bigint, key array<bigint>, weight bigint"
    )
    by_side = {BELOW: [], EQUAL: [], ABOVE: []}
    for row in medians_df.collect():
        by_side[row.side].append(Median(tuple(row.key), row.weight))
    return by_side
