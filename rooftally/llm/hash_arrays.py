"""Lookup tables from 64-bit hashes to counters, stored as sorted arrays that workers memory-map.

A table is a directory with one Arrow file per shard, partitioned by hash modulo the shard count.
The format is designed to be compact. The sorted hashes are bucketed by their leading bits: `starts`
holds the offset of each bucket, and `keys` stores only the bits that follow. Most entries have the
same counter values, so these are dictionary-encoded: `codes` indexes the distinct rows of `values`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rooftally.llm.batches import to_list_array, narrow, find_run_starts
from rooftally.llm.files import memory_map_file, published
from rooftally.llm.words import hash_sequences

# The average bucket size is between half this value and this value.
ENTRIES_PER_BUCKET = 32


@dataclass(frozen=True)
class HashTableSpec:
    """The location and layout of a table, including the number of counters per hash.

    With 32 `key_bits`, the lookup false positive rate is one in 10**8; with 64, it is zero.
    """

    folder: str
    shards: int
    counters: int
    key_bits: int = 32

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.shards).astype(np.min_scalar_type(self.shards))

    def by_shard(self, hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Group `hashes` by shard, returning (shard, indices) for each shard that occurs."""
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        starts = find_run_starts(shard_ids[order])
        return list(zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:])))

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.arrow"

    def write_shard(
        self, shard: int, hashes: np.ndarray, counters: list[np.ndarray]
    ) -> None:
        """Write sorted, distinct `hashes` and one array per counter. Required for every shard."""
        prefix_bits = max((len(hashes) // ENTRIES_PER_BUCKET).bit_length(), 1)
        buckets, keys = self.split(hashes, prefix_bits)
        codes = pa.array(hash_sequences(counters)).dictionary_encode()
        index_by_code = np.zeros(len(codes.dictionary), np.intp)
        index_by_code[codes.indices.to_numpy()] = np.arange(len(hashes))
        arrays = {
            "starts": narrow(np.searchsorted(buckets, np.arange(2**prefix_bits + 1))),
            "keys": keys,
            "codes": narrow(codes.indices.to_numpy()),
            "values": narrow(
                np.concatenate([narrow(counter[index_by_code]) for counter in counters])
            ),
        }
        batch = pa.record_batch(
            [to_list_array(array, [len(array)]) for array in arrays.values()],
            list(arrays),
        )
        with published(self.path(shard)) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)

    def split(
        self, hashes: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket (the leading `prefix_bits`) and its key."""
        keys = ((hashes << prefix_bits) >> (64 - self.key_bits)).astype(
            f"uint{self.key_bits}"
        )
        return (hashes >> (64 - prefix_bits)).astype(np.intp), keys


class MappedShard:
    """The memory-mapped arrays of one shard. Only the pages that a lookup accesses are read."""

    def __init__(self, table: HashTableSpec, shard: int):
        batch = pa.ipc.open_file(memory_map_file(table.path(shard))).get_batch(0)
        self.starts, self.keys, self.codes, values = (
            array.values.to_numpy() for array in batch
        )
        self.values = values.reshape(table.counters, -1)
        self._table = table

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash's counters by binary search in its bucket; missing hashes return 0."""
        if not len(self.keys):
            return np.zeros((len(self.values), len(hashes)), np.int64)
        buckets, keys = self._table.split(hashes, (len(self.starts) - 2).bit_length())
        positions = self.starts[buckets].astype(np.intp)
        ends = self.starts[buckets + 1]
        last_positions = np.maximum(ends.astype(np.intp) - 1, 0)
        for power in reversed(range(int((ends - positions).max()).bit_length())):
            is_less = (
                self.keys[np.minimum(positions + (2**power - 1), last_positions)] < keys
            )
            positions += is_less * 2**power
        clamped = np.minimum(positions, last_positions)
        is_found = (positions < ends) & (self.keys[clamped] == keys)
        return self.values.take(self.codes[clamped], axis=1) * is_found


class MappedTable:
    """A table reader for use inside a task. Shards are memory-mapped lazily on first access."""

    def __init__(self, table: HashTableSpec):
        self._table = table
        self._shards: dict[int, MappedShard] = {}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return an array with one row per counter and one column per hash; 0 if it is missing."""
        result = np.zeros((self._table.counters, len(hashes)), np.int64)
        for shard, indices in self._table.by_shard(hashes):
            if shard not in self._shards:
                self._shards[shard] = MappedShard(self._table, shard)
            result[:, indices] = self._shards[shard].find(hashes[indices])
        return result
