"""Count all n-grams in a corpus for Kneser-Ney smoothing, without pruning.

The first pass counts tokens and assigns ids, giving frequent tokens lower ids. The second pass
counts the highest-order n-grams. Each lower order is then aggregated from the distinct n-grams one
token longer, since every statistic that smoothing needs is a sum over those.

Tasks pre-aggregate their counts and emit one compressed run per shard, so even the most frequent
n-gram costs only one entry per run. Spark shuffles the runs, and one task per shard merges and
writes them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rooftally.llm.batches import narrow, find_run_starts, iter_slices
from rooftally.llm.hash_arrays import HashTableSpec, MappedTable
from rooftally.llm.words import hash_sequences, split_words
from rooftally.operators.frames import spread_by

# Token ids. The end-of-text token is counted like a word, keyed by the hash of the empty string.
UNKNOWN, START, FIRST_ID = 0, 1, 2
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
TOKENS_PER_SHARD = 1_000_000
BYTES_PER_RUN = 6_000_000
ENTRIES_PER_MERGE = 2_000_000
Key = tuple[pa.Scalar, ...]
RUN_SCHEMA = "shard int, tokens array<array<binary>>, counters array<array<binary>>"


@dataclass(frozen=True)
class NgramCounts:
    """`vocabulary` maps words to ids and counts; `orders[n - 1]` maps n-grams to five counters.

    The first counter is the adjusted count: the raw count if the n-gram is of the highest order or
    starts a text, and otherwise the number of distinct preceding tokens. The others describe the
    n-grams that extend it: the sum of their adjusted counts, and how many have an adjusted count of
    1, 2, and 3 or more.
    """

    vocabulary: HashTableSpec
    orders: tuple[HashTableSpec, ...]
    train_tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, each followed by an end-of-text token; `owners` maps tokens to text indices."""

    ids: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: MappedTable) -> "Tokens":
        words = split_words(texts)
        ids, counts = vocabulary.find(
            hash_sequences([np.append(words.distinct_hashes, END_HASH)])
        )
        end_offsets = np.cumsum(np.bincount(words.owners, minlength=len(texts)))
        codes = np.insert(words.codes, end_offsets, len(words.distinct))
        text_indices = np.insert(words.owners, end_offsets, np.arange(len(texts)))
        return cls(narrow(ids)[codes], counts[codes], text_indices)

    def before(self, values: np.ndarray, start_value: int) -> np.ndarray:
        """Lag `values` by one token, using `start_value` for the first token of each text."""
        shifted = np.roll(values, 1, axis=-1)
        shifted[..., find_run_starts(self.owners)] = start_value
        return shifted

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, one array per position, left-padded with `START`."""
        columns = [self.ids]
        while len(columns) < order:
            columns.insert(0, self.before(columns[0], START))
        return columns


@dataclass(frozen=True)
class Tally:
    """N-grams, one array per position, with additive counters. Missing counters are treated as 0."""

    tokens: list[np.ndarray]
    counters: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.tokens[0])

    def take(self, indices: np.ndarray) -> "Tally":
        return Tally(
            *(
                [array[indices] for array in arrays]
                for arrays in (self.tokens, self.counters)
            )
        )

    def summed(self, by_first_token: bool = False) -> "Tally":
        """Sum the counters per distinct n-gram, sorted by hash or by first token."""
        sort_keys = hashes = hash_sequences(self.tokens)
        if by_first_token:
            token_bits = int(self.tokens[0].max(initial=1)).bit_length()
            sort_keys = (
                self.tokens[0].astype(np.uint64) << (64 - token_bits)
                | hashes >> token_bits
            )
        order = np.argsort(sort_keys)
        starts = find_run_starts(hashes[order])
        sums = (
            np.add.reduceat(array[order], starts, dtype=np.uint64)
            for array in self.counters
        )
        return Tally(
            [array[order[starts]] for array in self.tokens], list(map(narrow, sums))
        )

    def runs(self, table: HashTableSpec) -> pa.RecordBatch:
        """Serialize to one compressed row per non-empty shard, delta-encoding the first tokens."""
        aggregated = self.summed(by_first_token=True)
        compressor, rows = zstandard.ZstdCompressor(1), []
        for shard, indices in table.by_shard(hash_sequences(aggregated.tokens)):
            run = aggregated.take(indices)
            run.tokens[0][1:] = np.diff(run.tokens[0])
            tokens = [_compress_byte_planes(array, compressor) for array in run.tokens]
            counters = [
                _compress_byte_planes(array, compressor) for array in run.counters
            ]
            rows.append({"shard": shard, "tokens": tokens, "counters": counters})
        planes_type = pa.list_(pa.list_(pa.binary()))
        schema = pa.schema(
            {"shard": pa.int32(), "tokens": planes_type, "counters": planes_type}
        )
        return pa.RecordBatch.from_pylist(rows, schema)


def count_ngrams(
    texts: DataFrame, order: int, folder: str, key_bits: int
) -> NgramCounts:
    """Count n-grams of up to `order` tokens in the `text` column and write them to `folder`."""
    texts = texts.select("text")
    spark = texts.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_vocab_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), parallelism
    )
    vocabulary = HashTableSpec(
        f"{folder}/vocabulary", num_vocab_shards, counters=2, key_bits=64
    )
    train_tokens, distinct_tokens = _count_tokens(texts, vocabulary)

    num_shards = max(math.ceil(train_tokens / TOKENS_PER_SHARD), parallelism)
    order_tables = [
        HashTableSpec(f"{folder}/order-{n}", num_shards, 5, key_bits)
        for n in range(1, order)
    ]
    order_tables.append(
        HashTableSpec(f"{folder}/order-{order}", num_shards, 1, key_bits)
    )

    def count_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab_table = MappedTable(vocabulary)
        for values in _iter_text_slices(batches):
            ngrams = Tokens.of(values, vocab_table).ngrams(order)
            yield Tally(ngrams, [np.ones(len(ngrams[0]), np.uint8)]).runs(
                order_tables[-1]
            )

    runs = texts.mapInArrow(count_highest_order, RUN_SCHEMA)
    for length in range(order, 0, -1):
        runs = _write_ngram_order(runs, length, order_tables)
    runs.write.format("noop").mode("append").save()
    return NgramCounts(vocabulary, tuple(order_tables), train_tokens, distinct_tokens)


def _count_tokens(texts: DataFrame, vocabulary: HashTableSpec) -> tuple[int, int]:
    """Write the vocabulary and return the total and distinct token counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _iter_text_slices(batches):
            words = split_words(values)
            counts = np.append(
                np.bincount(words.codes, minlength=len(words.distinct)), len(values)
            )
            hashes = np.append(words.distinct_hashes, END_HASH)
            yield Tally([hashes], [narrow(counts)]).runs(vocabulary)

    def write_shard(
        key: Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        words = _merge_runs(batches, 1, 1)
        counts = words.counters[0].astype(np.int64)
        # Interleave ids across shards, in descending word frequency within each shard.
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = FIRST_ID + ranks * vocabulary.shards + shard
        vocabulary.write_shard(shard, hash_sequences(words.tokens), [ids, counts])
        yield pa.record_batch({"tokens": [counts.sum()], "words": [len(counts)]})

    shards = _group_by_shard(texts.mapInArrow(count_words, RUN_SCHEMA), vocabulary)
    shard_counts = shards.applyInArrow(write_shard, "tokens bigint, words bigint")
    totals = shard_counts.agg(F.sum("tokens"), F.sum("words")).rdd
    [(total_tokens, distinct_tokens)] = totals.collect()
    # Delete this pass's shuffle files so they don't use disk during the much larger second pass.
    totals.cleanShuffleDependencies(blocking=True)
    return total_tokens, distinct_tokens


def _write_ngram_order(
    runs: DataFrame, length: int, order_tables: list[HashTableSpec]
) -> DataFrame:
    """Write the n-grams of one order and return their contributions to the next lower order."""
    table = order_tables[length - 1]

    def write_shard(
        key: Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = _merge_runs(batches, length, table.counters)
        # Two START pads mean a shorter n-gram at the start of a text, which keeps its raw count.
        is_padded = (
            merged.tokens[1] == START if length > 1 else np.zeros(len(merged), bool)
        )
        full_ngrams = merged.take(~is_padded)
        table.write_shard(
            key[0].as_py(), hash_sequences(full_ngrams.tokens), full_ngrams.counters
        )
        if length > 1:
            counts = merged.counters[0]
            suffix_counts = np.where(is_padded, counts, counts > 0)
            yield Tally(merged.tokens[1:], [suffix_counts]).runs(
                order_tables[length - 2]
            )
            counts = full_ngrams.counters[0]
            count_classes = (counts == 1, counts == 2, counts > 2)
            context_counters = [np.zeros_like(counts), counts, *count_classes]
            yield Tally(full_ngrams.tokens[:-1], context_counters).runs(
                order_tables[length - 2]
            )

    return _group_by_shard(runs, table).applyInArrow(write_shard, RUN_SCHEMA)


def _group_by_shard(runs: DataFrame, table: HashTableSpec) -> GroupedData:
    """Group runs by shard, adding a placeholder row per shard so empty shards are written too."""
    shards = runs.sparkSession.range(table.shards, numPartitions=1)
    shards = shards.select(F.col("id").cast("int").alias("shard"))
    return spread_by(
        runs.unionByName(shards, allowMissingColumns=True), "shard"
    ).groupBy("shard")


def _merge_runs(batches: Iterator[pa.RecordBatch], length: int, counters: int) -> Tally:
    """Sum a shard's runs, aggregating incrementally to avoid holding them all in memory."""
    decompressor = zstandard.ZstdDecompressor()
    empty = np.zeros(0, np.uint8)
    pending = [Tally([empty] * length, [empty] * counters)]
    num_entries = 0
    for row in (row for batch in batches for row in batch.to_pylist() if row["tokens"]):
        tokens = [
            _decompress_byte_planes(planes, decompressor) for planes in row["tokens"]
        ]
        tokens[0] = narrow(np.cumsum(tokens[0], dtype=np.uint64))
        sums = [
            _decompress_byte_planes(planes, decompressor) for planes in row["counters"]
        ]
        zeros = [np.zeros(len(tokens[0]), np.uint8)] * (counters - len(sums))
        pending.append(Tally(tokens, sums + zeros))
        num_entries += len(tokens[0])
        if num_entries > max(ENTRIES_PER_MERGE, len(pending[0])):
            pending = [_concat_tallies(pending).summed()]
            num_entries = 0
    return _concat_tallies(pending).summed()


def _concat_tallies(tallies: list[Tally]) -> Tally:
    def concat_columns(parts: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
        return [np.concatenate(arrays) for arrays in zip(*parts)]

    return Tally(
        concat_columns(t.tokens for t in tallies),
        concat_columns(t.counters for t in tallies),
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        values
        for batch in batches
        for values in iter_slices(batch["text"], BYTES_PER_RUN)
    )


def _compress_byte_planes(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Split integers into byte planes, least significant first, and compress each separately."""
    shifts = range(0, max(int(values.max()).bit_length(), 1), 8)
    return [compressor.compress((values >> shift).astype(np.uint8)) for shift in shifts]


def _decompress_byte_planes(
    planes: list[bytes], decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    dtype = np.min_scalar_type(256 ** len(planes) - 1)
    byte_arrays = (
        np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes
    )
    return sum(
        array.astype(dtype) << 8 * byte_index
        for byte_index, array in enumerate(byte_arrays)
    )
