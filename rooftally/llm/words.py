"""Word tokenization and sequence hashing. A word is a maximal run without ASCII whitespace."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB


@dataclass(frozen=True)
class Pieces:
    """The dictionary-encoded tokens (words or lines) of a batch of texts, in order.

    Token i has the value `distinct[codes[i]]` and belongs to the text at index `owners[i]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Pieces":
        """Encode one token list per text, dropping empty tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(token_lists), dtype=np.int32), token_lists.value_lengths()
        )
        is_non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        return cls(encoded.dictionary, codes[is_non_empty], text_indices[is_non_empty])

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        token_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def split_words(texts: pa.Array) -> Pieces:
    """Split `texts` into ASCII-lowercased words. A null text yields no words."""
    return Pieces.of(pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(""))))


def extend_hashes(hashes: np.ndarray | int, values: np.ndarray | int) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    mixed = (hashes ^ np.asarray(values, np.uint64)) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= FIRST_MIX
    mixed ^= mixed >> 27
    mixed *= SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash per sequence, where column i holds the i-th value of every sequence."""
    hashes = 0
    for values in columns:
        hashes = extend_hashes(hashes, values)
    return hashes
