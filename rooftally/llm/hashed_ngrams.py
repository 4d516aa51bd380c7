"""Compute CRC-32 checksums of word n-grams without concatenating the words."""

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.words import Pieces

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with a space.
WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def split_alphanumeric_words(texts: pa.Array) -> Pieces:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    contiguous = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    _, offsets, data = contiguous.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(WORD_TRANSLATION_TABLE))
    return Pieces.of(
        pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), offsets, normalized)
        )
    )


class NgramChecksums:
    """Computes the checksums of space-separated n-grams by combining per-word checksums.

    CRC-32 is linear: the checksum of a concatenation is the prefix's checksum, shifted by as many
    zero bytes as the suffix has, XORed with the suffix's checksum. The shift takes one table lookup
    per checksum byte.
    """

    def __init__(self):
        self._shift_table = functools.lru_cache(maxsize=1024)(_shift_table)

    def of(
        self, words: Pieces, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and checksums of all n-grams, for each n from 1 to `max_words`."""
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_crcs = np.fromiter(map(zlib.crc32, word_bytes), np.uint32, len(word_bytes))
        suffix_crcs = np.fromiter(
            (zlib.crc32(b" " + word) for word in word_bytes), np.uint32, len(word_bytes)
        )
        sizes, size_codes = np.unique(
            pc.binary_length(words.distinct), return_inverse=True
        )
        shift_tables = np.array(
            [self._shift_table(int(size) + 1) for size in sizes], np.uint32
        ).ravel()

        ends = np.arange(len(words.codes))
        checksums = word_crcs[words.codes]
        yield words.owners, checksums
        has_next = np.append(words.owners[1:] == words.owners[:-1], False)
        for _ in range(1, max_words):
            can_extend = has_next[ends]
            ends = ends[can_extend] + 1
            prefix_crcs = checksums[can_extend]
            last_words = words.codes[ends]
            checksums = suffix_crcs[last_words]
            table_offsets = size_codes[last_words] * 1024
            for byte in range(4):
                checksums ^= shift_tables[
                    table_offsets + (byte * 256 + ((prefix_crcs >> 8 * byte) & 255))
                ]
            yield words.owners[ends], checksums


def _shift_table(size: int) -> np.ndarray:
    """Build the 4 x 256 per-byte lookup table that shifts a checksum by `size` zero bytes."""
    zeros = bytes(size)
    shifted_bits = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    is_set = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return np.bitwise_xor.reduce(shifted_bits.reshape(4, 1, 8) * is_set, axis=2).astype(
        np.uint32
    )
