"""Language-independent, document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.batches import find_run_starts
from rooftally.llm.words import Pieces, hash_sequences, split_words

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\r\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`|~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "non_ascii": bytes(range(128, 256)),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics by name, with one finite value per text. All are 0 for null or empty text."""
    texts = texts.fill_null("")
    lines = Pieces.of(pc.split_pattern(texts, "\n"))
    words = split_words(texts)
    return {
        **_compute_byte_statistics(texts),
        **_compute_piece_statistics("word", words, len(texts)),
        **_compute_piece_statistics("line", lines, len(texts)),
        **_compute_repetition_statistics("word_pair", words, 2, len(texts)),
        **_compute_repetition_statistics("phrase", words, 5, len(texts)),
    }


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    sizes = byte_counts.sum(axis=1)
    fractions = {
        f"{name}_share": byte_counts[:, list(byte_values)].sum(axis=1)
        / np.maximum(sizes, 1)
        for name, byte_values in BYTE_CLASSES.items()
    }
    return {"bytes": sizes, **fractions}


def _compute_piece_statistics(
    name: str, pieces: Pieces, num_texts: int
) -> dict[str, np.ndarray]:
    lengths = pc.binary_length(pieces.distinct).to_numpy()[pieces.codes]
    counts = np.bincount(pieces.owners, minlength=num_texts)
    return {
        f"{name}s": counts,
        f"mean_{name}_bytes": np.bincount(pieces.owners, lengths, num_texts)
        / np.maximum(counts, 1),
        f"longest_{name}_bytes": _max_per_text(pieces.owners, lengths, num_texts),
        **_compute_repetition_statistics(name, pieces, 1, num_texts),
    }


def _compute_repetition_statistics(
    name: str, pieces: Pieces, n: int, num_texts: int
) -> dict[str, np.ndarray]:
    """Return each text's fraction of repeated n-grams, overall and for its most frequent n-gram."""
    num_ngrams = max(len(pieces.codes) - n + 1, 0)
    text_indices = pieces.owners[:num_ngrams]
    is_within_text = text_indices == pieces.owners[n - 1 :]
    piece_hashes = pieces.distinct_hashes[pieces.codes]
    ngram_hashes = hash_sequences(
        piece_hashes[offset : offset + num_ngrams] for offset in range(n)
    )
    # Pack the text index into the high bits so that one sort groups each text's identical n-grams.
    sorted_keys = np.sort(
        (text_indices.astype(np.uint64) << 40 | ngram_hashes >> 24)[is_within_text]
    )
    starts = find_run_starts(sorted_keys)
    text_indices = (sorted_keys[starts] >> 40).astype(np.intp)
    counts = np.diff(starts, append=len(sorted_keys))
    totals = np.maximum(np.bincount(text_indices, counts, num_texts), 1)
    return {
        f"repeated_{name}_share": np.bincount(text_indices, counts - 1, num_texts)
        / totals,
        f"top_{name}_share": _max_per_text(text_indices, counts - 1, num_texts)
        / totals,
    }


def _max_per_text(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    max_values = np.zeros(num_texts, values.dtype)
    np.maximum.at(max_values, text_indices, values)
    return max_values
