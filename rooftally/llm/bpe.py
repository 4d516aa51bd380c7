"""Byte-level BPE tokenization backed by a sentencepiece model built from token ranks.

Both algorithms merge the highest-priority adjacent pair first and break ties by taking the leftmost
pair. If each byte maps to one ordinary character, each piece's score is its negated rank and
normalisation is disabled, sentencepiece tokenizes a pre-token exactly as byte-level BPE does.
"""

import base64
import itertools
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from rooftally.llm.batches import BatchFunction, to_list_array, with_computed_columns

# Pre-tokenization regex for the rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16, which tiktoken still treats as symbols.
NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
# Skipping ASCII first is much faster than testing every character against every range.
NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\x7F](?<=[{NEWER_UNICODE_RANGES}])")
# Bytes map to the 256 characters starting at this code point; none is special to sentencepiece.
BYTE_CHAR_OFFSET = 0x100
BYTE_TO_CHAR = {byte: BYTE_CHAR_OFFSET + byte for byte in range(256)}
CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}
# Enum values from sentencepiece's model protobuf schema.
UNKNOWN_PIECE, BPE_MODEL = 2, 2
TOKEN_ID_DTYPE = np.dtype("<u4")
# Size limit of the per-task pre-token cache, and the fixed overhead of each cache entry.
CACHE_BYTES, ENTRY_BYTES = 60_000_000, 150
# Cap the chunk size because a list of pre-tokens uses about 30x the memory of the source text.
PRE_TOKENS_PER_STEP = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A serialised sentencepiece model (token id equals rank) and its pre-tokenization regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary from ranks, which must be contiguous from 0 and cover all 256 bytes."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks must count from 0 without gaps or repeats")
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("every single byte needs a rank")
    ranked_tokens = enumerate(sorted(ranks, key=ranks.get))
    # Piece fields: text (1), score (2) and type (3).
    pieces = [
        _encode_protobuf_message({1: _token_to_piece(token), 2: -float(rank)})
        for rank, token in ranked_tokens
    ]
    pieces.append(_encode_protobuf_message({1: "<unk>", 3: UNKNOWN_PIECE}))
    # TrainerSpec fields: model type (3), vocabulary size (4) and unknown piece id (40).
    trainer_spec = _encode_protobuf_message(
        {3: BPE_MODEL, 4: len(pieces), 40: len(ranks)}
    )
    # Disable the dummy prefix (3), extra whitespace removal (4) and whitespace escaping (5).
    normalizer_spec = _encode_protobuf_message(
        {1: "identity", 3: False, 4: False, 5: False}
    )
    serialized_pieces = b"".join(
        _encode_protobuf_message({1: piece}) for piece in pieces
    )
    return Vocabulary(
        serialized_pieces
        + _encode_protobuf_message({2: trainer_spec, 3: normalizer_spec}),
        pattern,
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BpeTokenizer:
    """Per-task BPE encoder and decoder that caches the token ids of each pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self._pattern = regex.compile(vocabulary.pattern)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 `text` as token ids packed into little-endian unsigned 32-bit integers."""
        return b"".join(
            map(self._encode_step, self._split(text.decode(errors="replace")))
        )

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        return [
            self.encode(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is null or out of vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        return pc.binary_join(
            to_list_array(pieces, id_lists.value_lengths().fill_null(0)), b""
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to token bytes."""
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        return pa.array(
            [piece.translate(CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        )

    def _split(self, text: str) -> Iterator[list[str]]:
        """Yield the pre-tokens of `text` in order, in chunks of at most `PRE_TOKENS_PER_STEP`."""
        masked = NEWER_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        if len(text) <= PRE_TOKENS_PER_STEP and masked == text:
            yield self._pattern.findall(text)
            return
        pre_tokens = (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )
        while chunk := list(itertools.islice(pre_tokens, PRE_TOKENS_PER_STEP)):
            yield chunk

    def _encode_step(self, pre_tokens: list[str]) -> bytes:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        return b"".join([cache.get(token) or self._cut(token) for token in pre_tokens])

    def _cut(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token in the vocabulary is a single token, even if no merge sequence produces it.
        piece_id = self._model.piece_to_id(piece)
        ids = (
            self._model.encode(piece)
            if piece_id == self._model.unk_id()
            else [piece_id]
        )
        packed = self._known[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        self._known_bytes += len(piece) + len(packed) + ENTRY_BYTES
        return packed


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize the full `text` column into `token_ids`, replacing any column of that name.

    The result is an integer array or, if `packed`, binary little-endian unsigned 32-bit integers,
    the format that training jobs read. Null or empty text produces no ids. There are no special
    tokens, and invalid UTF-8 sequences are treated as U+FFFD. Letters and digits are classified
    according to Unicode 16. Empty input returns no rows. No shuffle is required.
    """

    def make_batch_fn() -> BatchFunction:
        tokenizer = BpeTokenizer(vocabulary)

        def encode_batch(texts: pa.Array) -> list:
            ids = tokenizer.encode_all(texts)
            return [ids if packed else _unpack_token_ids(ids)]

        return encode_batch

    return with_computed_columns(
        docs, "text", f"token_ids {'binary' if packed else 'array<int>'}", make_batch_fn
    )


def decode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` (array or packed) into `decoded`, replacing any column of that name.

    The result is binary because a partial sequence may end inside a multi-byte character. It is
    null if `token_ids` is null or contains a null or out-of-vocabulary id.
    """

    def make_batch_fn() -> BatchFunction:
        tokenizer = BpeTokenizer(vocabulary)

        def decode_batch(values: pa.Array) -> list[pa.Array]:
            id_lists = (
                values
                if pa.types.is_list(values.type)
                else _unpack_token_ids(values.to_pylist())
            )
            return [pc.if_else(values.is_valid(), tokenizer.decode_all(id_lists), None)]

        return decode_batch

    return with_computed_columns(docs, "token_ids", "decoded binary", make_batch_fn)


def round_trip_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse packed `encode_texts` and `decode_tokens` to use one Python worker per task, not two."""

    def make_batch_fn() -> BatchFunction:
        tokenizer = BpeTokenizer(vocabulary)

        def round_trip_batch(texts: pa.Array) -> list:
            ids = tokenizer.encode_all(texts)
            return [ids, tokenizer.decode_all(_unpack_token_ids(ids))]

        return round_trip_batch

    return with_computed_columns(
        docs, "text", "token_ids binary, decoded binary", make_batch_fn
    )


def _unpack_token_ids(packed: list[bytes | None]) -> pa.ListArray:
    ids = [np.frombuffer(value or b"", TOKEN_ID_DTYPE) for value in packed]
    return to_list_array(
        np.concatenate(ids).astype(np.int32), [len(value) for value in ids]
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


def _encode_protobuf_message(fields: dict[int, str | bytes | float | int]) -> bytes:
    """Serialise a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, str | bytes):
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
