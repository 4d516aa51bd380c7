import hashlib
import os
import random
import struct
import sys
import tracemalloc
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooftally.llm import bpe, queries
from rooftally.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows, collect_column


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.build_vocabulary(ranks)


def build_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def code_points_to_chars(code_points):
    """Convert code points to characters, skipping surrogates, which UTF-8 cannot encode."""
    return [
        chr(code_point)
        for code_point in code_points
        if not 0xD800 <= code_point <= 0xDFFF
    ]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("step", [bpe.PRE_TOKENS_PER_STEP, 2])
def test_encoding_matches_tiktoken_for_arbitrary_text(
    ranks, vocabulary, step, monkeypatch
):
    monkeypatch.setattr(bpe, "PRE_TOKENS_PER_STEP", step)
    tokenizer = bpe.BpeTokenizer(vocabulary)
    reference_encode = build_reference_encoder(ranks)

    @settings(max_examples=300, deadline=None)
    @given(st.text() | st.text("aab 's\n\t01.é語"))
    def check(text):
        assert tokenizer.encode(text.encode()) == packed(reference_encode(text))

    check()


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    # Characters that do not match the pattern are not encoded.
    ranks = {bytes([byte]): byte for byte in range(256)}
    tokenizer = bpe.BpeTokenizer(bpe.build_vocabulary(ranks, pattern))
    text = "".join(code_points_to_chars(range(sys.maxunicode + 1)))
    matched = bytes(tokenizer.encode(text.encode())[::4]).decode()
    assert not set(matched) ^ set(
        bytes(build_reference_encoder(ranks, pattern)(text)).decode()
    )


def test_pre_token_boundaries_match_tiktoken():
    # These merges apply only when a letter, digit or symbol shares a pre-token with its prefix.
    ranks = {bytes([byte]): byte for byte in range(256)}
    for prefix in b"a1.":
        ranks |= {bytes([prefix, byte]): len(ranks) + byte for byte in range(256)}
    tokenizer = bpe.BpeTokenizer(bpe.build_vocabulary(ranks))
    reference_encode = build_reference_encoder(ranks)
    for start in [*range(0, 0x20000, 256), *range(0x20000, 0x40000, 7 * 256)]:
        text = " ".join(
            f"a{c} 1{c} .{c}" for c in code_points_to_chars(range(start, start + 256))
        )
        assert tokenizer.encode(text.encode()) == packed(reference_encode(text)), hex(
            start
        )


def test_token_unreachable_by_merges_matches_only_whole_pre_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    tokenizer = bpe.BpeTokenizer(bpe.build_vocabulary(ranks))
    reference_encode = build_reference_encoder(ranks)
    for text in ("xyz", "xyzxyz", "aaaaa"):
        assert tokenizer.encode(text.encode()) == packed(reference_encode(text))


def test_peak_memory_is_bounded_for_long_text(ranks, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "PRE_TOKENS_PER_STEP", 500)
    monkeypatch.setattr(bpe, "CACHE_BYTES", 50_000)
    tokenizer = bpe.BpeTokenizer(vocabulary)
    text = prose(random.Random(1), 40_000, vocabulary=10**8)
    tracemalloc.start()
    ids = tokenizer.encode(text.encode())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids == packed(build_reference_encoder(ranks)(text))
    assert peak_bytes < 3 * (len(text) + len(ids))


def test_rejects_incomplete_ranks():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for ranks in ({b"a": 0}, byte_ranks | {b"ab": 300}):
        with pytest.raises(ValueError):
            bpe.build_vocabulary(ranks)


def test_edge_case_rows_round_trip(spark, ranks, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        prose(random.Random(1), 500_000),
        "ab" * 3000,
    ]
    docs = with_conflicting_columns(documents(spark, ((None, text) for text in texts)))
    encoded = bpe.encode_texts(docs.withColumn("token_ids", F.lit("mine")), vocabulary)
    decoded = bpe.decode_tokens(encoded, vocabulary)
    rows = decoded.collect()
    reference_encode = build_reference_encoder(ranks)
    assert len(rows) == len(texts) and preserves_conflicting_columns(decoded)
    for row in rows:
        assert (
            row.token_ids == reference_encode(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
    assert queries.encode_and_decode(documents(spark, [])).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, ranks, vocabulary):
    lead_byte_id = ranks[b"\xc3"]
    id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [lead_byte_id, len(ranks)],
        [-1],
    ]
    df = create_small_df(spark, zip(id_lists), "token_ids array<int>").coalesce(1)
    actual = collect_column(bpe.decode_tokens(df, vocabulary), "decoded")
    assert actual == [b"\xc3", b"", None, None, None, None]


def test_token_digests_match_tiktoken_for_all_documents(spark, data_dir, ranks):
    reference_encode = build_reference_encoder(ranks)
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = reference_encode(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.token_digests(spark, data_dir), expected)
