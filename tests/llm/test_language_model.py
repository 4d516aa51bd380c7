import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from rooftally.llm import files, ngram_counts, queries
from rooftally.llm.hash_arrays import HashTableSpec, MappedTable
from rooftally.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, read_table_rows

# The sentinel tokens contain a space, so they cannot collide with a real word.
START, END = "the start", "the end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter()
        ngram_freqs = Counter()
        for text in texts:
            tokens = (START, *words(text), END)
            self.tokens.update(tokens[1:])
            ngram_freqs.update(
                tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)
            )
        for length in range(order, 1, -1):
            ngram_freqs.update(
                [ngram[1:] for ngram in ngram_freqs if len(ngram) == length]
            )
        self.followers = defaultdict(Counter)
        for ngram, count in ngram_freqs.items():
            self.followers[ngram[:-1]][ngram[-1]] = count

        self.discounts = {}
        for length in range(order):
            n = Counter(
                count
                for ngram, count in ngram_freqs.items()
                if len(ngram) == length + 1
            )
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
        self.spare = {
            context: (
                sum(self.discount(context, n) for n in counts.values()),
                counts.total(),
            )
            for context, counts in self.followers.items()
        }

    def discount(self, context, count):
        return self.discounts[len(context)][min(count, 3)]

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.tokens) + 1)
        )
        if context not in self.followers:
            return lower_order_prob
        count, (backoff_mass, total) = (
            self.followers[context][token],
            self.spare[context],
        )
        return (
            count - self.discount(context, count) + backoff_mass * lower_order_prob
        ) / total

    def scores(self, text):
        tokens = (START, *words(text), END)
        counts = [self.tokens[token] for token in tokens[1:]]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        score = sum(
            math.log10(
                self.probability(tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            )
            for i in range(1, len(tokens))
        )
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize("entries", [0, 1, 40, 20_000])
@pytest.mark.parametrize("key_bits", [32, 64])
def test_hash_table_lookup_finds_only_stored_keys(tmp_path, entries, key_bits):
    rng = np.random.default_rng(entries)
    hashes = np.sort(rng.integers(2**64, size=entries, dtype=np.uint64))
    counters = rng.integers(1, 40, size=(2, entries)) * [[1], [2**40]]
    table = HashTableSpec(tmp_path.as_uri(), shards=3, counters=2, key_bits=key_bits)
    for shard in range(3):
        in_shard = table.shard_of(hashes) == shard
        table.write_shard(shard, hashes[in_shard], list(counters[:, in_shard]))
    missing_hashes = np.r_[
        rng.integers(2**64, size=5000, dtype=np.uint64), np.uint64([0, 2**64 - 1])
    ]
    assert (MappedTable(table).find(hashes[::-1]) == counters[:, ::-1]).all()
    assert not MappedTable(table).find(missing_hashes).any()


def test_remote_file_is_downloaded_once_and_memory_mapped(spark, tmp_path, monkeypatch):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(files, "locate", lambda location: (remote_fs, "shard"))
    for content in (b"first", b"later"):
        (tmp_path / "shard").write_bytes(content)
        assert files.memory_map_file(f"store://{tmp_path}/shard") == b"first"


@pytest.mark.parametrize("order, key_bits", [(1, 32), (2, 32), (3, 64), (4, 32)])
def test_scores_match_reference_kneser_ney(spark, output, order, key_bits, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BYTES_PER_RUN", 5000)
    monkeypatch.setattr(ngram_counts, "ENTRIES_PER_MERGE", 500)
    rng = random.Random(1)
    train_texts = [
        prose(rng, rng.randrange(40), 2000) for _ in range(1500)
    ] + EDGE_CASE_TEXTS * 2
    texts = [
        *train_texts[:30],
        *EDGE_CASE_TEXTS,
        "never seen w1 w1 w1 words",
        prose(rng, 300),
    ]
    docs = documents(spark, ((None, text) for text in train_texts))
    model = train_language_model(docs, output, order, key_bits)
    assert {table.key_bits for table in model.counts.orders} == {key_bits}

    reference = ReferenceKneserNey(train_texts, order)
    for context in [(), (START,), ("w1", "w2", "w1")]:
        probs = (
            reference.probability(context[: order - 1], t)
            for t in [*reference.tokens, "unseen"]
        )
        assert sum(probs) == pytest.approx(1)
    scored_df = score_texts(
        documents(spark, enumerate(texts)).select("doc_id", "text"), model
    )
    assert_rows_equal(
        scored_df.drop("text"),
        ((n, *reference.scores(text)) for n, text in enumerate(texts)),
    )


def test_saved_model_from_tiny_corpus_scores_very_long_text(spark, output):
    train_df = documents(spark, [(1, "a b")] * 3)
    train_language_model(train_df, output)
    with pytest.raises(FileExistsError):
        train_language_model(train_df, output)

    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "b a"), (3, "a c " * 600_000)])
    )
    scored_df = score_texts(docs, load_language_model(spark, output))
    seen_row, reversed_row, long_row = scored_df.orderBy("doc_id").collect()
    assert (
        reversed_row.score < seen_row.score < 0
        and reversed_row.base_score == pytest.approx(seen_row.base_score)
    )
    assert (long_row.n_tokens, long_row.n_known) == (
        1_200_001,
        600_001,
    ) and math.isfinite(long_row.score)
    assert preserves_conflicting_columns(scored_df, changed=["score"])


def test_model_trained_on_empty_corpus_scores_zero(spark, output):
    model = train_language_model(documents(spark, []), output)
    scored_df = score_texts(documents(spark, [(1, "a b")]).select("text"), model)
    assert_rows_equal(scored_df, [("a b", 3, 0, 0.0, 0.0, 1.0)])


def test_language_model_scores_query_matches_reference(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    reference = ReferenceKneserNey(
        (text for n, text in texts.items() if n not in held_out_ids), order=3
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert {row.train_tokens for row in actual} == {reference.tokens.total()}
    expected = (
        (n, n in held_out_ids, *reference.scores(text)) for n, text in texts.items()
    )
    assert_rows_equal((row[:4] + row[5:] for row in actual), expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
