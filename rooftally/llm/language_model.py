"""Score texts with an interpolated modified Kneser-Ney language model.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling". A text is tokenized into words, with A-Z lowercased, followed by one end-of-text token.
The model is stored in a shared directory as sorted hash arrays that workers memory-map. It is never
collected to the driver, and scoring requires no shuffle.
"""

import dataclasses
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rooftally.llm.batches import with_computed_columns
from rooftally.llm.hash_arrays import HashTableSpec, MappedShard, MappedTable
from rooftally.llm.ngram_counts import START, NgramCounts, Tokens, count_ngrams
from rooftally.llm.words import hash_sequences
from rooftally.sources.folders import Folder

DEFAULT_NGRAM_ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MODEL_FILE = "model.json"
SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts, three discounts per order, and the four counters of the empty context."""

    counts: NgramCounts
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = DEFAULT_NGRAM_ORDER,
    key_bits: Literal[32, 64] = 32,
) -> LanguageModel:
    """Train a model on each full `text` in `docs` and save it to the new, shared `folder`.

    A null text is treated as empty and still contributes an end-of-text token. Duplicate rows are
    counted each time they occur. With 32 `key_bits`, about one in 10**8 unseen n-grams collides
    with a seen one. With 64, full hashes are compared and the model is nearly twice as large.
    """
    model_dir = Folder(docs.sparkSession, folder)
    if model_dir.last("*"):
        raise FileExistsError(f"{model_dir.location} is not empty")
    counts = count_ngrams(docs, order, model_dir.location, key_bits)
    counts_of_counts = _compute_counts_of_counts(docs.sparkSession, counts.orders)
    total, n1, n2, *n3_plus = counts_of_counts[0]
    discounts = [
        estimate_discounts(*order_stats[1:5]) for order_stats in counts_of_counts
    ]
    model = LanguageModel(counts, discounts, [total, n1, n2, sum(n3_plus)])
    model_dir.publish_text(MODEL_FILE, json.dumps(dataclasses.asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train_language_model` saved to `folder`."""
    model = json.loads(Folder(spark, folder).read_text(MODEL_FILE))
    counts = model.pop("counts")
    counts["vocabulary"] = HashTableSpec(**counts["vocabulary"])
    counts["orders"] = tuple(HashTableSpec(**table) for table in counts["orders"])
    return LanguageModel(NgramCounts(**counts), **model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add score columns for each full `text`, replacing existing columns with the same names.

    `n_tokens` is the token count, and `n_known` the number of tokens seen in training. `score` is
    the log10 probability of the text, and `perplexity` the inverse probability per token.
    `base_score` is the log10 probability under a unigram baseline with add-one smoothing. Both
    models map all out-of-vocabulary words to one token, so every score is finite. A null text is
    scored as empty, and a model trained on no data gives a score of 0.
    """
    return with_computed_columns(
        docs, "text", SCORES_SCHEMA, lambda: _Scorer(model).score
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _compute_counts_of_counts(
    spark: SparkSession, orders: Sequence[HashTableSpec]
) -> list[list[int]]:
    """Return, per order, the sum of adjusted counts and how many of them are 1, 2, 3, 4 and 5+."""
    stat_columns = ["total", "n1", "n2", "n3", "n4", "more"]

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for order, table in enumerate(orders):
                shard = MappedShard(table, shard_id)
                counts = shard.values[0].astype(np.int64)
                entries_per_code = np.bincount(shard.codes)
                histogram = np.bincount(counts.clip(max=5), entries_per_code, 6).astype(
                    np.int64
                )
                stats = order, counts @ entries_per_code, *histogram[1:]
                yield pa.record_batch(
                    [[value] for value in stats], ["order", *stat_columns]
                )

    schema = ", ".join(f"`{name}` bigint" for name in ("order", *stat_columns))
    shard_stats = spark.range(orders[0].shards).mapInArrow(compute_shard_stats, schema)
    return [
        list(row[1:])
        for row in sorted(shard_stats.groupBy("order").sum(*stat_columns).collect())
    ]


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._vocabulary = MappedTable(model.counts.vocabulary)
        self._orders = [MappedTable(table) for table in model.counts.orders]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        counts = self._model.counts
        tokens = Tokens.of(texts, self._vocabulary)
        unigram_probs = (tokens.counts + 1) / (
            counts.train_tokens + counts.distinct_tokens + 1
        )
        n_tokens = np.bincount(tokens.owners)
        score = np.bincount(tokens.owners, np.log10(self._probabilities(tokens)))
        return [
            n_tokens,
            np.bincount(tokens.owners[tokens.counts > 0], minlength=len(texts)),
            np.bincount(tokens.owners, np.log10(unigram_probs)),
            score,
            10 ** (-score / n_tokens),
        ]

    def _probabilities(self, tokens: Tokens) -> np.ndarray:
        """Compute token probabilities, interpolating from uniform up to the highest order."""
        ngrams = tokens.ngrams(len(self._orders))
        probabilities = np.full(
            len(tokens.ids), 1 / (self._model.counts.distinct_tokens + 1)
        )
        context = np.array(self._model.empty_context)[:, None]
        start_context = self._orders[0].find(hash_sequences([np.array([START])]))[1:]
        for order, (table, discounts) in enumerate(
            zip(self._orders, self._model.discounts), 1
        ):
            counters = table.find(hash_sequences(ngrams[-order:]))
            discounted_counts = (
                counters[0] - np.r_[0, discounts][counters[0].clip(max=3)]
            )
            mass = discounted_counts + np.dot(discounts, context[1:]) * probabilities
            # For an unseen context, back off entirely to the lower-order probability.
            np.divide(mass, context[0], out=probabilities, where=context[0] > 0)
            context = tokens.before(counters[1:], start_context if order == 1 else 0)
        return probabilities
