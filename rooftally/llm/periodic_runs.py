"""Detect and collapse repeated word sequences left by text generators and broken scrapers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import to_list_array, with_computed_columns
from rooftally.llm.diagonals import PeriodicRun, RunCriteria, find_runs
from rooftally.llm.words import Pieces

RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_periodic_runs(
    docs: DataFrame, criteria: RunCriteria = RunCriteria(), text_col: str = "text"
) -> DataFrame:
    """Add `runs` and `collapsed` columns computed from each full text, without a shuffle.

    A run is a maximal periodic span of words that satisfies `criteria` for its smallest period.
    Words are split on ASCII whitespace, compared case-sensitively and indexed from 0. `runs` holds
    `start`, `length` and `period`, sorted by start and then period; runs may overlap. `collapsed`
    drops every word that falls after the first period of a run and joins the rest with single spaces.

    Null text is treated as empty: it has no runs and collapses to ''. Duplicate rows get identical
    results, and empty input returns no rows. Existing `runs` and `collapsed` columns are replaced,
    and all others pass through. Memory and time are linear in a text's word count, except that a
    span that is periodic at many scales can take time quadratic in its length.
    """

    def process_batch(texts: pa.Array) -> list[pa.Array]:
        words = Pieces.of(pc.ascii_split_whitespace(texts.fill_null("")))
        runs = np.array(find_runs(words, criteria), np.int64).reshape(
            -1, len(PeriodicRun._fields)
        )
        run_counts = np.bincount(words.owners[runs[:, 0]], minlength=len(texts))
        return [
            to_list_array(_to_text_relative_runs(runs, words), run_counts),
            _collapse_texts(runs, words, len(texts)),
        ]

    return with_computed_columns(
        docs, text_col, f"runs {RUNS_SCHEMA}, collapsed string", lambda: process_batch
    )


def collapse_runs(docs: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Collapse each `text` that contains a run, leaving other texts and columns unchanged."""
    with_runs = find_periodic_runs(
        docs.select(F.struct("*").alias("row")), criteria, "row.text"
    )
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("row.text"))
    return with_runs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most repeats (compared exactly, first on ties), or null if none."""

    def select_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_more_repeated)


def _to_text_relative_runs(runs: np.ndarray, words: Pieces) -> pa.StructArray:
    starts, lengths, periods = runs.T
    text_offsets = np.searchsorted(words.owners, words.owners[starts])
    return pa.StructArray.from_arrays(
        [starts - text_offsets, lengths, periods], PeriodicRun._fields
    )


def _collapse_texts(runs: np.ndarray, words: Pieces, num_texts: int) -> pa.Array:
    starts, lengths, periods = runs.T
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=len(words.codes) + 1)
        for boundaries in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = words.distinct.take(words.codes[keep_mask])
    word_lists = to_list_array(
        retained_words, np.bincount(words.owners[keep_mask], minlength=num_texts)
    )
    return pc.binary_join(word_lists, pa.scalar(" ", retained_words.type))
