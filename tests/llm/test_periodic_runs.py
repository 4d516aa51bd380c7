"""Tests for periodic run detection. All repetitive texts here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm import queries
from rooftally.llm.diagonals import RunCriteria, find_runs
from rooftally.llm.periodic_runs import collapse_runs, find_periodic_runs
from rooftally.llm.words import Pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan


def brute_force_runs(
    words: list[str], criteria: RunCriteria = RunCriteria()
) -> list[tuple]:
    """Return each maximal run that meets `criteria` as (start, length, smallest period)."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // criteria.min_repeats + 1):
        is_match = np.r_[False, codes[period:] == codes[:-period], False]
        bounds = np.flatnonzero(np.diff(is_match)).reshape(-1, 2)
        lengths = bounds[:, 1] - bounds[:, 0] + period
        for i in np.flatnonzero(
            lengths >= max(criteria.min_length, criteria.min_repeats * period)
        ):
            periods.setdefault((int(bounds[i, 0]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def run_find_runs(
    words: list[str], criteria: RunCriteria = RunCriteria()
) -> list[tuple]:
    return find_runs(Pieces.of(pa.array([words], pa.list_(pa.string()))), criteria)


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate nested repetitions of words, truncating each level to a random length."""
    if not depth:
        return rng.choices("abAc", k=rng.randint(1, 4))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 8)[: rng.randint(len(pattern), 5 * len(pattern))]


@settings(deadline=None, max_examples=400)
@given(st.text("ab", max_size=60), st.integers(1, 12), st.integers(2, 4))
def test_runs_match_brute_force_for_any_criteria(letters, min_length, min_repeats):
    criteria = RunCriteria(min_length, min_repeats)
    assert run_find_runs(list(letters), criteria) == brute_force_runs(
        list(letters), criteria
    )


def test_nested_and_overlapping_runs_match_brute_force():
    rng = random.Random(1)
    previous, fibonacci = ["a"], ["a", "b"]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for words in [fibonacci, *(generate_nested_repeats(rng) for _ in range(300))]:
        assert run_find_runs(words) == brute_force_runs(words)


@pytest.mark.parametrize("period, length", [(1, 24), (8, 24), (9, 27), (100, 300)])
def test_run_is_detected_at_minimum_length_but_not_below(period, length):
    words = [f"w{i % period}" for i in range(length)]
    assert run_find_runs(["x", *words, "y"]) == [(1, length, period)]
    assert run_find_runs(["x", *words[1:], "y"]) == []


def test_edge_case_duplicate_and_adjacent_texts_are_processed_independently(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a " * 20] * 3,
        "a A " * 12,
        "ü  \t\n" * 30,
        prose(rng, 2000),
    ]
    texts += ["\n".join(generate_nested_repeats(rng)) for _ in range(40)]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-1])] * 2
    expected = []
    for doc_id, text in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        expected.append(
            (doc_id, brute_force_runs(words), collapsed(words, brute_force_runs(words)))
        )
    actual = find_periodic_runs(documents(spark, rows, 1)).collect()
    assert_rows_equal(
        ((row.doc_id, [*map(tuple, row.runs)], row.collapsed) for row in actual),
        expected,
    )


def test_very_long_runs_are_detected_in_full(spark):
    passage = prose(random.Random(3), 30_000)
    rows = [(1, "start " + "again " * 200_000 + "end"), (2, " ".join([passage] * 4))]
    actual = find_periodic_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.runs for row in actual] == [[(1, 200_000, 1)], [(0, 120_000, 30_000)]]
    assert [row.collapsed for row in actual] == ["start again end", passage]


def test_report_selects_first_run_with_most_repeats(spark):
    text = "a b c " * 9 + "x " + "d e " * 12 + "d y " + "f g h i " * 12 + "f g"
    report_df = queries.build_periodic_run_report(
        documents(spark, [(1, text), (2, None)])
    )
    expected = [(1, 3, 28, 25, 2, 12_500), (2, 0, None, None, None, None)]
    assert_rows_equal(report_df.drop("runs_sha256", "collapsed_sha256"), expected)


def test_collapse_runs_changes_only_texts_with_runs(spark):
    rows = [(1, "so\n" + "on and " * 20), (2, " two\n\nlines "), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr("*", "7 AS runs")
    result_df = collapse_runs(docs)
    assert result_df.dtypes == docs.dtypes and preserves_conflicting_columns(result_df)
    assert_rows_equal(result_df.select("doc_id", "text"), [(1, "so on and"), *rows[1:]])
    assert get_query_plan(result_df).count("Exchange") == get_query_plan(docs).count(
        "Exchange"
    )
    assert (
        collapse_runs(docs.limit(0)).isEmpty()
        and queries.build_periodic_run_report(docs.limit(0)).isEmpty()
    )
