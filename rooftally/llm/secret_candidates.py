"""Locate possible secrets in text: rule-based findings and broader candidates for a model."""

import bisect
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.character_network import Excerpt

CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12
KEYWORD_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)"


class SecretPattern(NamedTuple):
    """A regex that detects one kind of secret.

    Each leftmost match yields its last capture group, or the full match if there are no groups,
    provided that it has at least `min_length` characters. `hint` is a prefilter: it runs first, on
    Arrow's linear-time regex engine, and texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str


# Always reported, regardless of model score: assigned credentials, cloud access keys and long hex.
RULE_PATTERNS = (
    SecretPattern(
        "assign",
        KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        KEYWORD_PATTERN,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 16, "AKIA"),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32, r"[0-9a-f]{32}"),
)
# Candidates for the model to score: any value after a colon or equals sign, and any long token that
# has a digit or uppercase letter after its first character.
CANDIDATE_PATTERNS = (
    SecretPattern(
        "value",
        r"""[:=]\x20*+["']?+(?!//)([^\s"',;:@&<>()]++(?:@(?![\w-]++[.:/])[^\s"',;:@&<>()]*+)*+)""",
        6,
        r"""[:=]\x20*["']?[^\s"',;:&<>()]{6}""",
    ),
    SecretPattern(
        "token",
        r"(?<![\w+/-])(?=[\w+/-]{12})(?=[\w+/-]+?[A-Z0-9])[\w+/-]++(?:\.[\w+/-]{8,}+)*+={0,2}",
        12,
        r"[\w+/-]{11}[A-Z0-9]|[\w+/-][A-Z0-9][\w+/-]{4}|[\w+/-]{8}[A-Z0-9]",
    ),
)
KINDS = tuple(spec.kind for spec in RULE_PATTERNS + CANDIDATE_PATTERNS)
RULE_KINDS = KINDS[: len(RULE_PATTERNS)]


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int

    def excerpt(self, text: str) -> Excerpt:
        before = text[max(self.start - CONTEXT_BEFORE, 0) : self.start]
        after = text[self.end : self.end + CONTEXT_AFTER]
        return Excerpt(before, text[self.start : self.end], after)


def find_spans(texts: pa.Array) -> Iterator[tuple[int, Span, Excerpt]]:
    """Yield the row index, span and excerpt of every rule-based finding and candidate.

    Results are ordered by row, start offset and position in `KINDS`. Candidates contained in a
    finding are skipped, since the finding already covers them.
    """
    return ((row, span, excerpt) for row, span, excerpt, _ in find_matches(texts))


def find_matches(texts: pa.Array) -> Iterator[tuple[int, Span, Excerpt, int]]:
    """Like `find_spans`, but also yield the start of the rule's full match or of the candidate."""
    specs = RULE_PATTERNS + CANDIDATE_PATTERNS
    patterns = [re.compile(spec.pattern, re.ASCII) for spec in specs]
    prefilter_mask = np.array(
        [pc.match_substring_regex(texts, spec.hint).fill_null(False) for spec in specs],
        bool,
    )
    for row in np.flatnonzero(prefilter_mask.any(axis=0)).tolist():
        text, match_starts = texts[row].as_py(), {}
        for spec, pattern in itertools.compress(
            zip(specs, patterns), prefilter_mask[:, row]
        ):
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if end - start >= spec.min_length:
                    span = Span(spec.kind, start, end)
                    match_starts[span] = (
                        match.start() if span.kind in RULE_KINDS else start
                    )
        spans = sorted(match_starts, key=lambda span: span.start)
        findings = [span for span in spans if span.kind in RULE_KINDS]
        running_max_end = [
            0,
            *itertools.accumulate((span.end for span in findings), max),
        ]
        for span in spans:
            num_started = bisect.bisect_right(
                findings, span.start, key=lambda other: other.start
            )
            if span.kind in RULE_KINDS or span.end > running_max_end[num_started]:
                yield row, span, span.excerpt(text), match_starts[span]
