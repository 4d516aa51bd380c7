"""Detect and redact credentials using fixed rules, plus a character-level network for the rest."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.batches import columns_except, with_computed_columns
from rooftally.llm.calibration import (
    ScoreHistogram,
    PlattScaler,
    fit_platt_scaler,
    find_recall_threshold,
)
from rooftally.llm.character_network import (
    Excerpt,
    TrainingConfig,
    NetworkWeights,
    fit_network,
    predict_log_odds,
)
from rooftally.llm.secret_candidates import (
    CANDIDATE_PATTERNS,
    RULE_KINDS,
    Span,
    find_matches,
    find_spans,
)
from rooftally.schema import DataError
from rooftally.sources.scratch import materialize

SPAN_SCHEMA = "kind string, start bigint, end bigint"
EXCERPT_SCHEMA = "before string, candidate string, after string"
LABELLED_SCHEMA = f"kind string, {EXCERPT_SCHEMA}, is_secret boolean"

TRAINING_ROWS, TRAINING_LENGTH = 12_000, 1000
MIN_RECALL, USUAL_THRESHOLD = 0.98, 0.5
# One of FOLDS folds is held out. Its log odds are clipped to +/-MAX_ODDS and binned by ODDS_STEP.
FOLDS, ODDS_STEP, MAX_ODDS = 4, 1 / 64, 64
EXCERPTS_PER_STEP = 2048


@dataclass(frozen=True)
class SecretModel:
    """Network weights, their calibration and a probability threshold per candidate kind."""

    weights: NetworkWeights
    scaling: PlattScaler
    thresholds: Mapping[str, float]

    def probabilities(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        return self.scaling.probabilities(predict_log_odds(self.weights, excerpts))

    def secrets(self, texts: pa.Array) -> Iterator[tuple[int, Span, float, int]]:
        """Yield the row, span, probability and match start of each finding and accepted candidate.

        Candidates that are fully covered by earlier spans are skipped.
        """
        matches, covered_end = find_matches(texts), (0, 0)
        while batch := list(itertools.islice(matches, EXCERPTS_PER_STEP)):
            probabilities = self.probabilities(
                [excerpt for _, _, excerpt, _ in batch]
            ).tolist()
            for (row, span, _, match_start), probability in zip(batch, probabilities):
                is_new = (row, span.end) > covered_end
                if (
                    span.kind in RULE_KINDS
                    or is_new
                    and probability >= self.thresholds[span.kind]
                ):
                    covered_end = max(covered_end, (row, span.end))
                    yield row, span, probability, match_start


def train_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_training_rows: int = TRAINING_ROWS,
    config: TrainingConfig = TrainingConfig(),
) -> SecretModel:
    """Train a model to predict `is_secret` from `findings`, which must match `LABELLED_SCHEMA`.

    One in `FOLDS` findings is held out by candidate hash, so no secret leaks across the split. The
    network is fitted on at most `max_training_rows` of the rest, up to half per label, excluding
    excerpts longer than `TRAINING_LENGTH` characters. All held-out findings, regardless of length,
    are used for calibration and to choose thresholds that reach `min_recall` on them for each kind.

    Rows with a null label or candidate are dropped, null context is treated as empty, and findings
    are deduplicated. Raises `DataError` unless the training split contains both labels.
    """
    is_held_out = (F.pmod(F.xxhash64("candidate"), F.lit(FOLDS)) == 0).alias(
        "is_held_out"
    )
    flagged = findings.select("kind", *Excerpt._fields, "is_secret", is_held_out)
    cleaned = materialize(
        flagged.dropna(subset=["candidate", "is_secret"]).fillna("").distinct()
    )
    weights = _fit_on_findings(
        cleaned.filter(~F.col("is_held_out")), max_training_rows, config
    )

    counts = _build_score_histograms(cleaned.filter("is_held_out"), weights)
    histogram = ScoreHistogram(
        *(counts[name].to_numpy() for name in ScoreHistogram._fields)
    )
    scaler = fit_platt_scaler(histogram)
    kinds = counts["kind"].to_numpy()
    thresholds = {}
    for spec in CANDIDATE_PATTERNS:
        kind_histogram = ScoreHistogram(
            *(values[kinds == spec.kind] for values in histogram)
        )
        thresholds[spec.kind] = find_recall_threshold(
            kind_histogram, scaler, min_recall, USUAL_THRESHOLD
        )
    return SecretModel(weights, scaler, thresholds)


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a `secrets` array with the `kind`, `start`, `end` and `probability` of each secret.

    Texts are scanned in full. Secrets are ordered by start, then by position in `KINDS`. Offsets
    are in code points and `end` is exclusive. All rule-based findings are kept, even when they
    overlap; the model only adds to them. Null or empty texts have no secrets, duplicate rows get
    identical results, and an empty table stays empty. Other columns pass through, except that an
    existing `secrets` column is replaced. No shuffle is required.

    Each secret also has a `match_start`: the keyword's offset for an assignment, otherwise `start`.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        secrets_by_row = [[] for _ in range(len(texts))]
        for row, span, probability, match_start in model.secrets(texts):
            secrets_by_row[row].append((*span, probability, match_start))
        return [secrets_by_row]

    output_schema = (
        f"secrets array<struct<{SPAN_SCHEMA}, probability double, match_start bigint>>"
    )
    return with_computed_columns(docs, text_col, output_schema, lambda: scan_batch)


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping secrets into a single mask.

    Null texts stay null, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        redacted = [None] * len(texts)
        for row, secrets in itertools.groupby(
            model.secrets(texts), key=lambda secret: secret[0]
        ):
            text, parts, cursor = texts[row].as_py(), [], 0
            for _, span, *_ in secrets:
                if span.start >= cursor:
                    parts += [text[cursor : span.start], mask]
                cursor = max(cursor, span.end)
            redacted[row] = "".join([*parts, text[cursor:]])
        return [redacted]

    rows = docs.select(F.struct("*").alias("row"))
    masked = with_computed_columns(
        rows, "row.text", "masked string", lambda: redact_batch
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    return masked.select(row.alias("row")).select("row.*")


def list_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per finding or candidate for labelling, replacing `text` by span and excerpt.

    Existing columns named like span or excerpt fields are replaced. Texts with no matches produce
    no rows.
    """

    def search_batch(texts: pa.Array) -> list[list]:
        matches_by_row = [[] for _ in range(len(texts))]
        for row, span, excerpt in find_spans(texts):
            matches_by_row[row].append((*span, *excerpt))
        return [matches_by_row]

    matches = with_computed_columns(
        docs,
        "text",
        f"text array<struct<{SPAN_SCHEMA}, {EXCERPT_SCHEMA}>>",
        lambda: search_batch,
    )
    passthrough_cols = columns_except(matches, "text", *Span._fields, *Excerpt._fields)
    return matches.select(*passthrough_cols, F.inline("text"))


def _fit_on_findings(
    findings: DataFrame, max_training_rows: int, config: TrainingConfig
) -> NetworkWeights:
    eligible = findings.filter(F.length(F.concat(*Excerpt._fields)) <= TRAINING_LENGTH)
    sort_cols = [F.xxhash64(*Excerpt._fields), *Excerpt._fields]
    excerpts, labels = [], []
    for label in (False, True):
        examples = (
            eligible.filter(F.col("is_secret") == label)
            .select(*Excerpt._fields)
            .distinct()
        )
        if not (
            sample := examples.orderBy(*sort_cols)
            .limit(max_training_rows // 2)
            .collect()
        ):
            raise DataError("the findings must have secrets and others to learn from")
        excerpts += [Excerpt(*row) for row in sample]
        labels += [label] * len(sample)
    return fit_network(excerpts, np.array(labels, np.float32), config)


def _build_score_histograms(findings: DataFrame, weights: NetworkWeights) -> pa.Table:
    """Return the `ScoreHistogram` columns per `kind`, with log odds floored to `ODDS_STEP` bins."""

    def score_batch(values: pa.StructArray) -> list[np.ndarray]:
        log_odds = predict_log_odds(
            weights, [Excerpt(**excerpt) for excerpt in values.to_pylist()]
        )
        return [np.floor(log_odds.clip(-MAX_ODDS, MAX_ODDS) / ODDS_STEP) * ODDS_STEP]

    excerpt = F.struct("candidate", "before", "after")
    scored = with_computed_columns(
        findings, excerpt, "odds double", lambda: score_batch
    )
    is_secret = F.col("is_secret")
    counts = F.count_if(is_secret).alias("positives"), F.count_if(~is_secret).alias(
        "negatives"
    )
    return scored.groupBy("kind", "odds").agg(*counts).toArrow()
