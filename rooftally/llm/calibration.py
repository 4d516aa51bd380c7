"""Probability calibration and decision threshold selection for a classifier's log odds.

Both operate on a histogram of held-out scores, so they scale to any number of labelled rows.
"""

from typing import NamedTuple

import numpy as np

from rooftally.llm.character_network import sigmoid

NEWTON_STEPS = 100


class ScoreHistogram(NamedTuple):
    """Counts of `positives` and `negatives` for each log-odds value in `odds`."""

    odds: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray


class PlattScaler(NamedTuple):
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, log_odds: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(log_odds, np.float64) + self.intercept)


def fit_platt_scaler(histogram: ScoreHistogram) -> PlattScaler:
    """Fit Platt scaling, using label smoothing to keep the slope finite for separable classes.

    Return the identity scaler if either class is missing or the fitted slope is not positive.
    """
    num_positives = histogram.positives.sum()
    num_negatives = histogram.negatives.sum()
    if not num_positives or not num_negatives:
        return PlattScaler()
    counts = histogram.positives + histogram.negatives
    target_sums = histogram.positives * (num_positives + 1) / (
        num_positives + 2
    ) + histogram.negatives / (num_negatives + 2)
    design_matrix = np.column_stack([histogram.odds, np.ones(len(counts))])

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, design_matrix @ coefs)
            - target_sums @ design_matrix @ coefs
        )

    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (counts * probs * (1 - probs)) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (target_sums - counts * probs)
        )[0]
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return PlattScaler(*coefs.tolist()) if coefs[0] > 0 else PlattScaler()


def find_recall_threshold(
    histogram: ScoreHistogram,
    scaler: PlattScaler,
    min_recall: float,
    default_threshold: float,
) -> float:
    """Return the probability `default_threshold`, lowered if necessary to reach `min_recall`."""
    if not histogram.positives.sum():
        return default_threshold
    descending_order = np.argsort(-histogram.odds)
    recalls = (
        np.cumsum(histogram.positives[descending_order]) / histogram.positives.sum()
    )
    cutoff_log_odds = histogram.odds[descending_order][
        np.searchsorted(recalls, min_recall)
    ]
    return min(float(scaler.probabilities(cutoff_log_odds)), default_threshold)
