"""A small character-level CNN that classifies a candidate span in its context.

Character embeddings pass through one convolutional layer. Its activations are max- and mean-pooled
over three regions: before, within and after the candidate. A hidden layer maps the pooled features
to the log odds that the candidate belongs to the positive class.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rooftally.llm.batches import find_run_starts

# ASCII characters use their code point as symbol id. All others map to OTHER; EDGE is padding.
OTHER, EDGE, SYMBOLS = 128, 129, 130
REGIONS, CANDIDATE = 3, 1
CHARACTERS_PER_STEP = 32_768
# Adam optimiser hyperparameters: beta1, beta2 and epsilon.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-8


class Excerpt(NamedTuple):
    before: str
    candidate: str
    after: str


@dataclass(frozen=True)
class TrainingConfig:
    embedding: int = 12
    filters: int = 40
    filter_width: int = 5
    hidden: int = 32
    epochs: int = 6
    batch_rows: int = 64
    learning_rate: float = 0.01
    seed: int = 0


class NetworkWeights(NamedTuple):
    """Model parameters. Each symbol has separate embeddings inside and outside the candidate."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def filter_width(self) -> int:
        return len(self.filters) // self.embeddings.shape[1]


class _EncodedBatch(NamedTuple):
    """Concatenated excerpts, with a symbol window and a batch-wide region id for each position."""

    windows: np.ndarray
    regions: np.ndarray


def predict_log_odds(
    weights: NetworkWeights, excerpts: Sequence[Excerpt]
) -> np.ndarray:
    """Predict the log odds of each excerpt. Long candidates are chunked, never truncated."""
    if not excerpts:
        return np.zeros(0, np.float32)
    windows, regions = _encode_excerpts(excerpts, weights.filter_width)
    max_pooled, sums = np.zeros(
        (2, REGIONS * len(excerpts), len(weights.filter_bias)), np.float32
    )
    for offset in range(0, len(regions), CHARACTERS_PER_STEP):
        chunk = slice(offset, offset + CHARACTERS_PER_STEP)
        _, activations = _convolve(weights, windows[chunk])
        starts = find_run_starts(regions[chunk])
        region_ids = regions[chunk][starts]
        max_pooled[region_ids] = np.maximum(
            max_pooled[region_ids], np.maximum.reduceat(activations, starts)
        )
        sums[region_ids] += np.add.reduceat(activations, starts)
    return _forward_dense_layers(
        weights, max_pooled, sums / np.bincount(regions)[:, None]
    )[-1]


def fit_network(
    excerpts: Sequence[Excerpt],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> NetworkWeights:
    """Minimise cross-entropy with Adam and linear learning rate decay to zero. Deterministic."""
    rng = np.random.default_rng(config.seed)
    weights = initialize_weights(config, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    epoch_orders = (rng.permutation(len(excerpts)) for _ in range(config.epochs))
    batch_starts = range(0, len(excerpts), config.batch_rows)
    batches = [
        order[start : start + config.batch_rows]
        for order in epoch_orders
        for start in batch_starts
    ]

    for step, indices in enumerate(batches, start=1):
        _, grads = compute_loss_and_gradients(
            weights, [excerpts[i] for i in indices], labels[indices]
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / len(batches))
        learning_rate *= (1 - SECOND_DECAY**step) ** 0.5 / (1 - FIRST_DECAY**step)
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += (1 - FIRST_DECAY) * (grad - first_moment)
            second_moment += (1 - SECOND_DECAY) * (grad * grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + EPSILON)
    return weights


def initialize_weights(
    config: TrainingConfig, rng: np.random.Generator
) -> NetworkWeights:
    def init_layer(fan_in: int, *output_shape: int) -> list[np.ndarray]:
        return [
            rng.normal(0, fan_in**-0.5, (fan_in, *output_shape)),
            np.zeros(output_shape or 1),
        ]

    params = [
        rng.normal(0, 0.3, (2 * SYMBOLS, config.embedding)),
        *init_layer(config.filter_width * config.embedding, config.filters),
        *init_layer(2 * REGIONS * config.filters, config.hidden),
        *init_layer(config.hidden),
    ]
    return NetworkWeights(*(param.astype(np.float32) for param in params))


def compute_loss_and_gradients(
    weights: NetworkWeights, excerpts: Sequence[Excerpt], labels: np.ndarray
) -> tuple[float, NetworkWeights]:
    """Return the mean cross-entropy of a batch and its gradient with respect to each weight."""
    windows, regions = _encode_excerpts(excerpts, weights.filter_width)
    inputs, activations = _convolve(weights, windows)
    starts = find_run_starts(regions)
    sizes = np.bincount(regions)[:, None].astype(activations.dtype)
    max_pooled = np.maximum.reduceat(activations, starts)
    pooled, hidden, log_odds = _forward_dense_layers(
        weights, max_pooled, np.add.reduceat(activations, starts) / sizes
    )
    loss = np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    grad_log_odds = ((sigmoid(log_odds) - labels) / len(labels)).astype(log_odds.dtype)
    grad_hidden = np.outer(grad_log_odds, weights.output) * (hidden > 0)
    grad_max, grad_mean = np.hsplit(
        (grad_hidden @ weights.hidden.T).reshape(len(max_pooled), -1), 2
    )
    # Identical windows can tie for the maximum, so split the gradient evenly between them.
    is_max = (activations == max_pooled[regions]).astype(activations.dtype)
    grad_max = grad_max / np.add.reduceat(is_max, starts)
    grad_conv = (is_max * grad_max[regions] + (grad_mean / sizes)[regions]) * (
        activations > 0
    )
    grad_inputs = (grad_conv @ weights.filters.T).reshape(windows.size, -1)
    symbols = windows.ravel().astype(np.intp)
    grad_embeddings = [
        np.bincount(symbols, grad, 2 * SYMBOLS) for grad in grad_inputs.T
    ]
    return loss, NetworkWeights(
        np.column_stack(grad_embeddings),
        inputs.T @ grad_conv,
        grad_conv.sum(axis=0),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_log_odds,
        grad_log_odds.sum(keepdims=True),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _encode_excerpts(excerpts: Sequence[Excerpt], filter_width: int) -> _EncodedBatch:
    """Encode excerpts, padding them so that no region is empty and no filter spans two excerpts."""
    padding, segments = chr(EDGE) * filter_width, []
    for before, candidate, after in excerpts:
        segments += [padding + before, candidate or chr(EDGE), after + padding]
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    regions = np.repeat(
        np.arange(len(segments), dtype=np.int32), [len(segment) for segment in segments]
    )
    symbols = np.where(code_points > EDGE, OTHER, code_points).astype(np.int16)
    symbols[regions % REGIONS == CANDIDATE] += SYMBOLS
    padded = np.pad(
        symbols, (filter_width // 2, (filter_width - 1) // 2), constant_values=EDGE
    )
    return _EncodedBatch(sliding_window_view(padded, filter_width), regions)


def _convolve(
    weights: NetworkWeights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    inputs = weights.embeddings.take(windows, axis=0).reshape(len(windows), -1)
    return inputs, np.maximum(inputs @ weights.filters + weights.filter_bias, 0)


def _forward_dense_layers(
    weights: NetworkWeights, max_pooled: np.ndarray, mean_pooled: np.ndarray
) -> tuple[np.ndarray, ...]:
    pooled = np.hstack([max_pooled, mean_pooled]).reshape(-1, len(weights.hidden))
    hidden = np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0)
    return pooled, hidden, hidden @ weights.output + weights.output_bias
