"""A second-order factorization machine (Rendle, 2010) over sets of hashed terms."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SCORING_BATCH_SIZE = 64
_INIT_SCALE = 0.03
_MOMENTUM, _SMOOTHING = 0.9, 0.99
# Adam epsilon values. The factors use a large epsilon to avoid amplifying gradient noise.
_WEIGHT_FLOOR, _FACTOR_FLOOR = 1e-6, 7e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimising the logistic loss with Adam.

    Training runs ``n_steps`` on the linear weights, then another ``n_steps`` including the factors.
    Regularisation is smooth L1 for the weights and L2 for the factors. Penalties are relative to
    the summed loss, so their effect decreases as the training set grows.
    """

    n_factors: int = 4
    n_steps: int = 250
    batch_size: int = 128
    weight_rate: float = 0.3
    factor_rate: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 0.06
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``table`` holds each hash bucket's linear weight, then its latent factors."""

    bias: float
    table: np.ndarray

    def probabilities(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1, given each document's distinct hash buckets."""
        margins = np.empty(len(documents))
        for start in range(0, len(documents), _SCORING_BATCH_SIZE):
            terms, sizes = _flatten(documents[start : start + _SCORING_BATCH_SIZE])
            margins[start : start + len(sizes)] = _forward(self.table[:, terms], sizes)[
                0
            ]
        return _sigmoid(self.bias + margins)


def _flatten(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(documents), np.array([len(terms) for terms in documents])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values), len(sizes)))
    sums[:, sizes > 0] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[sizes > 0], axis=1
    )
    return sums


def _interaction_scale(sizes: np.ndarray) -> np.ndarray:
    """Return a scale that stops the quadratic number of term pairs from dominating long texts."""
    return 1 / np.sqrt(np.maximum(sizes, 1))


def _forward(
    term_params: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each document's margin and factor sums without enumerating term pairs."""
    sums = _segment_sums(term_params, sizes)
    interactions = (sums[1:] ** 2 - _segment_sums(term_params[1:] ** 2, sizes)).sum(
        axis=0
    ) / 2
    return sums[0] + interactions * _interaction_scale(sizes), sums[1:]


def _term_significance(n_positive: np.ndarray, n_documents: np.ndarray) -> np.ndarray:
    """Score each term's association with the label from 0 to 1, corrected for multiple testing."""
    base_rate = (n_positive.sum() + 1) / (n_documents.sum() + 2)
    log_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (n_documents * prior))
        for observed, prior in (
            (n_positive, base_rate),
            (n_documents - n_positive, 1 - base_rate),
        )
    )
    return _sigmoid(log_ratio - np.log(len(n_documents) + 1))


def fit(
    documents: list[np.ndarray], labels: np.ndarray, n_buckets: int, how: TrainingConfig
) -> FactorizationMachine:
    """Fit a classifier for 0/1 ``labels`` on each document's distinct hash buckets.

    Each linear weight's learning rate is scaled by its term's significance. Factors are trained
    for all terms in at least two documents, since a pair can be predictive when neither term is.
    """
    table = np.zeros((1 + how.n_factors, n_buckets), np.float32)
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    if len(set(labels)) < 2:
        return FactorizationMachine(float(bias), table)
    doc_freq, n_positive = np.zeros((2, n_buckets))
    for terms, label in zip(documents, labels):
        doc_freq[terms] += 1
        n_positive[terms] += label
    in_vocab = doc_freq >= 2
    # Column layout: vocabulary terms, one zero column for out-of-vocabulary terms, then the bias.
    columns = np.where(in_vocab, np.cumsum(in_vocab) - 1, in_vocab.sum()).astype(
        np.int32
    )
    examples = [columns[terms] for terms in documents], labels
    params, rates, penalties = np.zeros((3, len(table), in_vocab.sum() + 2), np.float32)
    params[0, -1], rates[0, -1] = bias, how.weight_rate
    rates[0, :-2] = how.weight_rate * _term_significance(
        n_positive[in_vocab], doc_freq[in_vocab]
    )
    rates[1:, :-2] = how.factor_rate
    penalties[0, :-2] = how.weight_penalty / len(labels)
    penalties[1:, :-2] = how.factor_penalty * np.sqrt(doc_freq[in_vocab]) / len(labels)

    rng = np.random.default_rng(how.seed)
    _run_adam(params[:1], rates[:1], penalties[:1], examples, how, rng)
    params[1:, :-2] = rng.normal(0, _INIT_SCALE, (how.n_factors, in_vocab.sum()))
    _run_adam(params, rates, penalties, examples, how, rng)
    table[:, in_vocab] = params[:, :-2]
    return FactorizationMachine(float(params[0, -1]), table)


def _run_adam(
    params: np.ndarray,
    rates: np.ndarray,
    penalties: np.ndarray,
    examples: tuple[list[np.ndarray], np.ndarray],
    how: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Optimise ``params`` in place. Learning rates decay to 0 over the last third of the steps."""
    documents, labels = examples
    eps = np.float32([[_WEIGHT_FLOOR]] + [[_FACTOR_FLOOR]] * (len(params) - 1))
    moment1, moment2 = np.zeros((2, *params.shape), np.float32)
    for step in range(1, how.n_steps + 1):
        batch = rng.choice(len(labels), min(how.batch_size, len(labels)), replace=False)
        gradient = _gradient(params, [documents[row] for row in batch], labels[batch])
        gradient[0] += penalties[0] * np.tanh(4 * params[0])
        gradient[1:] += penalties[1:] * params[1:]
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _SMOOTHING) * (gradient**2 - moment2)
        decay = min(1, 3 * (1 - step / how.n_steps))
        params -= (
            decay * rates * moment1 / (np.sqrt(moment2 / (1 - _SMOOTHING**step)) + eps)
        )


def _gradient(
    params: np.ndarray, documents: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    terms, sizes = _flatten(documents)
    term_params = params[:, terms]
    margins, factor_sums = _forward(term_params, sizes)
    errors = (_sigmoid(params[0, -1] + margins) - labels) / len(labels)
    other_factor_sums = np.repeat(factor_sums, sizes, axis=1) - term_params[1:]
    term_grads = [
        np.repeat(errors, sizes),
        *(other_factor_sums * np.repeat(errors * _interaction_scale(sizes), sizes)),
    ]
    gradient = np.array(
        [np.bincount(terms, grad, params.shape[1]) for grad in term_grads], np.float32
    )
    gradient[0, -1] = errors.sum()
    return gradient
