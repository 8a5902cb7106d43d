"""A generalised additive model with pairwise interactions, for binary classification.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Shallow trees are boosted round-robin, one feature at a time, and summed into one lookup
table per feature. The feature pairs that best explain the residuals get a 2D table in the same way.
A score is a sum of table entries, each of which can be read as that feature's contribution.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2 = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses at most ``max_examples`` labelled rows. A split must gain ``min_gain``."""

    max_examples: int = 50_000
    rounds: int = 100
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    min_gain: float = 3.0


@dataclass
class Term:
    """A lookup table of log odds, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(values)]
        return total

    def probability(self, values: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(values))


def fit(
    values: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> AdditiveModel:
    """Fit a model to a feature matrix and 0/1 labels. With no examples, it always predicts 0.5."""
    model = AdditiveModel(
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), []
    )
    if not len(labels):
        return model
    features = range(values.shape[1])
    edges = [_compute_bin_edges(column, config.bins) for column in values.T]
    _boost(model, [_init_term((f,), edges) for f in features], values, labels, config)

    probs = model.probability(values)

    def score_pair(term: Term) -> float:
        return _fit_best_tree(
            *_build_histograms(term, term.cells(values), labels, probs), 0.0
        )[0]

    edges = [_compute_bin_edges(column, config.pair_bins) for column in values.T]
    pairs = sorted(
        (_init_term(pair, edges) for pair in combinations(features, 2)), key=score_pair
    )
    _boost(model, pairs[::-1][: config.pairs], values, labels, config)
    return model


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Add the terms to the model and boost them round-robin, stopping early if none improves."""
    log_odds = model.log_odds(values)
    cells = [term.cells(values) for term in terms]
    model.terms += terms
    for _ in range(config.rounds):
        round_gain = 0.0
        for term, term_cells in zip(terms, cells):
            histograms = _build_histograms(
                term, term_cells, labels, _logistic(log_odds)
            )
            gain, steps = _fit_best_tree(*histograms, config.min_gain)
            term.table += config.learning_rate * steps
            log_odds += config.learning_rate * steps.ravel()[term_cells]
            round_gain += gain
        if not round_gain:
            break


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals and Hessians of the logistic loss for each cell of the term's table."""
    weights = (labels - probs, probs * (1 - probs))
    return [
        np.bincount(cells, w, term.table.size).reshape(term.table.shape)
        for w in weights
    ]


def _fit_best_tree(
    residual: np.ndarray, hessian: np.ndarray, min_gain: float
) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree over a term's table and return its gain and per-cell Newton steps."""
    if residual.ndim == 1:
        return _fit_greedy_tree(residual, hessian, min_gain, depth=2)
    gain, steps = _fit_interaction_tree(residual, hessian, min_gain)
    transposed_gain, transposed_steps = _fit_interaction_tree(
        residual.T, hessian.T, min_gain
    )
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


def _fit_greedy_tree(
    residual: np.ndarray, hessian: np.ndarray, min_gain: float, depth: int
) -> tuple[float, np.ndarray]:
    scores = _score_splits(residual, hessian)
    gain = scores.max() - scores[-1]
    split = scores.argmax() + 1
    if not depth or gain <= min_gain:
        return 0.0, np.full(len(residual), residual.sum() / (hessian.sum() + _L2))
    children = zip(np.split(residual, [split]), np.split(hessian, [split]))
    gains, steps = zip(
        *(_fit_greedy_tree(*child, min_gain, depth - 1) for child in children)
    )
    return gain + sum(gains), np.concatenate(steps)


def _fit_interaction_tree(
    residual: np.ndarray, hessian: np.ndarray, min_gain: float
) -> tuple[float, np.ndarray]:
    """Fit a tree with one row split, followed by one column split on each side.

    The three splits are chosen jointly, because in a pure interaction the first has no gain alone.
    """
    cum_res = np.cumsum(residual, axis=0)
    cum_hess = np.cumsum(hessian, axis=0)
    upper = _score_splits(cum_res, cum_hess)
    lower = _score_splits(cum_res[-1] - cum_res, cum_hess[-1] - cum_hess)
    gains = upper.max(axis=1) + lower.max(axis=1) - upper[-1, -1]
    steps = np.zeros(residual.shape)
    split = gains.argmax() + 1
    if gains.max() <= 3 * min_gain:
        return 0.0, steps
    for side in (slice(None, split), slice(split, None)):
        steps[side] = _fit_greedy_tree(
            residual[side].sum(0), hessian[side].sum(0), 0.0, depth=1
        )[1]
    return gains.max(), steps


def _score_splits(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the loss reduction from splitting after each bin of the last axis.

    The final entry is the score with no split.
    """
    left_res = np.cumsum(residual, axis=-1)
    left_hess = np.cumsum(hessian, axis=-1)
    right_res = left_res[..., -1:] - left_res
    right_hess = left_hess[..., -1:] - left_hess
    return left_res**2 / (left_hess + _L2) + right_res**2 / (right_hess + _L2)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile edges midway between values, so unseen values fall in the nearer bin."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    indices = np.unique(np.searchsorted(distinct, quantiles[quantiles < distinct[-1]]))
    return (distinct[indices] + distinct[indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
