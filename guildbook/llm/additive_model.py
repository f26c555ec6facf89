"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

A row's log-odds are a sum of lookup table entries: one per binned feature (main effects) and one per selected feature
pair (interactions). The tables are trained by cyclic boosting: for each feature in turn, a shallow tree is fitted to
the residuals, scaled by the learning rate and added to that feature's table. The pairs that best explain the remaining
residuals are then fitted in the same way. Every table can be inspected and plotted, so scores are interpretable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 2.0
# Every nth row is held out for early stopping. Datasets below the minimum size use all rows for training.
_VALIDATION_STRIDE = 8
_MIN_ROWS_FOR_VALIDATION = 2000
_EARLY_STOPPING_ROUNDS = 5


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds, with one axis for the bins of each of its one or two ``features``."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table, given ``bins`` of shape (features, rows)."""
        return np.ravel_multi_index(tuple(bins[list(self.features)]), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. ``edges`` holds the bin edges of each feature."""

    edges: tuple[np.ndarray, ...]
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each row of a feature matrix."""
        bins = _bin_features(rows, self.edges)
        return np.stack(
            [term.table.ravel()[term.cells(bins)] for term in self.terms], axis=1
        )

    def probabilities(self, contributions: np.ndarray) -> np.ndarray:
        """Convert per-term ``contributions`` to the positive-class probability of each row."""
        return _logistic(self.intercept + contributions.sum(axis=1))


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    bins: int = 32,
    pairs: int = 8,
    cycles: int = 100,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a model to a matrix of finite features and labels in [0, 1]. With no rows, the model always predicts 0.5."""
    edges = tuple(_bin_edges(column, bins) for column in rows.T)
    binned = _bin_features(rows, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    train_mask = (np.arange(len(rows)) % _VALIDATION_STRIDE > 0) | (
        len(rows) < _MIN_ROWS_FOR_VALIDATION
    )
    booster = _Booster(binned, labels, train_mask, np.full(len(rows), intercept))

    def init_term(*features: int) -> Term:
        return Term(
            features, np.zeros([len(edges[feature]) + 1 for feature in features])
        )

    main_effects = booster.boost(
        [init_term(feature) for feature in range(len(edges))], cycles, learning_rate
    )
    candidates = [init_term(*pair) for pair in combinations(range(len(edges)), 2)]
    ranked_pairs = sorted(
        candidates,
        key=lambda term: -_quadrant_gain(booster.histogram(term, term.cells(binned))),
    )
    return AdditiveModel(
        edges,
        intercept,
        (*main_effects, *booster.boost(ranked_pairs[:pairs], cycles, learning_rate)),
    )


@dataclass
class _Booster:
    """Boosting state: the binned rows and their log-odds under the terms fitted so far."""

    binned: np.ndarray
    labels: np.ndarray
    is_learned: np.ndarray
    log_odds: np.ndarray

    def histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the training rows' residuals and Hessians for each cell of a term, stacked along the last axis."""
        probs = _logistic(self.log_odds)
        gradient_stats = (self.labels - probs, probs * (1 - probs))
        sums = [
            np.bincount(cells, values * self.is_learned, term.table.size)
            for values in gradient_stats
        ]
        return np.stack(sums, axis=1).reshape(*term.table.shape, 2)

    def boost(
        self, terms: Sequence[Term], cycles: int, learning_rate: float
    ) -> Sequence[Term]:
        """Run cyclic boosting and return the terms from the cycle with the lowest validation loss."""
        cells_by_term = [term.cells(self.binned) for term in terms]
        terms = list(terms)
        best_loss = self._loss()
        best_cycle = 0
        best_state = (tuple(terms), self.log_odds)
        for cycle in range(1, cycles + 1):
            for index, (term, cells) in enumerate(zip(terms, cells_by_term)):
                fit_tree = (
                    _fit_main_effect_tree
                    if len(term.features) == 1
                    else _fit_interaction_tree
                )
                step = learning_rate * fit_tree(self.histogram(term, cells))
                terms[index] = Term(term.features, term.table + step)
                self.log_odds = self.log_odds + step.ravel()[cells]
            if (loss := self._loss()) < best_loss:
                best_loss = loss
                best_cycle = cycle
                best_state = (tuple(terms), self.log_odds)
            elif cycle - best_cycle >= _EARLY_STOPPING_ROUNDS:
                break
        terms, self.log_odds = best_state
        return terms

    def _loss(self) -> float:
        eval_mask = self.is_learned if self.is_learned.all() else ~self.is_learned
        return float(
            (
                np.logaddexp(0, self.log_odds[eval_mask])
                - self.labels[eval_mask] * self.log_odds[eval_mask]
            ).sum()
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-30, 30)))


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Compute edges for roughly equal-frequency bins, each midway between two observed values."""
    values, counts = np.unique(column, return_counts=True)
    split_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, bins) * len(column) / bins
    )
    # A value frequent enough to fill a bin gets an edge on both sides; otherwise rare lower values would share its bin.
    split_indices = np.union1d(
        split_indices, np.flatnonzero(counts * bins > len(column)) - 1
    )
    split_indices = split_indices[
        (split_indices >= 0) & (split_indices < len(values) - 1)
    ]
    return (values[split_indices] + values[split_indices + 1]) / 2


def _bin_features(rows: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's gain (loss reduction) from its residual and Hessian sums."""
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the total gain of both leaves for a split after each bin. Bins are on the second-to-last axis."""
    left_sums = histogram.cumsum(axis=-2)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:, :] - left_sums)


def _fit_stump(histogram: np.ndarray) -> np.ndarray:
    """Fit a decision stump and return its prediction for each bin."""
    if not len(histogram):
        return np.zeros(0)
    leaves = np.split(histogram, [_split_gains(histogram).argmax() + 1])
    return np.concatenate(
        [
            np.full(len(leaf), leaf[:, 0].sum() / (leaf[:, 1].sum() + _L2_PENALTY))
            for leaf in leaves
        ]
    )


def _fit_main_effect_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-2 tree on one feature and return its prediction for each bin."""
    return np.concatenate(
        [
            _fit_stump(child)
            for child in np.split(histogram, [_split_gains(histogram).argmax() + 1])
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree that splits on one feature, then on the other in each child. Return its prediction per bin pair."""

    def split_rows_first(cells: np.ndarray) -> tuple[float, np.ndarray]:
        upper = cells.cumsum(axis=0)
        lower = upper[-1] - upper
        gains = _split_gains(upper).max(axis=1) + _split_gains(lower).max(axis=1)
        split = gains.argmax()
        return gains[split], np.where(
            np.arange(len(cells))[:, None] <= split,
            _fit_stump(upper[split]),
            _fit_stump(lower[split]),
        )

    (row_gain, values), (column_gain, transposed) = split_rows_first(
        histogram
    ), split_rows_first(histogram.swapaxes(0, 1))
    return values if row_gain >= column_gain else transposed.T


def _quadrant_gain(histogram: np.ndarray) -> float:
    """Cheaply estimate the interaction strength of two features as the best joint gain from one split on each."""
    upper_left = histogram.cumsum(axis=0).cumsum(axis=1)
    upper = upper_left[:, -1:]
    left = upper_left[-1:]
    total = upper_left[-1, -1]
    quadrants = (
        upper_left,
        upper - upper_left,
        left - upper_left,
        total - upper - left + upper_left,
    )
    return float(sum(map(_leaf_gain, quadrants)).max() - _leaf_gain(total))
