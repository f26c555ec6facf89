"""Gradient-boosted trees for binary classification, small enough to ship to every task and evaluate with NumPy."""

import json
from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with their splits in heap order: node i has children 2i + 1 and 2i + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialise a model written by ``to_json``. The round trip is lossless."""
        return cls(
            **{
                name: np.array(values, dtype)
                for name, (dtype, values) in json.loads(text).items()
            }
        )

    def to_json(self) -> str:
        """Serialise the model to JSON for reuse in other jobs."""
        return json.dumps(
            {
                name: [values.dtype.name, values.tolist()]
                for name, values in vars(self).items()
            }
        )

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class log-odds for each row of a feature matrix."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        num_splits = self.features.shape[1]
        scores = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(num_splits.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (flat_values[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - num_splits]
        return scores


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 160,
    depth: int = 6,
    learning_rate: float = 0.2,
    rows_per_tree: int = 8000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees on binned features using Newton boosting with logistic loss.

    Each tree samples two thirds of the features, to avoid relying on any single one, and about ``rows_per_tree``
    rows. Rows are sampled in proportion to their absolute error, with inverse probability weights to correct the bias.
    """
    rng = np.random.default_rng(seed)
    edges = np.stack([_bin_edges(column) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ],
        axis=1,
    ).astype(np.uint8)
    scores, ensemble = np.zeros(len(rows)), []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-scores.clip(-30, 30)))
        error = probs - labels
        sample_probs = np.minimum(
            1, rows_per_tree * np.abs(error) / np.abs(error).sum()
        )
        row_sample = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        feature_sample = rng.permutation(rows.shape[1])[: -(-2 * rows.shape[1] // 3)]
        gradient, hessian = (
            values[row_sample] / sample_probs[row_sample]
            for values in (error, probs * (1 - probs))
        )
        features, bins, leaves = _grow_tree(
            binned[row_sample][:, feature_sample], gradient, hessian, depth
        )
        ensemble.append(
            (
                feature_sample[features],
                edges[feature_sample[features], bins],
                learning_rate * leaves,
            )
        )
        scores += BoostedTrees(*(array[None] for array in ensemble[-1])).log_odds(rows)
    return BoostedTrees(*map(np.stack, zip(*ensemble)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as quantiles of the distinct values, so that rare values still get a bin."""
    return np.quantile(
        np.unique(column), np.linspace(0, 1, _BINS) ** 1.5, method="lower"
    )


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return the feature and last left bin of each split, and the leaf values."""
    num_features = binned.shape[1]
    node = np.zeros(len(binned), np.intp)
    features = []
    bins = []
    for level in range(depth):
        shape = (2**level, num_features, _BINS)
        cells = (
            (node[:, None] * num_features + np.arange(num_features)) * _BINS + binned
        ).ravel()
        left_gradient, left_hessian = (
            np.bincount(cells, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        right_gradient, right_hessian = (
            left[..., -1:] - left for left in (left_gradient, left_hessian)
        )
        gain = left_gradient**2 / (
            left_hessian + _L2_PENALTY
        ) + right_gradient**2 / (right_hessian + _L2_PENALTY)
        best_feature, best_bin = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), _BINS
        )
        features.append(best_feature)
        bins.append(best_bin)
        node = 2 * node + (
            binned[np.arange(len(binned)), best_feature[node]] > best_bin[node]
        )
    leaves = -np.bincount(node, gradient, 2**depth) / (
        np.bincount(node, hessian, 2**depth) + _L2_PENALTY
    )
    return np.concatenate(features), np.concatenate(bins), leaves.clip(-5, 5)
