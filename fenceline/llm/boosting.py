"""Gradient-boosted trees, trained on a bounded dataset and scored with vectorized operations inside a task.

The trees are oblivious (symmetric): all nodes at a level share one split, so a row's split outcomes form the
bits of its leaf index. MLlib trees can only score DataFrame rows, which would require exploding each document
into candidates and then shuffling all texts to join the predictions back.
"""

from dataclasses import dataclass, replace

import numpy as np

_SPLITS_PER_FEATURE = 16
_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble: the split feature and threshold per tree level, leaf values and calibration parameters."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, X: np.ndarray) -> np.ndarray:
        total = np.zeros(len(X))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.features, self.cuts, self.leaves, strict=True
        ):
            total += leaf_values[(X[:, split_features] > thresholds) @ bit_weights]
        return total

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margins(X) + self.intercept)

    def calibrated(self, X: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated by Platt scaling on held-out data. Label smoothing keeps the slope finite."""
        num_positives = y.sum()
        num_negatives = len(y) - y.sum()
        targets = np.where(
            y, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        design_matrix = np.column_stack([self.margins(X), np.ones(len(X))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs)
            )
        return replace(self, slope=coefficients[0], intercept=coefficients[1])


def fit_boosted_trees(
    X: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit a binary classifier by minimizing logistic loss, with one Newton step per tree."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    feature_thresholds = [
        np.unique(np.quantile(np.unique(np.append(x, 0)), quantiles, method="lower"))
        for x in X.T
    ]
    split_features = np.repeat(
        np.arange(X.shape[1]), [len(thresholds) for thresholds in feature_thresholds]
    )
    thresholds = np.concatenate(feature_thresholds)
    split_masks = (X[:, split_features] > thresholds).astype(np.float32)

    best_splits = np.zeros((trees, depth), int)
    leaf_values = np.zeros((trees, 1 << depth))
    margins = np.zeros(len(X))
    for tree in range(trees):
        probs = sigmoid(margins)
        gradient_stats = np.array([y - probs, probs * (1 - probs)], np.float32)
        leaf_ids = np.zeros(len(X), int)
        for level in range(depth):
            stats_by_leaf = gradient_stats[:, None] * (
                leaf_ids == np.arange(1 << level)[:, None]
            )
            right_stats = stats_by_leaf @ split_masks
            child_stats = (
                right_stats,
                stats_by_leaf.sum(axis=2, keepdims=True) - right_stats,
            )
            gains = sum(
                residual**2 / (hessian + _L2_REGULARIZATION)
                for residual, hessian in child_stats
            )
            best_splits[tree, level] = gains.sum(axis=0).argmax()
            leaf_ids += split_masks[:, best_splits[tree, level]].astype(int) << level
        residual, hessian = (
            np.bincount(leaf_ids, stat, 1 << depth) for stat in gradient_stats
        )
        leaf_values[tree] = learning_rate * residual / (hessian + _L2_REGULARIZATION)
        margins += leaf_values[tree, leaf_ids]
    return BoostedTrees(
        split_features[best_splits], thresholds[best_splits], leaf_values
    )
