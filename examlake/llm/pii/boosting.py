"""Gradient-boosted trees with log loss, small enough to evaluate as a single SQL expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# L2 regularisation: shrinks the values of leaves with few samples.
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


class Split(NamedTuple):
    """Internal tree node: rows with ``feature`` <= ``limit`` go to ``low``, others to ``high``."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row of ``features``."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(is_left, predict(tree.low, features), predict(tree.high, features))


def tree_to_sql(tree: Tree, features_sql: str) -> str:
    """Compile ``tree`` to a SQL equivalent of ``predict`` over the array ``features_sql``."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = tree_to_sql(tree.low, features_sql)
    right_sql = tree_to_sql(tree.high, features_sql)
    return f"CASE WHEN {features_sql}[{tree.feature}] <= {tree.limit} THEN {left_sql} ELSE {right_sql} END"


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature_idx, values in enumerate(features.T if depth else ()):
        left_residual = np.cumsum(np.bincount(values, residuals))
        left_hessian = np.cumsum(np.bincount(values, hessians))
        scores = left_residual**2 / (left_hessian + _L2_PENALTY)
        scores += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + _L2_PENALTY
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature_idx, int(scores.argmax()))
    if best_split is None:
        return float(residual_sum / (hessian_sum + _L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    left, right = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, left, right)


def _scale_tree(tree: Tree, factor: float) -> Tree:
    if not isinstance(tree, Split):
        return tree * factor
    return tree._replace(
        low=_scale_tree(tree.low, factor), high=_scale_tree(tree.high, factor)
    )


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log odds of ``labels``. Features must be integers >= 0."""
    margins, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _scale_tree(
                _grow_tree(features, labels - probs, probs * (1 - probs), max_depth),
                learning_rate,
            )
        )
        margins += predict(trees[-1], features)
    return trees
