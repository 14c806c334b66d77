"""Gradient-boosted trees for binary classification, fitted on a sample and scored inside tasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2 = 1.0
_MIN_HESSIAN = 0.5


class Forest(NamedTuple):
    """A tree ensemble with all nodes stored in flat arrays.

    A row goes to a node's `left` child, or to `left + 1` if its `feature` exceeds the `threshold`.
    A leaf is its own left child and has an infinite threshold, so every row can traverse a tree
    in the same number of steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row of a feature matrix."""
        flat = np.ascontiguousarray(features, dtype="float32").ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        scores = np.full(len(features), self.bias)
        for node in self.roots:
            for _ in range(self.depth):
                above = flat.take(
                    row_starts + self.feature.take(node)
                ) > self.threshold.take(node)
                node = self.left.take(node) + above
            scores += self.value.take(node)
        return scores


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone: Sequence[int] | None = None,
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.25,
    feature_share: float = 0.6,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, subsampling features for each tree.

    `monotone` sets each feature's monotonic constraint: +1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, the model predicts log odds of 0.
    """
    features = features.astype("float32")
    signs = np.zeros(features.shape[1]) if monotone is None else np.array(monotone)
    bin_edges = [_compute_bin_thresholds(col) for col in features.T]
    bins = np.stack(
        [np.searchsorted(edges, col) for edges, col in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    rng = np.random.default_rng(0)
    nodes, roots = [], []

    for _ in range(trees):
        predicted = 1 / (1 + np.exp(-log_odds))
        residual = labels - predicted
        hessian = predicted * (1 - predicted)
        sampled_cols = rng.permutation(len(signs))[
            : max(1, round(feature_share * len(signs)))
        ]
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, level, bounds = stack.pop()
            stats = residual[rows], hessian[rows]
            split = None
            if level < depth:
                split = _find_best_split(
                    bins[np.ix_(sampled_cols, rows)],
                    signs[sampled_cols],
                    *stats,
                    bounds
                )
            if not split:
                value = (
                    learning_rate
                    * _newton_step(stats[0].sum(), stats[1].sum(), bounds)[0]
                )
                nodes[node] = (0, np.inf, node, value)
                log_odds[rows] += value
                continue
            col, split_bin, midpoint = sampled_cols[split[0]], split[1], split[2]
            nodes[node] = (col, bin_edges[col][split_bin], len(nodes), 0.0)
            # Enforce monotonic constraints by bounding each subtree at the child values' midpoint.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            split_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                signs[col]
            ]
            goes_left = bins[col, rows] <= split_bin
            for child_rows, child_bounds in zip(
                [rows[goes_left], rows[~goes_left]], split_bounds
            ):
                stack.append((len(nodes), child_rows, level + 1, child_bounds))
                nodes.append(None)

    feature, threshold, left, value = map(np.array, zip(*nodes))
    return Forest(
        bias, depth, np.array(roots), feature, threshold.astype("float32"), left, value
    )


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at the quantiles and the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _NUM_BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, _NUM_BINS * 3 // 4).astype(
        int
    )
    widest_gap_indices = np.argsort(-np.diff(distinct))[: _NUM_BINS // 4 - 1]
    return midpoints[np.union1d(quantile_indices, widest_gap_indices)]


def _newton_step(residual_sum, hessian_sum, bounds: tuple[float, float]) -> tuple:
    """Return the optimal leaf value within `bounds` and its gain (twice the loss reduction)."""
    value = np.clip(residual_sum / (hessian_sum + _L2), *bounds)
    return value, value * (2 * residual_sum - value * (hessian_sum + _L2))


def _find_best_split(
    bins: np.ndarray,
    signs: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    bounds: tuple[float, float],
) -> tuple[int, int, float] | None:
    """Return the best (feature, last left bin, child value midpoint), or None if gain is low."""
    left = [
        np.cumsum(
            [np.bincount(feature_bins, weights, _NUM_BINS) for feature_bins in bins],
            axis=1,
        )
        for weights in (residual, hessian)
    ]
    right = [sums[:, -1:] - sums for sums in left]
    (left_value, left_gain), (right_value, right_gain) = _newton_step(
        *left, bounds
    ), _newton_step(*right, bounds)
    gain = (
        left_gain + right_gain - _newton_step(residual.sum(), hessian.sum(), bounds)[1]
    )
    gain[np.minimum(left[1], right[1]) < _MIN_HESSIAN] = 0
    gain[signs[:, None] * (right_value - left_value) < 0] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-3
        else None
    )
