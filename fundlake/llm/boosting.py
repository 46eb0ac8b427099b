"""Histogram-based gradient-boosted decision trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fundlake.llm.fitting import sigmoid

_BINS = 48


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n (1-based) has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        tree_ids = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_leaves].sum(axis=1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each quantile bin's upper edge; low-cardinality features get one bin per value."""
    distinct = np.unique(values)
    quantile_input = distinct if len(distinct) <= _BINS else values
    return np.quantile(quantile_input, np.linspace(0, 1, _BINS), method="nearest")


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees sequentially, each taking a Newton step on log loss scaled by ``learning_rate``."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    n_leaves = 1 << depth
    shape = (n_trees, n_leaves)
    model = BoostedTrees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
    logits = np.zeros(len(samples))
    row_ids = np.arange(len(samples))

    def score_leaf(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + l2_reg)

    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = sigmoid(logits)
        grad_hess = (probs - labels, probs * (1 - probs))
        nodes = np.ones(len(samples), np.int64)
        for width in (1 << level for level in range(depth)):
            bin_ids = bins + (nodes - width) * _BINS
            hists = [
                [np.bincount(ids, stat, width * _BINS) for ids in bin_ids]
                for stat in grad_hess
            ]
            left_sums = np.reshape(hists, (2, len(bins), width, _BINS)).cumsum(axis=3)
            gains = score_leaf(*left_sums) + score_leaf(
                *(left_sums[..., -1:] - left_sums)
            )
            feat, split = np.divmod(
                gains.swapaxes(0, 1).reshape(width, -1).argmax(axis=1), _BINS
            )
            features[width : 2 * width], thresholds[width : 2 * width] = (
                feat,
                edges[feat, split],
            )
            nodes = 2 * nodes + (samples[row_ids, features[nodes]] > thresholds[nodes])
        grad, hess = (
            np.bincount(nodes - n_leaves, stat, n_leaves) for stat in grad_hess
        )
        leaves[:] = -learning_rate * grad / (hess + l2_reg)
        logits += leaves[nodes - n_leaves]
    return model
