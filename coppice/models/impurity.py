"""Impurity measures and selection of tree node splits from class histograms."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.models.arrays import from_lists, to_lists

# A per-row gain at or below this threshold is treated as floating-point error.
MIN_GAIN = 1e-12
SPLITS_SCHEMA = "is_worthwhile boolean, candidate bigint, last_low_bin bigint, low array<double>, high array<double>"


class Splits(NamedTuple):
    """The best split for each node. ``low`` and ``high`` are the class weights of the left and right children."""

    is_worthwhile: np.ndarray
    candidate: np.ndarray
    last_low_bin: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def to_arrow(self) -> dict:
        return self._asdict() | {"low": to_lists(self.low), "high": to_lists(self.high)}

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Splits":
        scalar_columns = (
            batch[name].to_numpy(zero_copy_only=False) for name in cls._fields[:3]
        )
        return cls(*scalar_columns, from_lists(batch["low"]), from_lists(batch["high"]))


def _gini(weights: np.ndarray) -> np.ndarray:
    total = weights.sum(axis=0)
    return total - (weights**2).sum(axis=0) / np.where(total > 0, total, 1)


def _entropy(weights: np.ndarray) -> np.ndarray:
    def x_log_x(x):
        return x * np.log(np.where(x > 0, x, 1))

    return x_log_x(weights.sum(axis=0)) - x_log_x(weights).sum(axis=0)


# Each function takes class weights along the first axis and returns the node's impurity times its total weight.
IMPURITY_FUNCTIONS = {"gini": _gini, "entropy": _entropy}


def find_best_splits(
    histogram: np.ndarray, criterion: str, class_weights: Mapping[int, float] | None
) -> Splits:
    """Find each node's highest-gain split from counts indexed by class, node, candidate feature and bin."""
    n_classes, n_nodes, _, n_bins = histogram.shape
    weights = np.array(
        [(class_weights or {}).get(c, 1.0) for c in range(n_classes)]
    ).reshape(-1, 1, 1, 1)
    cumulative_counts = histogram.cumsum(axis=3)
    left, right = (
        cumulative_counts * weights,
        (cumulative_counts[..., -1:] - cumulative_counts) * weights,
    )
    costs = (
        IMPURITY_FUNCTIONS[criterion](left) + IMPURITY_FUNCTIONS[criterion](right)
    ).reshape(n_nodes, -1)
    # Splitting after the last bin sends every row left, which gives the cost of the unsplit node.
    gain = costs[:, -1] - costs.min(axis=1)
    candidate, split_bin = np.divmod(costs.argmin(axis=1), n_bins)
    left, right = (
        side[:, np.arange(n_nodes), candidate, split_bin].T for side in (left, right)
    )
    return Splits(
        gain > MIN_GAIN * (left + right).sum(axis=1), candidate, split_bin, left, right
    )
