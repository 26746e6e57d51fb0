"""State for level-wise forest training: computes histograms in tasks and applies the selected splits."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from coppice.models.forest import Forest
from coppice.models.impurity import Splits


@dataclass(frozen=True)
class GrowingForest:
    """A partially trained forest with bin indices as thresholds. ``edges`` has one row of upper bin edges per feature.

    ``open_nodes`` are the leaves that may be split next, and ``open_trees`` their tree indices, in ascending order.
    A node's *position* (the ``place`` column) is its index in ``open_nodes``.
    """

    forest: Forest
    open_nodes: np.ndarray
    open_trees: np.ndarray
    edges: np.ndarray
    n_candidates: int
    seed: int

    @classmethod
    def start(
        cls,
        n_trees: int,
        n_classes: int,
        edges: np.ndarray,
        n_candidates: int,
        seed: int,
    ) -> "GrowingForest":
        roots = np.arange(n_trees)
        initial_forest = Forest(
            roots,
            depth=0,
            feature=np.zeros(n_trees, int),
            threshold=np.zeros(n_trees, np.int16),
            children=np.c_[roots, roots],
            shares=np.full((n_trees, n_classes), 1 / n_classes),
        )
        return cls(initial_forest, roots, roots, edges, n_candidates, seed)

    @cached_property
    def candidates(self) -> np.ndarray:
        """The candidate features for each open node. A tree's candidates do not depend on how many trees follow it."""
        rng = np.random.default_rng([self.seed, self.forest.depth])
        shuffled = rng.random((len(self.open_nodes), len(self.edges))).argsort(axis=1)
        return shuffled[:, : self.n_candidates]

    def without_shares(self) -> "GrowingForest":
        """Return a copy without class probabilities, which halves its size. Histograms do not need them."""
        return replace(self, forest=replace(self.forest, shares=self.forest.shares[:0]))

    def histograms(
        self, bins: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each active tree's offset in ``open_nodes`` and its sample counts by class, node, candidate and bin.

        The arguments have one column per cell; ``bins`` has one row per feature, and ``draws`` one row per tree.
        """
        n_classes = self.forest.shares.shape[1]
        n_bins = self.edges.shape[1] + 1
        node_to_position = np.full(len(self.forest.feature), -1)
        node_to_position[self.open_nodes] = np.arange(len(self.open_nodes))
        for tree, offset, n_open in zip(
            *np.unique(self.open_trees, return_index=True, return_counts=True)
        ):
            in_bag = np.flatnonzero(draws[tree] > 0)
            leaf_positions = node_to_position[
                self.forest.leaves(tree, bins.take(in_bag, axis=1))
            ]
            cells = in_bag[leaf_positions >= 0]
            positions = leaf_positions[leaf_positions >= 0]
            bin_offsets = (labels[cells] * n_open + positions - offset) * n_bins
            weights = draws[tree][cells]
            histogram = np.empty((n_classes, n_open, self.n_candidates, n_bins))
            for candidate, features in enumerate(self.candidates.T):
                feature_bins = bins.ravel()[features[positions] * bins.shape[1] + cells]
                counts = np.bincount(
                    bin_offsets + feature_bins,
                    weights,
                    minlength=n_classes * n_open * n_bins,
                )
                histogram[:, :, candidate] = counts.reshape(n_classes, n_open, n_bins)
            yield int(offset), histogram

    def with_level(self, splits: Splits) -> "GrowingForest":
        """Split each open node with sufficient gain into two leaves. Impure leaves become the next open nodes."""
        previous = self.forest
        should_split = splits.is_worthwhile
        parents = self.open_nodes[should_split]
        weights = np.stack(
            [splits.low[should_split], splits.high[should_split]], axis=1
        ).reshape(-1, previous.shares.shape[1])
        leaves = len(previous.feature) + np.arange(len(weights))
        forest = Forest(
            previous.roots,
            depth=previous.depth + 1,
            feature=np.pad(previous.feature, (0, len(leaves))),
            threshold=np.pad(previous.threshold, (0, len(leaves))),
            children=np.r_[previous.children, np.c_[leaves, leaves]],
            shares=np.r_[previous.shares, _normalize_weights(weights)],
        )
        forest.feature[parents] = self.candidates[
            should_split, splits.candidate[should_split]
        ]
        forest.threshold[parents] = splits.last_low_bin[should_split]
        forest.children[parents] = leaves.reshape(-1, 2)
        if previous.depth == 0:
            # Root class probabilities are not known until now. A root with an empty sample stays uniform.
            totals = splits.low + splits.high
            forest.shares[previous.roots[totals.any(axis=1)]] = _normalize_weights(
                totals[totals.any(axis=1)]
            )
        is_impure = (weights > 0).sum(axis=1) > 1
        trees = self.open_trees[should_split].repeat(2)
        return replace(
            self,
            forest=forest,
            open_nodes=leaves[is_impure],
            open_trees=trees[is_impure],
        )

    def finished(self) -> Forest:
        """Return the forest with each threshold's bin index replaced by that bin's upper edge."""
        return replace(
            self.forest,
            threshold=self.edges[self.forest.feature, self.forest.threshold],
        )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
