"""Bitmask index for finding each row's leaves without tree traversal, based on QuickScorer (Lucchese
et al. 2015).

Each leaf is an axis-aligned box. For each interval between consecutive thresholds of a feature, a bitmask
marks the leaves that cover it, so a row's leaves are the bitwise AND of the masks for its feature values.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from coppice.models.forest import Forest

WORD_BITS = 64
# Mask size is quadratic in the number of leaves, so trees are indexed in blocks that fit the CPU
# cache, and trees with many leaves are cheaper to traverse directly.
WORDS_PER_BLOCK = 128
MAX_INDEXED_LEAVES = 256
ROWS_PER_PASS = 256
# If a forest's threshold grid has more cells than this, the cache hit rate is too low to be useful.
MAX_GRID_CELLS = 2**24


class LeafIndex:
    def __init__(self, forest: Forest, n_features: int):
        tree, node, low, high = forest.boxes(n_features)
        n_leaves = np.bincount(tree)
        is_indexed = n_leaves <= MAX_INDEXED_LEAVES
        block_ids = np.where(
            is_indexed,
            np.cumsum(np.ceil(n_leaves / WORD_BITS) * is_indexed) // WORDS_PER_BLOCK,
            -1,
        )
        block_leaves = (
            np.flatnonzero(block_ids[tree] == block_id)
            for block_id in np.unique(block_ids[is_indexed])
        )
        self.forest = forest
        self.walked_trees = np.flatnonzero(~is_indexed)
        self.blocks = [
            _Block.of(tree[i], low[i], high[i], forest.shares[node[i]])
            for i in block_leaves
        ]

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return class probabilities averaged over trees. ``columns`` must be finite, shaped ``(n_features, n_rows)``."""
        indexed_votes = sum(block.votes(columns) for block in self.blocks)
        traversed_votes = sum(
            self.forest.votes(tree, columns) for tree in self.walked_trees
        )
        return (indexed_votes + traversed_votes) / len(self.forest.roots)


class CellPredictionCache:
    """Cache of a forest's class probabilities, keyed by cell in the grid formed by its split thresholds.

    A trained forest has few thresholds, so most rows of a large table fall in a previously seen cell. At most
    ``capacity`` cells are cached; the rest are recomputed in each batch.
    """

    def __init__(self, forest: Forest, n_features: int, capacity: int):
        self.index = LeafIndex(forest, n_features)
        self.capacity = capacity
        self.stops = [forest.stops(feature) for feature in range(n_features)]
        self.cells = np.empty(0, int)
        self.known = np.empty((0, forest.shares.shape[1]))

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return the same probabilities as the forest's ``LeafIndex``, using cached values where available."""
        if math.prod(map(len, self.stops)) > MAX_GRID_CELLS:
            return self.index.probabilities(columns)
        cell_ids = np.zeros(columns.shape[1], int)
        for thresholds, values in zip(self.stops, columns):
            cell_ids = cell_ids * len(thresholds) + thresholds.searchsorted(values)
        cells, first_rows, row_to_cell = np.unique(
            cell_ids, return_index=True, return_inverse=True
        )
        positions = self.cells.searchsorted(cells)
        is_miss = positions == self.cells.searchsorted(cells, "right")
        result = np.empty((len(cells), self.known.shape[1]))
        result[~is_miss] = self.known.take(positions[~is_miss], axis=0)
        if is_miss.any():
            result[is_miss] = self.index.probabilities(
                columns.take(first_rows[is_miss], axis=1)
            )
        to_cache = np.flatnonzero(is_miss)[: self.capacity - len(self.cells)]
        if len(to_cache):
            self.cells = np.insert(self.cells, positions[to_cache], cells[to_cache])
            self.known = np.insert(
                self.known, positions[to_cache], result[to_cache], axis=0
            )
        return result.take(row_to_cell, axis=0)


@dataclass(frozen=True)
class _Block:
    """Index for a group of whole trees: thresholds and interval masks per feature, and class probabilities per bit."""

    thresholds: list[np.ndarray]
    masks: list[np.ndarray]
    shares: np.ndarray

    @classmethod
    def of(
        cls, tree: np.ndarray, low: np.ndarray, high: np.ndarray, shares: np.ndarray
    ) -> "_Block":
        # Align each tree to a word boundary so that a row has at most one bit set in any word.
        bit = (np.arange(len(tree)) - tree.searchsorted(tree)) % WORD_BITS
        word = np.cumsum(bit == 0) - 1
        thresholds, masks = [], []
        for lower, upper in zip(low.T, high.T):
            endpoints = np.unique(np.r_[lower, upper])
            toggles = np.zeros((len(endpoints) + 1, word[-1] + 1), np.uint64)
            for bound in (lower, upper):
                np.bitwise_xor.at(
                    toggles,
                    (endpoints.searchsorted(bound) + 1, word),
                    1 << bit.astype(np.uint64),
                )
            thresholds.append(endpoints)
            masks.append(np.bitwise_xor.accumulate(toggles))
        # The extra slot after each word's last bit is a sentinel for no matching leaf.
        probs_by_bit = np.zeros((word[-1] + 1, WORD_BITS + 1, shares.shape[1]))
        probs_by_bit[word, bit] = shares
        return cls(thresholds, masks, probs_by_bit.reshape(-1, shares.shape[1]))

    def votes(self, columns: np.ndarray) -> np.ndarray:
        intervals = list(map(np.searchsorted, self.thresholds, columns))
        word_offsets = np.arange(0, len(self.shares), WORD_BITS + 1)
        votes = np.empty((columns.shape[1], self.shares.shape[1]))
        for start in range(0, len(votes), ROWS_PER_PASS):
            rows = slice(start, start + ROWS_PER_PASS)
            feature_masks = (
                masks.take(interval[rows], axis=0)
                for masks, interval in zip(self.masks, intervals)
            )
            leaves = word_offsets + np.bitwise_count(
                reduce(operator.iand, feature_masks) - 1
            )
            votes[rows] = self.shares.take(leaves.T, axis=0).sum(axis=0)
        return votes
