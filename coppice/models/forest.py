"""Flat-array representation of a random forest, and conversion to and from per-tree node lists for storage."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.models.arrays import from_lists
from coppice.problem import Problem


@dataclass(frozen=True)
class Forest:
    """A random forest with all nodes in flat arrays. ``roots`` holds the index of each tree's root node.

    A row goes to a node's left child if its value of ``feature`` is at most ``threshold``, and otherwise
    to the right child. Leaves point to themselves, so every row reaches its leaf after ``depth`` steps.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def leaves(self, tree: int, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf node in one tree. ``columns`` has shape ``(n_features, n_rows)``."""
        n_rows = columns.shape[1]
        row_indices = np.arange(n_rows)
        values = columns.ravel()
        children = self.children.ravel()
        node = np.full(n_rows, self.roots[tree])
        for _ in range(self.depth):
            goes_right = (
                values[self.feature[node] * n_rows + row_indices] > self.threshold[node]
            )
            node = children[2 * node + goes_right]
        return node

    def votes(self, tree: int, columns: np.ndarray) -> np.ndarray:
        """Return one tree's predicted class probabilities for each row."""
        return self.shares.take(self.leaves(tree, columns), axis=0)

    def boxes(self, n_features: int) -> tuple[np.ndarray, ...]:
        """Return the reachable leaves in tree order: ``tree``, ``node`` and per-feature bounds ``low < x <= high``."""
        tree, node = np.arange(len(self.roots)), self.roots
        low, high = (
            np.full((len(node), n_features), bound) for bound in (-np.inf, np.inf)
        )
        for _ in range(self.depth):
            is_internal = self.children[node, 0] != node
            right = np.cumsum(1 + is_internal)[is_internal] - 1
            left, parents = right - 1, node[is_internal]
            feature = self.feature[parents]
            threshold = self.threshold[parents]
            tree, node, low, high = (
                array.repeat(1 + is_internal, axis=0)
                for array in (tree, node, low, high)
            )
            node[left], node[right] = self.children[parents].T
            high[left, feature] = np.minimum(high[left, feature], threshold)
            low[right, feature] = np.maximum(low[right, feature], threshold)
        reachable = (low < high).all(axis=1)
        return tree[reachable], node[reachable], low[reachable], high[reachable]

    def stops(self, feature: int) -> np.ndarray:
        """Return a feature's sorted distinct split thresholds, followed by the largest finite float."""
        is_internal = self.children[:, 0] != np.arange(len(self.children))
        return np.r_[
            np.unique(self.threshold[is_internal & (self.feature == feature)]),
            np.finfo(float).max,
        ]

    def cut_back(self, n_trees: int, depth: int) -> "Forest":
        """Truncate to ``n_trees`` and ``depth``. Requires ``shares`` at internal nodes, as in a newly trained forest."""
        return replace(self, roots=self.roots[:n_trees], depth=min(depth, self.depth))

    def to_stored(self, features: Sequence[str]) -> list[list[tuple]]:
        """Serialize each tree as ``(feature, threshold, low, high, shares)`` nodes in breadth-first order."""
        return [self._stored_tree(root, features) for root in self.roots]

    def _stored_tree(self, root: int, features: Sequence[str]) -> list[tuple]:
        queue, nodes = [(root, 0)], []
        while len(nodes) < len(queue):
            node, depth = queue[len(nodes)]
            left, right = self.children[node].tolist()
            if left == node or depth == self.depth:
                nodes.append((None, None, None, None, self.shares[node].tolist()))
            else:
                split = (features[self.feature[node]], float(self.threshold[node]))
                nodes.append((*split, len(queue), len(queue) + 1, None))
                queue += [(left, depth + 1), (right, depth + 1)]
        return nodes

    @classmethod
    def from_stored(cls, nodes: pa.RecordBatch, problem: Problem) -> "Forest":
        """Deserialize a forest from one row per node, ordered by tree and ``position``."""
        node_ids = np.arange(len(nodes))
        tree_offsets = node_ids - nodes["position"].to_numpy()
        is_leaf = nodes["feature"].is_null().to_numpy(zero_copy_only=False)
        feature = pc.index_in(nodes["feature"], pa.array(problem.features))
        if feature.null_count > is_leaf.sum():
            raise ValueError(f"The forest tests features other than {problem.features}")
        child_ids = [
            tree_offsets + nodes[side].fill_null(0).to_numpy()
            for side in ("low", "high")
        ]
        children = np.ascontiguousarray(np.where(is_leaf, node_ids, child_ids).T)
        class_probs = np.zeros((len(nodes), len(problem.classes)))
        class_probs[is_leaf] = from_lists(nodes["shares"].filter(is_leaf))
        roots = np.unique(tree_offsets)
        depth, internal_nodes = 0, roots[~is_leaf[roots]]
        while len(internal_nodes):
            next_level = np.unique(children[internal_nodes])
            depth = depth + 1
            internal_nodes = next_level[~is_leaf[next_level]]
        threshold = nodes["threshold"].fill_null(0.0).to_numpy()
        return cls(
            roots,
            depth,
            feature.fill_null(0).to_numpy().astype(int),
            threshold,
            children,
            class_probs,
        )
