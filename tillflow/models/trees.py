"""Histogram-based training of a single decision tree, following Spark ML's tree algorithm."""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gains below this fraction of a node's impurity are treated as floating-point error.
GAIN_TOLERANCE = 1e-12
NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": NO_SPLIT}


@dataclass(frozen=True)
class TreeRules:
    """Tree hyperparameters, plus each feature's number of ``bins`` and split ``thresholds`` (``None`` if categorical).

    A histogram cell's *stats* are its per-class counts or, for regression (no ``classes``), its row count,
    label sum and sum of squared labels.
    """

    bins: tuple[int, ...]
    thresholds: tuple[np.ndarray | None, ...]
    classes: int
    max_depth: int
    max_bins: int
    features_per_node: int

    def _rows(self, stats: np.ndarray) -> np.ndarray:
        return stats.sum(axis=-1) if self.classes else stats[..., 0]

    def _means(self, stats: np.ndarray) -> np.ndarray:
        return (stats if self.classes else stats[..., 1:2]) / np.maximum(
            self._rows(stats), 1
        )[..., None]

    def _impurity(self, stats: np.ndarray) -> np.ndarray:
        mean_square = (
            1 if self.classes else stats[..., 2] / np.maximum(self._rows(stats), 1)
        )
        return np.maximum(mean_square - (self._means(stats) ** 2).sum(axis=-1), 0)

    def _ranks(self, bin_stats: np.ndarray) -> np.ndarray:
        """Return each category's sort key, used when category subsets are not searched exhaustively."""
        if self.classes > 2:
            return self._impurity(bin_stats)
        return bin_stats[:, 1] if self.classes else self._means(bin_stats)[:, 0]

    def _best_split(
        self, feature: int, bin_stats: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gain (variance or Gini reduction) and left-child bins of the best split on ``feature``."""
        order, subsets = np.arange(len(bin_stats)), None
        if self.thresholds[feature] is None:
            if self.classes > 2 and 2 ** len(order) - 2 <= self.max_bins:
                subsets = np.arange(1, 2 ** (len(order) - 1))[:, None] >> order & 1
            else:
                order = np.argsort(
                    np.where(self._rows(bin_stats) > 0, self._ranks(bin_stats), np.inf),
                    kind="stable",
                )
        left_stats = (
            bin_stats[order].cumsum(axis=0)[:-1]
            if subsets is None
            else subsets @ bin_stats
        )
        right_stats = bin_stats.sum(axis=0) - left_stats
        left_frac = self._rows(left_stats) / max(self._rows(bin_stats).sum(), 1)
        gains = (
            left_frac
            * (1 - left_frac)
            * ((self._means(left_stats) - self._means(right_stats)) ** 2).sum(axis=1)
        )
        best_idx = gains.argmax()
        return float(gains[best_idx]), (
            order[: best_idx + 1]
            if subsets is None
            else np.flatnonzero(subsets[best_idx])
        )

    def grow(
        self, cells: np.ndarray, stats: np.ndarray, rng: np.random.Generator
    ) -> list[dict]:
        """Build a tree and return its nodes in Spark ML's persistence format.

        ``cells`` holds bin indices, with one row per feature and one column per row of ``stats``.
        """
        nodes = []

        def build_node(indices: np.ndarray, depth: int) -> dict:
            cell_stats = stats[indices]
            node_stats = cell_stats.sum(axis=0)
            node = LEAF | {
                "id": len(nodes),
                "prediction": float(
                    node_stats.argmax() if self.classes else self._means(node_stats)[0]
                ),
                "impurity": float(self._impurity(node_stats)),
                "impurityStats": node_stats.tolist(),
                "rawCount": int(self._rows(node_stats)),
            }
            nodes.append(node)
            splits = []
            for feature in rng.permutation(len(self.bins))[
                : self.features_per_node
            ].tolist():
                if depth < self.max_depth and self.bins[feature] > 1:
                    bin_sums = [
                        np.bincount(cells[feature, indices], stat, self.bins[feature])
                        for stat in cell_stats.T
                    ]
                    splits.append(
                        (*self._best_split(feature, np.column_stack(bin_sums)), feature)
                    )
            gain, left_bins, feature = max(
                splits, key=lambda split: split[0], default=(0, None, None)
            )
            if gain <= GAIN_TOLERANCE * node["impurity"]:
                return node
            left_mask = np.isin(cells[feature, indices], left_bins)
            left = build_node(indices[left_mask], depth + 1)
            right = build_node(indices[~left_mask], depth + 1)
            if (
                left["leftChild"] == right["leftChild"] == -1
                and left["prediction"] == right["prediction"]
            ):
                del nodes[-2:]
                return node
            thresholds = self.thresholds[feature]
            split_values = (
                left_bins.astype(float)
                if thresholds is None
                else thresholds[left_bins[-1:]]
            )
            split = {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": split_values.tolist(),
                "numCategories": self.bins[feature] if thresholds is None else -1,
            }
            node.update(
                gain=gain, leftChild=left["id"], rightChild=right["id"], split=split
            )
            return node

        build_node(np.arange(len(stats)), 0)
        return nodes
