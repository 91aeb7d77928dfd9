"""Gradient-boosted trees that can be evaluated as a column expression, including inside arrays.

The trees are symmetric (oblivious): all nodes of a level share one split, so the split outcomes form the bits
of the leaf index.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from segmill.llm.columns import typed_literal
from segmill.llm.fitting import sigmoid

_THRESHOLDS_PER_FEATURE = 32


@dataclass(frozen=True)
class Split:
    feature: int
    cut: float


@dataclass(frozen=True)
class Tree:
    splits: list[Split]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the trees by Newton boosting on the logistic loss, with histogram-based split finding."""
        thresholds = [_candidate_thresholds(column) for column in features.T]
        bins = np.array(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, features.T)
            ]
        )
        margins, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids, splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                gains = np.array(
                    [
                        _compute_split_gains(
                            leaf_ids, 2**level, feature_bins, residuals, hessians
                        )
                        for feature_bins in bins
                    ]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                splits.append(
                    Split(int(feature), float(thresholds[feature][split_bin]))
                )
                leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
            leaf_values = (
                learning_rate
                * np.bincount(leaf_ids, residuals, 2**depth)
                / (np.bincount(leaf_ids, hessians, 2**depth) + 1)
            )
            margins += leaf_values[leaf_ids]
            trees.append(Tree(splits, leaf_values.tolist()))
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        margins = np.zeros(len(features))
        for tree in self.trees:
            leaf_ids = 0
            for split in tree.splits:
                leaf_ids = 2 * leaf_ids + (features[:, split.feature] > split.cut)
            margins += np.take(tree.leaves, leaf_ids)
        return margins

    def margin(self, features: Column) -> Column:
        """Return the log-odds of label 1 for an array column of features."""

        def apply_split(leaf_id: Column, split: Column) -> Column:
            return 2 * leaf_id + (features[split["feature"]] > split["cut"]).cast("int")

        def add_tree_score(acc: Column, tree: Column) -> Column:
            return (
                acc + tree["leaves"][F.aggregate(tree["splits"], F.lit(0), apply_split)]
            )

        schema = "array<struct<splits: array<struct<feature: int, cut: double>>, leaves: array<double>>>"
        return F.aggregate(
            typed_literal(list(map(asdict, self.trees)), schema),
            F.lit(0.0),
            add_tree_score,
        )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ``_THRESHOLDS_PER_FEATURE`` midpoints between adjacent distinct values.

    Low-cardinality features produce duplicate thresholds.
    """
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2 if len(distinct) > 1 else distinct
    return np.quantile(
        midpoints, np.linspace(0, 1, _THRESHOLDS_PER_FEATURE), method="nearest"
    )


def _compute_split_gains(
    leaf_ids: np.ndarray,
    n_leaves: int,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the split gain for each threshold of a feature, summed over all leaves."""
    n_bins = _THRESHOLDS_PER_FEATURE + 1
    cum_residuals, cum_hessians = (
        np.bincount(leaf_ids * n_bins + bins, values, n_leaves * n_bins)
        .reshape(n_leaves, n_bins)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    gains = cum_residuals**2 / (cum_hessians + 1) + (
        cum_residuals[:, -1:] - cum_residuals
    ) ** 2 / (cum_hessians[:, -1:] - cum_hessians + 1)
    return gains.sum(axis=0)[:-1]
