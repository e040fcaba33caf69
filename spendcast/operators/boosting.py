"""Squared-loss boosted regression trees on binned features.

Trees split features only between quantile bins, so rows with equal bins always
stay together. One aggregate turns the rows into such cells with their number,
sum and sum of squares of the label: at most ``bins ** features`` of them, however
many rows there are. All trees, depths and folds are then fitted on the cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE = 0.1
LEAST_ROWS = 10


def bin_columns(cuts: dict[str, list[float]]) -> list[Column]:
    """The bin of each feature: the number of cuts below its value."""
    return [sum((F.when(F.col(f).cast("double") > t, 1).otherwise(0) for t in ts), F.lit(0)).alias(f)
            for f, ts in cuts.items()]


def cells(rows: DataFrame, cuts: dict[str, list[float]], label: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows grouped by bins: ``n``, ``s`` and ``ss`` of the label, for each group of ``by``. Null values are left out."""
    rows = rows.dropna(subset=[*cuts, label])
    y = F.col("_y")
    return rows.select(*by, *bin_columns(cuts), F.col(label).cast("double").alias("_y")).groupBy(*by, *cuts).agg(
        F.count("*").alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("ss"))


@dataclass
class Tree:
    """Nodes in the order they were made; a leaf has feature -1."""
    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)      # bins up to it go left
    children: list[tuple[int, int]] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self, value: float) -> int:
        self.feature.append(-1)
        self.cut.append(0)
        self.children.append((0, 0))
        self.value.append(value)
        return len(self.value) - 1

    def predict(self, bins: np.ndarray) -> np.ndarray:
        at = np.zeros(len(bins), int)
        feature, cut, children = np.array(self.feature), np.array(self.cut), np.array(self.children)
        while (inner := feature[at] >= 0).any():
            rows, node = np.flatnonzero(inner), at[inner]
            right = bins[rows, feature[node]] > cut[node]
            at[rows] = children[node, right.astype(int)]
        return np.array(self.value)[at]


@dataclass
class BoostedTrees:
    cuts: dict[str, list[float]]
    start: float
    trees: list[Tree]
    importance: dict[str, float]

    def predict(self) -> Column:
        cuts, start, trees = self.cuts, self.start, self.trees

        @F.pandas_udf("double")
        def fit(rows: pd.DataFrame) -> pd.Series:
            bins = np.column_stack([np.searchsorted(ts, rows[f].to_numpy(float)) for f, ts in cuts.items()])
            return pd.Series(start + sum((t.predict(bins) for t in trees), np.zeros(len(rows))))

        return fit(F.struct(*[F.col(f).cast("double").alias(f) for f in cuts]))


def grow_tree(bins: np.ndarray, n: np.ndarray, rest: np.ndarray, depth: int, most_bins: int,
              gain: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A tree fitted to the residual sums ``rest`` of cells with ``n`` rows, and its prediction for each cell.

    Each split has the largest fall in squared error, which is added to ``gain``,
    and leaves ``LEAST_ROWS`` rows on both sides.
    """
    tree, fit = Tree(), np.zeros(len(n))
    features = bins.shape[1]
    slot = bins + most_bins * np.arange(features)

    def split(rows: np.ndarray, levels: int) -> int:
        weight, total = n[rows].sum(), rest[rows].sum()
        node = tree.add(RATE * total / weight)
        fit[rows] = tree.value[node]
        if not levels or weight < 2 * LEAST_ROWS:
            return node
        where = slot[rows].ravel()
        left_n, left_s = (np.bincount(where, np.repeat(v[rows], features), features * most_bins)
                          .reshape(features, most_bins).cumsum(1) for v in (n, rest))
        right_n = weight - left_n
        fair = (left_n >= LEAST_ROWS) & (right_n >= LEAST_ROWS)
        fall = np.where(fair, left_s ** 2 / np.maximum(left_n, 1) + (total - left_s) ** 2 / np.maximum(right_n, 1)
                        - total ** 2 / weight, 0)
        best = int(np.argmax(fall))
        if fall.flat[best] <= 1e-12 * abs(total ** 2 / weight):
            return node
        f, cut = divmod(best, most_bins)
        gain[f] += fall.flat[best]
        right = bins[rows, f] > cut
        tree.feature[node], tree.cut[node] = f, cut
        tree.children[node] = split(rows[~right], levels - 1), split(rows[right], levels - 1)
        return node

    split(np.arange(len(n)), depth)
    return tree, fit


def boost(table: pd.DataFrame, cuts: dict[str, list[float]], trees: int, depth: int):
    """Yields the boosted model after each tree, and its prediction for each row of ``table``.

    ``table`` has the cells: bins, ``n`` and ``s``. Cells with ``n`` 0 are predicted but not learned from.
    """
    bins, n, s = table[list(cuts)].to_numpy(int), table["n"].to_numpy(float), table["s"].to_numpy(float)
    learn = n > 0
    start = s.sum() / n.sum()
    fit, gain, grown = np.full(len(n), start), np.zeros(len(cuts)), []
    most_bins = 1 + max(map(len, cuts.values()))
    for _ in range(trees):
        tree, change = grow_tree(bins[learn], n[learn], (s - n * fit)[learn], depth, most_bins, gain)
        grown.append(tree)
        fit = fit.copy()
        fit[learn] += change
        if not learn.all():
            fit[~learn] += tree.predict(bins[~learn])
        yield BoostedTrees(cuts, start, grown, dict(zip(cuts, gain.tolist()))), fit


def fit_boosted_trees(table: pd.DataFrame, cuts: dict[str, list[float]], trees: int, depth: int) -> BoostedTrees:
    for model, _ in boost(table, cuts, trees, depth):
        pass
    return model
