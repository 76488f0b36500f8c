"""Gradient-boosted trees that Spark fits to all labelled rows: tasks sum up the rows, the driver picks each split."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slopes and curves are summed as whole numbers of so many to one, so that the order of rows makes no difference.
UNIT = 1 << 20
#: For quantiles, values count to two decimals, and all beyond this one are alike.
MOST_VALUE = 1000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: per tree, the feature and threshold of each inner node and the value of each leaf."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def node(self, x: np.ndarray, tree: int, depth: int) -> np.ndarray:
        """The node that each row of ``x`` reaches in a tree after ``depth`` splits."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, self.features[tree, node]] > self.thresholds[tree, node])
        return node

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row of ``x``."""
        score, inner = np.full(len(x), self.start), self.features.shape[1]
        for tree, leaf in enumerate(self.leaves):
            score += leaf[self.node(x, tree, int(np.log2(len(leaf)))) - inner]
        return 1 / (1 + np.exp(-score))


def quantile_cuts(rows: DataFrame, features: int, bins: int = 32) -> list[np.ndarray]:
    """The values that divide each position of ``x`` into up to ``bins`` bins, from all rows."""
    shares = [i / bins for i in range(1, bins)]
    value = [F.round(F.least(F.col("x")[i], F.lit(float(MOST_VALUE))), 2) for i in range(features)]
    found = rows.agg(*[F.percentile(v, shares).alias(f"q{i}") for i, v in enumerate(value)]).first()
    return [np.unique(q) for q in found]


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of each value: the number of its feature's cuts below it."""
    return np.stack([np.searchsorted(q, c, side="left") for q, c in zip(cuts, x.T, strict=True)], axis=1).astype(np.uint8)


def unpacked(codes: pa.Array, features: int) -> np.ndarray:
    """The bins of rows that hold one byte for each feature."""
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, features)


def _sums(rows: DataFrame, trees: BoostedTrees, tree: int, level: int, features: int, width: int) -> np.ndarray:
    """Slope and curve of the loss, summed over all rows by node of a level of the tree, feature and bin."""
    shape = (2**level, features, width)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, int(np.prod(shape))), np.int64)
        for batch in batches:
            codes, y, n = unpacked(batch["code"], features), batch["y"].to_numpy(), batch["n"].to_numpy()
            p = trees.probability(codes)
            node = trees.node(codes, tree, level) - (2**level - 1)
            at = ((node[:, None] * features + np.arange(features)) * width + codes).ravel()
            for sums, each in zip(total, (y - p, p * (1 - p)), strict=True):
                sums += np.bincount(at, np.repeat(np.rint(each * UNIT) * n, features), len(sums)).astype(np.int64)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], names=["at", "slope", "curve"])

    summed = rows.mapInArrow(of_batches, "at long, slope long, curve long").groupBy("at").agg(F.sum("slope"), F.sum("curve"))
    found = np.zeros((2, int(np.prod(shape))))
    for at, slope, curve in summed.collect():
        found[:, at] = slope / UNIT, curve / UNIT
    return found.reshape(2, *shape)


def fit_boosted_trees(rows: DataFrame, cuts: list[np.ndarray], trees: int = 30, depth: int = 3, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit logistic boosting to ``rows``: ``code`` (a byte for each feature, its bin), label ``y`` (0 or 1) and ``n``, how often both occur.

    Each level of a tree takes one pass over all rows, which brings back only sums for
    each node, feature and bin. ``cuts`` are the values between bins.
    """
    n, positive = rows.agg(F.sum("n"), F.sum(F.col("n") * F.col("y"))).first()
    share = min(max(positive / n, 1e-3), 1 - 1e-3)
    inner, width = 2**depth - 1, 1 + max(map(len, cuts))
    features, splits, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.full((trees, inner), np.inf)
    leaves, start = np.zeros((trees, inner + 1)), float(np.log(share / (1 - share)))
    for t in range(trees):
        for level in range(depth):
            known = BoostedTrees(start, features[: t + 1], splits[: t + 1], leaves[:t])
            slopes, curves = _sums(rows, known, t, level, len(cuts), width)
            for i in range(2**level):
                node, best = 2**level - 1 + i, 1e-6
                total, mass = slopes[i, 0].sum(), curves[i, 0].sum()
                sides = (total, mass), (0.0, 0.0)
                for f, q in enumerate(cuts):
                    left, left_mass = slopes[i, f].cumsum()[: len(q)], curves[i, f].cumsum()[: len(q)]
                    gain = left**2 / (left_mass + ridge) + (total - left) ** 2 / (mass - left_mass + ridge) - total**2 / (mass + ridge)
                    if len(gain) and gain.max() > best:
                        at = int(gain.argmax())
                        best, features[t, node], splits[t, node], thresholds[t, node] = gain[at], f, at, q[at]
                        sides = (left[at], left_mass[at]), (total - left[at], mass - left_mass[at])
                if level == depth - 1:
                    leaves[t, 2 * i : 2 * i + 2] = [rate * slope / (curve + ridge) for slope, curve in sides]
    return BoostedTrees(start, features, thresholds, leaves)


def precise_threshold(probability: np.ndarray, right: np.ndarray, n: np.ndarray, precision: float) -> float:
    """The lowest threshold at which at least ``precision`` of the selected rows are positive; infinity if there is none.

    ``right`` of the ``n`` rows at each probability, all different, are positive.
    """
    order = np.argsort(-probability)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.cumsum(n[order]))
    return float(probability[order][good[-1]]) if len(good) else float("inf")
