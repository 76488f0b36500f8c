"""Cross-validation and neighbour-count sweeps built from one search per fold.

A sweep over k = 1..K runs a single top-K neighbour search for all folds at once
(the fold is a group key of the search), then every k votes from the ranks <= k.
So the whole sweep costs one search, one vote aggregate and one scoring
aggregate, instead of a search per (metric, k, fold).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .folds import assign_folds, fold_training_rows, inclusive_range_folds
from .metrics import class_report
from .neighbors import nearest_neighbors, sweep_votes
from .scaling import apply_minmax, fit_minmax, minmax_long

METRICS = ("recall", "precision", "f1")


@dataclass
class FoldedData:
    """Training and test rows of every fold, each tagged with its fold."""

    train: DataFrame  # fold, id, features, label
    test: DataFrame  # fold, id, features, label


def make_folds(rows: DataFrame, folds: int = 5, scheme: str = "contiguous") -> FoldedData:
    """Tag test and training rows per fold.

    ``contiguous``: folds of consecutive positions in id order, disjoint and
    complete. ``inclusive_range``: the inclusive raw-id ranges of the legacy
    scoring, where boundary rows are tested twice and high ids never.
    """
    base = rows.select("id", "features", "label")
    if scheme == "contiguous":
        tagged = assign_folds(base, folds)
        return FoldedData(train=fold_training_rows(tagged, folds), test=tagged)
    if scheme == "inclusive_range":
        members = inclusive_range_folds(base.select("id"), folds)
        test = members.join(base, on="id", how="inner")
        return FoldedData(train=fold_training_rows(base, folds, test_folds=members), test=test)
    raise ValueError(f"unknown fold scheme {scheme!r}")


def fold_minmax(folded: FoldedData, dims: int) -> DataFrame:
    """Per fold, the min-max statistics of its training rows: fold, pos, lo, hi."""
    return minmax_long(fit_minmax(folded.train, dims, by=["fold"]), dims, by=["fold"])


def fold_predictions(
    folded: FoldedData, dims: int, ks: Sequence[int], scale: bool = True, **search
) -> DataFrame:
    """Votes of every test row of every fold for every k: fold, neighbors, id, label, prediction."""
    train, test = folded.train, folded.test
    if scale:
        stats = fit_minmax(train, dims, by=["fold"])
        train = apply_minmax(train, stats, dims, by=["fold"])
        test = apply_minmax(test, stats, dims, by=["fold"])
    nn = nearest_neighbors(train, test.select("fold", "id", "features"), max(ks), dims, by=["fold"], **search)
    votes = sweep_votes(nn, ks, by=["fold"])
    return votes.join(test.select("fold", "id", "label"), on=["fold", "id"], how="inner").select(
        "fold", "neighbors", "id", "label", "prediction"
    )


def fold_scores(predictions: DataFrame, undefined_f1: float = 0.0, f1_form: str = "counts") -> DataFrame:
    """Per (fold, neighbors, label): support, precision, recall, f1 over that fold's test rows."""
    return class_report(predictions, by=["fold", "neighbors"], undefined_f1=undefined_f1, f1_form=f1_form)


def long_metrics(scores: DataFrame, metrics: Sequence[str] = METRICS, by: Sequence[str] = ("fold", "neighbors")) -> DataFrame:
    """Scores in long form: by columns, metric, label, value."""
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])
    return scores.select(*by, "label", F.explode(arr).alias("_m")).select(
        *by, F.col("_m.metric").alias("metric"), "label", F.col("_m.value").alias("value")
    )


def fold_mean(long_scores: DataFrame, by: Sequence[str] = ("metric", "neighbors", "label")) -> DataFrame:
    """Unweighted mean of each score over the folds that have a row for it, with n_folds."""
    return long_scores.groupBy(*by).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).cast("int").alias("n_folds")
    )


def k_sweep(
    rows: DataFrame,
    dims: int,
    ks: Sequence[int] = tuple(range(1, 11)),
    folds: int = 5,
    scale: bool = True,
    **search,
) -> DataFrame:
    """Fold-mean recall, precision and f1 per (metric, neighbors, label) for every k."""
    folded = make_folds(rows, folds)
    preds = fold_predictions(folded, dims, ks, scale=scale, **search)
    means = fold_mean(long_metrics(fold_scores(preds)))
    return means.select(
        "metric", F.col("neighbors").cast("int").alias("neighbors"), "label", "value", "n_folds"
    )


def sweep_accuracy(predictions: DataFrame) -> DataFrame:
    """Mean over folds (with at least one test row) of the fold accuracy, per neighbors."""
    per_fold = predictions.groupBy("fold", "neighbors").agg(
        (F.count_if(F.col("label") == F.col("prediction")) / F.count(F.lit(1))).alias("acc")
    )
    return per_fold.groupBy("neighbors").agg(
        F.avg("acc").alias("accuracy"), F.count(F.lit(1)).cast("int").alias("n_folds")
    ).select(F.col("neighbors").cast("int"), "accuracy", "n_folds")


def best_neighbors(predictions: DataFrame) -> int:
    """The neighbour count with the most correct predictions over all folds together; a tie goes to the smaller one."""
    right = predictions.groupBy("neighbors").agg(F.count_if(F.col("label") == F.col("prediction")).alias("n"))
    best = right.agg(F.min(F.struct(-F.col("n"), "neighbors"))["neighbors"]).first()[0]
    if best is None:
        raise ValueError("no fold has both training and test rows")
    return int(best)


def legacy_scoring_sweep(
    rows: DataFrame, dims: int, ks: Sequence[int] = tuple(range(1, 11)), folds: int = 5, **search
) -> DataFrame:
    """The sweep under the legacy scoring, kept so older score tables can be reproduced.

    Inclusive raw-id folds; recall from min-max scaled features, precision and f1
    from raw features; f1 = 2PR / (P + R), NaN when P + R = 0, and a NaN fold
    score makes its mean NaN.
    """
    folded = make_folds(rows, folds, scheme="inclusive_range")
    scaled = fold_scores(fold_predictions(folded, dims, ks, scale=True, **search), float("nan"), "ratio")
    raw = fold_scores(fold_predictions(folded, dims, ks, scale=False, **search), float("nan"), "ratio")
    parts = long_metrics(scaled, ["recall"]).unionByName(long_metrics(raw, ["precision", "f1"]))
    return fold_mean(parts).select(
        "metric", F.col("neighbors").cast("int").alias("neighbors"), "label", "value", "n_folds"
    )


def metric_curves(sweep: DataFrame) -> DataFrame:
    """One row per (metric, neighbors): series maps each scored label to its value."""
    return sweep.groupBy("metric", "neighbors").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "value")))).alias("series")
    )
