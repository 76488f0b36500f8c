"""The hold-out experiment shared by every dataset, plus table helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import tuning
from ..operators.metrics import class_report
from ..operators.neighbors import DistanceFn, majority_vote, nearest_neighbors
from ..operators.sampling import train_test_split
from ..operators.scaling import apply_minmax, fit_minmax, fitted_row

REPORT_COLUMNS = ("label", "support", "precision", "recall", "f1", "accuracy")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class EmptyTrainingError(ValueError):
    """The training set of a run has no rows."""


@dataclass
class Holdout:
    """One hold-out run: split, scaling, neighbours, votes and scores, all lazy DataFrames."""

    split: DataFrame  # id, label, split, plus the input columns
    train: DataFrame  # id, features, label (scaled when scaling is on)
    test: DataFrame  # id, features, label (scaled likewise)
    stats: Row | None  # lo, hi, n_rows
    neighbors: DataFrame  # id, rank, neighbor_id, neighbor_label, distance
    votes: DataFrame  # id, prediction, votes
    predictions: DataFrame  # id, label, prediction
    report: DataFrame  # label, support, tp, n_predicted, precision, recall, f1, accuracy


def holdout(
    rows: DataFrame,
    dims: int,
    k: int = 5,
    train_fraction: float = 0.5,
    seed: int = 42,
    scale: bool = True,
    check_training: bool = True,
    distance: DistanceFn | str | None = None,
) -> Holdout:
    """Split ``rows`` (id, features, label) by u(id, seed), scale, classify the test rows and score them.

    Neighbours are ranked by ``distance``, Euclidean unless given.
    """
    split = train_test_split(rows, train_fraction, seed)
    train = split.where(F.col("split") == "train").select("id", "features", "label")
    test = split.where(F.col("split") == "test").select("id", "features", "label")
    stats = None
    if scale:
        stats = fitted_row(fit_minmax(train, dims))
        train, test = (apply_minmax(side, stats, dims) for side in (train, test))
    elif check_training and train.limit(1).count() == 0:
        raise EmptyTrainingError("the training set is empty")
    nn = nearest_neighbors(train, test.select("id", "features"), k, dims, distance=distance)
    votes = majority_vote(nn)
    predictions = votes.join(test.select("id", "label"), on="id", how="inner").select("id", "label", "prediction")
    report = class_report(predictions)
    return Holdout(split, train, test, stats, nn, votes, predictions, report)


def public_report(report: DataFrame) -> DataFrame:
    """The class report with the published columns."""
    return report.select(*REPORT_COLUMNS)


def checked_vectors(df: DataFrame, features_col: str = "features") -> tuple[DataFrame, int]:
    """Rows whose features are a non-null array of finite, non-null doubles, and the common length.

    Fails when the kept arrays differ in length. The length check is one aggregate.
    """
    f = F.col(features_col)
    ok = f.isNotNull() & F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    kept = df.where(ok)
    row = kept.agg(F.min(F.size(f)).alias("lo"), F.max(F.size(f)).alias("hi")).first()
    if row["lo"] is None:
        return kept, 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"feature arrays differ in length: {row['lo']} to {row['hi']}")
    return kept, int(row["lo"])


def cross_validation(rows: DataFrame, dims: int, k: int, folds: int = 5) -> DataFrame:
    """Fold means of recall, precision and f1 per label at ``k`` neighbours: metric, label, value, n_folds."""
    predictions = tuning.fold_predictions(tuning.make_folds(rows, folds), dims, [k])
    means = tuning.fold_mean(tuning.long_metrics(tuning.fold_scores(predictions)), by=("metric", "label"))
    return means.select("metric", "label", "value", "n_folds")
