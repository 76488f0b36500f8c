"""Embedding-vector jobs: the integer label of a vector by exact 5-nearest-neighbour votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tuning
from .common import Holdout, checked_vectors, holdout, public_report, read_table

K = 5


def vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Labelled vectors with finite elements as doubles: (id, features, label), and their length."""
    e = read_table(spark, data_dir, "embeddings").where(F.col("label").isNotNull())
    rows = e.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: x.cast("double")).alias("features"),
        F.col("label").cast("int").alias("label"),
    )
    return checked_vectors(rows)


def embeddings_run(spark: SparkSession, data_dir: str) -> Holdout:
    """The hold-out experiment on the embedding vectors."""
    rows, dims = vectors(spark, data_dir)
    return holdout(rows, dims, k=K)


def embeddings_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer label: support, precision, recall, f1, accuracy of the hold-out vote."""
    return public_report(embeddings_run(spark, data_dir).report)


def embeddings_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label of every held-out vector next to its true label."""
    return embeddings_run(spark, data_dir).predictions.select("id", "label", "prediction")


def embeddings_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training vectors of every held-out vector, ranked."""
    return embeddings_run(spark, data_dir).neighbors


def embeddings_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold recall, precision and f1 per label for k = 1..10."""
    rows, dims = vectors(spark, data_dir)
    return tuning.k_sweep(rows, dims)
