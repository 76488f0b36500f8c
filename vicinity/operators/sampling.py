"""Repeatable Bernoulli sampling and train/test splitting by a seeded hash of the row id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_col: str = "id") -> DataFrame:
    """Keep each row independently when u(id, seed) < fraction.

    The decision is a filter on a per-row hash, so it runs inside the scan stage,
    needs no shuffle and never depends on partitioning or order.
    """
    return df.where(unit_hash(id_col, seed) < F.lit(float(fraction)))


def bernoulli_sample_unseeded(df: DataFrame, fraction: float) -> DataFrame:
    """Keep each row with probability ``fraction`` from Spark's own generator, without a fixed seed.

    Two runs may keep different rows; use :func:`bernoulli_sample` for a repeatable sample.
    """
    return df.sample(withReplacement=False, fraction=float(fraction))


def train_test_split(
    df: DataFrame, train_fraction: float, seed: int, id_col: str = "id", split_col: str = "split"
) -> DataFrame:
    """Tag each row 'train' when u(id, seed) < train_fraction, else 'test'; unstratified."""
    u = unit_hash(id_col, seed)
    return df.withColumn(
        split_col, F.when(u < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split_unseeded(df: DataFrame, train_fraction: float, split_col: str = "split") -> DataFrame:
    """Tag each row 'train' with probability ``train_fraction`` from an unseeded generator.

    The draw is one column of one plan, so the test rows are exactly the rows not
    drawn for training.
    """
    return df.withColumn(
        split_col,
        F.when(F.rand() < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test")),
    )


def holdout_complement(df: DataFrame, train: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose id is not among the ids of ``train``: an anti join on the id."""
    return df.join(train.select(id_col), on=id_col, how="left_anti")
