"""K-fold assignment: contiguous folds in id order, and inclusive raw-id ranges for the legacy scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import dense_positions


def assign_folds(df: DataFrame, folds: int, id_col: str = "id", fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` = floor(folds * p / n), p being the row's 0-based position in id order.

    Folds are disjoint, cover every row, differ in size by at most one, and lower
    ids fall in lower folds. Positions come from :func:`dense_positions`, so no
    step runs in a single task.
    """
    if folds < 1:
        raise ValueError("folds must be at least 1")
    n = df.count()
    if n == 0:
        return df.withColumn(fold_col, F.lit(0).cast("int")).limit(0)
    pos = dense_positions(df, [id_col], name="_p")
    return pos.withColumn(
        fold_col, F.floor(F.col("_p") * F.lit(int(folds)) / F.lit(int(n))).cast("int")
    ).drop("_p")


def inclusive_range_folds(df: DataFrame, folds: int, id_col: str = "id", fold_col: str = "fold") -> DataFrame:
    """(fold, row) memberships of the inclusive id ranges w*i <= id <= w*(i+1), w = floor(n / folds).

    This is the fold rule of the legacy scoring, applied to raw ids: rows on a
    boundary are tested in two folds, rows above folds*w in none, and a fold may be
    empty. Each row is matched against the ``folds`` ranges by an expression, so
    the step is a narrow explode.
    """
    if folds < 1:
        raise ValueError("folds must be at least 1")
    n = df.count()
    w = n // folds
    member = F.filter(
        F.sequence(F.lit(0), F.lit(folds - 1)),
        lambda i: (F.col(id_col) >= i * F.lit(w)) & (F.col(id_col) <= (i + 1) * F.lit(w)),
    )
    return df.withColumn(fold_col, F.explode(member))


def fold_training_rows(
    rows: DataFrame, folds: int, test_folds: DataFrame | None = None, id_col: str = "id", fold_col: str = "fold"
) -> DataFrame:
    """Each row once for every fold it trains: the folds other than its own test folds.

    ``rows`` carries ``fold`` (one test fold per row) when ``test_folds`` is None;
    otherwise ``test_folds`` holds the (fold, id) test memberships and ``rows`` has
    no fold column. The result has one row per (fold, training row).
    """
    all_folds = F.sequence(F.lit(0), F.lit(folds - 1))
    if test_folds is None:
        own = F.col(fold_col)
        trains = F.filter(all_folds, lambda i: i != own)
        return rows.withColumn(fold_col, F.explode(trains))
    tested = test_folds.groupBy(id_col).agg(F.collect_set(fold_col).alias("_tested"))
    joined = rows.join(tested, on=id_col, how="left")
    trains = F.filter(
        all_folds, lambda i: F.coalesce(~F.array_contains(F.col("_tested"), i), F.lit(True))
    )
    return joined.withColumn(fold_col, F.explode(trains)).drop("_tested")
