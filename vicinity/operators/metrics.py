"""Scoring predictions: alignment with the truth, confusion counts and per-class metrics.

All metrics come from one confusion-count aggregate per group (label x prediction
cells), so the per-class report is a handful of tiny aggregates whatever the
number of scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..session import new_run_dir


class UnmatchedPredictionError(ValueError):
    """A prediction without exactly one truth row, or a truth row without a prediction."""


def align_predictions(
    predictions: DataFrame, truth: DataFrame, id_col: str = "id", label_col: str = "label", strict: bool = True
) -> DataFrame:
    """Pair each prediction with its true label by id.

    With ``strict`` the job fails when an id is on one side only or appears twice
    on either side. The pairs are written once, and the bad ones counted meanwhile,
    so predictions that take a search to compute are computed once; the result is
    the written table. Without it the result is a lazy inner join.
    """
    p = predictions.select(F.col(id_col).alias("id"), "prediction")
    t = truth.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    if strict:
        return _aligned(p, t)
    return p.join(t, on="id", how="inner").select(
        "id", "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct")
    )


def _aligned(p: DataFrame, t: DataFrame) -> DataFrame:
    """The written pairs of predictions (id, prediction) and truth (id, label), checked to match one to one."""
    both = p.select("id", "prediction", F.lit(None).cast(t.schema["label"].dataType).alias("label"), F.lit(1).alias("_p"))
    both = both.union(t.select("id", F.lit(None).cast(p.schema["prediction"].dataType), "label", F.lit(0)))
    found = both.groupBy("id").agg(F.max("label").alias("label"), F.max("prediction").alias("prediction"), F.sum("_p").alias("_np"), F.count(F.lit(1)).alias("_n"))
    bad = (F.col("_np") != 1) | (F.col("_n") != 2)
    seen = Observation()
    folder = new_run_dir(p.sparkSession, "aligned")
    found.observe(seen, F.count_if(bad).alias("bad")).write.parquet(folder)
    written = p.sparkSession.read.schema(found.schema).parquet(folder)
    if seen.get["bad"]:
        ids = ", ".join(str(r["id"]) for r in written.where(bad).select("id").limit(5).collect())
        raise UnmatchedPredictionError(f"ids without exactly one prediction and one truth row: {ids}")
    return written.select("id", "label", "prediction", (F.col("label") == F.col("prediction")).alias("correct"))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per occurring (label, prediction) pair: ``by`` columns, label, prediction, n."""
    return scored.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_report(scored: DataFrame, by: Sequence[str] = (), undefined_f1: float = 0.0, f1_form: str = "counts") -> DataFrame:
    """One row per group and true label: support, tp, precision, recall, f1 and the group's accuracy.

    Only true labels get a row; a label that is only predicted contributes to the
    precision denominator of nothing. precision = tp / rows predicted as the label
    (0 if none), recall = tp / support, f1 = 2 tp / (predicted + support) (0 if
    tp = 0) or, with ``f1_form="ratio"``, 2PR / (P + R) with ``undefined_f1`` when
    P + R = 0. accuracy = correct rows / rows of the group, on every row.
    """
    by = list(by)
    conf = confusion_counts(scored, by)
    hit = F.col("label") == F.col("prediction")
    actual = conf.groupBy(*by, "label").agg(
        F.sum("n").alias("support"), F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0))).alias("tp")
    )
    predicted = conf.groupBy(*by, F.col("prediction").alias("label")).agg(F.sum("n").alias("n_predicted"))
    rep = actual.join(predicted, on=[*by, "label"], how="left").withColumn(
        "n_predicted", F.coalesce(F.col("n_predicted"), F.lit(0)).cast("long")
    )
    tp = F.col("tp").cast("double")
    precision = F.coalesce(F.try_divide(tp, F.col("n_predicted").cast("double")), F.lit(0.0))
    recall = tp / F.col("support").cast("double")
    rep = rep.withColumn("precision", precision).withColumn("recall", recall)
    if f1_form == "counts":
        f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(
            F.lit(2.0) * tp / (F.col("n_predicted") + F.col("support")).cast("double")
        )
    elif f1_form == "ratio":
        p, r = F.col("precision"), F.col("recall")
        f1 = F.when(p + r == 0, F.lit(float(undefined_f1))).otherwise(F.lit(2.0) * p * r / (p + r))
    else:
        raise ValueError(f"unknown f1 form {f1_form!r}")
    grp = Window.partitionBy(*by)
    acc = F.sum("tp").over(grp).cast("double") / F.sum("support").over(grp).cast("double")
    return rep.select(
        *by,
        "label",
        F.col("support").cast("long").alias("support"),
        F.col("tp").cast("long").alias("tp"),
        F.col("n_predicted"),
        "precision",
        "recall",
        f1.alias("f1"),
        acc.alias("accuracy"),
    )


def accuracy_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: n_test, n_correct and accuracy = n_correct / n_test (0.0 for no rows)."""
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    )
    return agg.select(
        *by,
        F.col("n_test").cast("long"),
        F.col("n_correct").cast("long"),
        F.coalesce(F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")), F.lit(0.0)).alias(
            "accuracy"
        ),
    )
