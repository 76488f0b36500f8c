"""Whether the neighbour vote finds a pattern at all: each hold-out run against a constant guess."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Holdout
from .customers import segment_run
from .documents import label_run, language_run
from .embeddings import embeddings_run
from .funding import export_lines, main_holdout
from .specimens import specimen_run


def against_commonest_label(run: Holdout) -> DataFrame:
    """One row: the run's accuracy, and that of always guessing the commonest training label.

    A tie between labels goes to the smallest, as in the vote.
    """
    labels = run.train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    guess = labels.agg(F.min(F.struct(-F.col("n"), "label"))["label"]).first()[0]
    scored = run.predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("label") == F.col("prediction")).alias("right"),
        F.count_if(F.col("label") == F.lit(guess)).alias("guessed"),
    )

    def share(count: str):
        return F.coalesce(F.try_divide(F.col(count), F.col("n_test")), F.lit(0.0))

    return scored.select(
        "n_test",
        share("right").alias("accuracy"),
        F.lit(str(guess)).alias("baseline_label"),
        share("guessed").alias("baseline_accuracy"),
        (F.col("right") > F.col("guessed")).alias("beats_baseline"),
    )


def holdout_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hold-out report's accuracy next to that of the commonest training label."""
    runs = {
        "funding_holdout_report": main_holdout(export_lines(spark, data_dir)),
        "specimen_holdout_report": specimen_run(spark, data_dir),
        "document_language_report": language_run(spark, data_dir),
        "document_quality_report": label_run(spark, data_dir, "quality"),
        "document_toxic_report": label_run(spark, data_dir, "toxic"),
        "embeddings_holdout_report": embeddings_run(spark, data_dir),
        "customer_segment_report": segment_run(spark, data_dir),
    }
    return reduce(DataFrame.unionByName, (against_commonest_label(run).select(F.lit(name).alias("report"), "*") for name, run in runs.items()))
