"""Document jobs: letter-frequency features and neighbour classifiers of language, quality and toxicity.

The six features are the shares of the characters a, e, i, o, u and h (exact
lower-case code points) in the whole text; length counts code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tuning
from ..operators.neighbors import DISTANCES
from ..session import written
from .common import REPORT_COLUMNS, Holdout, cross_validation, holdout, public_report, read_table

LETTERS = ("a", "e", "i", "o", "u", "h")
DIMS = len(LETTERS)
K = 5


def letter_features(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the ``keep`` columns and features = count of each letter / number of characters, for non-empty texts."""
    text = F.col(text_col)
    n = F.length(text).cast("double")
    shares = [((F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("double") / n) for ch in LETTERS]
    return docs.where(text.isNotNull() & (F.length(text) > 0)).select("doc_id", *keep, F.array(*shares).alias("features"))


def document_letter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six letter-frequency features per document."""
    return letter_features(read_table(spark, data_dir, "documents"))


def _language_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").where(F.col("lang").isNotNull())
    rows = letter_features(docs, keep=["lang"]).select(F.col("doc_id").alias("id"), "features", F.col("lang").alias("label"))
    return written(rows, "language-letters")


def language_run(spark: SparkSession, data_dir: str, **search) -> Holdout:
    """The hold-out experiment on languages; ``search`` may name another ``distance``."""
    return holdout(_language_rows(spark, data_dir), DIMS, k=K, **search)


def document_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out 5-NN prediction of the language, scored per language."""
    return public_report(language_run(spark, data_dir).report)


def document_language_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language report under Euclidean, Manhattan and cosine distance, to see which tells languages apart best."""
    rows = _language_rows(spark, data_dir)
    reports = [holdout(rows, DIMS, k=K, distance=d).report.select(F.lit(d).alias("distance"), *REPORT_COLUMNS) for d in DISTANCES]
    return reduce(DataFrame.unionByName, reports)


def document_language_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold recall, precision and f1 per language for k = 1..10."""
    return tuning.k_sweep(_language_rows(spark, data_dir), DIMS)


def document_language_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean recall, precision and f1 per language at k = 5."""
    return cross_validation(_language_rows(spark, data_dir), DIMS, K)


def _label_rows(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(F.col(column).isNotNull())
    feats = letter_features(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    rows = feats.join(labels.select("doc_id", column), on="doc_id").select(
        F.col("doc_id").alias("id"), "features", F.col(column).cast("int").alias("label")
    )
    return written(rows, f"{column}-letters")


def label_run(spark: SparkSession, data_dir: str, column: str) -> Holdout:
    """The hold-out experiment on one of the 0/1 labels of documents, ``quality`` or ``toxic``."""
    return holdout(_label_rows(spark, data_dir, column), DIMS, k=K)


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out 5-NN prediction of the 0/1 quality label, scored per class."""
    return public_report(label_run(spark, data_dir, "quality").report)


def document_toxic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out 5-NN prediction of the 0/1 toxic label, scored per class."""
    return public_report(label_run(spark, data_dir, "toxic").report)
