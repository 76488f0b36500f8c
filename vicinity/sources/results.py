"""Result files: CSV tables with a header that read back exactly, and metric curve files.

CSV is written with doubled quotes as the escape, white space kept, empty
strings quoted and a null marker that cannot occur in text, so names with
commas, quotes, padding or non-ASCII characters and empty labels read back
unchanged. Doubles are written in their shortest round-trip form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ..functions.text import csv_split

_NULL_MARK = "\u0000"
_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": _NULL_MARK,
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "emptyValue": '""'}


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_WRITE).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_csv_table` with a declared schema."""
    return spark.read.schema(schema).options(**_COMMON).option("mode", "FAILFAST").csv(path)


def write_curve_files(sweep: DataFrame, folder: str, metrics: Sequence[str] = ("recall", "precision", "f1")) -> list:
    """Write one CSV per metric: neighbors, then one column per label in ascending order.

    A curve has one row per neighbour count and one column per label, so it is
    written as a single file. Empty cells mark labels without a value. Returns
    the labels, in column order.
    """
    labels = sorted({r["label"] for r in sweep.select("label").distinct().collect()})
    for metric in metrics:
        part = sweep.where(F.col("metric") == metric)
        cols = [
            F.first(F.when(F.col("label") == F.lit(lab), F.col("value")), ignorenulls=True).alias(f"_c{i}")
            for i, lab in enumerate(labels)
        ]
        wide = part.groupBy("neighbors").agg(*cols).orderBy("neighbors")
        renamed = wide.select(
            F.col("neighbors").cast("int").alias("neighbors"),
            *[F.col(f"_c{i}").alias(str(lab)) for i, lab in enumerate(labels)],
        )
        renamed.coalesce(1).write.mode("errorifexists").options(**{**_COMMON, "nullValue": ""}).csv(f"{folder}/{metric}")
    return labels


def read_curve_files(
    spark: SparkSession, folder: str, metrics: Sequence[str] = ("recall", "precision", "f1")
) -> DataFrame:
    """Read curve files back in long form: metric, neighbors, label, value (empty cells dropped).

    Labels come from each file's header line, parsed with the same quote rules;
    values are read with a declared schema.
    """
    parts = []
    for metric in metrics:
        path = f"{folder}/{metric}"
        header = spark.read.text(path).limit(1).select(csv_split("value").alias("h")).first()["h"]
        labels = header[1:]
        schema = StructType(
            [StructField("neighbors", IntegerType())] + [StructField(f"_c{i}", DoubleType()) for i in range(len(labels))]
        )
        wide = spark.read.schema(schema).options(**{**_COMMON, "nullValue": ""}).csv(path)
        if not labels:
            continue
        cells = F.array(
            *[F.struct(F.lit(lab).alias("label"), F.col(f"_c{i}").alias("value")) for i, lab in enumerate(labels)]
        )
        long = wide.select(F.lit(metric).alias("metric"), "neighbors", F.explode(cells).alias("_c")).select(
            "metric", "neighbors", F.col("_c.label").alias("label"), F.col("_c.value").alias("value")
        )
        parts.append(long.where(F.col("value").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
