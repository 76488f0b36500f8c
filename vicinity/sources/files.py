"""Plain text export files, with the exact place of every line however the files are cut for reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files in ``folder``: file_name, line_no, id, line.

    ``line_no`` is the line's 0-based position in its file, and ``id`` its position
    among the lines of all files in binary order of their names. A line ends at a
    line feed, a carriage return or both; an empty file has none.

    Spark cuts large files into blocks that different tasks read. Each block's lines
    are counted first, without keeping their text; the counts of the blocks before
    it, one row a block, then give a line its number. Lines are never shuffled, and
    moving the cuts changes no number.
    """
    place = [F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_start")]
    # Lines of a block are read one after another by one task, so this id counts them up.
    lines = spark.read.text(folder).select(*place, F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.orderBy("file_name", "_start").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name",
        "_start",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_all"),
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_own"),
    )
    in_block = F.col("_at") - F.col("_first")
    numbered = lines.join(F.broadcast(offsets), ["file_name", "_start"])
    return numbered.select("file_name", (F.col("_own") + in_block).cast("int").alias("line_no"), (F.col("_all") + in_block).alias("id"), "line")
