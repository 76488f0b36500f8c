"""Dense 0-based positions of rows in a total order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_positions(df: DataFrame, order_cols: list[str], name: str = "pos") -> DataFrame:
    """Add ``name`` = the number of rows before each row in the order of ``order_cols``.

    The rows are range-partitioned and sorted on the order columns, so even a key
    range holding a large share of the rows is spread over many tasks. The sorted
    result is checkpointed to the session's checkpoint folder, which fixes each
    row's partition and place, then each partition's row count gives its offset
    (one small aggregate over as many rows as there are partitions). The order
    columns must identify a row.
    """
    spark = df.sparkSession
    from ..session import workspace

    workspace(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), on="_pid", how="inner")
        .withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
