"""Tables just read are dealt out by their size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from vicinity.operators.layout import spread_scan


def test_a_large_table_in_one_file_gets_more_parts_than_cores(spark, tmp_path):
    spark.range(0, 40_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(f"{tmp_path}/rows")
    # With parts this small, the table counts as large.
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {name: spark.conf.get(name) for name in sizes}

    def count(batches):
        yield pa.RecordBatch.from_arrays([pa.array([sum(b.num_rows for b in batches)])], names=["n"])

    try:
        for name in sizes:
            spark.conf.set(name, "100KB")
        parts = [r["n"] for r in spread_scan(spark.read.parquet(f"{tmp_path}/rows")).mapInArrow(count, "n long").collect()]
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert sum(parts) == 40_000 and len([n for n in parts if n]) > spark.sparkContext.defaultParallelism
