"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_scan(table: DataFrame) -> DataFrame:
    """Spread a table read as few partitions over the cluster's cores before per-row heavy work.

    ``table`` is a table just read: counting the partitions of a scan runs no job,
    while behind a join or an aggregate it would run those. Tables that arrive in
    many partitions are left as they are. Spark sizes the new ones by the rows' bytes, so a
    table that is large but well compressed gets more of them, not larger ones.
    """
    target = table.sparkSession.sparkContext.defaultParallelism
    return table.hint("rebalance") if table.rdd.getNumPartitions() < target else table
