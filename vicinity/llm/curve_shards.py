"""Sharding along a Hilbert curve through several metadata columns, so that readers can skip files on any of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .scratch import Scratch

BITS = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of cell coordinates, each below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << bits - 1
    while bit > 1:
        low = bit - 1
        for axis in range(len(x)):
            flip = (x[axis] & bit) != 0
            swapped = (x[0] ^ x[axis]) & low
            x[0] ^= np.where(flip, low, swapped)
            x[axis] ^= np.where(flip, 0, swapped)
        bit >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn, bit = np.zeros(x.shape[1], np.int64), 1 << bits - 1
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    index = np.zeros(x.shape[1], np.int64)
    for b in reversed(range(bits)):
        for axis in x:
            index = index << 1 | (axis >> b & 1)
    return index


def ordered_number(df: DataFrame, name: str) -> Column:
    """A number that orders a column as its values do: of a string, its first six bytes; null comes first."""
    column = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, StringType):
        column = F.conv(F.hex(F.rpad(F.substring(column.cast("binary"), 1, 6), 6, F.lit(b"\x00"))), 16, 10)
    return F.coalesce(column.cast("double"), F.lit(-1.0))


def write_curve_table(docs: DataFrame, dimensions: list[str], path: str) -> DataFrame:
    """Write ``docs`` as Parquet files that are runs of the curve through ``dimensions``, and read them back.

    Each dimension is cut into 256 cells of about equal numbers of rows. Beside the
    columns of ``docs``, in struct ``row``, the table has the curve ``index``, a
    checksum ``crc`` of the text, and ``part`` and ``place``, the file and the row in it.
    Rows with one index are ordered by checksum and id, so equal texts lie together
    and a single value of very many rows is still dealt over several files.
    """
    numbers = [ordered_number(docs, d) for d in dimensions]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = docs.agg(*[F.percentile_approx(n, shares, 10000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    cuts = [np.unique(np.array(c if c is not None else [], float)) for c in cuts]

    @F.pandas_udf("long")
    def index(cells):
        columns = cells.to_numpy().T
        return type(cells.iloc[:, 0])(hilbert_index(np.stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, columns, strict=True)], axis=1), BITS))

    cells = F.struct(*[n.alias(f"c{i}") for i, n in enumerate(numbers)])
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = docs.select(F.struct("*").alias("row"), index(cells).alias("index"), crc.alias("crc"))
    order = ["index", "crc", "row.doc_id"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    numbered.write.parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path)


def shard_by_curve(docs: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Put all rows into ``shards`` runs of the curve, whose row counts differ by one at most.

    Takes ``doc_id``, ``text`` and the ``dimensions``, strings or numbers. Returns all rows
    as struct ``row`` with ``index``, ``crc``, ``shard`` and ``slot``, the place in the
    shard from 0. Null values come first on their dimension. Repeated rows each have
    their slot. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "curve")
    table = write_curve_table(docs, dimensions, f"{scratch.path}/table")
    counts = {r["part"]: r["count"] for r in table.groupBy("part").count().collect()}
    before, total = {}, 0
    for part in sorted(counts):
        before[part], total = total, total + counts[part]
    if not total:
        return table.select("row", "index", "crc", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    starts = [-(-total * s // shards) for s in range(shards)]
    offsets = F.lit([before.get(p, 0) for p in range(max(counts) + 1)])
    position = (F.get(offsets, F.col("part")) + F.col("place")).cast("long")
    numbered = table.select("row", "index", "crc", position.alias("position"))
    shard = F.expr(f"(position * {shards}) div {total}")
    return numbered.select("row", "index", "crc", shard.cast("int").alias("shard"), "position").select(
        "row", "index", "crc", "shard", (F.col("position") - F.get(F.lit(starts), F.col("shard"))).cast("long").alias("slot")
    )
