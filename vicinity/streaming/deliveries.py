"""How many export lines arrive for the first time, again or late, counted while they arrive.

Deliveries must arrive in order of ``arrived_at``. Spark keeps one bit for each line
seen so far as streaming state, in blocks of lines, so a file with very many lines
spreads over many tasks. What a micro-batch counted is written under its batch id, so
that a batch run again after a failure replaces its own counts; a restarted query goes on
from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_LINES = 65_536
DAY = 86_400_000_000
LATE_AFTER = 3_600_000_000
COUNTS = ("n_deliveries", "n_new", "n_repeated", "n_late")
COUNTED = "source_file string, at long, n_deliveries long, n_new long"
FIRSTS = "source_file string, first_at long, batch_id long"
LOG = f"day date, {', '.join(f'{c} long' for c in COUNTS)}, batch_id long"


def count_new_lines(deliveries: DataFrame) -> DataFrame:
    """Per micro-batch: the deliveries of each file and day, and its new lines by the time they first came.

    Both kinds of counts are rows of ``source_file``, ``at`` (microseconds; for
    deliveries the start of the day), ``n_deliveries`` and ``n_new``.
    """

    def count(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        never = np.iinfo(np.int64).max
        first, days = np.full(BLOCK_LINES, never), pd.Series(dtype="int64")
        for frame in frames:
            at = frame["at"].to_numpy()
            np.minimum.at(first, frame["line_no"].to_numpy() % BLOCK_LINES, at)
            days = days.add(pd.Series(at // DAY * DAY).value_counts(), fill_value=0)
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool) if state.exists else np.zeros(BLOCK_LINES, bool)
        times, new = np.unique(first[(first != never) & ~seen], return_counts=True)
        state.update((np.packbits(seen | (first != never)).tobytes(),))
        yield pd.DataFrame({"source_file": key[0], "at": days.index.astype("int64"), "n_deliveries": days.to_numpy("int64"), "n_new": 0})
        yield pd.DataFrame({"source_file": key[0], "at": times, "n_deliveries": 0, "n_new": new})

    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    lines = deliveries.select("source_file", block, "line_no", F.unix_micros("arrived_at").alias("at"))
    return lines.groupBy("source_file", "block").applyInPandasWithState(count, COUNTED, "seen binary", "append", GroupStateTimeout.NoTimeout)


class DeliveryLog:
    """Writes the four counts of each micro-batch and day, and when each file was first seen, under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, counted: DataFrame, batch_id: int) -> None:
        spark = counted.sparkSession

        def kept(df: DataFrame, name: str) -> DataFrame:
            path = f"{self.out_dir}/{name}/batch_id={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        counted = kept(counted, "counted")
        known = spark.createDataFrame([], FIRSTS)
        if batch_id:
            known = spark.read.schema(FIRSTS).parquet(f"{self.out_dir}/files").where(F.col("batch_id") < batch_id)
        firsts = counted.where("n_new > 0").groupBy("source_file").agg(F.min("at").alias("first_at"))
        firsts = kept(firsts.join(known, "source_file", "left_anti"), "files").unionByName(known.drop("batch_id"))
        late = F.col("at") > F.col("first_at") + LATE_AFTER
        sums = [F.sum("n_deliveries"), F.sum("n_new"), F.sum(F.col("n_deliveries") - F.col("n_new")), F.sum(F.when(late, F.col("n_new")).otherwise(0))]
        day = F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int")).alias("day")
        kept(counted.join(firsts, "source_file").groupBy(day).agg(*[s.alias(c) for s, c in zip(sums, COUNTS, strict=True)]), "log")


def start_delivery_log(deliveries: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Count all deliveries that are there by now, going on from the checkpoint."""
    writer = count_new_lines(deliveries).writeStream.foreachBatch(DeliveryLog(out_dir)).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def read_delivery_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of every micro-batch and day: day, n_deliveries, n_new, n_repeated, n_late, batch_id."""
    return spark.read.schema(LOG).parquet(f"{out_dir.rstrip('/')}/log")


def delivery_days(log: DataFrame) -> DataFrame:
    """The four counts of each day over all micro-batches."""
    return log.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS])
