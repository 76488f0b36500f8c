"""Counting new, repeated and late lines of a stream, whatever the micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest

from vicinity.streaming.arrivals import ARRIVAL_SCHEMA, read_delivery_stream
from vicinity.streaming.deliveries import BLOCK_LINES, COUNTS, delivery_days, read_delivery_log, start_delivery_log

START = dt.datetime(2015, 1, 5, 23, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("batch", [3, 20])
def test_counts_do_not_depend_on_the_batches(spark, tmp_path, batch):
    # Made-up deliveries: (minutes after the start, file, line).
    rows = [(0, "a", 0), (0, "a", 0), (5, "a", 1), (60, "a", 2), (61, "a", 3), (62, "a", 1), (70, "b", BLOCK_LINES + 1), (200, "b", 1), (1500, "a", BLOCK_LINES * 2), (1500, "b", 1)]
    for at in range(0, len(rows), batch):
        made = [(START + dt.timedelta(minutes=m), f, n, "x") for m, f, n in rows[at : at + batch]]
        spark.createDataFrame(made, ARRIVAL_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        new = read_delivery_stream(spark, f"{tmp_path}/in", files_per_batch=None)
        start_delivery_log(new, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    log = read_delivery_log(spark, f"{tmp_path}/out")
    assert log.select("batch_id").distinct().count() == -(-len(rows) // batch)
    days = {r["day"].day: tuple(r[c] for c in COUNTS) for r in delivery_days(log).collect()}
    assert days == {5: (3, 2, 1, 0), 6: (5, 4, 1, 2), 7: (2, 1, 1, 1)}
