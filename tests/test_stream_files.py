"""How many files the stream ingest writes. All deliveries here are made up."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from vicinity.streaming.arrivals import ARRIVAL_SCHEMA, ArrivalIngest, read_quarantine


def test_a_batch_of_many_source_files_writes_few_files(spark, tmp_path):
    rows = [(datetime(2024, 1, 1), f"feed{i:03d}", 0, "too,short") for i in range(60)]
    ingest = ArrivalIngest(str(tmp_path))
    for batch in (0, 1):
        ingest(spark.createDataFrame(rows[: 40 + 20 * batch], ARRIVAL_SCHEMA), batch)
    assert sorted(r["source_file"] for r in read_quarantine(spark, str(tmp_path)).collect()) == [r[1] for r in rows]
    assert len(list(Path(ingest.quarantine_path).rglob("*.parquet"))) <= 2 * 8
