"""What the company load keeps in memory, and how it deals out rows. All lines here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from vicinity.plans.funding import load_companies


def test_lines_and_fields_are_not_kept_in_memory(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([("a.csv", 0, "x,y"), ("a.csv", 1, ",".join(["1"] * 38))], "file_name string, line_no int, line string")
    kept, persist = [], type(lines).persist
    monkeypatch.setattr(type(lines), "persist", lambda df, *level: (kept.append(df.columns), persist(df, *level))[1])
    assert [r["id"] for r in load_companies(spark, lines, str(tmp_path)).collect()] == [1]
    assert kept and not {"line", "fields"} & set(kept[0])


def test_lines_read_in_one_part_are_loaded_by_many_tasks(spark, tmp_path):
    line = F.concat_ws(",", F.lit("a"), F.lit("name"), *[F.lit("1")] * 36)
    lines = spark.range(20_000).coalesce(1).select(F.lit("a.csv").alias("file_name"), F.col("id").cast("int").alias("line_no"), line.alias("line"))
    companies = load_companies(spark, lines, str(tmp_path))
    parts = [r["count"] for r in companies.groupBy(F.input_file_name()).count().collect()]
    assert sum(parts) == 20_000 and max(parts) <= 10_000
