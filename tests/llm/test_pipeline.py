"""The corpus pipeline from raw rows to packed ids, and verdicts sent to rows. All texts here are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vicinity.llm.places import join_notes, with_places
from vicinity.llm.scratch import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, file string, at int"


def test_notes_reach_their_rows_in_many_files(spark):
    scratch = Scratch(spark, "test-places")
    table = spark.range(5000).select("id", (F.col("id") % 7).alias("at"), F.lit("x").alias("row"), F.lit(None).alias("file").cast("string"))
    table = scratch.keep(table.repartition(7), "table")
    placed = with_places(table, scratch)
    chosen = placed.where("row.id % 3 = 0 or row.id < 100").select("file", "at", (F.col("row.id") * 2).alias("twice"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = join_notes(placed, chosen, scratch).select("row.*", "twice").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r["id"], r["at"], r["twice"]) for r in got) == [(i, i % 7, 2 * i) for i in range(5000) if i % 3 == 0 or i < 100]
    assert join_notes(placed, chosen.where("false"), scratch, "none").count() == 0
    made = with_places(spark.range(20).select("id", F.lit(1).alias("b")), scratch)
    assert join_notes(made, made.where("row.id = 4").select("file", "at"), scratch, "one").select("row.id").collect() == [(4,)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    item = prose(40)
    texts = [prose(rng.randint(60, 300)) for _ in range(30)]
    near = texts[1].split()
    near[50] = "other"
    texts += [texts[0], " ".join(near), f"{prose(60)} {item} {prose(60)}", f"{prose(80)} Write to ann@example.org today. {prose(20)}", prose(9000)]
    rows = [(i, t, "en", "web", len(t), "x", "y", i) for i, t in enumerate(texts)]
    odd = [(100, None, None, None, None, None, None, None), (101, "", "en", "web", 0, "", "", 1), (102, "$ # % & * | < >" * 20, "en", "web", 9, "", "", 1), (None, prose(90), "en", "web", 9, "", "", 1), rows[3]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, *odd], DOCS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_acts_and_keeps_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch, seen = Scratch(spark, "test-pipeline"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name)
        seen[name] = docs
        assert name == "packing" or docs.columns == DOCS.replace(" string", "").replace(" long", "").replace(" int", "").split(", ")
    ids = {name: sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in d.select("doc_id").collect()) for name, d in seen.items()}
    clean = [-1, *range(30), 30, 31, 32, 33, 34]
    assert ids["quality"] == sorted([*clean, 3])
    assert ids["near_duplicates"] == [i for i in clean if i not in (30, 31)]
    assert ids["decontamination"] == [i for i in clean if i not in (30, 31, 32)]
    redacted = {r["doc_id"]: r["text"] for r in seen["personal_data"].collect()}
    assert "ann@example.org" not in redacted[33] and len(redacted) == len(clean) - 3
    packed = seen["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert all(r["n"] <= 2048 for r in packed) and set(ids["packing"]) == set(ids["decontamination"])


def test_an_empty_table_passes_through(spark, folder, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
