"""Removal of repeated byte strings against plain search. All texts here are made up."""

from __future__ import annotations

import collections
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from vicinity.llm import repeated_bytes
from vicinity.llm.repeated_bytes import find_runs, remove_repeated_bytes


def _plain(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for i, d in enumerate(data):
        gone = bytearray(len(d) + 1)
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        left = bytes(b for b, g in zip(d, gone) if not g)
        out.append((i, len(d), len(d) - len(left), sum(gone[n] and not gone[n - 1] if n else gone[0] for n in range(len(d))), left))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(n) for n in (30, 45, 60, 120, 400)]
    made = [f"{prose(rng.randint(0, 60))} {rng.choice(shared)}{rng.choice(['', ' ', prose(3)])}{rng.choice(shared)} {prose(rng.randint(0, 50))}" for _ in range(40)]
    edited = shared[4].split()
    for at in range(20, 400, 37):
        edited[at] = "edit"
    short = shared[3].encode()
    exact = [short[:n].decode(errors="ignore") for n in (199, 200, 201, 202)]
    odd = [None, "", "a", "a" * 150, "a" * 200, "b" * 201, "c" * 260, "xyz" * 400, ("d" * 199 + "e") * 2, made[0], made[0], shared[2]]
    return [*made, " ".join(edited), *exact, *odd, prose(3000)]


@pytest.mark.parametrize("most", [20_000, 2])
def test_removal_equals_plain_search(spark, texts, most, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MOST_STRETCHES", most)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, at int").repartition(4)
    got = sorted(tuple(r[:4]) + (bytes(r["kept"]),) for r in remove_repeated_bytes(docs).collect())
    want = _plain(texts, 200)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert got == want
    assert sum(w[2] > 0 for w in want) > 30


def test_empty_and_short_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "short")], "doc_id long, text string")
    assert {tuple(r)[:4] for r in remove_repeated_bytes(docs).collect()} == {(None, 0, 0, 0), (1, 5, 0, 0)}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_memory_for_names_does_not_grow_with_the_batch():
    data = np.random.default_rng(4).integers(97, 123, (800, 5000), dtype=np.uint8)
    texts = [row.tobytes().decode() for row in data]
    rows = pa.StructArray.from_arrays([pa.array(range(800)), pa.array(texts)], names=["doc_id", "text"])
    batch = pa.RecordBatch.from_arrays([rows, pa.array(np.zeros(800, np.int64)), pa.array(np.arange(800))], names=["row", "file", "at"])
    tracemalloc.start()
    starts = sum(pc.sum(found["starts"]).as_py() for found in find_runs(200)([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert starts == 800 * 4801
    assert most < 120_000_000
