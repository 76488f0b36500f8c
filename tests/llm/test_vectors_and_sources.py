"""Vector codes and source divergence against plain Python. All vectors and texts here are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pytest

from vicinity.llm import queries, source_divergence, vector_codes


def _vectors(n: int = 400) -> list[tuple]:
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(32)] for _ in range(9)]
    rows = [(i * 7 - 50, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)], rng.choice([0, 1, 2, None]), "x") for i in range(n)]
    odd = [(-99, None, 1, "x"), (-98, [0.5, None] * 16, 1, "x"), (-97, [float("nan")] * 32, 1, "x"), (-96, [float("-inf")] * 32, None, "x")]
    return [*rows, *odd, (9001, rows[5][1], 2, "x"), rows[80]]


def _brute_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    """Every part is compared with every entry in every round."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = 32 // parts
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    first = {i: v for i, v, _ in kept}
    books = [[cut(first[i])[p] for i in sorted(first)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        codes = [[min(range(len(books[p])), key=lambda e: (distance(x, books[p][e]), e)) for p, x in enumerate(cut(v))] for _, v, _ in kept]
        if turn == rounds:
            break
        for p in range(parts):
            groups = collections.defaultdict(list)
            for (_, v, _), code in zip(kept, codes):
                groups[code[p]].append(cut(v)[p])
            for e, members in groups.items():
                books[p][e] = tuple(sum(c) // len(members) for c in zip(*members))
    errors = [sum(distance(x, books[p][c]) for p, (x, c) in enumerate(zip(cut(v), code))) for (_, v, _), code in zip(kept, codes)]
    by_label = collections.Counter()
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    found = [(i, "".join(f"{c:02x}" for c in code), e, by_label[label]) for (i, _, label), code, e in zip(kept, codes, errors)]
    return sorted(found), hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(_vectors(), "vec_id long, embedding array<float>, label int, code string").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame(_documents(), "doc_id long, text string, lang string, source string, term string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_vector_codes_equal_full_comparison(spark, folder):
    got = queries.vector_codes(spark, folder).collect()
    rows = [(r["vec_id"], r["embedding"], r["label"], "") for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, digest = _brute_codes(rows, parts=16, entries=64, rounds=2)
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in got) == want
    assert {r["codebooks_sha256"] for r in got} == {digest}


def test_bounds_spare_most_comparisons_without_changing_codes(spark, folder):
    import numpy as np

    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(0, 60, (5000, 4)))
    history = np.floor(rng.normal(0, 60, (1, 1, 64, 4)))
    code, stamp, rest = np.zeros(5000, int), np.zeros(5000, int), np.full(5000, -1.0)
    for _ in range(4):
        vector_codes.Assigner(history).part(0, x, code, rest, stamp)
        assert (code == vector_codes._squares(x, history[-1, 0]).argmin(1)).all()
        history = np.concatenate([history, history[-1:] + rng.integers(-2, 3, (1, 1, 64, 4))])
    assert (stamp < 3).mean() > 0.5


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(None, [1.0] * 16, 1), (1, None, 1)], kind))
    assert coded.count() == 0 and books.shape[1] == 0
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(4, [1e30] * 16, 1), (4, [1e30] * 16, 1), (5, [0.0] * 16, None)], kind))
    assert {(r["row"]["vec_id"], bytes(r["code"]), r["error"]) for r in coded.collect()} == {(4, bytes(16), 0), (5, bytes([1] * 16), 0)}
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 16, 1), (2, [1.0] * 32, 1)], kind))


def _documents() -> list[tuple]:
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(120)]
    text = lambda n: rng.choice([" ", "-", "7\n"]).join(rng.choice(vocabulary[: rng.choice([10, 120])]).title() for _ in range(n))
    rows = [(i, text(rng.randint(0, 60)), rng.choice(["en", "en", "de", None]), rng.choice(["web", "news", "", None, "é"]), "x") for i in range(150)]
    return [*rows, rows[0], (900, None, "fr", "web", "x"), (901, "123 \t", "fr", "news", "x"), (902, "one two", "fr", None, "x"), (903, "ÉÉ é " * 3000, "it", "web", "x")]


def _brute_audit(rows: list[tuple], least_docs: int, most_terms: int) -> set[tuple]:
    of = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    docs = collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        of[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang, sources in of.items():
        kept = {w for w, n in docs[lang].items() if n >= least_docs}
        whole = sum(sources.values(), collections.Counter())

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // (total + len(kept)) for w in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(whole)
        for s in sources:
            pairs = [(o, sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept)) for o in sources if o != s]
            terms = [(w, (p[s][w] - q[w]) ** 2 // q[w]) for w in kept if sources[s][w] and p[s][w] > q[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])}
    return found


def test_source_divergence_equals_plain_counting(spark, folder, monkeypatch):
    got = {tuple(r) for r in queries.source_audit(spark, folder).collect()}
    assert got == _brute_audit(_documents(), 3, 200)
    monkeypatch.setattr(source_divergence, "BLOCK_WORDS", 7)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = source_divergence.source_divergence(docs, least_docs=2, most_terms=5).collect()
    assert {tuple(r) for r in rows} == _brute_audit(_documents(), 2, 5) and len(rows) == len({tuple(r) for r in rows})
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
