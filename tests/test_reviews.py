"""Jobs that review labels, years and arrivals against NumPy over the same small tables."""

from __future__ import annotations

import collections
import re

import numpy as np

from vicinity.plans import funding, specimens
from vicinity.streaming.arrivals import first_deliveries, parse_deliveries


def _scaled(x: np.ndarray, train: np.ndarray) -> np.ndarray:
    lo, hi = train.min(axis=0), train.max(axis=0)
    return np.where(hi == lo, 0.0, (x - lo) / np.where(hi == lo, 1.0, hi - lo))


def _distances(train: np.ndarray, row: np.ndarray) -> np.ndarray:
    total = np.zeros(len(train))
    for i in range(train.shape[1]):
        total += (row[i] - train[:, i]) ** 2
    return np.sqrt(total)


def _vote(labels: list) -> tuple:
    return min(((-n, label) for label, n in collections.Counter(labels).items()))


def test_label_review(spark, sf0001):
    rows = sorted((r["id"], r["features"], r["label"]) for r in specimens.attach_labels(spark, sf0001).collect())
    ids, labels = np.array([r[0] for r in rows]), [r[2] for r in rows]
    x = _scaled(np.array([r[1] for r in rows]), np.array([r[1] for r in rows]))
    want = set()
    for i in range(len(rows)):
        near = [j for j in np.lexsort((ids, _distances(x, x[i]))) if j != i][:5]
        votes, prediction = _vote([labels[j] for j in near])
        if prediction != labels[i]:
            want.add((int(ids[i]), labels[i], prediction, -votes, sum(labels[j] == labels[i] for j in near)))
    assert {tuple(r) for r in specimens.specimen_label_review(spark, sf0001).collect()} == want != set()


def test_yearly_backtest(spark, sf0001):
    lines = funding.classified(funding.export_lines(spark, sf0001)).where("kind = 'company'").collect()
    rows = sorted((r["id"], r["features"], r["label"], r["fields"][16].strip()) for r in lines)
    rows = [(i, f, label, int(d[:4])) for i, f, label, d in rows if re.fullmatch(r"\d{4}-\d\d-\d\d", d)]
    want = {}
    for year in sorted({r[3] for r in rows})[1:]:
        train, test = [r for r in rows if r[3] < year], [r for r in rows if r[3] == year]
        x = np.array([r[1] for r in train])
        ids, scaled = np.array([r[0] for r in train]), _scaled(x, x)
        guess = _vote([r[2] for r in train])[1]
        right = 0
        for _, features, label, _ in test:
            near = np.lexsort((ids, _distances(scaled, _scaled(np.array(features), x))))[:5]
            right += _vote([train[j][2] for j in near])[1] == label
        want[year] = (len(train), len(test), right, right / len(test), sum(r[2] == guess for r in test) / len(test))
    assert {r["year"]: tuple(r)[1:] for r in funding.funding_yearly_backtest(spark, sf0001).collect()} == want


def test_arrival_outliers(spark, sf0001):
    train = np.array([r["features"] for r in funding.companies(funding.export_lines(spark, sf0001)).collect()])
    arrivals = spark.read.parquet(f"{sf0001}/funding_arrivals.parquet")
    want = {}
    for r in parse_deliveries(first_deliveries(arrivals)).where("kind = 'company'").collect():
        d = np.sort(_distances(_scaled(train, train), _scaled(np.array(r["features"]), train)))
        want[r["source_file"], r["line_no"]] = (r["name"], d[4])
    got = funding.funding_arrival_outliers(spark, sf0001).collect()
    assert {(r["source_file"], r["line_no"]): (r["name"], r["distance"]) for r in got} == want and len(got) == len(want)
