"""Operators on small tables built here: hand-worked cases, a NumPy brute force and properties.

None of these tests reads the data folders, so they run without TEST_DATA_DIR.
"""

from __future__ import annotations

import csv
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vicinity.functions import parse_amount, parse_number
from vicinity.functions.text import csv_split
from vicinity.operators import (
    align_predictions,
    apply_minmax,
    assign_folds,
    bernoulli_sample,
    class_report,
    classify,
    fit_minmax,
    inclusive_range_folds,
    majority_vote,
    nearest_neighbors,
    pairwise_distances,
    sweep_votes,
    train_test_split,
)
from vicinity.operators.metrics import UnmatchedPredictionError
from vicinity.operators.tuning import fold_mean


def _vectors(spark, rows, with_label=True):
    schema = "id long, features array<double>, label string" if with_label else "id long, features array<double>"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- neighbours and votes


def test_neighbour_ranks_and_vote_ties(spark):
    train = _vectors(
        spark,
        [
            (1, [0.0, 0.0], "b"),
            (2, [2.0, 0.0], "a"),
            (3, [1.0, 2.0], "b"),
            (5, [1.0, -3.0], "a"),
            (4, [4.0, 4.0], "a"),
        ],
    )
    query = _vectors(spark, [(100, [1.0, 0.0])], with_label=False)
    nn = nearest_neighbors(train, query, k=5, dims=2).orderBy("rank").collect()
    assert [(r["rank"], r["neighbor_id"], r["distance"]) for r in nn] == [
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 3, 2.0),
        (4, 5, 3.0),
        (5, 4, 5.0),
    ]
    full = nearest_neighbors(train, query, k=8, dims=2)
    votes = {r["neighbors"]: r["prediction"] for r in sweep_votes(full, range(1, 9)).collect()}
    assert votes == {1: "b", 2: "a", 3: "b", 4: "a", 5: "a", 6: "a", 7: "a", 8: "a"}


def test_vote_tie_uses_the_label_type_order(spark):
    rows = [(1, 1, 10), (1, 2, 2)]
    nn = spark.createDataFrame(rows, "id long, rank int, neighbor_label int")
    assert majority_vote(nn).collect()[0]["prediction"] == 2
    nn_s = spark.createDataFrame([(1, 1, "10"), (1, 2, "2")], "id long, rank int, neighbor_label string")
    assert majority_vote(nn_s).collect()[0]["prediction"] == "10"


def test_k_below_one_is_rejected(spark):
    train = _vectors(spark, [(1, [0.0], "a")])
    with pytest.raises(ValueError):
        nearest_neighbors(train, train.select("id", "features"), k=0, dims=1)


def _brute_force(train, query, k):
    """(query id, rank, neighbour id) by exact distance, then lower id."""
    ids = np.array([r[0] for r in train])
    x = np.array([r[1] for r in train], dtype=np.float64)
    out = set()
    for qid, qf in query:
        d = np.sqrt(((x - np.array(qf)) ** 2).sum(axis=1))
        order = np.lexsort((ids, d))[:k]
        for rank, j in enumerate(order, start=1):
            out.add((qid, rank, int(ids[j])))
    return out


@pytest.mark.parametrize("dims", [3, 20])
@pytest.mark.parametrize("broadcast_bytes", [64 * 1024 * 1024, 0])
def test_search_matches_brute_force(spark, dims, broadcast_bytes):
    rng = np.random.default_rng(7)
    n_train, n_query, k = 400, 60, 7
    feats = rng.integers(0, 4, size=(n_train, dims)).astype(float)
    # A hot vector held by a third of the rows, and coarse values that tie often.
    feats[: n_train // 3] = feats[0]
    train = [(int(i) * 3 + 1, [float(v) for v in feats[i]], f"c{int(i) % 4}") for i in range(n_train)]
    query = [(int(i), [float(v) for v in rng.integers(0, 4, size=dims)]) for i in range(n_query)]
    query.append((n_query, list(train[5][1])))  # a query equal to a training row
    got = nearest_neighbors(
        _vectors(spark, train),
        _vectors(spark, query, with_label=False),
        k=k,
        dims=dims,
        cell_rows=8,
        block_rows=16,
        broadcast_bytes=broadcast_bytes,
    ).collect()
    assert {(r["id"], r["rank"], r["neighbor_id"]) for r in got} == _brute_force(train, query, k)


@pytest.mark.parametrize(
    ("distance", "plain"),
    [
        (
            lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, x: s + x),
            lambda a, b: sum(abs(x - y) for x, y in zip(a, b)),
        ),
        # Not a metric: it is not symmetric and breaks the triangle inequality.
        (lambda a, b: F.pow(a[0] - b[0], 2) + F.greatest(b[1] - a[1], F.lit(0.0)), lambda a, b: (a[0] - b[0]) ** 2 + max(b[1] - a[1], 0.0)),
    ],
    ids=["manhattan", "not a metric"],
)
def test_search_and_vote_take_a_distance(spark, distance, plain):
    rng = np.random.default_rng(11)
    train = [(i, [float(v) for v in rng.integers(0, 6, size=3)], f"c{i % 3}") for i in range(120)]
    query = [(i, [float(v) for v in rng.integers(0, 6, size=3)]) for i in range(25)]
    sides = _vectors(spark, train), _vectors(spark, query, with_label=False)
    want = {q: sorted(train, key=lambda t: (plain(f, t[1]), t[0]))[:4] for q, f in query}
    got = nearest_neighbors(*sides, k=4, dims=3, distance=distance).collect()
    assert {(r["id"], r["rank"], r["neighbor_id"]) for r in got} == {(q, n, t[0]) for q, best in want.items() for n, t in enumerate(best, 1)}
    for r in classify(*sides, k=4, dims=3, distance=distance).collect():
        labels = [t[2] for t in want[r["id"]]]
        assert r["prediction"] == min(set(labels), key=lambda c: (-labels.count(c), c))


def test_pairs_come_once_each_over_many_blocks_of_both_sides(spark):
    rows = _vectors(spark, [(i, [float(i)], "a") for i in range(40)])
    pairs = pairwise_distances(rows, rows.drop("label"), 1, block_rows=7).collect()
    assert len(pairs) == 1600
    assert {(r["id"], r["neighbor_id"], r["distance"]) for r in pairs} == {(i, j, float(abs(i - j))) for i in range(40) for j in range(40)}


def test_search_within_groups_and_small_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("g0", 50), ("g1", 3)):
        for i in range(n):
            rows.append((g, len(rows), [float(v) for v in rng.normal(size=4)], "a" if i % 2 else "b"))
    train = spark.createDataFrame(rows, "grp string, id long, features array<double>, label string")
    got = nearest_neighbors(train, train.select("grp", "id", "features"), k=5, dims=4, by=["grp"], cell_rows=4).collect()
    for g in ("g0", "g1"):
        part = [(r[1], r[2]) for r in rows if r[0] == g]
        want = _brute_force(part, part, 5)
        assert {(r["id"], r["rank"], r["neighbor_id"]) for r in got if r["grp"] == g} == want
    # A group with fewer than k rows returns all of them, itself included.
    assert sum(1 for r in got if r["grp"] == "g1") == 9


def test_sweep_equals_direct_runs(spark):
    rng = np.random.default_rng(11)
    train = [(i, [float(v) for v in rng.normal(size=3)], f"l{i % 3}") for i in range(120)]
    query = [(1000 + i, [float(v) for v in rng.normal(size=3)]) for i in range(30)]
    t, q = _vectors(spark, train), _vectors(spark, query, with_label=False)
    swept = sweep_votes(nearest_neighbors(t, q, k=6, dims=3), range(1, 7))
    for k in (1, 4, 6):
        direct = majority_vote(nearest_neighbors(t, q, k=k, dims=3)).collect()
        at_k = swept.where(F.col("neighbors") == k).collect()
        assert {(r["id"], r["prediction"]) for r in direct} == {(r["id"], r["prediction"]) for r in at_k}


def test_search_plan_limits_before_the_shuffle_and_stays_off_python_rows(spark):
    rng = np.random.default_rng(5)
    train = _vectors(spark, [(i, [float(v) for v in rng.normal(size=3)], "a") for i in range(100)])
    plan = nearest_neighbors(train, train.select("id", "features"), k=3, dims=3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan


# ---------------------------------------------------------------- scaling


@pytest.mark.parametrize("pad", [0, 18])
def test_minmax_is_fitted_on_training_rows_and_not_clipped(spark, pad):
    dims = 2 + pad
    extra = [0.5] * pad
    train = _vectors(spark, [(1, [1.0, 7.0] + extra), (2, [3.0, 7.0] + extra)], with_label=False)
    query = _vectors(spark, [(3, [5.0, 9.0] + extra)], with_label=False)
    stats = fit_minmax(train, dims)
    got = {r["id"]: r["features"] for r in apply_minmax(train.unionByName(query), stats, dims).collect()}
    zeros = [0.0] * pad
    assert got == {1: [0.0, 0.0] + zeros, 2: [1.0, 0.0] + zeros, 3: [2.0, 0.0] + zeros}


@pytest.mark.parametrize("dims", [4, 24])
def test_grouped_minmax_matches_numpy(spark, dims):
    rng = np.random.default_rng(2)
    rows = [(int(i % 3), int(i), [float(v) for v in rng.normal(size=dims)]) for i in range(90)]
    df = spark.createDataFrame(rows, "fold int, id long, features array<double>")
    stats = {r["fold"]: r for r in fit_minmax(df, dims, by=["fold"]).collect()}
    for f in range(3):
        x = np.array([r[2] for r in rows if r[0] == f])
        assert stats[f]["lo"] == list(x.min(axis=0))
        assert stats[f]["hi"] == list(x.max(axis=0))
        assert stats[f]["n_rows"] == 30
    scaled = apply_minmax(df, fit_minmax(df, dims, by=["fold"]), dims, by=["fold"]).collect()
    assert all(0.0 <= v <= 1.0 for r in scaled for v in r["features"])


def test_empty_training_set_is_an_error(spark):
    empty = _vectors(spark, [], with_label=False)
    with pytest.raises(ValueError):
        apply_minmax(empty, fit_minmax(empty, 2), 2)


# ---------------------------------------------------------------- metrics


def test_class_report_counts(spark):
    pairs = [("a", "a")] * 3 + [("a", "b"), ("b", "b"), ("b", "a"), ("b", "d"), ("c", "a")]
    scored = spark.createDataFrame(pairs, "label string, prediction string")
    rep = {r["label"]: r for r in class_report(scored).collect()}
    assert set(rep) == {"a", "b", "c"}
    expect = {"a": (4, 3 / 5, 3 / 4, 2 / 3), "b": (3, 1 / 2, 1 / 3, 2 / 5), "c": (1, 0.0, 0.0, 0.0)}
    for lab, (support, p, r, f1) in expect.items():
        row = rep[lab]
        assert row["support"] == support
        assert math.isclose(row["precision"], p) and math.isclose(row["recall"], r) and math.isclose(row["f1"], f1)
        assert row["accuracy"] == 0.5
    ratio = {r["label"]: r["f1"] for r in class_report(scored, undefined_f1=float("nan"), f1_form="ratio").collect()}
    assert math.isnan(ratio["c"]) and math.isclose(ratio["a"], 2 / 3)


def test_class_report_agrees_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rng = np.random.default_rng(9)
    rows = [(float(a), float(b)) for a, b in zip(rng.integers(0, 3, 200), rng.integers(0, 3, 200))]
    df = spark.createDataFrame(rows, "label double, prediction double")
    rep = {r["label"]: r for r in class_report(df).collect()}
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for lab, row in rep.items():
        for metric, name in (("precisionByLabel", "precision"), ("recallByLabel", "recall"), ("fMeasureByLabel", "f1")):
            got = ev.setMetricName(metric).setMetricLabel(lab).evaluate(df)
            assert math.isclose(got, row[name], rel_tol=1e-12)


def test_align_refuses_unmatched_and_repeated_ids(spark):
    truth = spark.createDataFrame([(1, "a"), (2, "b")], "id long, label string")
    ok = spark.createDataFrame([(1, "a"), (2, "a")], "id long, prediction string")
    assert align_predictions(ok, truth).count() == 2
    missing = spark.createDataFrame([(1, "a")], "id long, prediction string")
    repeated = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "id long, prediction string")
    for bad in (missing, repeated):
        with pytest.raises(UnmatchedPredictionError):
            align_predictions(bad, truth)
    assert align_predictions(missing, truth, strict=False).count() == 1


def test_alignment_computes_the_predictions_once(spark, tmp_path):
    """Each computation of a prediction leaves a file of its own."""
    folder = str(tmp_path)

    def computed(batches):
        import tempfile

        for batch in batches:
            for _ in range(batch.num_rows):
                tempfile.mkstemp(dir=folder)
            yield batch

    rows = spark.createDataFrame([(i, "a") for i in range(20)], "id long, prediction string").mapInArrow(computed, "id long, prediction string")
    truth = spark.createDataFrame([(i, "a" if i else "b") for i in range(20)], "id long, label string")
    aligned = align_predictions(rows, truth)
    assert aligned.count() == 20 and aligned.where("correct").count() == 19
    assert len(list(tmp_path.iterdir())) == 20


def test_fold_mean_skips_folds_without_the_class(spark):
    rows = [(0, "a", 1.0), (1, "a", 0.5), (2, "a", 0.0), (1, "b", 1.0)]
    long = spark.createDataFrame(rows, "fold int, label string, value double").withColumn("metric", F.lit("recall"))
    got = {r["label"]: (r["value"], r["n_folds"]) for r in fold_mean(long, by=("metric", "label")).collect()}
    assert got == {"a": (0.5, 3), "b": (1.0, 1)}


# ---------------------------------------------------------------- folds, samples and splits


def _fold_sets(df, fold_col="fold"):
    out = {}
    for r in df.collect():
        out.setdefault(r[fold_col], set()).add(r["id"])
    return out


@pytest.mark.parametrize(
    "ids,folds,expected",
    [
        (range(10), 3, [set(range(0, 4)), set(range(4, 7)), set(range(7, 10))]),
        (range(14), 5, [{0, 1, 2}, {3, 4, 5}, {6, 7, 8}, {9, 10, 11}, {12, 13}]),
        ([100, 200, 300, 400], 2, [{100, 200}, {300, 400}]),
    ],
)
def test_contiguous_folds(spark, ids, folds, expected):
    df = spark.createDataFrame([(int(i),) for i in ids], "id long").repartition(3)
    got = _fold_sets(assign_folds(df, folds))
    assert [got.get(i, set()) for i in range(folds)] == expected


@pytest.mark.parametrize(
    "ids,folds,expected",
    [
        (range(10), 3, [set(range(0, 4)), set(range(3, 7)), set(range(6, 10))]),
        (range(14), 5, [{0, 1, 2}, {2, 3, 4}, {4, 5, 6}, {6, 7, 8}, {8, 9, 10}]),
        ([100, 200, 300, 400], 2, [set(), set()]),
    ],
)
def test_inclusive_range_folds(spark, ids, folds, expected):
    df = spark.createDataFrame([(int(i),) for i in ids], "id long")
    got = _fold_sets(inclusive_range_folds(df, folds))
    assert [got.get(i, set()) for i in range(folds)] == expected


def test_sample_and_split_do_not_depend_on_partitioning(spark):
    df = spark.range(5000)
    a = train_test_split(df, 0.5, seed=42)
    b = train_test_split(df.repartition(7), 0.5, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    tags = {r["split"] for r in a.collect()}
    assert tags == {"train", "test"} and a.count() == 5000
    s1 = {r["id"] for r in bernoulli_sample(df, 0.1, seed=7).collect()}
    s2 = {r["id"] for r in bernoulli_sample(df.repartition(5), 0.1, seed=7).collect()}
    assert s1 == s2 and 350 < len(s1) < 650


# ---------------------------------------------------------------- text fields


def test_amounts_and_numbers(spark):
    raw = [" 17,50,000 ", "1,000.50", " -   ", "-5", " - ", "abc", "", "1.5350E+06", "inf", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "i int, raw string")
    got = [r["a"] for r in df.orderBy("i").select(parse_amount("raw").alias("a")).collect()]
    assert got == [1750000.0, 1000.5, 0.0, -5.0, 0.0, None, None, 1535000.0, None, None]
    nums = [r["n"] for r in df.orderBy("i").select(parse_number("raw").alias("n")).collect()]
    assert nums[3] == -5.0 and nums[0] is None and nums[7] == 1535000.0


def test_csv_split_agrees_with_the_csv_module(spark):
    rng = np.random.default_rng(1)
    pieces = ["plain", "with, comma", 'say ""hi""', "", " padded ", '"', "a,b,c", "-"]
    lines = []
    for _ in range(200):
        fields = [pieces[int(j)] for j in rng.integers(0, len(pieces), size=int(rng.integers(1, 8)))]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r["f"] for r in df.orderBy("i").select(csv_split("line").alias("f")).collect()]
    want = [next(csv.reader([s])) or [""] for s in lines]
    assert got == want


def test_csv_split_reads_a_quote_that_never_closes_as_a_plain_character(spark):
    # Made-up malformed lines: odd quote counts, stray quotes and a control character.
    lines = {
        'a,b,"c': ["a", "b", '"c'],
        'a"b,c': ['a"b', "c"],
        'p,"q,r",s"': ["p", "q,r", 's"'],
        'x,"y,z': ["x", '"y', "z"],
        ',,"': ["", "", '"'],
        'a""b,c': ['a""b', "c"],
        "m\u0001n,o": ["m\u0001n", "o"],
        '"a,b",c,"d""e"': ["a,b", "c", 'd"e'],
        ",": ["", ""],
        "": [""],
    }
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert {r["line"]: r["f"] for r in df.select("line", csv_split("line").alias("f")).collect()} == lines


def test_numbers_are_trimmed_of_all_white_space(spark):
    row = spark.createDataFrame([("\t5\n", "\t 2,754 \r")], "n string, a string").select(parse_number("n").alias("n"), parse_amount("a").alias("a")).first()
    assert (row["n"], row["a"]) == (5.0, 2754.0)


def test_lines_are_read_by_another_layout(spark):
    from vicinity.sources import LineLayout, classify_lines

    lines = ["id,kind,price,size,name", '7,tall,"1,200",3,Oak', "8,low,-,x,Elm", "9,low,5"]
    layout = LineLayout(name=4, amount=2, numbers=(3,), label=1, least_fields=5, header="id")
    rows = classify_lines(spark.createDataFrame([(x,) for x in lines], "line string"), layout=layout).collect()
    assert [r["kind"] for r in rows] == ["header", "company", "bad_number", "short"]
    assert (rows[1]["name"], rows[1]["features"], rows[1]["label"]) == ("Oak", [1200.0, 3.0], "tall")


def test_line_offsets_do_not_shuffle_the_lines(spark):
    from vicinity.sources.export import export_line_ids

    lines = spark.createDataFrame([(f"f{i % 3}", i // 3, "text") for i in range(30)], "file_name string, line_no int, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = export_line_ids(lines)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert [r["id"] for r in numbered.orderBy("file_name", "line_no").collect()] == list(range(30))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_specimen_with_two_labels_fails_with_its_id(spark, tmp_path):
    from vicinity.plans import specimens

    measures = "specimen_id long, collected_at timestamp, site string, sepal_length double, sepal_width double, petal_length double, petal_width double"
    spark.createDataFrame([(77, None, "s", 1.0, 1.0, 1.0, 1.0)], measures).write.parquet(f"{tmp_path}/specimens.parquet")
    spark.createDataFrame([(77, "Vela-aurea"), (77, "Vela-pallida")], "specimen_id long, species string").write.parquet(f"{tmp_path}/specimen_labels.parquet")
    with pytest.raises(Exception, match="specimen 77 has more than one label"):
        specimens.attach_labels(spark, str(tmp_path)).collect()


def test_a_cluster_session_without_a_shared_folder_is_refused():
    from types import SimpleNamespace

    from vicinity.session import workspace

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace(SimpleNamespace(conf={}, sparkContext=context))


def test_pivot_pick_falls_back_when_the_hash_threshold_keeps_no_row(spark):
    from vicinity.operators.neighbors import _pick_pivots

    rows = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(50)], "_id long, _f array<double>")
    direct = _pick_pivots(rows, [], 3, 17, {(): 50})
    # An inflated row count makes the threshold keep no row, which forces the unfiltered pick.
    fallback = _pick_pivots(rows, [], 3, 17, {(): 10**15})
    assert direct[()].shape == (3, 2)
    assert np.array_equal(direct[()], fallback[()])
