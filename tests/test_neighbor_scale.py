"""The neighbour search under skew, wide vectors and many pivots. All vectors here are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vicinity.operators import pivot_kernels
from vicinity.operators.neighbors import DISTANCES, blocked_neighbors, build_index, nearest_neighbors
from vicinity.operators.pivot_kernels import PivotTree, near_cells, nearest_in_block

ROW = "id long, features array<double>, label string"


def _best(train: np.ndarray, query: np.ndarray, k: int) -> list[list[int]]:
    return [np.lexsort((np.arange(len(train)), np.sqrt(((train - q) ** 2).sum(axis=1))))[:k].tolist() for q in query]


def test_queries_of_a_hot_cell_are_split(spark):
    rng = np.random.default_rng(1)
    train, query = rng.normal(size=(600, 3)), rng.normal(size=(800, 3))
    query[:400] = query[0]
    rows = [(i, x.tolist(), "a") for i, x in enumerate(train)]
    asked = spark.createDataFrame([(i, x.tolist(), "a") for i, x in enumerate(query)], ROW)
    index = build_index(spark.createDataFrame(rows, ROW), 4, 3, broadcast_bytes=0, part_rows=50)
    got: dict[int, list] = {}
    for r in index.search(asked).orderBy("rank").collect():
        got.setdefault(r["id"], []).append(r["neighbor_id"])
    assert [got[i] for i in range(800)] == _best(train, query, 4)

    sent = asked.select("id", F.col("features").alias("_qf"), F.lit(0).alias("_cell"), F.lit(0).alias("_sub"))
    queries, cells = index.split_hot_cells(sent)
    sizes = [r["count"] for r in queries.groupBy("_cell", "_sub", "_part").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 100
    copies = cells.where("_cell = 0").groupBy("neighbor_id").count().select("count").distinct().collect()
    assert [r["count"] for r in copies] == [16]


def test_wide_vectors_equal_brute_force_and_only_the_best_leave_a_block(spark):
    rng = np.random.default_rng(2)
    train, query = rng.integers(0, 3, (500, 64)).astype(float), rng.integers(0, 3, (90, 64)).astype(float)
    train[100:300] = train[0]
    query[:45] = train[0]
    sides = [spark.createDataFrame([(i, x.tolist(), "a") for i, x in enumerate(side)], ROW) for side in (train, query)]
    got: dict[int, list] = {}
    for r in blocked_neighbors(*sides, k=6, dims=64, block_rows=64).orderBy("rank").collect():
        got.setdefault(r["id"], []).append(r["neighbor_id"])
        assert r["distance"] == np.sqrt(((query[r["id"]] - train[r["neighbor_id"]]) ** 2).sum())
    assert [got[i] for i in range(90)] == _best(train, query, 6)

    asked = sides[1].withColumnRenamed("features", "_qf").toArrow()
    held = sides[0].toDF("neighbor_id", "_tf", "neighbor_label").toArrow()
    assert nearest_in_block([], 64, 6)((), asked, held).num_rows == 90 * 6
    assert nearest_in_block([], 64, 6)((), asked, held.slice(0, 0)).num_rows == 0


def test_pivots_compared_grow_far_slower_than_pivots():
    rng = np.random.default_rng(3)
    query = rng.random((200, 2))
    compared = []
    for m in (100, 10_000):
        pivots = rng.random((m, 2))
        reach = np.full(m, 0.5 / np.sqrt(m))
        cells = {"pivots": pivots, "n": np.full(m, 9), "r": reach, "rk": reach}
        tree, count = PivotTree(pivots, reach), 0
        visit = tree.visit

        def counted(x, bound, top):
            nonlocal count
            count += top.size
            for rows, cols, d in visit(x, bound, top):
                count += d.size
                yield rows, cols, d

        tree.visit = counted
        radius, rows, cols, d = near_cells(tree, cells, query, 5)
        full = np.sqrt(((query[:, None] - pivots) ** 2).sum(-1))
        assert np.allclose(full[rows, cols], d)
        want = {(i, j) for i, j in zip(*np.nonzero(full - reach <= radius[:, None] * (1 - 1e-6)))}
        assert want <= set(zip(rows.tolist(), cols.tolist()))
        compared.append(count / len(query))
    assert compared[1] < 12 * compared[0] and compared[1] < 10_000 / 10


@pytest.mark.parametrize("distance", list(DISTANCES))
def test_named_distances_are_exact_over_many_cells(spark, distance):
    rng = np.random.default_rng(4)
    train, query = rng.integers(0, 9, (700, 3)).astype(float), rng.integers(0, 9, (150, 3)).astype(float)
    train[:90], query[:40], query[40] = train[0], train[0], 0.0
    sides = [spark.createDataFrame([(i, x.tolist(), "a") for i, x in enumerate(side)], ROW) for side in (train, query)]
    pairs = sides[1].join(sides[0].select(F.col("id").alias("other"), F.col("features").alias("f")))
    all_pairs: dict[int, list] = {}
    for r in pairs.select("id", "other", DISTANCES[distance](F.col("features"), F.col("f"), 3).alias("d")).collect():
        all_pairs.setdefault(r["id"], []).append((r["d"], r["other"]))
    got: dict[int, list] = {}
    sizes = {"cell_rows": 40, "block_rows": 30, "part_rows": 20, "broadcast_bytes": 0}
    for r in nearest_neighbors(*sides, k=6, dims=3, distance=distance, **sizes).orderBy("rank").collect():
        got.setdefault(r["id"], []).append((r["distance"], r["neighbor_id"]))
    assert got == {i: sorted(found)[:6] for i, found in all_pairs.items()}


def test_a_query_goes_only_to_cells_that_can_hold_a_nearer_row(spark):
    x = np.random.default_rng(5).random((4000, 2))
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], ROW)
    index = build_index(rows, 3, 2, cell_rows=100, broadcast_bytes=0)
    seen = []
    index.split_hot_cells = lambda blocks, split=index.split_hot_cells: (seen.append(blocks.count()), split(blocks))[1]
    assert index.search(rows).count() == 12_000
    assert seen[0] == 4000 and seen[1] < 4000


def test_rows_far_from_all_others_are_compared_in_bounded_steps(monkeypatch):
    rng = np.random.default_rng(6)
    train, query = rng.random((30_000, 3)) * 1e-3, rng.random((130, 3)) + 5.0
    query[:40] = rng.random((40, 3)) * 1e-3
    sizes, added_up = [], pivot_kernels._pair_distances
    monkeypatch.setattr(pivot_kernels, "_pair_distances", lambda a, b, metric: (sizes.append(len(a)), added_up(a, b, metric))[1])
    found: dict[int, list] = {}
    for i, j, _ in pivot_kernels.k_closest(query, train, np.arange(len(train)), 5, "euclidean", np.full(len(query), np.inf)):
        for row, near in zip(i.tolist(), j.tolist(), strict=True):
            found.setdefault(row, []).append(near)
    assert [found[i] for i in range(len(query))] == _best(train, query, 5)
    assert max(sizes) < 100_000
