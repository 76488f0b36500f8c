"""Exact k-nearest-neighbour search, all-pairs distances and the majority vote.

The search never forms the full query x training product, and no pair of rows
leaves a task unless it is among the k best there:

1. Training rows with identical features are cut to the k lowest ids per vector
   (rows further down can never be among the k nearest, since they tie on
   distance and lose on id). A hot vector therefore costs at most k rows.
2. Pivots are the training rows with the smallest seeded hash of their id, one for
   about ``cell_rows`` rows of a group. Every training row joins the cell of its
   nearest pivot.
3. Every query row is compared with the rows of the cell around it. The k-th of these
   bounds the distance R of its k-th nearest row.
4. Only where another cell reaches within R can it hold a nearer row. The query row is
   sent there as well, and the k best of all cells are kept by (distance, neighbour id).

Inside a task both sides lie in small boxes, and only boxes within R of each other are
compared. So the work of a query row hardly grows with the table, and what is
shuffled grows in proportion to it.

Cells larger than ``block_rows`` are split into hashed sub-blocks, and the queries of a
cell that many of them need into parts, each of which meets its own copy of the cell. So
no task holds more than that, however skewed the data. A small training table is not cut
into cells: every part of the queries meets a copy of it.

In wide vectors all distances are alike and no bound spares work. Those are compared
block by block, with a matrix product in each task, and only the k best rows of a
block leave it.

Euclidean, Manhattan and cosine distance are searched this way, under those names. With
another distance of the caller's, a function of columns, the search compares all pairs,
block by block, and ranks them the same way.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ..functions.vectors import UNROLL_LIMIT, cosine, euclidean, manhattan
from ..session import new_run_dir
from .pivot_kernels import assign_cells, home_blocks, nearest_in_block, nearest_lists, other_blocks, projected

DistanceFn = Callable[[Column, Column], Column]
#: The distances that a search knows by name, as functions of two feature columns and their length.
DISTANCES = {"euclidean": euclidean, "manhattan": manhattan, "cosine": cosine}


def _group_condition(by: Sequence[str], key: tuple) -> Column:
    cond = None
    for c, v in zip(by, key):
        term = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
        cond = term if cond is None else cond & term
    return cond


def _constant(value: object, type_ddl: str) -> Column:
    """A driver-side value as one literal; Spark folds the parse at planning time."""
    return F.from_json(F.lit(json.dumps(value)), type_ddl)


def _per_group(by: Sequence[str], values: dict[tuple, object], type_ddl: str) -> Column:
    """A column that takes the driver-side constant of the row's group (null for unknown groups)."""
    if not by:
        return _constant(values[()], type_ddl) if () in values else F.lit(None).cast(type_ddl)
    expr = None
    for key, v in values.items():
        cond, lit_v = _group_condition(by, key), _constant(v, type_ddl)
        expr = F.when(cond, lit_v) if expr is None else expr.when(cond, lit_v)
    return F.lit(None).cast(type_ddl) if expr is None else expr.otherwise(F.lit(None).cast(type_ddl))


def pairwise_distances(
    train: DataFrame,
    query: DataFrame,
    dims: int,
    by: Sequence[str] = (),
    id_col: str = "id",
    label_col: str = "label",
    features_col: str = "features",
    block_rows: int = 2048,
    distance: DistanceFn | None = None,
) -> DataFrame:
    """Every (query row, training row) pair of a group with its distance.

    The output is the full product, so it is produced as an equi-join on pairs of
    blocks: both sides are hashed into blocks of about ``block_rows`` rows, and each
    row is repeated once per block of the other side. This bounds the rows per join
    key on either side while the work stays query x training.
    """
    dist = distance or (lambda a, b: euclidean(a, b, dims))
    q, t = _blocks(train, query, by, id_col, label_col, features_col, block_rows)
    pairs = q.join(t, on=[*by, "_blk", "_qblk"], how="inner")
    return pairs.select(*by, "id", "neighbor_id", "neighbor_label", dist(F.col("_qf"), F.col("_tf")).alias("distance"))


def _blocks(
    train: DataFrame, query: DataFrame, by: Sequence[str], id_col: str, label_col: str, features_col: str, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Query and training rows hashed into blocks, each repeated for every block of the other side (_blk, _qblk).

    A block has about ``block_rows`` rows of the largest group.
    """

    def blocks_of(side: DataFrame) -> int:
        largest = side.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        return max(1, math.ceil((largest or 0) / block_rows))

    blocks, query_blocks = blocks_of(train), blocks_of(query)
    t = train.select(
        *by,
        F.col(id_col).alias("neighbor_id"),
        F.col(label_col).alias("neighbor_label"),
        F.col(features_col).alias("_tf"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("_blk"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("_qblk"),
    )
    q = query.select(
        *by,
        F.col(id_col).alias("id"),
        F.col(features_col).alias("_qf"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(query_blocks)).cast("int").alias("_qblk"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_blk"),
    )
    return q, t


def blocked_neighbors(
    train: DataFrame,
    query: DataFrame,
    k: int,
    dims: int,
    by: Sequence[str] = (),
    id_col: str = "id",
    label_col: str = "label",
    features_col: str = "features",
    block_rows: int = 32_768,
) -> DataFrame:
    """The k nearest training rows of every query row, comparing all pairs of a block inside one task.

    No pair leaves its task unless it is among the k best of its query row and
    training block. Blocks are dealt by a hash of the id, so equal vectors spread
    over all of them. Each row is copied once for every block of the other side, so
    blocks are as large as a task holds with ease.
    """
    q, t = _blocks(train, query, by, id_col, label_col, features_col, block_rows)
    keys = [*by, "_qblk", "_blk"]
    schema = StructType([*[q.schema[c] for c in [*by, "id"]], *[t.schema[c] for c in ("neighbor_id", "neighbor_label")], StructField("distance", DoubleType())])
    return _closest(_meet(q, t, keys, nearest_in_block(by, dims, k), schema), k, by)


def _pick_pivots(
    train_r: DataFrame, by: Sequence[str], n_pivots: int, seed: int, counts: dict[tuple, int]
) -> dict[tuple, np.ndarray]:
    """Per group, the feature vectors of up to ``n_pivots`` rows with the smallest seeded id hash u.

    A hash threshold first keeps about 2 * n_pivots + 16 rows per group, so the
    ranking window sees only those, even when it has no group columns. A group
    left without any pivot (vanishingly rare) is picked again without the
    threshold, so every group with rows has at least one.
    """
    h = F.xxhash64(F.col("_id"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    share = None
    for key, n in counts.items():
        v = F.lit(min(1.0, (2.0 * n_pivots + 16.0) / max(1, n)))
        if not by:
            share = v
            break
        cond = _group_condition(by, key)
        share = F.when(cond, v) if share is None else share.when(cond, v)
    if share is None:
        return {}
    # Ranking by the thresholded value itself makes the pick the same with or without the threshold.
    order = Window.partitionBy(*by).orderBy(u, h, F.col("_id"))

    def lowest(rows_in: DataFrame) -> dict[tuple, np.ndarray]:
        rows = (
            rows_in.withColumn("_pn", F.row_number().over(order) - 1)
            .where(F.col("_pn") < n_pivots)
            .select(*by, "_pn", "_f")
            .collect()
        )
        found: dict[tuple, list] = {}
        for row in rows:
            found.setdefault(tuple(row[c] for c in by), []).append((row["_pn"], [float(x) for x in row["_f"]]))
        return {key: np.array([v for _, v in sorted(items)], dtype=np.float64) for key, items in found.items()}

    pivots = lowest(train_r.where(u < share))
    if any(n > 0 and key not in pivots for key, n in counts.items()):
        pivots = lowest(train_r)
    return pivots


def _meet(q: DataFrame, t: DataFrame, keys: Sequence[str], function: Callable, schema: StructType) -> DataFrame:
    """The result of ``function`` on the query and training rows of each key.

    The number of partitions is given, since Spark would join small ones that take long to compute.
    """
    parts = int(q.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    q, t = q.repartition(parts, *keys), t.repartition(parts, *keys)
    return q.groupBy(*keys).cogroup(t.groupBy(*keys)).applyInArrow(function, schema)


def _closest(pairs: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """The k pairs of every query row with the least distance, then the lowest neighbour id."""
    order = Window.partitionBy(*by, "id").orderBy("distance", "neighbor_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, "id", "rank", "neighbor_id", "neighbor_label", "distance")


@dataclass
class NeighborIndex:
    """Training rows arranged for repeated exact k-nearest searches.

    Built once by :func:`build_index`, which writes the rows into the workspace;
    :meth:`search` then answers any query table, so a stream can classify each
    micro-batch against the same prepared training rows.
    """

    by: list
    k: int
    dims: int
    cells: dict
    rows: DataFrame  # by, _cell, _sub, neighbor_id, neighbor_label, _tf
    copies: int  # parts of the queries that each meet all rows of a group; 0 if these lie in cells
    part_rows: int = 20_000  # queries of a cell that one task may hold
    metric: str = "euclidean"

    def search(self, query: DataFrame, id_col: str = "id", features_col: str = "features") -> DataFrame:
        """The k nearest indexed rows of every query row: by, id, rank, neighbor_id, neighbor_label, distance.

        Where the training rows lie in cells, what each query row finds in the cell around
        it is written into the workspace, and read for the search of further cells.
        """
        by, dims, k = self.by, self.dims, self.k
        q = query.select(*by, F.col(id_col).alias("id"), F.col(features_col).alias("_qf"))
        pair = [self.rows.schema["neighbor_id"], self.rows.schema["neighbor_label"], StructField("distance", DoubleType())]
        pairs_schema = StructType([*[q.schema[c] for c in [*by, "id"]], *pair])
        in_block = nearest_in_block(by, dims, k, self.metric)
        if self.copies:
            parts = F.explode(F.sequence(F.lit(0), F.lit(self.copies - 1)))
            q_parts = q.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(self.copies)).cast("int"))
            pairs = _meet(q_parts, self.rows.withColumn("_part", parts), [*by, "_part"], in_block, pairs_schema)
            return _closest(pairs, k, by)

        spark, folder = q.sparkSession, new_run_dir(q.sparkSession, "neighbor-search")
        keys = [*by, "_cell", "_sub", "_part"]
        place = [StructField("_cell", IntegerType()), StructField("_sub", IntegerType())]
        home_schema = StructType([*q.schema.fields, *place])
        q.mapInArrow(home_blocks(by, self.cells, dims, self.metric), home_schema).write.parquet(f"{folder}/queries")
        home = spark.read.schema(home_schema).parquet(f"{folder}/queries")
        found_schema = StructType([*home_schema.fields, StructField("_R", DoubleType()), StructField("_near", ArrayType(StructType(pair)))])
        _meet(*self.split_hot_cells(home), keys, nearest_lists(dims, k, self.metric), found_schema).write.parquet(f"{folder}/found")
        found = spark.read.schema(found_schema).parquet(f"{folder}/found")

        further_schema = StructType([*q.schema.fields, StructField("_R", DoubleType()), *place])
        further = found.drop("_near").mapInArrow(other_blocks(by, self.cells, dims, k, self.metric), further_schema)
        pairs = _meet(*self.split_hot_cells(further), keys, in_block, pairs_schema)
        return _closest(found.select(*by, "id", F.inline("_near")).union(pairs), k, by)

    def split_hot_cells(self, q_blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Both join sides with ``_part``: a cell needed by more than ``part_rows`` queries is joined in several parts.

        The queries of each cell are counted first; only hot cells, at most one for
        every ``part_rows`` candidate rows, are kept in the small table of parts.
        """
        keys = [*self.by, "_cell", "_sub"]
        load = q_blocks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > self.part_rows)
        hot = load.withColumn("_parts", F.ceil(F.col("_n") / self.part_rows).cast("int")).drop("_n")
        hot = hot.sparkSession.createDataFrame(hot.collect(), hot.schema)
        parts = F.coalesce(F.col("_parts"), F.lit(1))
        q_side = q_blocks.join(F.broadcast(hot), keys, "left").withColumn("_part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        t_side = self.rows.join(F.broadcast(hot), keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        return q_side.drop("_parts"), t_side.drop("_parts")


def build_index(
    train: DataFrame,
    k: int,
    dims: int,
    by: Sequence[str] = (),
    id_col: str = "id",
    label_col: str = "label",
    features_col: str = "features",
    cell_rows: int = 50_000,
    block_rows: int = 200_000,
    broadcast_bytes: int = 64 * 1024 * 1024,
    part_rows: int = 20_000,
    seed: int = 17,
    metric: str = "euclidean",
) -> NeighborIndex:
    """Prepare ``train`` (by, id, features, label) for exact k-nearest searches within groups of ``by``.

    Training rows are copied for every shuffle partition if all copies together fit
    ``broadcast_bytes``, and else put in cells of about ``cell_rows`` rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    by, spark = list(by), train.sparkSession
    base = train.select(*by, F.col(id_col).alias("_id"), F.col(label_col).alias("_lab"), F.col(features_col).alias("_f"))
    # Identical vectors: only the k lowest ids of each can ever be chosen. Their hash comes first, since it sorts faster than arrays.
    same = Window.partitionBy(F.xxhash64(*by, "_f"), *by, "_f").orderBy("_id")
    folder = new_run_dir(spark, "neighbor-index")
    base.withColumn("_dup", F.row_number().over(same)).where(F.col("_dup") <= k).drop("_dup").write.parquet(folder)
    train_r = spark.read.schema(base.schema).parquet(folder)
    named = [F.col("_id").alias("neighbor_id"), F.col("_lab").alias("neighbor_label"), F.col("_f").alias("_tf")]

    counts = {tuple(r[c] for c in by): r["n"] for r in train_r.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()}
    copies = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if sum(counts.values()) * (8 * dims + 64) * copies <= broadcast_bytes:
        return NeighborIndex(by, k, dims, {}, train_r.select(*by, *named), copies, part_rows, metric)

    wanted = {key: math.ceil(n / cell_rows) for key, n in counts.items()}
    picked = _pick_pivots(train_r, by, max(wanted.values()), seed, counts)
    # Each pivot is a vector of its own, so its cell holds a row at least.
    pivots = {key: np.unique(projected(p[: wanted[key]], metric), axis=0) for key, p in picked.items()}
    assigned_schema = StructType([*train_r.schema.fields, StructField("_cell", IntegerType()), StructField("_dc", DoubleType())])
    train_c = train_r.mapInArrow(assign_cells(by, pivots, dims, metric), assigned_schema)

    sides = [side(F.col("_f")[i]) for side in (F.min, F.max) for i in range(dims)]
    summary = train_c.groupBy(*by, "_cell").agg(F.count(F.lit(1)).alias("_n"), F.max("_dc").alias("_rad"), F.array(*sides).alias("_box"))
    cells: dict[tuple, dict] = {}
    for key, pv in pivots.items():
        m = len(pv)
        cells[key] = {"pivots": pv, "n": np.zeros(m, np.int64), "r": np.zeros(m), "rk": np.full(m, -1.0), "nsub": np.zeros(m, np.int64)}
        cells[key] |= {"lo": np.full((m, dims), -np.inf), "hi": np.full((m, dims), np.inf)}
    for row in summary.collect():
        c, j = cells[tuple(row[col] for col in by)], row["_cell"]
        c["n"][j], c["r"][j], c["nsub"][j] = row["_n"], row["_rad"], max(1, math.ceil(row["_n"] / block_rows))
        if metric != "cosine":
            c["lo"][j], c["hi"][j] = row["_box"][:dims], row["_box"][dims:]
    c_sub = _per_group(by, {key: [int(v) for v in c["nsub"]] for key, c in cells.items()}, "array<int>")
    sub = F.pmod(F.xxhash64("_id"), F.element_at(c_sub, F.col("_cell") + 1)).cast("int").alias("_sub")
    return NeighborIndex(by, k, dims, cells, train_c.select(*by, "_cell", sub, *named), 0, part_rows, metric)


def nearest_neighbors(
    train: DataFrame,
    query: DataFrame,
    k: int,
    dims: int,
    by: Sequence[str] = (),
    id_col: str = "id",
    label_col: str = "label",
    features_col: str = "features",
    distance: DistanceFn | str | None = None,
    **options,
) -> DataFrame:
    """The k nearest training rows of every query row, exactly, within each group of ``by``.

    ``train`` has ``by`` columns, id, features and label; ``query`` has ``by``
    columns, id and features. Ranking is by Euclidean distance, or by ``distance``: the
    name of one in ``DISTANCES``, or a function of two feature columns that need not be
    a metric. Equal distances rank by the lower training id. The result has one row per kept pair: ``by`` columns, id, rank
    (1 = nearest), neighbor_id, neighbor_label, distance. A group with fewer than
    k training rows returns all of them. ``options`` tune the index (see
    :func:`build_index`); vectors wider than 16 are compared in blocks without one,
    and only ``block_rows`` counts there.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if dims > UNROLL_LIMIT and distance in ("manhattan", "cosine"):
        named = DISTANCES[distance]
        return nearest_neighbors(train, query, k, dims, by, id_col, label_col, features_col, lambda a, b: named(a, b, dims))
    if callable(distance):
        return _closest(pairwise_distances(train, query, dims, by, id_col, label_col, features_col, distance=distance), k, by)
    if dims > UNROLL_LIMIT:
        rows = {name: options[name] for name in options if name == "block_rows"}
        return blocked_neighbors(train, query, k, dims, by, id_col, label_col, features_col, **rows)
    index = build_index(train, k, dims, by, id_col=id_col, label_col=label_col, features_col=features_col, metric=distance or "euclidean", **options)
    return index.search(query, id_col=id_col, features_col=features_col)


def majority_vote(neighbors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The most frequent neighbour label per query row; ties go to the smallest label.

    Distance carries no weight. Returns ``by`` columns, id, prediction, votes.
    """
    by = list(by)
    counted = neighbors.groupBy(*by, "id", "neighbor_label").agg(F.count(F.lit(1)).alias("_n"))
    best = counted.groupBy(*by, "id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("neighbor_label").alias("lab"))).alias("_w")
    )
    return best.select(*by, "id", F.col("_w.lab").alias("prediction"), (-F.col("_w.neg")).cast("int").alias("votes"))


def sweep_votes(neighbors: DataFrame, ks: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Votes for every neighbour count in ``ks`` from one ranked search of max(ks) neighbours.

    A neighbour of rank r votes for every k >= r, so one search serves all counts.
    Returns ``by`` columns, neighbors (= k), id, prediction, votes.
    """
    by = list(by)
    ks = sorted(set(int(x) for x in ks))
    ks_arr = F.array(*[F.lit(x) for x in ks])
    exploded = neighbors.withColumn(
        "neighbors", F.explode(F.filter(ks_arr, lambda x: x >= F.col("rank")))
    )
    return majority_vote(exploded, by=[*by, "neighbors"])


def classify(
    train: DataFrame,
    query: DataFrame,
    k: int,
    dims: int,
    by: Sequence[str] = (),
    id_col: str = "id",
    label_col: str = "label",
    features_col: str = "features",
    **search,
) -> DataFrame:
    """Exact k-NN prediction: the neighbour search followed by the majority vote.

    ``search`` takes the further arguments of :func:`nearest_neighbors`, such as ``distance``.
    """
    nn = nearest_neighbors(
        train, query, k, dims, by=by, id_col=id_col, label_col=label_col, features_col=features_col, **search
    )
    return majority_vote(nn, by=by)
