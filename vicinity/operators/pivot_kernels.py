"""Arrow-batch kernels of the pivot-pruned neighbour search.

These run inside Spark tasks over Arrow record batches: NumPy computes the
distances of a batch of rows to a group's pivots, the nearest pivot of each
row, the cells that can hold one of a query's nearest rows, and the nearest rows
within a cell. Spark deals rows to cells and ranks what the cells return. The module is pickled by
value, so executors need not have the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle

# Relative slack on pruning bounds, so that rounding in the bound arithmetic can
# only widen the search, never narrow it.
SLACK = 1e-9
# Query rows per output batch: a query is copied once for each cell it may need.
_OUT_ROWS = 20_000
_SLACK = SLACK
_TINY = 1e-300
_CHUNK_ELEMENTS = 4_000_000
_CACHED_ELEMENTS = 250_000
# Training rows that a task compares at once with the query rows near them.
BOX_ROWS = 64
# Training rows that first bound how far a query row's k-th nearest row can be.
FIRST_ROWS = 128
# Boxes that are searched before all others, to lower that bound.
NEARER_BOXES = 48
# Boxes that are searched at once after these. A query row far from all others has most of them within its bound.
MOST_BOXES = 128
# Vectors with more positions than this are too far apart from each other for boxes to help.
WIDE = 16


def _group_rows(batch: pa.RecordBatch, by: Sequence[str]) -> dict[tuple, np.ndarray]:
    """Row indices of an Arrow batch per group key."""
    if not by:
        return {(): np.arange(batch.num_rows)}
    keys = list(zip(*[batch.column(c).to_pylist() for c in by]))
    groups: dict[tuple, list] = {}
    for i, key in enumerate(keys):
        groups.setdefault(key, []).append(i)
    return {key: np.array(ix) for key, ix in groups.items()}


def _small(batches: Iterator[pa.RecordBatch], pivots: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose distances to all pivots fit in bounded memory."""
    step = max(1, _CHUNK_ELEMENTS // max(1, pivots))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _matrix(batch: pa.RecordBatch | pa.Table, name: str, dims: int) -> np.ndarray:
    column = batch.column(name)
    values = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(batch.num_rows, dims)


def _pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of every row of ``x`` to every pivot, computed in chunks of bounded memory."""
    out = np.empty((x.shape[0], pivots.shape[0]), dtype=np.float64)
    step = max(1, _CHUNK_ELEMENTS // max(1, pivots.size))
    for lo in range(0, x.shape[0], step):
        diff = x[lo : lo + step, None, :] - pivots[None, :, :]
        out[lo : lo + step] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    return out


class PivotTree:
    """A group's pivots under about sqrt(m) top pivots, so that a row is compared with few of them.

    Every pivot belongs to its nearest top pivot. ``reach`` says how far rows lie
    beyond each pivot; a whole group is skipped when even its farthest-reaching row
    cannot lie within the bound. So the pivots compared grow far more slowly than
    the pivots there are.
    """

    def __init__(self, pivots: np.ndarray, reach: np.ndarray):
        self.pivots = pivots
        self.tops = pivots[: max(1, int(np.ceil(np.sqrt(len(pivots)))))]
        d = _pivot_distances(pivots, self.tops)
        nearest = d.argmin(axis=1)
        self.members = [np.flatnonzero(nearest == t) for t in range(len(self.tops))]
        self.reach = np.array([(d[m, t] + reach[m]).max() if len(m) else -np.inf for t, m in enumerate(self.members)])

    def visit(self, x: np.ndarray, bound: np.ndarray, top: np.ndarray):
        """Yield (rows of ``x``, pivots, distances) by group: each row's nearest group first, then those within ``bound``.

        The caller may lower ``bound`` in place meanwhile. ``top`` has the distances to the top pivots.
        """
        first = np.where(self.reach > -np.inf, top, np.inf).argmin(axis=1)
        for nearest in (True, False):
            for t, pivots in enumerate(self.members):
                if not len(pivots):
                    continue
                near = first == t
                if not nearest:
                    near = ~near & (top[:, t] - self.reach[t] <= bound * (1.0 + _SLACK) + _TINY + (top[:, t] + self.reach[t]) * _SLACK)
                rows = np.flatnonzero(near)
                if len(rows):
                    yield rows, pivots, _pivot_distances(x[rows], self.pivots[pivots])


def projected(x: np.ndarray, metric: str) -> np.ndarray:
    """The vectors in the space whose straight-line distances bound the search: for the cosine, all have length one or zero."""
    if metric != "cosine":
        return x
    size = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return x / np.where(size > 0, size, 1.0)


def straight_line(distance: np.ndarray, metric: str) -> np.ndarray:
    """How far apart, at most, two vectors of such a distance lie in a straight line between their projections."""
    if metric == "cosine":
        return np.sqrt(2.0 * np.maximum(distance, 0.0) + 1e-12)
    return distance * (1.0 + _SLACK) + _TINY


def nearest_pivot(tree: PivotTree, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row of ``x``, and its distance."""
    top = _pivot_distances(x, tree.tops)
    least, own = top.min(axis=1), top.argmin(axis=1)
    for rows, cols, d in tree.visit(x, least, top):
        j = d.argmin(axis=1)
        found = d[np.arange(len(rows)), j]
        better = found < least[rows]
        least[rows[better]], own[rows[better]] = found[better], cols[j[better]]
    return own, least


def assign_cells(by: Sequence[str], pivots: dict[tuple, np.ndarray], dims: int, metric: str = "euclidean"):
    """Arrow batch function: the nearest pivot (_cell) of each training row and its distance (_dc)."""

    most = max((int(np.sqrt(len(p))) for p in pivots.values()), default=0)

    def run(batches):
        trees = {key: PivotTree(p, np.zeros(len(p))) for key, p in pivots.items()}
        for batch in _small(batches, most):
            x = projected(_matrix(batch, "_f", dims), metric)
            cell = np.zeros(batch.num_rows, dtype=np.int32)
            dc = np.zeros(batch.num_rows, dtype=np.float64)
            for key, ix in _group_rows(batch, by).items():
                cell[ix], dc[ix] = nearest_pivot(trees[key], x[ix])
            yield batch.append_column("_cell", pa.array(cell)).append_column("_dc", pa.array(dc))

    return run


def near_cells(tree: PivotTree, cells: dict, x: np.ndarray, k: int, known: float | np.ndarray = np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The search radius of each row of ``x``, and (row, cell, distance to its pivot) of all cells that can hold a k-nearest row.

    Pivots are training rows, so the k-th smallest distance to any of them bounds the
    k-th nearest row, and so does the distance to a pivot plus the k-th radius of its
    cell. ``known`` bounds it if k rows have been found already. Without any of these,
    all cells count. Bounds carry a slack relative to the magnitudes involved, so
    rounding can only add cells.
    """
    n, r, rk = cells["n"], cells["r"], np.where(cells["rk"] >= 0, cells["rk"], np.inf)
    top = _pivot_distances(x, tree.tops)
    bound = np.minimum((top + rk[: top.shape[1]]).min(axis=1), known)
    if top.shape[1] >= k:
        bound = np.minimum(bound, np.partition(top, k - 1, axis=1)[:, k - 1])

    def within(d, rows, cols):
        return (d - r[cols] <= bound[rows] * (1.0 + _SLACK) + _TINY + (d + r[cols]) * _SLACK) & (n[cols] > 0)

    found = []
    for rows, cols, d in tree.visit(x, bound, top):
        least = (d + rk[cols]).min(axis=1)
        if d.shape[1] >= k:
            least = np.minimum(least, np.partition(d, k - 1, axis=1)[:, k - 1])
        bound[rows] = np.minimum(bound[rows], least)
        i, j = np.nonzero(within(d, rows[:, None], cols[None, :]))
        found.append((rows[i], cols[j], d[i, j]))
    rows, cols, d = (np.concatenate(c) for c in zip(*found))
    kept = within(d, rows, cols)
    return bound * (1.0 + _SLACK) + _TINY, rows[kept], cols[kept], d[kept]


def home_blocks(by: Sequence[str], cells: dict[tuple, dict], dims: int, metric: str):
    """Arrow batch function: the cell around each query row (_cell) and one of its sub-blocks (_sub); groups without rows drop out."""

    most = max((int(np.sqrt(len(c["pivots"]))) for c in cells.values()), default=0)

    def run(batches):
        trees = {key: PivotTree(c["pivots"], np.zeros(len(c["pivots"]))) for key, c in cells.items()}
        for batch in _small(batches, most):
            x = projected(_matrix(batch, "_qf", dims), metric)
            cell, sub = np.full(batch.num_rows, -1, np.int32), np.zeros(batch.num_rows, np.int32)
            for key, ix in _group_rows(batch, by).items():
                if key in cells:
                    cell[ix], _ = nearest_pivot(trees[key], x[ix])
                    sub[ix] = ix % np.maximum(cells[key]["nsub"][cell[ix]], 1)
            found = batch.append_column("_cell", pa.array(cell)).append_column("_sub", pa.array(sub))
            yield found.filter(pa.array(cell >= 0))

    return run


def other_blocks(by: Sequence[str], cells: dict[tuple, dict], dims: int, k: int, metric: str):
    """Arrow batch function: the further (cell, sub-block) pairs that can hold a k-nearest row of a query row.

    ``_R`` is the distance of the k-th nearest row in the query's own block. A cell
    counts if its ball, its box and its side of the plane halfway to the own cell's
    pivot all come that near.
    """

    most = max((len(c["pivots"]) for c in cells.values()), default=0)

    def run(batches):
        trees = {key: PivotTree(c["pivots"], c["r"]) for key, c in cells.items()}
        for batch in _small(batches, most):
            x = projected(_matrix(batch, "_qf", dims), metric)
            home, own, known = (batch.column(c).to_numpy() for c in ("_cell", "_sub", "_R"))
            known = straight_line(known, metric)
            for key, ix in _group_rows(batch, by).items():
                c = cells[key]
                # Pivots bound the k-th nearest row in a straight line, which only the Euclidean distance ranks by.
                bound, qi, cj, d = near_cells(trees[key], c, x[ix], k if metric == "euclidean" else sys.maxsize, known[ix])
                q, first = x[ix[qi]], c["pivots"][home[ix[qi]]]
                beyond = np.maximum(np.maximum(c["lo"][cj] - q, q - c["hi"][cj]), 0.0)
                to_first, between = ((q - first) ** 2).sum(axis=1), np.sqrt(((c["pivots"][cj] - first) ** 2).sum(axis=1))
                past = d * d - to_first - (d * d + to_first) * _SLACK
                near = (np.sqrt((beyond * beyond).sum(axis=1)) <= bound[qi] * (1.0 + _SLACK)) & (past <= 2.0 * between * bound[qi])
                qi, cj = qi[near], cj[near]
                reps = c["nsub"][cj]
                sub = np.arange(int(reps.sum())) - np.repeat(np.cumsum(reps) - reps, reps)
                rows, cell = np.repeat(ix[qi], reps), np.repeat(cj, reps)
                further = (cell != home[rows]) | (sub != own[rows])
                rows, cell, sub = rows[further], cell[further].astype(np.int32), sub[further].astype(np.int32)
                for start in range(0, len(rows), _OUT_ROWS):
                    cut = slice(start, start + _OUT_ROWS)
                    out = batch.select([*by, "id", "_qf", "_R"]).take(pa.array(rows[cut]))
                    yield out.append_column("_cell", pa.array(cell[cut])).append_column("_sub", pa.array(sub[cut]))

    return run


def _boxes(x: np.ndarray, size: int) -> list[np.ndarray]:
    """The rows of ``x`` in boxes of at most ``size`` rows, halved along their longest side."""
    waiting, found = [np.arange(len(x))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            found.append(rows)
            continue
        part, half = x[rows], len(rows) // 2
        rows = rows[np.argpartition(part[:, (part.max(axis=0) - part.min(axis=0)).argmax()], half)]
        waiting += [rows[:half], rows[half:]]
    return found


def _within(q: np.ndarray, t: np.ndarray, bound: np.ndarray, k: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``q`` and ``t`` that lie within each query row's ``bound`` in a straight line, give or take rounding.

    One matrix product gives all squared distances. Vectors are taken from the middle of
    ``q``, so that its rounding error is small where distances are. Where very many pairs
    lie within the bound, only those are kept that can be among the ``k`` nearest, if given.
    """
    middle = q.mean(axis=0)
    q, t = q - middle, t - middle
    q_size, t_size = ((x * x).sum(axis=1, keepdims=True) for x in (q, t))
    less = 1.0 - _SLACK / 10_000
    left = np.concatenate([-2.0 * q, less * q_size, np.ones((len(q), 1))], axis=1)
    right = np.concatenate([t, np.ones((len(t), 1)), less * t_size], axis=1).T
    most, found = (bound * bound)[:, None], []
    step = max(1, _CACHED_ELEMENTS // len(q))
    for start in range(0, len(t), step):
        near = left @ right[:, start : start + step]
        close = np.flatnonzero(near <= most)
        if k is not None and near.shape[1] > k and len(close) > 4 * k * len(q):
            rounding = (q_size + t_size[start : start + step].max()) * (_SLACK / 2_000)
            close = np.flatnonzero(near <= np.minimum(most, np.partition(near, k - 1, axis=1)[:, k - 1 : k] + rounding))
        i, j = np.divmod(close, near.shape[1])
        found.append((i, j + start))
    i, j = (np.concatenate(c) for c in zip(*found))
    return i, j


def _pair_distances(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """The distance of each row of ``a`` to the same row of ``b``, added up position by position like the column expressions."""

    def total(x: np.ndarray) -> np.ndarray:
        out = x[:, 0].copy()
        for p in range(1, x.shape[1]):
            out += x[:, p]
        return out

    if metric == "manhattan":
        return total(np.abs(a - b))
    if metric == "cosine":
        aa, bb = total(a * a), total(b * b)
        size = np.sqrt(aa * bb)
        apart = 1.0 - np.divide(total(a * b), size, out=np.zeros_like(size), where=size > 0)
        return np.where((aa == 0) & (bb == 0), 0.0, apart)
    return np.sqrt(total((a - b) ** 2))


def k_closest(q: np.ndarray, t: np.ndarray, order: np.ndarray, k: int, metric: str, known: np.ndarray):
    """Yield (query rows, training rows, distances) of the k nearest rows of each query row, for some query rows at a time.

    Both sides are put in small boxes. The query rows of a box are compared with the
    nearest boxes of training rows first, and then with all that can hold a nearer row
    than those found, or than ``known``.
    """
    flat_q, flat_t = projected(q, metric), projected(t, metric)
    boxes = _boxes(flat_t, BOX_ROWS)
    rows, sizes = np.concatenate(boxes), np.array([len(b) for b in boxes])
    starts = np.cumsum(sizes) - sizes
    low, high = np.minimum.reduceat(flat_t[rows], starts), np.maximum.reduceat(flat_t[rows], starts)

    def held(chosen: np.ndarray) -> np.ndarray:
        return np.concatenate([boxes[b] for b in chosen])

    for asked in _boxes(flat_q, 2 * BOX_ROWS):
        part = flat_q[asked]
        gap = np.maximum(np.maximum(low - part.max(axis=0), part.min(axis=0) - high), 0.0)
        apart = np.sqrt((gap * gap).sum(axis=1))
        near = np.argsort(apart, kind="stable")
        bound = straight_line(known[asked], metric)
        first = held(near[: np.searchsorted(np.cumsum(sizes[near]), max(k, FIRST_ROWS)) + 1])
        if len(first) >= k:
            i, j = (c.ravel() for c in np.indices((len(asked), len(first))))
            d = _pair_distances(q[asked[i]], t[first[j]], metric).reshape(len(asked), len(first))
            bound = np.minimum(bound, straight_line(np.partition(d, k - 1, axis=1)[:, k - 1], metric))
        i, j, d = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        waiting, step = near[apart[near] <= bound.max()], NEARER_BOXES
        while len(waiting):
            chosen, waiting, step = waiting[:step], waiting[step:], MOST_BOXES
            gap = np.maximum(np.maximum(low[chosen] - part[:, None], part[:, None] - high[chosen]), 0.0)
            reached = np.sqrt((gap * gap).sum(axis=2)) <= bound[:, None]
            some, chosen = np.flatnonzero(reached.any(axis=1)), chosen[reached.any(axis=0)]
            if len(some):
                columns = held(chosen)
                i_new, j_new = _within(part[some], flat_t[columns], bound[some], k if metric == "euclidean" else None)
                i_new, j_new = some[i_new], columns[j_new]
                i, j = np.concatenate([i, i_new]), np.concatenate([j, j_new])
                d = np.concatenate([d, _pair_distances(q[asked[i_new]], t[j_new], metric)])
                ranked = np.lexsort((order[j], d, i))
                i, j, d = i[ranked], j[ranked], d[ranked]
                kept = np.arange(len(i)) - np.searchsorted(i, i) < k
                i, j, d = i[kept], j[kept], d[kept]
                ends = np.searchsorted(i, np.arange(len(asked)), side="right")
                full = np.diff(ends, prepend=0) == k
                bound[full] = np.minimum(bound[full], straight_line(d[ends[full] - 1], metric))
            waiting = waiting[apart[waiting] <= bound.max()]
        yield asked[i], j, d


def _wide_closest(q: np.ndarray, t: np.ndarray, order: np.ndarray, k: int):
    """Like :func:`k_closest` for wide vectors, where no bound spares work.

    A matrix product finds the pairs that can be among the k nearest within its
    rounding error; only their distances are added up exactly, position by position.
    """
    tt, last = (t * t).sum(axis=1), min(k, len(t)) - 1
    step = max(1, _CHUNK_ELEMENTS // len(t))
    for start in range(0, len(q), step):
        part = q[start : start + step]
        size = (part * part).sum(axis=1)
        near = size[:, None] + tt - 2.0 * (part @ t.T)
        most = np.partition(near, last, axis=1)[:, last] + (size + tt.max()) * (_SLACK / 1000 * q.shape[1])
        i, j = np.nonzero(near <= most[:, None])
        total = np.zeros(len(i))
        for p in range(q.shape[1]):
            total += (part[i, p] - t[j, p]) ** 2
        d = np.sqrt(total)
        best = np.lexsort((order[j], d, i))
        i, j, d = i[best], j[best], d[best]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        yield i[kept] + start, j[kept], d[kept]


def _closest_rows(query: pa.Table, train: pa.Table, dims: int, k: int, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, training row and distance of the k nearest rows of each query row, in order of query rows and ranks."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if query.num_rows and train.num_rows:
        order = np.empty(train.num_rows, np.int64)
        order[pa.compute.sort_indices(train["neighbor_id"], null_placement="at_start").to_numpy()] = np.arange(train.num_rows)
        q, t = _matrix(query, "_qf", dims), _matrix(train, "_tf", dims)
        if dims > WIDE:
            found += _wide_closest(q, t, order, k)
        else:
            known = query["_R"].to_numpy() if "_R" in query.column_names else np.full(len(q), np.inf)
            found += ((i[d <= known[i]], j[d <= known[i]], d[d <= known[i]]) for i, j, d in k_closest(q, t, order, k, metric, known))
    i, j, d = (np.concatenate(c) for c in zip(*found))
    by_row = np.argsort(i, kind="stable")
    return i[by_row], j[by_row], d[by_row]


def nearest_in_block(by: Sequence[str], dims: int, k: int, metric: str = "euclidean"):
    """Cogroup function: the k nearest of a block's training rows for each of a block's query rows, a row for each pair."""

    def run(key, query: pa.Table, train: pa.Table) -> pa.Table:
        query, train = query.combine_chunks(), train.combine_chunks()
        i, j, d = _closest_rows(query, train, dims, k, metric)
        rows, near = query.select([*by, "id"]).take(pa.array(i)), train.select(["neighbor_id", "neighbor_label"]).take(pa.array(j))
        columns = {c: rows[c] for c in [*by, "id"]} | {c: near[c] for c in ("neighbor_id", "neighbor_label")}
        return pa.table(columns | {"distance": pa.array(d)})

    return run


def nearest_lists(dims: int, k: int, metric: str):
    """Cogroup function: each query row with the list of its k nearest rows in the block (_near) and the k-th distance (_R), infinite below k."""

    def run(key, query: pa.Table, train: pa.Table) -> pa.Table:
        query, train = query.combine_chunks(), train.combine_chunks()
        i, j, d = _closest_rows(query, train, dims, k, metric)
        ends = np.searchsorted(i, np.arange(query.num_rows + 1))
        radius = np.full(query.num_rows, np.inf)
        full = np.diff(ends) == k
        radius[full] = d[ends[1:][full] - 1]
        near = train.select(["neighbor_id", "neighbor_label"]).take(pa.array(j)).combine_chunks()
        parts = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in near.columns]
        pairs = pa.StructArray.from_arrays([*parts, pa.array(d)], names=["neighbor_id", "neighbor_label", "distance"])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
        return query.drop_columns(["_part"]).append_column("_R", pa.array(radius)).append_column("_near", lists)

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
