"""Product quantisation of vectors: short codes from codebooks fitted on all rows, exact in integers.

Each vector is cut into equal parts, and each part takes the index of the nearest
entry in its position's codebook. Fitting alternates between assigning all parts
and moving each entry to the mean of its parts.

Most parts keep their entry from one round to the next, and a bound proves it
without comparing all entries. When a part is compared with every entry, its
distance to the second nearest is kept with the round's number as a stamp. All
codebooks are kept too, so a later round knows how far each entry has really moved
since the stamp: the norm of its summed steps, never more than the sum of their
norms. No other entry can have come nearer than the kept distance less the largest
such move. Only parts whose own entry is not closer than that are compared with
all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

#: Keeps rounding in a bound from ever widening it.
SLACK = 1e-6


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, parts: int) -> tuple[DataFrame, int]:
    """The rows with an id and a vector of finite numbers, as integers ``floor(scale * x)``, and the vectors' length.

    Integers are clipped at a size whose squared distances are exact in double
    precision (about 90,000 times ``scale`` for parts of four numbers).
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite)
    sizes = rows.agg(F.min(F.size(x)).alias("least"), F.max(F.size(x)).alias("most")).first()
    width = sizes["most"] or 0
    if sizes["least"] != sizes["most"] or width % parts:
        raise ValueError(f"vectors must all have one length, a multiple of {parts}; found {sizes['least']} to {width}")
    most = float(int((2**51 / max(1, width // parts)) ** 0.5))
    whole = F.transform(x, lambda v: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(v.cast("double") * scale).cast("double"))).cast("int"))
    return rows.withColumn("_x", whole), width


def first_vectors(rows: DataFrame, id_col: str, entries: int) -> np.ndarray:
    """The integer vectors of the ``entries`` smallest ids; of rows that share an id, the smallest vector."""
    found: dict = {}
    while len(found) < entries:
        after = rows.where(F.col(id_col) > max(found)) if found else rows
        batch = after.select(F.col(id_col).alias("id"), "_x").orderBy("id", "_x").limit(entries - len(found)).collect()
        if not batch:
            break
        for row in batch:
            found.setdefault(row["id"], row["_x"])
    return np.array(list(found.values()), np.float64)


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every entry of ``book``, exact for clipped integers."""
    return (x * x).sum(1)[:, None] - 2.0 * (x @ book.T) + (book * book).sum(1)


class Assigner:
    """Assigns parts to the latest of ``history``, the codebooks of all rounds so far (round, part, entry, position)."""

    def __init__(self, history: np.ndarray):
        self.history = history
        now = history[-1]
        #: By round, part and entry: how far the entry has moved since.
        self.moved = np.sqrt(((now[None] - history) ** 2).sum(-1))
        self.most = np.sort(self.moved, axis=-1)[..., -2:]

    def part(self, p: int, x: np.ndarray, code: np.ndarray, rest: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """The squared distances of parts ``x`` to their entries; updates code, second-nearest distance and stamp in place."""
        book = self.history[-1][p]
        own = ((x - book[code]) ** 2).sum(1)
        largest = self.most[stamp, p]
        others = np.where(self.moved[stamp, p, code] == largest[:, -1], largest[:, 0], largest[:, -1])
        again = np.flatnonzero(np.sqrt(own) * (1 + SLACK) >= (rest - others) * (1 - SLACK) - SLACK)
        for start in range(0, len(again), 65536):
            at = again[start : start + 65536]
            d = _squares(x[at], book)
            rows, nearest = np.arange(len(at)), d.argmin(1)
            own[at], code[at], stamp[at] = d[rows, nearest], nearest, len(self.history) - 1
            d[rows, nearest] = np.inf
            rest[at] = np.sqrt(d.min(1)) * (1 - SLACK)
        return own


def _rows(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as one list for each row."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel(), kind))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def assign_parts(history: np.ndarray):
    """Arrow batch function that brings the columns _code, _rest, _stamp and _error up to the latest codebooks."""
    parts, width = history.shape[1], history.shape[3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = Assigner(history)
        for batch in batches:
            n = batch.num_rows
            x = _matrix(batch.column("_x"), parts * width, np.float64).reshape(n, parts, width)
            if len(history) == 1:
                code, stamp, rest = np.zeros((n, parts), np.int64), np.zeros((n, parts), np.int64), np.full((n, parts), -1.0)
            else:
                code, stamp, rest = (_matrix(batch.column(c), parts, k) for c, k in (("_code", np.int64), ("_stamp", np.int64), ("_rest", np.float64)))
            error = np.zeros(n)
            for p in range(parts):
                error += assigner.part(p, x[:, p], code[:, p], rest[:, p], stamp[:, p])
            below = np.nextafter(rest.astype(np.float32), np.float32(-np.inf))
            new = {"_code": _rows(code, pa.int16()), "_rest": _rows(below, pa.float32()), "_stamp": _rows(stamp, pa.int16()), "_error": pa.array(error.astype(np.int64))}
            kept = {c: batch.column(c) for c in batch.schema.names if c not in new}
            yield pa.RecordBatch.from_pydict(kept | new)

    return run


def sum_parts(parts: int, entries: int, width: int):
    """Arrow batch function: for every entry that has parts in this task, their number and their sums by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((width, parts * entries), np.int64)
        for batch in batches:
            cell = (_matrix(batch.column("_code"), parts, np.int64) + np.arange(parts) * entries).ravel()
            x = _matrix(batch.column("_x"), parts * width, np.float64).reshape(-1, width)
            counts += np.bincount(cell, minlength=len(counts))
            for i in range(width):
                sums[i] += np.bincount(cell, x[:, i], len(counts)).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *map(pa.array, sums[:, used])], ["cell", "n", *[f"s{i}" for i in range(width)]])

    return run


def _moved_entries(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floor of its parts' mean. Reads one row an entry to the driver."""
    parts, entries, width = book.shape
    names = ["n", *[f"s{i}" for i in range(width)]]
    sums = state.select("_x", "_code").mapInArrow(sum_parts(parts, entries, width), ", ".join(f"{c} long" for c in ["cell", *names]))
    new = book.copy()
    for row in sums.groupBy("cell").agg(*[F.sum(c).alias(c) for c in names]).collect():
        new[divmod(row["cell"], entries)] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return new


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = ("label",),
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """The code and error of every usable vector, and the codebooks (part, entry, position).

    The rows have ``row`` (a struct of the id and the ``keep`` columns), ``code`` (one
    byte a part) and ``error`` (the squared distance to the coded vector, in scaled
    integers). Codebooks start from the vectors of the smallest ids; ties go to the
    lower entry, and unused entries stay where they are. Rows without an id or with a
    null vector, a null component or one that is not finite are left out. Repeated
    rows are all coded. Without usable rows the result and the codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part: use 1 to 256 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    rows, width = usable_vectors(vectors, id_col, vector_col, scale, parts)
    first = first_vectors(rows, id_col, entries)
    state = rows.select(F.struct(id_col, *keep).alias("row"), "_x")
    coded = f"row {state.schema['row'].dataType.simpleString()}, _x array<int>, _code array<smallint>, _rest array<float>, _stamp array<smallint>, _error long"
    if not len(first):
        empty = vectors.sparkSession.createDataFrame([], coded).select("row", F.lit(None).cast("binary").alias("code"), F.col("_error").alias("error"))
        return empty, np.zeros((parts, 0, 0))
    history = first.reshape(len(first), parts, width // parts).transpose(1, 0, 2)[None]
    for turn in range(rounds + 1):
        state = scratch.keep(state.mapInArrow(assign_parts(history), coded), f"round-{turn}")
        if turn:
            scratch.drop(f"round-{turn - 1}")
        if turn < rounds:
            history = np.concatenate([history, _moved_entries(state, history[-1])[None]])
    as_bytes = F.unhex(F.array_join(F.transform("_code", lambda c: F.lpad(F.hex(c.cast("long")), 2, "0")), ""))
    return state.select("row", as_bytes.alias("code"), F.col("_error").alias("error")), history[-1]
