"""Exact removal of byte strings that occur more than once, from sorted names of sampled suffixes.

Like a difference-cover suffix sort, this orders a sample of the suffixes first and
places the rest by it. Strings are named by threes: three neighbouring bytes give a
name, three neighbouring names a longer one, until a name covers the wanted length.
The cover is chosen by content: of the cores (strings of about half the length)
that lie in a string, the one with the smallest name is sampled. So equal strings
hold equal samples at the same place, and a string whose sample stands nowhere else
cannot repeat. Few positions are sampled, where a cover by position takes two of
three.

Strings with one sample in common follow each other in runs of start positions. When
the whole stretch of a run is equal everywhere, all its strings repeat. Only where
stretches differ, at the ends of repeated passages, are their strings sorted by name
and neighbours compared. Names have 64 bits and are compared under their sample's
name, so different strings pass for equal about once in 2^128 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .places import join_notes, with_places
from .scratch import Scratch
from .tokens import text_slices

#: Distinct stretches around one sample that are compared in one place; more are dealt out by the names of their strings.
MOST_STRETCHES = 20_000
#: Bytes of text that are named at once; names and places take about sixty bytes for each.
NAMED_BYTES = 1_000_000
BYTE_NAMES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
FACTORS = np.random.default_rng(21).integers(1, 1 << 62, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _triple(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Names of triples of names."""
    name = a * FACTORS[0]
    name += b * FACTORS[1]
    name ^= name >> np.uint64(29)
    name += c
    name *= FACTORS[2]
    name ^= name >> np.uint64(32)
    return name


def names(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length (all between the same two powers of three), the name of every string of so many bytes."""
    found, size = BYTE_NAMES[data], 1
    while size * 3 <= min(lengths):
        found, size = _triple(found[: len(found) - 2 * size], found[size : len(found) - size], found[2 * size :]), size * 3
    out = []
    for length in lengths:
        n, last = max(0, len(data) - length + 1), length - size
        out.append(_triple(found[:n], found[last // 2 : last // 2 + n], found[last : last + n]))
    return out


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (``pick``) of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text ends."""
    joined = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
    return joined, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)


def sampled(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of the sampled cores; and for every string start its string's name, its sample, and whether it lies in one text."""
    core = length // 2 + 1
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 3 + (np.zeros(0, bool),)
    whole, cores = names(data, length, core)
    width = length - core + 1
    least = _slide(cores, width, np.minimum)
    starts = np.arange(len(whole))
    inside = starts + length <= ends[np.searchsorted(ends, starts, side="right")]
    held = np.concatenate([np.zeros(width - 1, np.uint64), np.where(inside, least, 0), np.zeros(width - 1, np.uint64)])
    return cores[cores == _slide(held, width, np.maximum)], whole, least, inside


def _runs(whole: np.ndarray, least: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and the stretch's name of every run of strings with one sample."""
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (least[starts[1:]] != least[starts[:-1]])
    first = np.flatnonzero(new)
    within = np.arange(len(starts)) - np.repeat(first, np.diff([*first, len(starts)]))
    first = np.flatnonzero(within % (length // 2) == 0)
    count = np.diff([*first, len(starts)])
    low, high = starts[first], starts[first + count - 1]
    return low, count, _triple(whole[low], whole[high], count.astype(np.uint64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    at = 0
    for part in text_slices(batch.column("row").field("text"), NAMED_BYTES):
        yield at, part
        at += len(part)


def find_samples(length: int):
    """Arrow batch function: the name of every sampled core."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in _texts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(sampled(*_bytes(part), length)[0].view(np.int64))], ["sample"])

    return run


def find_runs(length: int):
    """Arrow batch function: the runs of every text, with its place, their first start in it and number of starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in _texts(batch):
                data, ends = _bytes(part)
                _, whole, least, inside = sampled(data, ends, length)
                low, count, stretch = _runs(whole, least, inside, length)
                text = np.searchsorted(ends, low, side="right")
                begins = np.concatenate([[0], ends])[text]
                place = [batch.column(c).take(pa.array(text + at)) for c in ("file", "at")]
                columns = [least[low].view(np.int64), stretch.view(np.int64), low - begins, count]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *place], ["sample", "stretch", "low", "starts", "file", "at"])

    return run


def cut_stretches(length: int):
    """Arrow batch function: the bytes of each chosen stretch, or its strings' names by part where a sample has several parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, chosen in zip(batch.column("row"), batch.column("chosen").to_pylist(), strict=True):
                text = row["text"].as_py().encode()
                for c in chosen:
                    piece = text[c["low"] : c["low"] + c["starts"] + length - 1]
                    if c["parts"] == 1:
                        out.append((c["sample"], 0, c["stretch"], piece, None))
                        continue
                    own = names(np.frombuffer(piece, np.uint8), length)[0]
                    part = own % np.uint64(c["parts"])
                    for p in np.unique(part):
                        offsets = np.flatnonzero(part == p)
                        out.append((c["sample"], int(p), c["stretch"], own[offsets].tobytes(), offsets.astype(np.int32).tobytes()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["sample", "part", "stretch", "data", "offsets"])

    return run


def _repeated(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of starts in each stretch whose strings occur twice or more under the same sample."""
    data, offsets = rows["data"].to_pylist(), rows["offsets"].to_pylist()
    plain = [i for i, o in enumerate(offsets) if o is None]
    sizes = np.array([len(data[i]) for i in plain], np.int64)
    own = names(np.frombuffer(b"".join(data[i] for i in plain), np.uint8), length)[0] if plain else np.zeros(0, np.uint64)
    row = np.repeat(np.array(plain, np.int64), sizes)[: len(own)]
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)[: len(own)]
    valid = at + length <= np.repeat(sizes, sizes)[: len(own)]
    dealt = [i for i, o in enumerate(offsets) if o is not None]
    name = np.concatenate([own[valid], *[np.frombuffer(data[i], np.uint64) for i in dealt]])
    row = np.concatenate([row[valid], *[np.full(len(offsets[i]) // 4, i) for i in dealt]])
    at = np.concatenate([at[valid], *[np.frombuffer(offsets[i], np.int32) for i in dealt]])
    sample = rows["sample"].to_numpy()[row]
    order = np.lexsort((name, sample))
    same = (name[order[1:]] == name[order[:-1]]) & (sample[order[1:]] == sample[order[:-1]])
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    row, at = row[found], at[found]
    order = np.lexsort((at, row))
    row, at = row[order], at[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(first) else first
    columns = [rows["sample"].to_numpy()[row[first]], rows["stretch"].to_numpy()[row[first]], at[first].astype(np.int64), at[last].astype(np.int64)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["sample", "stretch", "first", "last"])


def compare_stretches(length: int):
    """Arrow batch function over rows sorted by sample and part, which it takes together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch["sample"].to_numpy(), batch["part"].to_numpy()])
            cut = int((key != key[:, -1:]).any(axis=0).sum())
            if cut or (held and (held[-1]["sample"][-1], held[-1]["part"][-1]) != (batch["sample"][0], batch["part"][0])):
                yield _repeated(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _repeated(pa.Table.from_batches(held), length)

    return run


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batch function: what is left of each text without its spans of repeated bytes."""
    for batch in batches:
        out = []
        for row, spans in zip(batch.column("row"), batch.column("spans").to_pylist(), strict=True):
            text, kept, at, runs = row["text"].as_py().encode(), [], 0, 0
            reach = -1
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > reach:
                    kept.append(text[at : span["start"]])
                    runs += 1
                reach = at = max(reach, span["end"])
            kept.append(text[at:])
            left = b"".join(kept)
            out.append((row["doc_id"].as_py(), len(text), len(text) - len(left), runs, left))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [batch.column("row").type.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(placed: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """For each text (file, at) with repeated strings: ``spans``, an array of byte ranges that may overlap."""
    samples = placed.mapInArrow(find_samples(length), "sample long").groupBy("sample").count()
    shared = scratch.keep(samples.where("count > 1").select("sample"), "samples")
    runs = placed.mapInArrow(find_runs(length), "sample long, stretch long, low long, starts long, file long, at long")
    runs = scratch.keep(runs.join(shared, "sample"), "runs")

    alike = runs.groupBy("sample").agg(F.count("*").alias("n"), F.min("stretch").alias("least"), F.max("stretch").alias("most"))
    alike = scratch.keep(alike.select("sample", ((F.col("n") > 1) & (F.col("least") == F.col("most"))).alias("alike")), "alike")
    runs = runs.join(alike, "sample")
    chosen = runs.where("not alike").groupBy("sample", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("file", "at", "low", "starts")).alias("one"))
    chosen = scratch.keep(chosen, "stretches")
    parts = chosen.groupBy("sample").agg(F.ceil(F.count("*") / MOST_STRETCHES).cast("int").alias("parts"))
    places = chosen.join(parts, "sample").groupBy("one.file", "one.at").agg(F.collect_list(F.struct("sample", "stretch", "one.low", "one.starts", "parts")).alias("chosen"))
    pieces = join_notes(placed, places, scratch, "chosen").mapInArrow(cut_stretches(length), "sample long, part int, stretch long, data binary, offsets binary")
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = pieces.repartition(tasks, "sample", "part").sortWithinPartitions("sample", "part")
    compared = compared.mapInArrow(compare_stretches(length), "sample long, stretch long, first long, last long")

    twice = chosen.where("copies > 1").select("sample", "stretch", F.lit(0).cast("long").alias("first"), (F.col("one.starts") - 1).alias("last"))
    some = runs.where("not alike").join(compared.union(twice), ["sample", "stretch"])
    found = runs.where("alike").select("file", "at", F.col("low").alias("start"), (F.col("low") + F.col("starts") - 1 + length).alias("end"))
    found = found.union(some.select("file", "at", F.col("low") + F.col("first"), F.col("low") + F.col("last") + length))
    return found.groupBy("file", "at").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes that a string of ``length`` bytes covers which also starts anywhere else.

    Takes ``doc_id`` and ``text``; further columns are ignored. Texts are UTF-8 bytes,
    null is empty, and strings never cross texts. Overlapping occurrences and those in
    the same text count, and all are judged on the input: no occurrence stays. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``
    (the bytes left, which may start or end inside a character). Repeated rows are
    texts of their own. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    placed = with_places(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), scratch)
    spans = repeated_spans(placed, length, scratch)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return join_notes(placed, spans, scratch, "spans", every=True).mapInArrow(without_spans, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
