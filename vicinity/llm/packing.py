"""Packing documents into training sequences with minimum slack, from a count of pieces by length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import dense_positions
from .places import join_notes, with_places
from .scratch import Scratch
from .tokens import word_encoder

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece")


def document_pieces(docs: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Token ids of every document and the end id, cut into pieces of at most ``window`` ids.

    ``piece`` numbers the pieces uniquely within one run of the plan, so the result is to be written before it is used.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, number = word_encoder(tokenizer_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            rows: list[tuple] = []
            for n, ids in enumerate(encoder.encode(batch["text"], end_id)):
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((n, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), number, piece.tobytes()))
                    number += 1
                if len(rows) >= 5000 or n == batch.num_rows - 1:
                    places, *columns = zip(*rows, strict=True)
                    kinds = [*[pa.int64()] * 5, pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(places)), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], names=[*PIECE_COLUMNS, "ids"]
                    )
                    rows = []

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, piece long, ids binary")


def fullest_window(counts: dict[int, int], window: int) -> dict[int, int]:
    """How many pieces of each length to put into one window: the longest piece left, and those that fill the rest best.

    The sums that pieces can reach are the bits of one integer. A length's pieces
    join in lots of 1, 2, 4, ..., and each lot notes the sums it reached first,
    from which the choice is traced back.
    """
    longest = max(counts)
    room = window - longest
    reached, lots, everything = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            lot = min(lot, left)
            fresh = (reached << lot * length) & everything & ~reached
            if fresh:
                lots.append((fresh, length, lot))
                reached |= fresh
            left, lot = left - lot, 2 * lot
    chosen, total = {longest: 1}, reached.bit_length() - 1
    for fresh, length, lot in reversed(lots):
        if fresh >> total & 1:
            chosen[length] = chosen.get(length, 0) + lot
            total -= lot * length
    return chosen


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equal windows: for a run of pieces of one length, where they go. Sorted by ``length`` and ``first``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    per_window: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks among the pieces of their length."""
        run = np.searchsorted((self.length << 48) + self.first, (length << 48) + rank, side="right") - 1
        window, copy = np.divmod(rank - self.first[run], self.per_window[run])
        return self.sequence[run] + window, self.offset[run] + copy * length


def plan_packing(counts: dict[int, int], window: int) -> PackingPlan:
    """Fill windows until no piece is left. A filling is used as often as the counts allow, so the work
    depends on the number of lengths, at most ``window``, not on the number of pieces."""
    counts, used, sequence, runs = dict(counts), dict.fromkeys(counts, 0), 0, []
    while counts:
        chosen = fullest_window(counts, window)
        times, offset = min(counts[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            runs.append((length, used[length], sequence, offset, n))
            used[length] += times * n
            offset += length * n
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        sequence += times
    return PackingPlan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` token ids with little padding.

    Takes ``doc_id`` and ``text``; further columns are ignored. A null or empty text
    is its end id alone; repeated rows are packed each. Returns one row per piece:
    ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``piece``, ``sequence_id``, ``offset`` and ``ids`` (the ids as
    little-endian binary; left out without ``with_ids``). An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.keep(document_pieces(docs, tokenizer_file, window, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, shorter, total = plan_packing(counts, window), np.zeros(window + 2, np.int64), 0
    for length in range(window + 1):
        total += counts.get(length, 0)
        shorter[length + 1] = total

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            sequence, offset = plan.place(length, batch["pos"].to_numpy() - shorter[length])
            yield pa.RecordBatch.from_arrays([batch["file"], batch["at"], pa.array(sequence), pa.array(offset)], names=["file", "at", "sequence_id", "offset"])

    rows = with_places(pieces.select(*PIECE_COLUMNS, *["ids"] * with_ids), scratch)
    ranked = dense_positions(rows.select("row.length", "row.piece", "file", "at"), ["length", "piece"]).select("length", "file", "at", "pos")
    places = ranked.mapInArrow(place, "file long, at long, sequence_id long, offset long")
    return join_notes(rows, places, scratch).select(*[f"row.{c}" for c in PIECE_COLUMNS], "sequence_id", "offset", *["row.ids"] * with_ids)
