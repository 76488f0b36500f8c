"""Token ids in training order: a keyed permutation gives every sequence its place in fixed-stride shard files."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch, open_files
from .tokens import text_slices, word_encoder

FEISTEL_ROUNDS = 6


def feistel_slots(sequences: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count`` - 1 that needs no table.

    A Feistel network permutes the numbers of the least even number of bits that
    holds ``count``; whatever lands beyond ``count`` is sent through again until it falls inside.
    """
    half = np.uint64(max(1, -(-max(1, count - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    slots, walking = sequences.astype(np.uint64), np.arange(len(sequences))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for turn in range(FEISTEL_ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int, scratch: Scratch) -> DataFrame:
    """``part``, ``at`` (ids before, within the part), ``size`` and ``ids`` of groups of documents, in a fixed order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, at = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in text_slices(batch["text"]):
                ids = np.concatenate(list(encoder.encode(texts, end_id)))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (part, at, len(ids), ids.tobytes())], names=["part", "at", "size", "ids"])
                at += len(ids)

    return scratch.keep(docs.select("text").mapInArrow(encode, "part long, at long, size long, ids binary"), "encoded")


def write_training_order(docs: DataFrame, tokenizer_file: str, length: int = 1024, shard_sequences: int = 16384, key: int = 1, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents, end to end, as sequences of ``length`` in a keyed random order.

    Slot ``s`` is record ``s % shard_sequences`` of shard ``s // shard_sequences``, at a
    fixed stride, so a reader can start at any slot. The last sequence is filled up
    with ``end_id``. Takes ``text`` (null: empty); further columns are ignored, repeated
    rows are written each. Returns one row per sequence: ``slot``, ``sequence``,
    ``shard``, ``file``, ``offset`` in bytes, and ``crc32`` of the record. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "training-order")
    encoded, width = _encoded(docs, tokenizer_file, end_id, scratch), word_encoder(tokenizer_file).dtype
    sizes = {r["part"]: r["size"] for r in encoded.groupBy("part").agg(F.sum("size").alias("size")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    count = -(-total // length)
    folder = f"{scratch.path}/shards"
    schema = "shard long, slot long, sequence long, at long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, at, ids in zip(batch["part"].to_pylist(), batch["at"].to_pylist(), batch["ids"], strict=True):
                start, ids = before[part] + at, np.frombuffer(ids.as_buffer(), width)
                if start + len(ids) == total:
                    ids = np.concatenate([ids, np.full(count * length - total, end_id, width)])
                edges = [0, *range(length - start % length, len(ids), length), len(ids)]
                rows += [((start + a) // length, (start + a) % length, ids[a:b].tobytes()) for a, b in zip(edges, edges[1:], strict=False)]
            sequence, place, pieces = zip(*rows, strict=True)
            slots = feistel_slots(np.array(sequence), count, key)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (slots // shard_sequences, slots, sequence, place, pieces))], names=["shard", "slot", "sequence", "at", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_files(folder)
        files.create_dir(path, recursive=True)
        open_shard, stream, name, record, rows = None, None, "", b"", []
        for batch in batches:
            for shard, slot, sequence, ids in zip(*(batch[c].to_pylist() for c in ("shard", "slot", "sequence", "ids")), strict=True):
                if shard != open_shard:
                    if stream:
                        stream.close()
                    open_shard, name = shard, f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
                    stream = files.open_output_stream(f"{path}/{name}", compression=None)
                record += ids
                if len(record) == length * width().itemsize:
                    stream.write(record)
                    rows.append((slot, sequence, shard, f"{folder}/{name}", slot % shard_sequences * len(record), zlib.crc32(record)))
                    record = b""
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["slot", "sequence", "shard", "file", "offset", "crc32"])
                rows = []
        if stream:
            stream.close()

    shards = max(1, -(-count // shard_sequences))
    ordered = encoded.mapInArrow(cut, schema).repartitionByRange(shards, "shard").sortWithinPartitions("slot", "at")
    return scratch.keep(ordered.mapInArrow(write, "slot long, sequence long, shard long, file string, offset long, crc32 long"), "index")


def read_sequences(index: DataFrame, first_slot: int, count: int, length: int, width: type = np.uint16) -> np.ndarray:
    """The sequences of ``count`` slots from ``first_slot`` on, one per row, read by seeking."""
    rows = index.where(F.col("slot").between(first_slot, first_slot + count - 1)).orderBy("slot").collect()
    found = []
    for r in rows:
        files, path = open_files(r["file"])
        with files.open_input_file(path) as stream:
            stream.seek(r["offset"])
            found.append(np.frombuffer(stream.read(length * width().itemsize), width))
    return np.array(found)
