"""Near-duplicate documents by SimHash fingerprints, with a pigeonring filter before the full bit comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .grouped import sorted_runs
from .places import join_notes, with_places
from .scratch import Scratch, row_key

SEGMENTS, SEGMENT_BITS = 8, 8
BLOCK_ROWS = 2048
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space. A text
    of fewer words than a shingle counts as one shingle.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - span + 1], ends[span - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        cut = slice(at, at + _HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts[cut].tolist(), ends[cut].tolist(), strict=True)]
        octets = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (its bits as a signed long) of every document row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(prints.view(np.int64))], names=["doc_id", "row_key", "fingerprint"])

    rows = docs.select("doc_id", row_key().alias("row_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {id_type}, row_key long, fingerprint long")


def ring_budget(length: int, max_distance: int) -> int:
    """Differing bits that a chain of ``length`` consecutive segments may have in all."""
    return length * max_distance // SEGMENTS


def _segment_mask(segments: list[int]) -> int:
    return sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * (s % SEGMENTS)) for s in segments)


def candidate_masks(max_distance: int) -> list[tuple[int, int]]:
    """(first segment, mask) of every key under which two fingerprints within the distance must meet.

    Of two such fingerprints, some chain of consecutive segments on the ring keeps
    within its proportional budget at every length. Its first segments, whose
    budget is 0, are equal; of the next ones, up to the last length with a budget
    of 1, all but one are equal. Each mask leaves out one of those.
    """
    exact = max(n for n in range(1, SEGMENTS + 1) if ring_budget(n, max_distance) == 0)
    nearly = max(n for n in range(1, SEGMENTS + 1) if ring_budget(n, max_distance) <= 1)
    spared = range(exact, nearly) if nearly > exact else [nearly]
    return [(s, _segment_mask([s + i for i in range(nearly) if i != out])) for s in range(SEGMENTS) for out in spared]


def close_prints(one: np.uint64, others: np.ndarray, first: int, max_distance: int) -> np.ndarray:
    """Which of ``others`` lie within the distance of ``one``: first the chain from segment ``first``, then all bits.

    Pairs whose chain from here breaks its budget meet again under the segment where their chain holds.
    """
    differing = others ^ one
    near = np.arange(len(others))
    for length in range(1, SEGMENTS + 1):
        if ring_budget(length + 1, max_distance) == ring_budget(length, max_distance) and length < SEGMENTS:
            continue
        mask = np.uint64(_segment_mask(list(range(first, first + length))))
        near = near[np.bitwise_count(differing[near] & mask) <= ring_budget(length, max_distance)]
    return near


def spanning_links(prints: np.ndarray, first: int, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of close fingerprints connect: fewer than there are fingerprints."""
    rest, links = prints, []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = close_prints(one, rest, first, max_distance)
            if len(near):
                links += [(int(one), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = np.delete(rest, near)
    return links


def close_links(prints: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all fingerprints within ``max_distance`` bits.

    A key's fingerprints are compared in blocks of at most ``BLOCK_ROWS``. Blocks of a
    larger key are dealt out again in pairs, so every two of its fingerprints
    still meet, and each task only sends on links that connect, never all pairs.
    """
    masks = candidate_masks(max_distance)
    keys = F.array(*[F.struct(F.lit(i).alias("mask_no"), F.col("fingerprint").bitwiseAND(F.lit(m if m < 1 << 63 else m - (1 << 64))).alias("key")) for i, (_, m) in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("k.mask_no", "k.key", "fingerprint")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rows(columns: list[list]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["a", "b", "mask_no", "key", "block"])

    def within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (mask_no, key, print_), block in sorted_runs(batches, 2, BLOCK_ROWS):
            if len(key) > 1:
                out += [(a, b, None, None, None) for a, b in links_of(print_, int(mask_no[0]))]
            if block or len(key) == BLOCK_ROWS:
                out += [(p, None, int(mask_no[0]), int(key[0]), block) for p in print_.tolist()]
            if len(out) > 50_000:
                yield rows(list(zip(*out, strict=True)))
                out = []
        if out:
            yield rows(list(zip(*out, strict=True)))

    def links_of(prints_: np.ndarray, mask_no: int) -> list[tuple[int, int]]:
        found = spanning_links(prints_.astype(np.int64).view(np.uint64), masks[mask_no][0], max_distance)
        return [(a - (a >> 63 << 64), b - (b >> 63 << 64)) for a, b in found]

    def across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (mask_no, _, _, _, print_), _ in sorted_runs(batches, 4):
            found = links_of(print_, int(mask_no[0]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b"])

    first = scratch.keep(
        keyed.repartition(parts, "mask_no", "key").sortWithinPartitions("mask_no", "key").mapInArrow(within_blocks, "a long, b long, mask_no int, key long, block int"),
        "block-links",
    )
    large = first.where("b is null")
    blocks = large.groupBy("mask_no", "key").agg(F.max("block").alias("last"))
    pairs = (
        large.join(blocks, ["mask_no", "key"])
        .where("last > 0")
        .select("mask_no", "key", "block", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other"), F.col("a").alias("fingerprint"))
        .where("block != other")
        .select("mask_no", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "fingerprint")
        .repartition(parts, "mask_no", "key", "low", "high")
        .sortWithinPartitions("mask_no", "key", "low", "high")
        .mapInArrow(across_blocks, "a long, b long")
    )
    return first.where("b is not null").select("a", "b").union(pairs).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by few differing bits.

    Takes ``doc_id`` and ``text``; further columns are ignored. Returns one row per
    document row: ``doc_id``, ``row_key``, ``fingerprint`` (long), ``component_id``
    (the smallest ``doc_id`` of the group, null if the group has none),
    ``first_key`` (the row key of the group's first document: smallest ``doc_id``,
    then smallest key). Documents without words, null texts included, have
    fingerprint 0 and are linked like any other. An empty table gives no rows.
    ``max_distance`` may be 0 to 7.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be 0 to {SEGMENTS - 1}, not {max_distance}")
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    nodes = scratch.keep(prints.groupBy("fingerprint").agg(first), "nodes")
    links = close_links(nodes.select("fingerprint"), max_distance, scratch) if max_distance else nodes.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    roots = connected_components(links, scratch)
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_first"))
    named = scratch.keep(
        rooted.join(groups, "root").select("fingerprint", F.col("group_first.doc_id").alias("component_id"), F.col("group_first.row_key").alias("first_key")),
        "groups",
    )
    return prints.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id", "first_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep the first document of every near-duplicate group, with all its columns.

    Rows that are equal in ``doc_id`` and ``text`` count as one document, of which one row stays.
    """
    scratch = Scratch(docs.sparkSession, "simhash-firsts")
    placed = with_places(docs, scratch)
    groups = near_duplicate_groups(placed.select("row.doc_id", "row.text"), shingle_words, max_distance)
    firsts = groups.where(F.col("row_key") == F.col("first_key")).select("row_key").distinct()
    keyed = placed.select(F.xxhash64("row.doc_id", "row.text").alias("row_key"), F.struct("file", "at").alias("place"))
    kept = keyed.join(firsts, "row_key").groupBy("row_key").agg(F.min("place").alias("place"))
    return join_notes(placed, kept.select("place.*"), scratch).select("row.*")
