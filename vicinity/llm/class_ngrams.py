"""Scoring texts with a class-based bigram model whose word classes an exchange algorithm finds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch
from .tokens import distinct_words, text_slices

#: Words with at least this share of all tokens are clustered one by one: there can be no more than its inverse.
LEAST_SHARE = 1 / 16384
#: All other words, unseen ones included, are clustered by their last two letters, hashed to so many endings.
ENDINGS = 512
CLASSES = 32
ROUNDS = 6
DISCOUNT = 0.75
CHUNKS = 16


@dataclass(frozen=True)
class Vocabulary:
    """Items that get a class: endings first, then the end of a text, then the frequent words."""

    items: dict[str, int]
    tokens: np.ndarray
    kinds: np.ndarray

    def item(self, word: str) -> int:
        """The item that stands for a word."""
        found = self.items.get(word)
        return ending(word) if found is None else found

    def __len__(self) -> int:
        return len(self.tokens)


END = ENDINGS


def ending(word: str) -> int:
    """The number of a word's ending."""
    return zlib.crc32(word[-2:].encode("utf-8", "replace")) % ENDINGS


def word_hash(word: str) -> int:
    """A signed 64-bit hash of a word that carries its ending in the low bits."""
    import xxhash

    mixed = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) // ENDINGS * ENDINGS + ending(word)
    return mixed - (mixed >> 63 << 64)


def held_out() -> Column:
    """Whether a document is kept from training: its id decides. A null id is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, with A-Z in lower case."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch["text"], "")))
            counts = split.flatten().value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0).cast(pa.string()), counts.field(1)], names=["word", "n"])

    return docs.select("text").mapInArrow(of_batches, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document as binary item numbers, with the hashes of the words that only their ending stands for.

    ``row`` numbers the rows uniquely within one run of the plan, so the result is to be written before it is used.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                words, codes, ends = distinct_words(pc.ascii_lower(texts))
                items = np.array([vocabulary.item(w) if w else -1 for w in words], np.int64)
                hashes = np.array([word_hash(w) if 0 <= i < ENDINGS else 0 for w, i in zip(words, items.tolist(), strict=True)], np.int64)
                parts = np.split(codes, ends[:-1])
                coded = [items[p] for p in parts]
                rare = [hashes[p[(i >= 0) & (i < ENDINGS)]] for p, i in zip(parts, coded, strict=True)]
                rows = pa.array(np.arange(row, row + len(texts)))
                binary = pa.array([i[i >= 0].astype(np.uint16).tobytes() for i in coded], pa.binary())
                columns = [rows, batch["doc_id"][at : at + len(texts)], batch["held_out"][at : at + len(texts)], binary, pa.array(rare, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "held_out", "items", "rare"])
                row, at = row + len(texts), at + len(texts)

    schema = f"row long, doc_id {id_type}, held_out boolean, items binary, rare array<long>"
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(of_batches, schema)


def _with_ends(texts: pa.Array) -> np.ndarray:
    """The items of all texts in one array, with the end of a text before, between and after them."""
    end = np.array([END], np.uint16)
    parts = [end]
    for text in texts:
        parts += [np.frombuffer(text.as_buffer(), np.uint16), end]
    return np.concatenate(parts).astype(np.int64)


def neighbour_counts(encoded: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, how often each class follows it and precedes it in the training documents.

    Each task sums up its own documents; the sums, whose size only depends on the
    vocabulary's bound, are added up by chunks of items.
    """
    size = len(classes)
    chunk = -(-size // CHUNKS)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CHUNKS * chunk, 2, CLASSES), np.int64)
        for batch in batches:
            items = _with_ends(batch["items"])
            labels = classes[items]
            for side, (item, label) in enumerate(((items[:-1], labels[1:]), (items[1:], labels[:-1]))):
                counts[:size, side] += np.bincount(item * CLASSES + label, minlength=size * CLASSES).reshape(size, CLASSES)
        if counts.any():
            yield _chunks({n: counts[n * chunk : (n + 1) * chunk] for n in range(CHUNKS)})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, counts in zip(batch["chunk"].to_pylist(), batch["counts"], strict=True):
                sums[n] = sums.get(n, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        if sums:
            yield _chunks(sums)

    def _chunks(by_number: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(by_number), pa.int64()), pa.array([c.tobytes() for c in by_number.values()], pa.binary())], names=["chunk", "counts"])

    schema = "chunk long, counts binary"
    sums = encoded.where("not held_out").select("items").mapInArrow(within, schema).repartition(CHUNKS, "chunk").mapInArrow(across, schema)
    total = np.zeros((CHUNKS, chunk * 2 * CLASSES), np.int64)
    for r in sums.collect():
        total[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    total = total.reshape(-1, 2, CLASSES)[:size]
    return total[:, 0], total[:, 1]


def exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray, weight: float = 0.1) -> np.ndarray:
    """Move each item, the most frequent first, to the class that makes the training text likeliest.

    An item is taken out of the class table before its classes are compared, and put back into the best one.
    """
    classes, mass = classes.copy(), after.sum(axis=1)
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, classes, after)
    sizes = np.bincount(classes, mass, CLASSES)
    for item in np.argsort(-mass, kind="stable"):
        if not mass[item]:
            break
        old, right, left = classes[item], after[item], before[item]
        table[old] -= right
        table[:, old] -= left
        sizes[old] -= mass[item]
        np.maximum(table, 0, out=table)
        log = np.log(table + weight)
        from_ = np.log(table.sum(axis=1) + weight * CLASSES)
        gain = log @ right - from_ * mass[item] + left @ (log - from_[:, None]) - mass[item] * np.log(np.maximum(sizes, 0) + mass[item])
        new = classes[item] = int(gain.argmax())
        table[new] += right
        table[:, new] += left
        sizes[new] += mass[item]
    return classes


def _vocabulary(words: DataFrame, documents: int, scratch: Scratch) -> tuple[Vocabulary, DataFrame, int, int]:
    """Items, the counts of all words that have no item of their own, and the numbers of tokens and of distinct tokens."""
    total = words.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
    tokens, kinds = (total["n"] or 0) + documents, total["kinds"] + bool(documents)
    least = max(1.0, tokens * LEAST_SHARE)
    frequent = sorted((r["word"], r["n"]) for r in words.where(F.col("n") >= least).collect())
    items = {word: END + 1 + i for i, (word, _) in enumerate(frequent)}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([word_hash(w) for w in batch["word"].to_pylist()], pa.int64()), batch["n"]], names=["hash", "n"])

    rare = scratch.keep(words.where(F.col("n") < least).mapInArrow(hashed, "hash long, n long"), "rare")
    by_ending = {r["e"]: r for r in rare.groupBy(F.pmod("hash", F.lit(ENDINGS)).alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    counts = [by_ending[e]["n"] if e in by_ending else 0 for e in range(ENDINGS)] + [documents] + [n for _, n in frequent]
    seen = [by_ending[e]["kinds"] if e in by_ending else 0 for e in range(ENDINGS)]
    return Vocabulary(items, np.array(counts, np.int64), np.array(seen, np.int64)), rare, tokens, kinds


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text under a class-based bigram model learned from the documents that are not held out.

    The probability of a word is that of its class after the class before it, times
    that of its item in the class, times, for words without an item of their own,
    that of the word among those of its ending. There, each seen word gives up a
    part of its count to unseen ones, which count as one word.

    Takes ``doc_id`` and ``text``; further columns are ignored. A null or empty text
    is its end alone. Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one unigrams)
    and ``score``, both as sums of log10 probabilities. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "class-ngrams")
    training = docs.where(~held_out())
    words = scratch.keep(count_words(training), "words")
    vocabulary, rare, tokens, kinds = _vocabulary(words, training.count(), scratch)
    encoded = scratch.keep(encode_documents(docs, vocabulary), "encoded")
    scratch.drop("words")

    order = np.argsort(-vocabulary.tokens, kind="stable")
    classes = np.empty(len(vocabulary), np.int64)
    classes[order] = np.arange(len(order)) % CLASSES
    for _ in range(ROUNDS):
        classes = exchange(classes, *neighbour_counts(encoded, classes))
    after, _ = neighbour_counts(encoded, classes)
    table = np.full((CLASSES, CLASSES), 0.5)
    np.add.at(table, classes, after)
    follow = np.log10(table / table.sum(axis=1, keepdims=True))
    mass = vocabulary.tokens + 0.5
    emit = np.log10(mass / np.bincount(classes, mass, CLASSES)[classes])
    in_ending = vocabulary.tokens[:ENDINGS] + 1.0
    emit[:ENDINGS] -= np.log10(in_ending)
    unseen = np.log10(DISCOUNT * vocabulary.kinds + 1.0)
    add_one = np.log10(vocabulary.tokens + 1.0)
    add_one[:ENDINGS] = 0
    share = float(np.log10(tokens + kinds + 1))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    first_known = END if tokens else END + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = _with_ends(batch["items"])
            labels = classes[items]
            starts = np.flatnonzero(items == END)[:-1]
            columns = [np.add.reduceat(x[1:], starts) for x in (np.ones(len(items), np.int64), (items >= first_known).astype(np.int64), add_one[items] - share)]
            score = np.add.reduceat(follow[labels[:-1], labels[1:]] + emit[items[1:]], starts)
            names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["held_out"], *map(pa.array, [*columns, score])], names=names)

    known = encoded.select("row", "doc_id", "held_out", "items").mapInArrow(
        sums, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    missing = F.get(F.lit(unseen.tolist()), F.pmod("hash", F.lit(ENDINGS)).cast("int"))
    others = encoded.select("row", F.explode("rare").alias("hash")).join(rare, "hash", "left")
    others = others.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("more_base"),
        F.sum(F.coalesce(F.log10(F.col("n") - DISCOUNT), missing)).alias("more_score"),
    )
    return known.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
