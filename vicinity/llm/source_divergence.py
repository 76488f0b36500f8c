"""How far the word frequencies of each source lie from its language and from the language's other sources.

Tasks count words with plain byte operations: one translation lowers the letters
and blanks everything that separates words, one split gives the words, and a
counter of each document gives its frequencies. Only sums by language, source and
word leave a task. All later arithmetic is exact in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import Scratch

#: Letters in lower case; bytes of characters beyond ASCII stay; all else separates words.
WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Distinct words that a task holds before it passes them on.
MOST_HELD = 300_000
#: Words whose shares are compared at once.
BLOCK_WORDS = 20_000
SHARES = 1_000_000_000


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batch function: occurrences and documents of each word by language and source."""
    found: dict[tuple, tuple[dict, dict]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in found.items():
            n = len(counts)
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            numbers = (pa.array(list(d.values()), pa.int64()) for d in (counts, docs))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), words, *numbers], ["lang", "source", "term", "n", "docs"])
        found.clear()

    held = 0
    for batch in batches:
        lang, source, text = (batch.column(c) for c in ("lang", "source", "text"))
        for key, one in zip(zip(lang.to_pylist(), source.to_pylist(), strict=True), text.cast(pa.binary()), strict=True):
            counts, docs = found.setdefault(key, ({}, {}))
            before = len(counts)
            for word, n in Counter(one.as_py().translate(WORD_BYTES).split()).items():
                counts[word] = counts.get(word, 0) + n
                docs[word] = docs.get(word, 0) + 1
            held += len(counts) - before
            if held > MOST_HELD:
                yield from rows()
                held = 0
    yield from rows()


def share(count: Column, total: Column) -> Column:
    """1 + floor(10^9 * count / total) for 0 <= count <= total < 9 * 10^15, by long division in steps of a thousand."""
    whole, rest = F.lit(0).cast("long"), count.cast("long")
    for _ in range(3):
        whole, rest = whole * 1000 + F.call_function("div", rest * 1000, total), (rest * 1000) % total
    return whole + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(key: tuple, words: pa.Table, sources: pa.Table) -> pa.Table:
    """Over one block of a language's words: the summed divergence of each source from each other source."""
    names = sources.column("source").to_pylist()
    place = {name: i for i, name in enumerate(names)}
    absent = sources.column("absent").to_numpy()
    coded = words.column("term").combine_chunks().dictionary_encode()
    row, n = coded.indices.to_numpy(), len(coded.dictionary)
    column = np.array([place[s] for s in words.column("source").to_pylist()], np.int64)
    shares = np.tile(absent, (n, 1))
    shares[row, column] = words.column("p").to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, 4_000_000 // len(names))
    for start in range(0, n, step):
        q = shares[start : start + step]
        for i in range(len(names)):
            total[i] += ((q[:, i : i + 1] - q) ** 2 // q).sum(0)
    of, other = np.nonzero(~np.eye(len(names), dtype=bool))
    named = pa.array(names, pa.string())
    lang = pa.array([sources.column("lang")[0].as_py()] * len(of), pa.string())
    return pa.table({"lang": lang, "source": named.take(pa.array(of)), "item": named.take(pa.array(other)), "value": total[of, other]})


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Columns lang, source, part, item, value and rank.

    Part ``pair`` compares each source of a language with every other one over all the
    language's terms; part ``term`` lists the ``most_terms`` terms that a source uses
    more than its language does. Terms are runs of letters, with A to Z in lower case,
    found in ``least_docs`` documents of the language. A source's share of a term is 1 +
    floor(10^9 (n + 1) / (N + V)) for n occurrences among N of V terms; the value is
    floor((p - q)^2 / q), summed over terms for pairs. Ranks count from 1 by falling
    value, then item. Null text, language and source count as empty. Sources without
    any term take part. Repeated rows are documents of their own; without documents
    the result is empty.

    The words of a language are compared in blocks, so no task holds them all. Pairs
    take time and rows with the square of the sources of a language.
    """
    scratch = Scratch(docs.sparkSession, "source-divergence")
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = plain.mapInArrow(count_words, "lang string, source string, term string, n long, docs long")
    sums = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = sums.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("found"))
    terms = scratch.keep(by_term.where(F.col("docs") >= least_docs).select("lang", "term", "lang_n", "found"), "terms")

    by_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    entries = terms.select("lang", "term", "lang_n", F.inline("found"))
    by_source = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = plain.select("lang", "source").distinct().join(by_lang, "lang", "left").join(by_source, ["lang", "source"], "left")
    groups = scratch.keep(groups.na.fill(0, ["terms", "lang_total", "total"]), "sources")

    size = F.col("total") + F.col("terms")
    shares = entries.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms", share(F.col("n") + 1, size).alias("p"), share(F.col("lang_n") + 1, F.col("lang_total") + F.col("terms")).alias("q")
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    own = own.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most_terms)

    blocks = F.ceil(F.col("terms") / BLOCK_WORDS).cast("int")
    words = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "p")
    sources = groups.where("terms > 0").select("lang", "source", share(F.lit(1), size).alias("absent"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    sums = words.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    blank = groups.where("terms = 0")
    blank = blank.select("lang", "source").join(blank.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = sums.unionByName(blank.withColumn("value", F.lit(0).cast("long"))).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    return pairs.unionByName(own)
