"""Benchmark passages in training documents: spaced seeds find candidates, word-by-word comparison confirms them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch, row_key

#: Positions of a 12-word window that count (1) and that may differ (0).
SEED_MASKS = ("110110111011", "111011001101")
SPAN = 12
LEAST_SCORE = 10
BROADCAST_SEEDS = 2_000_000


def plain_words(text: Column) -> Column:
    """The lower-case runs of letters and digits in a text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _word_hashes(words: Column) -> Column:
    """The hashes of an array of words, in a row of their own so that they are computed once for all windows."""
    return F.explode(F.array(F.transform(words, lambda w: F.xxhash64(w))))


def _seeds(words: Column, masks: tuple[str, ...] = SEED_MASKS) -> Column:
    """An array of (``at``, ``seeds``) for the masked windows at every position of an array of word hashes."""
    span = len(masks[0])
    starts = F.sequence(F.lit(0), F.size(words) - span)

    def masked(at: Column) -> Column:
        picked = [[F.get(words, at + i) for i, used in enumerate(mask) if used == "1"] for mask in masks]
        return F.struct(at.alias("at"), F.array(*[F.xxhash64(F.lit(n), *p) for n, p in enumerate(picked)]).alias("seeds"))

    none = F.array().cast("array<struct<at:int,seeds:array<bigint>>>")
    return F.when(F.size(words) >= span, F.transform(starts, masked)).otherwise(none)


def _best_stretch(a: Column, b: Column) -> Column:
    """The best stretch of two aligned word arrays: equal words less differing ones, with its ``first`` and ``last`` place."""
    hits = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(-1))
    start = F.struct(*[F.lit(0).alias(n) for n in ("at", "run", "since", "score", "first", "last")])

    def step(seen: Column, hit: Column) -> Column:
        fresh = seen["run"] <= 0
        run = F.when(fresh, hit).otherwise(seen["run"] + hit)
        since = F.when(fresh, seen["at"]).otherwise(seen["since"])
        better = run > seen["score"]
        return F.struct(
            (seen["at"] + 1).alias("at"),
            run.alias("run"),
            since.alias("since"),
            F.when(better, run).otherwise(seen["score"]).alias("score"),
            F.when(better, since).otherwise(seen["first"]).alias("first"),
            F.when(better, seen["at"]).otherwise(seen["last"]).alias("last"),
        )

    return F.aggregate(hits, start, step)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_score: int = LEAST_SCORE) -> DataFrame:
    """Stretches of documents that repeat a benchmark item, a few substituted words allowed.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; further columns are ignored. Returns one row per document and
    item: ``doc_id``, ``row_key``, ``item_id``, the place of the stretch in words
    (``start``, ``length``) and ``score``, its equal words less its differing ones,
    at least ``least_score``. Items of fewer than twelve words are found by
    ``least_score`` equal words in a row, which any match of theirs has at the default. Null texts and
    items with fewer words than that score match nothing; items of equal text each get
    their rows, repeated rows get one.
    """
    scratch = Scratch(docs.sparkSession, "benchmark")
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).distinct().where(F.size("words") >= least_score)
    texts = items.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"), F.count("*").alias("n"))
    texts = scratch.keep(texts.select("words", "item_ids", F.xxhash64("words").alias("passage")), "items")
    seeds = texts.select("passage", F.size("words").alias("passage_words"), _word_hashes(F.col("words")).alias("words"))
    whole = ("1" * least_score,)
    short = least_score < SPAN and not texts.where(F.size("words") < SPAN).isEmpty()
    of_item = F.when(F.col("passage_words") < SPAN, _seeds(F.col("words"), whole)).otherwise(_seeds(F.col("words")))
    seeds = seeds.select("passage", "passage_words", F.explode(of_item).alias("s"))
    seeds = scratch.keep(seeds.select("passage", "passage_words", F.col("s.at").alias("passage_at"), F.explode("s.seeds").alias("seed")).distinct(), "seeds")
    few = seeds.count() <= BROADCAST_SEEDS

    rows = docs.select("doc_id", "text", row_key().alias("row_key"))
    windows = rows.select("row_key", _word_hashes(plain_words(F.col("text"))).alias("words"))
    of_text = F.concat(_seeds(F.col("words")), _seeds(F.col("words"), whole)) if short else _seeds(F.col("words"))
    windows = windows.select("row_key", F.explode(of_text).alias("s"))
    windows = windows.select("row_key", F.col("s.at").alias("at"), F.explode("s.seeds").alias("seed"))
    hits = windows.join(F.broadcast(seeds) if few else seeds, "seed")
    lines = hits.select("row_key", "passage", "passage_words", (F.col("at") - F.col("passage_at")).alias("shift")).distinct()
    lines = scratch.keep(lines.groupBy("row_key").agg(F.collect_list(F.struct("passage", "passage_words", "shift")).alias("lines")), "hits")

    found = rows.join(lines, "row_key").select("doc_id", "row_key", "lines", F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    begin = F.greatest(F.lit(0), F.col("l.shift"))
    facing = F.slice("words", begin + 1, F.col("l.passage_words") + F.least(F.lit(0), F.col("l.shift")))
    found = found.select("doc_id", "row_key", "words", F.explode("lines").alias("l")).select(
        "doc_id", "row_key", F.col("l.passage").alias("passage"), begin.alias("begin"), (begin - F.col("l.shift")).alias("skipped"), facing.alias("facing")
    )
    compared = found.join(texts, "passage").select(
        "doc_id",
        "row_key",
        "item_ids",
        "begin",
        F.explode(F.array(_best_stretch(F.col("facing"), F.slice("words", F.col("skipped") + 1, F.size("facing"))))).alias("best"),
    )
    stretch = F.struct(F.col("best.score").alias("score"), (F.col("begin") + F.col("best.first")).alias("start"), (F.col("best.last") - F.col("best.first") + 1).alias("length"))
    confirmed = compared.where(F.col("best.score") >= least_score).select("doc_id", "row_key", F.explode("item_ids").alias("item_id"), stretch.alias("stretch"))
    best = confirmed.groupBy("doc_id", "row_key", "item_id").agg(F.max("stretch").alias("stretch"))
    return best.select("doc_id", "row_key", "item_id", "stretch.start", "stretch.length", "stretch.score")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    matched = benchmark_matches(docs, benchmark).select("row_key").distinct()
    matched = Scratch(docs.sparkSession, "contaminated").keep(matched, "documents")
    return docs.select(F.struct("*").alias("row"), row_key().alias("row_key")).join(matched, "row_key", "left_anti").select("row.*")
