"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learned from agreement."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

#: The characters that separate words, as a regular expression and as a plain list.
WHITE_SPACE, SPACES = r"[\x20\x09-\x0D]+", " \t\n\x0b\f\r"
WINDOW = 5

#: Insults that mark abusive documents, in lower case.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

GOOD, BAD, ABSTAIN = 1, -1, 0


def _window_hashes(words: Column) -> Column:
    """A hash of every window of five words."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more in the text."""

    def covered(placed: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["h"] == F.get(placed, i)["h"], F.lit(False))

        twice = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        seen = F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])),
            F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
            lambda seen, at: F.struct((seen["total"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("total"), at.alias("last")),
        )
        return seen["total"]

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.transform(F.array(placed), covered)[0])


def _insults(text: Column) -> Column:
    """The insults in a lower-case text, each as often as it stands there."""
    found = F.regexp_extract_all(text, F.lit(rf"(?<![\p{{L}}\p{{N}}])({'|'.join(INSULTS)})(?![\p{{L}}\p{{N}}])"), F.lit(1))
    present = F.lit(False)
    for word in INSULTS:
        present = present | F.contains(text, F.lit(word))
    return F.when(present, found).otherwise(F.array().cast("array<string>"))


def _once(**columns: Column) -> Column:
    """A generator of one row, which keeps the optimizer from computing its columns again where they are used."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def text_features(docs: DataFrame) -> DataFrame:
    """Struct ``features`` with the counts that the rules look at, from the whole ``text`` (null: none).

    The columns of ``docs`` come back as one struct ``row``, so no name can clash.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(F.struct("*").alias("row")).select("row", _once(words=words, lines=lines, insults=_insults(F.lower(text))))
    hashed = split.select("*", _once(windows=_window_hashes(F.col("words"))))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("windows")),
        "n_plain_words": F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?+(?![^\x20\x09-\x0D])")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2}")),
        "n_lines": F.size("lines"),
        "n_insults": F.size("insults"),
        "n_distinct_insults": F.size(F.array_distinct("insults")),
    }
    return hashed.select("row", _once(features=F.struct(*[v.cast("long").alias(k) for k, v in counts.items()])))


def base_failed(features: Column) -> Column:
    """The two hard limits: fewer than ten words, or over a fifth of the words in repeated windows."""
    return (features["n_words"] < 10) | (100 * features["n_repeat_words"] > 20 * features["n_words"])


def quality_rules(f: Column) -> dict[str, dict[str, Column]]:
    """Each rule's vote by question. A document is kept if it is likely to be good on every question."""

    def vote(bad: Column, good: Column | None = None) -> Column:
        chosen = F.when(bad, BAD)
        return (chosen if good is None else chosen.when(good, GOOD)).otherwise(ABSTAIN)

    words = F.greatest(f["n_words"], F.lit(1))
    plain, letters = f["n_plain_words"] / words, f["word_chars"] / words
    return {
        "prose": {
            "plain_words": vote(plain < 0.6, plain > 0.85),
            "symbols": vote(f["n_symbols"] > 0.1 * words, f["n_symbols"] < 0.02 * words),
            "capitals": vote(f["n_capitals"] > 0.2 * words),
            "repetition": vote(f["n_repeat_words"] > 0.1 * words),
            "repeated_lines": vote(f["n_dup_lines"] > 0.3 * f["n_lines"]),
            "word_length": vote((letters < 2.5) | (letters > 15)),
            "short_lines": vote((f["n_lines"] > 3) & (words < 4 * f["n_lines"])),
        },
        "civil": {
            "insults": vote(f["n_insults"] >= 2, f["n_insults"] == 0),
            "varied_insults": vote(f["n_distinct_insults"] >= 2, f["n_distinct_insults"] == 0),
            "insult_share": vote(f["n_insults"] > 0.01 * words, f["n_insults"] == 0),
        },
    }


@dataclass(frozen=True)
class VoteModel:
    """For each question, the share of good documents, and for each rule the probability that its vote is right."""

    good_share: dict[str, float]
    accuracy: dict[str, dict[str, float]]

    def good_probability(self, question: str, votes: Column) -> Column:
        """Posterior probability that a document is good, given the rules' votes."""
        odds = F.lit(math.log(self.good_share[question] / (1 - self.good_share[question])))
        for rule, right in self.accuracy[question].items():
            odds = odds + votes[f"{question}_{rule}"] * F.lit(math.log(right / (1 - right)))
        return 1 / (1 + F.exp(-odds))


def vote_columns(features: Column) -> Column:
    """All votes as one struct with a field for each rule."""
    rules = quality_rules(features)
    return F.struct(*[v.cast("int").alias(f"{q}_{r}") for q, by_rule in rules.items() for r, v in by_rule.items()])


def fit_vote_model(votes: DataFrame, rounds: int = 30, prior_accuracy: float = 0.9, prior_share: float = 0.9, prior_weight: float = 0.2) -> VoteModel:
    """Estimate rule accuracies and shares of good documents by expectation-maximisation over all documents.

    ``votes`` has a struct column ``votes``. Documents are counted by vote pattern
    first, so each round aggregates at most 3 ** rules rows and returns one row of
    sums. The priors count as ``prior_weight`` of all documents, whatever their
    number; accuracies stay between 0.55 and 0.99: a rule is taken to know more
    than chance. Without documents the priors are the answer.
    """
    names = votes.schema["votes"].dataType.fieldNames()
    questions = list(dict.fromkeys(n.split("_", 1)[0] for n in names))
    rules = {q: [n.split("_", 1)[1] for n in names if n.startswith(f"{q}_")] for q in questions}
    patterns = Scratch(votes.sparkSession, "votes").keep(votes.groupBy("votes").agg(F.count("*").alias("n")), "patterns").coalesce(1)
    model = VoteModel(dict.fromkeys(questions, prior_share), {q: dict.fromkeys(rules[q], prior_accuracy) for q in questions})
    for _ in range(rounds):
        sums = [F.sum("n").alias("n")]
        for q in questions:
            good = model.good_probability(q, F.col("votes"))
            sums.append(F.sum(F.col("n") * good).alias(q))
            for r in rules[q]:
                v = F.col(f"votes.{q}_{r}")
                right = F.when(v == GOOD, good).when(v == BAD, 1 - good).otherwise(0.0)
                sums += [F.sum(F.col("n") * right).alias(f"{q}_{r}_right"), F.sum(F.col("n") * F.abs(v)).alias(f"{q}_{r}_cast")]
        got = patterns.agg(*sums).first()
        if not got["n"]:
            return model
        weight = prior_weight * got["n"]
        share = {q: (got[q] + weight * prior_share) / (got["n"] + weight) for q in questions}
        accuracy = {
            q: {r: min(0.99, max(0.55, (got[f"{q}_{r}_right"] + weight * prior_accuracy) / (got[f"{q}_{r}_cast"] + weight))) for r in rules[q]}
            for q in questions
        }
        moved = max(abs(accuracy[q][r] - model.accuracy[q][r]) for q in questions for r in rules[q])
        model = VoteModel({q: min(0.99, max(0.01, s)) for q, s in share.items()}, accuracy)
        if moved < 1e-4:
            break
    return model


def judge(featured: DataFrame, model: VoteModel, least_probability: float = 0.5) -> DataFrame:
    """Add ``quality``, the posterior probability that a document is good on every question, and ``kept``."""
    votes = vote_columns(F.col("features"))
    quality = F.lit(1.0)
    for question in model.good_share:
        quality = quality * model.good_probability(question, votes)
    judged = featured.withColumn("quality", quality)
    return judged.withColumn("kept", ~base_failed(F.col("features")) & (F.col("quality") >= least_probability))


def quality_verdicts(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Judge every document: ``doc_id``, struct ``features``, ``quality`` and ``kept``, one row per input row.

    Takes ``doc_id`` and ``text``; further columns are ignored. A null or blank text
    has no words and is rejected. Repeated rows are judged alike, each on its own.
    """
    counted = text_features(docs.select("doc_id", "text")).select(F.col("row.doc_id").alias("doc_id"), "features")
    counted = Scratch(docs.sparkSession, "quality").keep(counted, "features")
    model = fit_vote_model(counted.select(vote_columns(F.col("features")).alias("votes")))
    return judge(counted, model, least_probability)


def keep_good_documents(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """The documents that pass the hard limits and are probably good, with all their columns.

    The documents are written once with their counts, so the fit reads the counts
    alone and the verdicts filter the written rows: no text is shuffled.
    """
    counted = Scratch(docs.sparkSession, "quality").keep(text_features(docs), "features")
    model = fit_vote_model(counted.select(vote_columns(F.col("features")).alias("votes")))
    return judge(counted, model, least_probability).where("kept").select("row.*")
