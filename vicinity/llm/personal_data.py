"""Personal data and credentials in texts: checked patterns, and further spans that boosted trees select."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, binned, fit_boosted_trees, precise_threshold, quantile_cuts, unpacked
from .scratch import Scratch

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
FROM_DIGIT = re.compile(r"[0-9]\S*")
#: Groups of digits with the marks that people put between them, and a value that something is set to.
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ ().-]{1,2}[0-9]++)*+")
SET_VALUE = re.compile(r"[:=][ \t]{0,3}[\"']?(?!//)([^\s\"']{6,})")
MOST_GROUPS = 5
#: Words that name a credential when they stand before its value.
CREDENTIAL_NAMES = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "access_key")
ACCESS_KEY = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}")
NAMED_VALUE = re.compile(rf"(?i)(?:{'|'.join(CREDENTIAL_NAMES)})[\"']?\s*[:=]\s*[\"']?$")
CONTEXT = 24


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; found from their @, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        reach = 64
        while (start := len(text[max(end, at - reach) : at].rstrip(LOCAL_PART)) + max(end, at - reach)) == at - reach > end:
            reach *= 2
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[Span]:
    """The checked spans of each kind, leftmost first and without overlap within a kind."""
    found: list[Span] = [("email", s, e) for s, e in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in DIGIT_CHAIN.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) <= 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Neighbouring groups of 7 to 19 digits in all, so a number is proposed also where others stand around it."""
    for chain in DIGIT_GROUPS.finditer(text):
        if chain.end() - chain.start() < 7:
            continue
        groups = [m.span() for m in re.finditer(r"[0-9]+", chain[0])]
        for first in range(len(groups)):
            digits = 0
            for start, end in groups[first : first + MOST_GROUPS]:
                digits += end - start
                if 7 <= digits <= 19:
                    begin = chain.start() + groups[first][0]
                    yield begin - (text[begin - 1 : begin] == "("), chain.start() + end


def candidates(text: str) -> list[Span]:
    """Overlapping spans that may hold personal data: many more than do."""
    found: set[Span] = {("number", *span) for span in _numbers(text)}
    values = [(m.start(1), m[1]) for m in SET_VALUE.finditer(text)]
    end = 0
    for m in FROM_DIGIT.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        token = text[start:end]
        values += [(start + cut, token[cut:]) for cut in {0, token.rfind("=") + 1, token.rfind(":") + 1, token.find('"') + 1}]
    for start, token in values:
        value = token.strip("\"'`.,;:!?()[]{}<>")
        if len(value) >= 8:
            at = start + token.index(value)
            found.add(("secret", at, at + len(value)))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def span_features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it. The first one is the mark that labels go by: see ``fit_span_model``."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 2]
    n, sorts = len(value), "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value)
    seen = Counter(value)
    marked = NAMED_VALUE.search(before) if kind == "secret" else before.rstrip("0123456789 ().-")[-1:] == "+"
    return [
        float(bool(marked)),
        float(kind == "secret"),
        float(n),
        float(sorts.count("d")),
        sorts.count("d") / n,
        sorts.count("u") / n,
        sorts.count("l") / n,
        float(sorts.count("s")),
        sum(a != b for a, b in zip(sorts, sorts[1:], strict=False)) / n,
        -sum(k / n * np.log2(k / n) for k in seen.values()),
        float(before[-1:] in ('"', "'")),
        float(after[:1] in ('"', "'")),
        float("=" in before[-4:] or ":" in before[-4:]),
        float(value.count("-")),
        float(value.count(".")),
        float(value.count(")")),
        float(len(re.split("[^0-9]+", value)[-1])),
    ]


def weak_label(text: str, span: Span, base: list[Span]) -> int | None:
    """1 for a candidate that a checked pattern or a credential's name confirms, None where these leave it open, else 0.

    The end of a checked phone number is the same number without its country or area.
    """
    kind, start, end = span
    over = [(k, s, e) for k, s, e in base if s < end and start < e]
    if kind == "secret":
        sure = ACCESS_KEY.fullmatch(text, start, end) or NAMED_VALUE.search(text[max(0, start - CONTEXT) : start])
        return 1 if sure else None if over else 0
    if any((k == "card" and (s, e) == (start, end)) or (k == "phone" and s < start and e == end) for k, s, e in over):
        return 1
    return None if over else 0


@dataclass(frozen=True)
class SpanModel:
    """Trees and, for each kind of candidate, the probability from which it is taken."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def select(self, text: str, base: list[Span]) -> list[Span]:
        """Further spans beside ``base``: likeliest first, of equals the longest, none overlapping another."""
        proposed = candidates(text)
        if not proposed:
            return []
        taken = sorted((s, e) for _, s, e in base)
        proposed = [c for c in proposed if not _overlaps(taken, c)]
        if not proposed:
            return []
        chance = self.trees.probability(np.array([span_features(text, c) for c in proposed]))
        likely = [(-round(p, 2), c[1] - c[2], c) for p, c in zip(chance.tolist(), proposed, strict=True) if p >= self.thresholds.get(c[0], float("inf"))]
        chosen: list[Span] = []
        for _, _, c in sorted(likely):
            if not _overlaps(taken, c):
                chosen.append(c)
                taken = sorted([*taken, c[1:]])
        return chosen


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    return any(s < span[2] and span[1] < e for s, e in taken)


def fit_span_model(docs: DataFrame, precision: float = 0.98) -> SpanModel | None:
    """Fit the trees to the candidates of all documents, labelled by ``weak_label``.

    The trees learn from each candidate twice: as it stands, and with the mark hidden
    that its label goes by (a credential's name, the plus of a phone number). So they
    also select values of the same form that no rule confirms. A quarter, chosen by a
    hash of the text, is held out to set each kind's threshold so that ``precision`` of
    what passes is right with the marks hidden. Returns None if all labels are alike.

    Candidates that fall in the same bins are one row with a count, and no row of them
    leaves the tasks: the driver gets sums only.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (t.as_py() or "" for t in batch["text"]):
                spans = candidates(text)
                base = base_spans(text) if spans else []
                for c in spans:
                    label = weak_label(text, c, base)
                    if label is not None:
                        held = crc32(text[max(0, c[1] - 9) : c[2]].encode("utf-8", "replace")) % 4 == 0
                        rows += [(c[0], x, label, held, hidden) for x, hidden in _with_hidden_mark(span_features(text, c))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["kind", "x", "y", "held", "hidden"])

    scratch = Scratch(docs.sparkSession, "span-model")
    found = scratch.keep(docs.select("text").mapInArrow(labelled, "kind string, x array<double>, y long, held boolean, hidden boolean"), "candidates")
    if found.where("not held").select("y").distinct().count() < 2:
        return None
    features = len(span_features("0", ("number", 0, 1)))
    cuts = quantile_cuts(found.where("not held"), features)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = binned(batch["x"].flatten().to_numpy().reshape(-1, features), cuts)
            kept = [batch[c] for c in ("kind", "y", "held", "hidden")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([c.tobytes() for c in codes], pa.binary())], names=["kind", "y", "held", "hidden", "code"])

    codes = found.mapInArrow(coded, "kind string, y long, held boolean, hidden boolean, code binary")
    counted = scratch.keep(codes.groupBy(*codes.columns).agg(F.count(F.lit(1)).alias("n")), "bins")
    trees = fit_boosted_trees(counted.where("not held").select("code", "y", "n"), cuts)
    return SpanModel(trees, _thresholds(counted.where("held and hidden"), trees, cuts, precision))


def _with_hidden_mark(x: list[float]) -> list[tuple[list[float], bool]]:
    """Features as they stand, and without the mark that labels go by."""
    return [(x, False), ([0.0, *x[1:]], True)]


def _thresholds(held: DataFrame, trees: BoostedTrees, cuts: list[np.ndarray], precision: float) -> dict[str, float]:
    """For each kind, the lowest probability, to four decimals, from which ``precision`` of the rows are right."""
    # Any value of a bin takes the same way through the trees, so each stands for it.
    values = [np.append(q, np.inf) for q in cuts]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = unpacked(batch["code"], len(cuts))
            chance = trees.probability(np.stack([v[c] for v, c in zip(values, codes.T, strict=True)], axis=1))
            yield pa.RecordBatch.from_arrays([batch["kind"], pa.array(np.floor(chance * 10_000).astype(np.int64)), batch["y"], batch["n"]], names=["kind", "chance", "y", "n"])

    chances = held.select("kind", "code", "y", "n").mapInArrow(judged, "kind string, chance long, y long, n long")
    rows = chances.groupBy("kind", "chance").agg(F.sum(F.col("y") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect()
    found = {}
    for kind in ("number", "secret"):
        chance, right, n = np.array([r[1:] for r in rows if r["kind"] == kind], float).reshape(-1, 3).T
        found[kind] = max(0.5, precise_threshold(chance / 10_000, right, n, precision))
    return found


def joined(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, in the order of kinds, then of places, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def _per_text(model: SpanModel | None) -> Callable[[str | None], tuple[list[Span], list[Span]]]:
    def spans(text: str | None) -> tuple[list[Span], list[Span]]:
        base = base_spans(text or "")
        return base, base + (model.select(text or "", base) if model else [])

    return spans


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Spans of every document, in code points: one row per input row.

    Takes ``doc_id`` and ``text``; further columns are ignored. Returns ``doc_id``,
    the checked spans ``base`` and ``spans``, which are those and what ``model``
    adds. A null or empty text has none; repeated rows each get their own row.
    """
    find = _per_text(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array([joined(f[i]) for f in found], pa.string()) for i in (0, 1)]], names=["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {id_type}, base string, spans string")


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; where spans overlap, by the first one's."""
    find, place = _per_text(model), docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        parts, end = [], 0
        for start, stop, kind in sorted((s, e, k) for k, s, e in find(text)[1]):
            if start >= end:
                parts += [text[end:start], f"[{kind}]"]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if parts else text

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[place] = pa.array([clean(t.as_py()) for t in columns[place]], columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(of_batches, docs.schema)
