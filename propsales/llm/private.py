"""Personal data in texts: exact patterns, and boosted trees for what they miss.

Four patterns find well-formed e-mail addresses, IP addresses, payment cards
and phone numbers; these spans always count.  Beyond them, high-recall
generators propose every span that could be one of the four, overlapping ones
included.  Gradient-boosted trees, trained by Spark, judge each proposal by its
format and surroundings.  They learn from the pattern's own spans (right) and
from proposals that only overlap those or sit inside a longer token (wrong), so
what they add has the usual form but fails a pattern's check: an unbroken card
number with a wrong digit, or an IP address with a part above 255.  Each kind has
its own limit, set on labelled proposals kept from training.

Null and empty texts have no spans.  Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.llm.batches import text_function
from propsales.session import shared_root

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# Possessive, as no other choice could match: long runs take linear time.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_FORM = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_FORM = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_FORM = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

ANY_DIGIT = re.compile("[0-9]")
DIGITS = re.compile("[0-9]+")
LINKS = re.compile(r"[\x20().-]{1,3}")  # what may stand between the groups of one number
AT_SIGN = re.compile(r"\s?[(\[]\s?at\s?[)\]]\s?|@", re.IGNORECASE)
NAME_BEFORE = re.compile(r"[\w.%+-]{1,64}$")
HOST_AFTER = re.compile(r"[\w-]{1,63}(?:(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?)[\w-]{1,63})*", re.IGNORECASE)
# Words that announce personal data.
CUES = re.compile("mail|contact|phone|call|tel|mobil|card|visa|pay|ip|server|host", re.IGNORECASE)

Span = tuple[int, int, int]  # start, kind, end
TOGETHER = 10_000  # proposals that are judged at once
STEPS = 10_000  # of a score, to count proposals by
SPLITS = 1000  # values of a feature between which a tree may split


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The spans of the four patterns, by start and kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            found.append((start, EMAIL, end))
        at = text.find("@", max(at + 1, end))
    if ANY_DIGIT.search(text):
        found += [(m.start(), IP, m.end()) for m in IP_FORM.finditer(text)
                  if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
        for m in CARD_FORM.finditer(text):
            if m.end() - m.start() < 38:
                digits = re.sub("[^0-9]", "", m[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), CARD, m.end()))
        if "+" in text:
            found += [(m.start(), PHONE, m.end()) for m in PHONE_FORM.finditer(text)
                      if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


class Overlaps:
    """Answers quickly whether any of some spans overlaps another one."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [start for start, _, _ in spans]
        self.reach = list(accumulate((end for _, _, end in spans), max))

    def __call__(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.reach[before - 1] > span[0]


def proposals(text: str) -> list[Span]:
    """Every span that could be personal data: addresses with an at sign in
    some form, and runs of digit groups with 7 to 19 digits."""
    found = []
    for sign in AT_SIGN.finditer(text) if "@" in text or "at" in text else ():
        name = NAME_BEFORE.search(text, max(0, sign.start() - 64), sign.start())
        host = HOST_AFTER.match(text, sign.end())
        if name and host:
            found.append((name.start(), EMAIL, host.end()))
    groups = [m.span() for m in DIGITS.finditer(text)] if ANY_DIGIT.search(text) else []
    for i, (start, _) in enumerate(groups):
        first = start - (text[start - 1:start] in ("+", "("))
        first -= first < start and text[first - 1:first] == "+"
        digits = 0
        for j in range(i, len(groups)):
            a, b = groups[j]
            if j > i and not LINKS.fullmatch(text, groups[j - 1][1], a):
                break
            digits += b - a
            if digits > 19:
                break
            if j - i == 3 and text[start:b].count(".") == 3:
                found.append((start, IP, b))
            if digits >= 12:
                found.append((start, CARD, b))
            if 7 <= digits <= 15:
                found.append((first, PHONE, b))
    return found


def _neighbour(char: str) -> float:
    """Nothing or white space, a letter, a digit, a joining sign, another sign."""
    return 0.0 if not char or char.isspace() else 1.0 if char.isalpha() else 2.0 if char.isdigit() \
        else 3.0 if char in "+-(@_/" else 4.0


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal, without any check of its value."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 16]
    sizes = [len(g) for g in DIGITS.findall(own)] or [0]
    return [float(x) for x in (
        kind, len(own), sum(sizes), len(sizes), sizes[0], sizes[-1], max(sizes), own.count("."),
        own.count("-"), own.count(" "), own.count("("), own.startswith("+"), "@" in own,
        sum(c.isalpha() for c in own), _neighbour(before[-1:]), _neighbour(after[:1]),
        _neighbour(after[1:2]), sum(c.isalpha() for c in before), bool(CUES.search(before)))]


def examples(text: str | None) -> list[list[float]]:
    """Labelled proposals of a text: the label, then the features."""
    known = pattern_spans(text) if text else []
    taken, overlaps, out = set(known), Overlaps(known), []
    for span in proposals(text) if text else ():
        start, _, end = span
        inside = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
        if span in taken or inside or overlaps(span):
            out.append([float(span in taken), *features(text, span)])
    return out


@dataclass
class Trees:
    """Boosted trees as arrays; leaves lead to themselves."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int
    threshold: np.ndarray = field(default_factory=lambda: np.ones(len(KINDS)))  # of each kind

    @classmethod
    def of(cls, model) -> "Trees":
        """The trees of a fitted Spark model."""
        size = max(t.numNodes for t in model.trees)
        shape = (len(model.trees), size)
        feature, left = np.zeros(shape, int), np.tile(np.arange(size), (shape[0], 1))
        right, limit, value = left.copy(), np.zeros(shape), np.zeros(shape)
        for k, tree in enumerate(model.trees):
            nodes = [tree._call_java("rootNode")]
            for i in range(tree.numNodes):
                value[k, i] = nodes[i].prediction()
                if nodes[i].subtreeDepth():
                    feature[k, i], limit[k, i] = nodes[i].split().featureIndex(), nodes[i].split().threshold()
                    left[k, i], right[k, i] = len(nodes), len(nodes) + 1
                    nodes += [nodes[i].leftChild(), nodes[i].rightChild()]
        return cls(feature, limit, left, right, value, np.array(model.treeWeights),
                   max(t.depth for t in model.trees))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is personal data."""
        tree = np.arange(len(self.weights))
        node = np.zeros((len(rows), len(tree)), int)
        for _ in range(self.depth):
            low = rows[np.arange(len(rows))[:, None], self.feature[tree, node]] <= self.limit[tree, node]
            node = np.where(low, self.left[tree, node], self.right[tree, node])
        return 1 / (1 + np.exp(-2 * (self.value[tree, node] @ self.weights)))


def labelled(docs: DataFrame, key: str, text: str) -> DataFrame:
    """All labelled proposals of ``docs``: one row for each distinct ``x`` (the
    label, then the features), with the numbers of those to fit the trees on
    (``fit``) and of those kept back (``kept``), a quarter."""
    label_rows = text_function(lambda: lambda part: pa.array(
        [[[int(v) for v in row] for row in examples(t)] for t in part.to_pylist()],
        pa.list_(pa.list_(pa.int32()))), "array<array<int>>")
    back = F.pmod(F.xxhash64(F.lit("private"), key, "_at"), F.lit(4)) == 0
    return (docs.select(key, F.posexplode(label_rows(text)).alias("_at", "x"))
                .groupBy("x").agg(F.count_if(~back).alias("fit"), F.count_if(back).alias("kept")))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", trees: int = 12,
          precision: float = 0.98) -> Trees | None:
    """Fit the trees on the proposals of all texts and set each kind's threshold
    at the lowest score, in steps of 1 / ``STEPS``, from which the given share of
    its kept-back proposals is right.  Returns None without right and wrong
    examples.

    Equal proposals are one row with a weight, and Spark fits the trees where the
    rows are: only counts by kind and step of the score come to the driver."""
    shared_root(docs.sparkSession)  # sets a checkpoint folder in a local session
    rows = labelled(docs, key, text).checkpoint()
    label = F.get("x", F.lit(0))
    some = rows.agg(F.sum(F.col("fit") * label), F.sum(F.col("fit") * (1 - label)), F.sum("kept")).first()
    if not all(some):
        return None
    format_of = array_to_vector(F.slice("x", F.lit(2), F.size("x") - 1).cast("array<double>"))
    frame = rows.where("fit > 0").select(label.cast("double").alias("label"), format_of.alias("features"),
                                         F.col("fit").cast("double").alias("weight"))
    fitted = Trees.of(GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight",
                                    maxBins=SPLITS).fit(frame))

    @F.arrow_udf("int")
    def step(part: pa.Array) -> pa.Array:
        x = part.flatten().to_numpy().reshape(len(part), -1)
        return pa.array((fitted.scores(x[:, 1:]) * STEPS).astype(np.int32))

    counts = (rows.where("kept > 0").select(F.get("x", F.lit(1)).alias("kind"), step("x").alias("step"), "kept",
                                            (F.col("kept") * label).alias("right"))
                  .groupBy("kind", "step").agg(F.sum("right"), F.sum("kept")).collect())
    for k in range(len(KINDS)):
        own = np.array(sorted((r[1:] for r in counts if r[0] == k), reverse=True)).reshape(-1, 3)
        good = np.flatnonzero(np.cumsum(own[:, 1]) >= precision * np.cumsum(own[:, 2]))
        if len(good):
            fitted.threshold[k] = max(0.5, own[good[-1], 0] / STEPS)
    return fitted


def all_spans(text: str, known: list[Span], model: Trees | None) -> list[Span]:
    """The pattern's spans and the best of the proposals that don't overlap."""
    overlaps = Overlaps(known)
    free = [p for p in proposals(text) if not overlaps(p)] if model else []
    if not free:
        return known
    score, chosen = np.zeros(len(free)), []  # the latter sorted, none of them overlapping
    for first in range(0, len(free), TOGETHER):
        some = free[first:first + TOGETHER]
        score[first:first + TOGETHER] = model.scores(np.array([features(text, p) for p in some]))
    sure = np.flatnonzero(score >= model.threshold[[kind for _, kind, _ in free]])
    for i in sorted(sure, key=lambda i: (-score[i], free[i][0] - free[i][2])):
        start, _, end = free[i]
        at = bisect_left(chosen, (end,))
        if not at or chosen[at - 1][2] <= start:
            chosen.insert(at, free[i])
    return sorted([*known, *chosen])


SPANS = "array<struct<start int, kind int, end int>>"


def spans_of(spark: SparkSession, model: Trees | None, text: Column | str) -> Column:
    """A struct of ``known`` (the patterns' spans) and ``spans`` (all)."""
    shared = spark.sparkContext.broadcast(model)
    listed = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [dict(zip(("start", "kind", "end"), s)) for s in spans]

    def work(part: pa.Array) -> pa.Array:
        texts = [t or "" for t in part.to_pylist()]
        known = [pattern_spans(t) for t in texts]
        full = [all_spans(t, k, shared.value) for t, k in zip(texts, known)]
        return pa.StructArray.from_arrays([pa.array(map(named, known), listed),
                                           pa.array(map(named, full), listed)], ["known", "spans"])

    return text_function(lambda: work, f"struct<known {SPANS}, spans {SPANS}>")(text)


def redacted(spark: SparkSession, model: Trees | None, text: Column | str) -> Column:
    """The text with the kind of data in capitals in place of each span; null
    for null.  Spans that overlap give one mark."""
    shared = spark.sparkContext.broadcast(model)

    def clean(text: str | None) -> str | None:
        out, end = [], 0
        for start, kind, stop in all_spans(text, pattern_spans(text), shared.value) if text else ():
            if start >= end:
                out += [text[end:start], f"[{KINDS[kind].upper()}]"]
            end = max(end, stop)
        return "".join([*out, text[end:]]) if end else text

    return text_function(lambda: lambda part: pa.array(map(clean, part.to_pylist()), pa.string()), "string")(text)


def found_in(docs: DataFrame, model: Trees | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``known`` and ``spans`` for every row of ``docs``.

    Other columns are left out, so their names can't clash.  Repeated rows
    give repeated results, an empty table an empty one.
    """
    out = docs.select(key, spans_of(docs.sparkSession, model, text).alias("_found"))
    return out.select(key, "_found.known", "_found.spans")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
