"""Frequent phrases whose words belong together, from a prefix-free parse.

Texts are parsed into chunks that begin where a hash of the next words says so.
Equal passages are therefore cut alike wherever they occur, and the corpus
becomes a dictionary of distinct chunks, each with its frequency.  A chunk ends a
few words after the next one begins, so every phrase lies whole in some chunk;
one that lies in two is counted where it doesn't begin in those last words.

Phrases are then counted inside distinct chunks only, in two passes:

1. Words and pairs of words are added up by fingerprint.  The frequent ones are
   marked in a sieve, a bitmap of a fixed size.
2. Phrases made of words and pairs that the sieve lets through are counted as
   they are written, so a false mark costs time but changes no count.

A phrase's score compares how often it occurs with how often its two parts do, at
the cut that speaks most against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propsales.llm.batches import slices
from propsales.llm.repeats import BYTE_VALUES, Powers
from propsales.session import fresh_dir

LONGEST = 4  # words of a phrase
TRIGGER = 32  # one in so many places begins a chunk
PARTS = 32  # of a language, ranked on their own first
SLOTS = 1 << 26  # bits of the sieve
SCALE = 2_000_000  # of scores
GAP, END = 32, 10  # between words, and between parts of a sentence

_PLAIN = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" \n\n\n\n\n\n\n\n\n")


class Words:
    """The words of texts that are joined by single spaces or line breaks:
    where each begins and ends in ``data``, and whether the next one follows in
    the same part of a sentence."""

    def __init__(self, data: np.ndarray, powers: Powers):
        self.data = data
        self.end = np.flatnonzero((data == GAP) | (data == END))
        self.start = np.r_[0, self.end[:-1] + 1][:len(self.end)]
        self.joined = data[self.end] == GAP
        up, self.down = powers.upto(len(data) + 1)
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)]

    def prints(self, first: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of the ``n`` words from each place on."""
        a, b = self.start[first], self.end[first + n - 1]
        h = (self.sums[b] - self.sums[a]) * self.down[a]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def normalised(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words of all texts with one byte after each, and the text that
    each word is in."""
    data = np.frombuffer(b"".join(t + b"\n" for t in texts).lower().translate(_PLAIN), np.uint8)
    inside = (data != GAP) & (data != END)
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[::2], edge[1::2]
    breaks = np.cumsum(data == END)
    last = np.r_[breaks[start[1:]] > breaks[end[:-1] - 1], True][:len(start)]
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    inside[end] = True
    data = data[inside]
    data[np.cumsum(end - start + 1) - 1] = np.where(last, END, GAP)
    return data, owner


def parsed(texts: list[bytes], powers: Powers) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The chunks of all texts, how many words of each begin phrases that count
    there, and the text that each is from."""
    data, owner = normalised(texts)
    if not len(owner):
        return [], owner, owner
    words, n = Words(data, powers), LONGEST - 1
    begins = np.r_[True, owner[1:] != owner[:-1]]
    whole = np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1]) if len(owner) >= n else np.zeros(0, int)
    begins[whole[words.prints(whole, n) % np.uint64(TRIGGER) == 0]] = True
    first = np.flatnonzero(begins)
    next_ = np.r_[first[1:], len(owner)]
    text_end = np.searchsorted(owner, owner[first], "right")
    stop = words.end[np.minimum(next_ + n, text_end) - 1]
    content = data.tobytes()
    return [content[a:b] for a, b in zip(words.start[first].tolist(), stop.tolist())], next_ - first, owner[first]


def _chunks(texts: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                chunks, starts, owner = parsed([t.encode() for t in part.to_pylist()], powers)
                yield pa.record_batch([batch["lang"].take(pa.array(owner + at, pa.int64())),
                                       pa.array(chunks, pa.binary()), pa.array(starts, pa.int32())],
                                      ["lang", "chunk", "starts"])
                at += len(part)

    return (texts.mapInArrow(parse, "lang string, chunk binary, starts int")
                 .groupBy("lang", "chunk", "starts").agg(F.count("*").alias("times")))


class Chunks:
    """Words of a batch of distinct chunks, with what they count for."""

    def __init__(self, batch: pa.RecordBatch, powers: Powers):
        content = batch["chunk"].to_pylist()
        self.words = Words(np.frombuffer(b"".join(c + b"\n" for c in content), np.uint8), powers)
        ends = np.cumsum([len(c) + 1 for c in content])
        self.owner = np.searchsorted(ends, self.words.start, "right")
        place = np.arange(len(self.owner)) - np.searchsorted(self.owner, self.owner)
        self.counts = place < batch["starts"].to_numpy()[self.owner]
        self.times = batch["times"].to_numpy()
        self.lang = batch["lang"].dictionary_encode()
        own = np.frombuffer(b"".join(blake2b(v.as_py().encode(), digest_size=8).digest()
                                     for v in self.lang.dictionary), np.uint64)
        self.salt = own[self.lang.indices.to_numpy()][self.owner]

    def phrases(self, n: int) -> np.ndarray:
        """Where phrases of ``n`` words begin."""
        fits = np.ones(max(0, len(self.owner) - n + 1), bool)
        for k in range(n - 1):
            fits &= self.words.joined[k:k + len(fits)]
        return np.flatnonzero(fits)

    def prints(self, first: np.ndarray, n: int) -> np.ndarray:
        return self.words.prints(first, n) ^ self.salt[first]

    def added_up(self, prints: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct fingerprints, a place where each begins, and its count."""
        own = self.counts[first]
        distinct, at, group = np.unique(prints[own], return_index=True, return_inverse=True)
        count = np.bincount(group, self.times[self.owner[first[own]]], len(distinct)).astype(np.int64)
        return distinct, first[own][at], count


def _sieve(chunks: DataFrame, least: int) -> np.ndarray:
    """A bit for every word and pair of words that occurs ``least`` times, and a
    few for others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            part = Chunks(batch, powers)
            for n in (1, 2):
                first = part.phrases(n)
                prints, _, times = part.added_up(part.prints(first, n), first)
                yield pa.record_batch([pa.array(prints.view(np.int64)), pa.array(times)], ["print", "times"])

    slot = F.pmod("print", F.lit(SLOTS)) + 1
    marks = (chunks.mapInArrow(count, "print bigint, times bigint")
                   .groupBy("print").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
                   .groupBy(F.bitmap_bucket_number(slot).alias("part"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    sieve = np.zeros(SLOTS // 8, np.uint8)
    for part, bits in marks:
        sieve[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return sieve


def frequencies(chunks: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases up to the longest that occur
    at least ``least`` times."""
    shared = chunks.sparkSession.sparkContext.broadcast(_sieve(chunks, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, sieve = Powers(), shared.value
        for batch in batches:
            part = Chunks(batch, powers)
            content = part.words.data.tobytes()
            pair = np.zeros(len(part.owner) + LONGEST, bool)
            for n in range(1, LONGEST + 1):
                first = part.phrases(n)
                if n > 2:
                    first = first[np.logical_and.reduce([pair[first + k] for k in range(n - 1)])]
                prints = part.prints(first, n)
                if n <= 2:
                    slot = (prints % np.uint64(SLOTS)).astype(int)
                    often = (sieve[slot >> 3] >> (slot & 7) & 1).astype(bool)
                    first, prints = first[often], prints[often]
                if n == 2:
                    pair[first] = True
                _, at, times = part.added_up(prints, first)
                bounds = zip(part.words.start[at].tolist(), part.words.end[at + n - 1].tolist())
                yield pa.record_batch([part.lang.take(pa.array(part.owner[at], pa.int64())).dictionary_decode(),
                                       pa.array([content[a:b] for a, b in bounds], pa.binary()).cast(pa.string()),
                                       pa.array(times)], ["lang", "phrase", "times"])

    return (chunks.mapInArrow(count, "lang string, phrase string, times bigint")
                  .groupBy("lang", "phrase").agg(F.sum("times").alias("f")).where(F.col("f") >= least))


def scored(known: DataFrame) -> DataFrame:
    """Phrases of several words with ``a``, their frequency, ``l`` and ``r``, those
    of their parts at the lowest-scoring cut (the first of these), and ``score``."""
    words = F.split("phrase", " ")
    several = known.select("lang", "phrase", F.col("f").alias("a"), words.alias("w")).where(F.size("w") > 1)
    cut = several.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                     F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr(f"cast(a as decimal(38, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(known: DataFrame) -> DataFrame:
    """Phrases inside longer ones, and the frequency of the most frequent of these."""
    longer = known.select("lang", "f", F.split("phrase", " ").alias("w")).where(F.size("w") > 2)
    for column, values in (("n", F.sequence(F.lit(2), F.size("w") - 1)),
                           ("at", F.sequence(F.lit(1), F.size("w") - F.col("n") + 1))):
        longer = longer.withColumn(column, F.explode(values))
    return (longer.groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("n")), " ").alias("phrase"))
                  .agg(F.max("f").alias("longer")))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, most: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to four words for each language: ``lang``,
    ``rank`` from 1, ``phrase``, ``a`` (its frequency), ``l`` and ``r`` (those of its
    parts), ``n`` (all words of the language) and ``score``.

    A phrase occurs at least ``least`` times, and no longer phrase around it has
    ``covered`` percent of its frequency or more.  Higher scores come first, then
    more frequent phrases, then by their bytes.  A null language is ``und``; null
    and empty texts have no words.  Repeated rows all count.  Other columns are left
    out, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text != ''")
    folder = fresh_dir(spark, "phrases")
    _chunks(texts).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    frequencies(chunks, least).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    total = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("times")).alias("n"))
    rows = (scored(known).join(inside_longer(known), ["lang", "phrase"], "left")
                         .where(F.expr(f"longer is null or 100 * longer < {covered} * a")))
    order = F.desc("score"), F.desc("a"), "phrase"
    # No task ever ranks all phrases of a language, which may have most of them.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return (rows.withColumn("rank", rank).where(F.col("rank") <= most)
                .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
