"""Removes long passages that occur more than once, to the byte.

A passage counts as repeated if a string of ``length`` bytes starts at two
places of the corpus, in one document or in two.  Every such string has an
anchor, the smallest hash among the short strings inside it, so two equal ones
have the same.  Neighbouring strings mostly share their anchor and are handled
as one segment:

1. Segments are counted by anchor and by a fingerprint of all their bytes.
   Equal segments are repeated as a whole, and most others have an anchor that
   nothing else has.
2. The rest are segments that begin or end within a passage.  Their strings are
   taken in blocks by their distance to the anchor: if what a block's strings
   have in common occurs only once, none of them is repeated.
3. In the few blocks that are left, strings are counted one by one.
4. Each affected document is read again and loses what is repeated.

All counts are sums by fingerprint, so a passage in a third of all documents is
added up before the shuffle and never gathered in one task.  Null and empty
texts have nothing to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.llm.batches import text_function
from propsales.session import shared_root

SHORT = 48  # bytes of the strings that serve as anchors
BLOCK = 16  # strings at neighbouring places that are ruled out together
SIEVE = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse
POSITION = 32  # bits

_draw = np.random.default_rng(3)
BYTE_VALUES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


class Powers:
    """Powers of the base and its inverse, modulo 2**64, up to what was needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            factors = np.full((2, n + 1), BASE, np.uint64)
            factors[1] = pow(BASE, -1, 1 << 64)
            factors[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up, self.down


class Segments:
    """The segments of one text: ``start`` of the first and ``stop`` after the
    last string of each, their ``anchor`` and the fingerprint of ``whole``."""

    def __init__(self, data: bytes, length: int, powers: Powers):
        self.length, n = length, len(data)
        up, self.down = powers.upto(n + 1)
        value = BYTE_VALUES[np.frombuffer(data, np.uint8)] * up[:n]
        self.sums = np.r_[np.uint64(0), np.cumsum(value, dtype=np.uint64)]
        if n < length:
            self.start = self.stop = self.place = np.zeros(0, int)
            self.anchor = self.whole = np.zeros(0, np.uint64)
            return
        short = self._prints(np.arange(n - SHORT + 1), SHORT)
        least = short >> np.uint64(POSITION) << np.uint64(POSITION) | np.arange(len(short), dtype=np.uint64)
        covered, width = 1, length - SHORT + 1
        while covered * 2 <= width:
            least = np.minimum(least[:-covered], least[covered:])
            covered *= 2
        if width > covered:
            least = np.minimum(least[:covered - width], least[width - covered:])
        self.start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        self.stop = np.r_[self.start[1:], len(least)]
        self.place = (least[self.start] & np.uint64((1 << POSITION) - 1)).astype(int)
        self.anchor = short[self.place]
        self.whole = self._prints(self.start, self.stop - self.start - 1 + length) + self.stop.astype(np.uint64) \
            - self.start.astype(np.uint64)

    def _prints(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Fingerprints of the strings that start there."""
        return _mixed((self.sums[start + length] - self.sums[start]) * self.down[start])

    def strings(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of some segments start, and where begins what each
        has in common with the others of its block."""
        size = (self.stop - self.start)[some]
        at = np.arange(size.sum()) + np.repeat(self.start[some] - np.cumsum(size) + size, size)
        place = np.repeat(self.place[some], size)
        return at, place - (place - at) // BLOCK * BLOCK

    def cores(self, start: np.ndarray) -> np.ndarray:
        """The fingerprints of what blocks have in common."""
        return _long(self._prints(start, self.length - BLOCK + 1))

    def strings_in(self, some: np.ndarray, cores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of some segments start whose blocks are listed, and
        their fingerprints."""
        at, core = self.strings(some)
        at = at[_isin(self.cores(core), cores)]
        return at, self._prints(at, self.length)


def _long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.uint64).view(np.int64)


def _isin(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _per_text(length: int, work, texts: pa.Array, *lists: pa.Array) -> list:
    powers = Powers()
    rows = zip(texts.to_pylist(), *([np.sort(np.array(x or [], np.int64)) for x in part.to_pylist()] for part in lists))
    return [work(data := (text or "").encode(), Segments(data, length, powers), *more) for text, *more in rows]


def _mark(docs: DataFrame, key: str, text: str) -> Column:
    """What a document's fingerprints are listed by: its key, or a number from
    its text if it has none.  Documents may share it, as a fingerprint that is
    repeated in one text is so in any other."""
    return F.coalesce(key, F.hash(text).cast(docs.schema[key].dataType)).alias("key")


def _with(docs: DataFrame, key: str, text: str, more: DataFrame) -> DataFrame:
    """``key``, own ``id`` and ``text`` of the documents that ``more`` has
    columns for.  Most others are left out before the shuffle, by at most SIEVE
    slots."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SIEVE))
    sieve = F.broadcast(more.select(slot("key").alias("_slot")).distinct())
    rows = docs.select(_mark(docs, key, text), F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.join(sieve, slot("key") == F.col("_slot"), "left_semi").join(more, "key")


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes.

    Keys are numbers or strings.  Rows with the same key, or with none, are
    documents of their own, and a repeated row makes all its long strings
    repeated.  Other columns are left out, so their names can't clash; an empty
    table gives an empty one.
    """
    shared_root(docs.sparkSession)  # sets a checkpoint folder in a local session

    def count(data: bytes, own: Segments) -> list[dict]:
        pairs, times = np.unique(np.stack([_long(own.anchor), _long(own.whole)]), axis=1, return_counts=True)
        return [{"anchor": a, "whole": w, "times": t} for a, w, t in zip(*pairs.tolist(), times.tolist())]

    kind = "array<struct<anchor bigint, whole bigint, times int>>"
    counted = text_function(lambda: lambda part: pa.array(_per_text(length, count, part), pa.list_(pa.struct(
        [("anchor", pa.int64()), ("whole", pa.int64()), ("times", pa.int32())]))), kind)
    found = docs.select(_mark(docs, key, text), F.explode(counted(text)).alias("_s")).select("key", "_s.*").checkpoint()

    equal = found.groupBy("anchor", "whole").agg(F.sum("times").alias("n"), F.min("key").alias("first"))
    shared = (equal.groupBy("anchor").agg(F.sum("n").alias("total"), F.min("n").alias("fewest"))
                   .where("total > 1"))
    known = equal.join(shared, "anchor").select("anchor", "whole", "n", "first", (F.col("fewest") == 1).alias("open"))
    # Of equal segments, one stands for all where others have the same anchor.
    state = found.join(known, ["anchor", "whole"]).groupBy("key").agg(
        F.collect_set(F.when(F.col("n") > 1, F.col("whole"))).alias("repeated"),
        F.collect_set(F.when(F.col("open") & (F.col("key") == F.col("first")), F.col("whole"))).alias("open"))
    state = state.checkpoint()

    def twice(prints: np.ndarray) -> np.ndarray:
        """Distinct fingerprints, two of each that occurs more than once."""
        values, times = np.unique(prints, return_counts=True)
        return np.repeat(values, np.minimum(times, 2))

    @F.arrow_udf("array<bigint>")
    def cores(texts: pa.Array, open_: pa.Array) -> pa.Array:
        each = lambda data, own, some: twice(own.cores(np.unique(own.strings(_isin(_long(own.whole), some))[1])))
        return pa.array(_per_text(length, each, texts, open_), pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def strings(texts: pa.Array, open_: pa.Array, cores: pa.Array) -> pa.Array:
        each = lambda data, own, some, left: twice(_long(own.strings_in(_isin(_long(own.whole), some), left)[1]))
        return pa.array(_per_text(length, each, texts, open_, cores), pa.list_(pa.int64()))

    def repeated(prints: DataFrame, name: str) -> DataFrame:
        """The fingerprints that occur more than once, listed by key."""
        prints = prints.select("key", F.explode(name).alias("print")).checkpoint()
        often = prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
        return prints.join(often, "print").groupBy("key").agg(F.collect_set("print").alias(name))

    open_ = state.where(F.size("open") > 0).select("key", "open")
    left = repeated(_with(docs, key, text, open_).select("key", cores("text", "open").alias("cores")), "cores")
    left = open_.join(left, "key").checkpoint()
    loose = repeated(_with(docs, key, text, left).select("key", strings("text", "open", "cores").alias("strings")),
                     "strings").join(left.select("key", "cores"), "key")
    marks = (state.join(loose, "key", "left").where((F.size("repeated") > 0) | F.col("strings").isNotNull())
                  .select("key", "repeated", "open", "cores", "strings").checkpoint())

    result = "struct<n_removed bigint, n_spans bigint, kept binary>"

    @F.arrow_udf(result)
    def cut(texts: pa.Array, repeated: pa.Array, open_: pa.Array, cores: pa.Array, strings: pa.Array) -> pa.Array:
        def work(data: bytes, own: Segments, whole: np.ndarray, some: np.ndarray, left: np.ndarray,
                 single: np.ndarray) -> dict:
            edge = np.zeros(len(data) + 1, np.int64)
            same = _isin(_long(own.whole), whole)
            np.add.at(edge, own.start[same], 1)
            np.add.at(edge, own.stop[same] - 1 + length, -1)
            at, prints = own.strings_in(_isin(_long(own.whole), some) & ~same, left)
            at = at[_isin(_long(prints), single)]
            np.add.at(edge, at, 1)
            np.add.at(edge, at + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            return {"n_removed": int(gone.sum()), "n_spans": int((np.diff(np.r_[False, gone].astype(int)) > 0).sum()),
                    "kept": kept}

        return pa.array(_per_text(length, work, texts, repeated, open_, cores, strings), pa.struct(
            [("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    changed = (_with(docs, key, text, marks)
               .select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                       cut("text", "repeated", "open", "cores", "strings").alias("_c"))
               .select("id", "n_bytes", "_c.*"))
    slot = F.pmod(F.xxhash64("key"), F.lit(SIEVE))
    sieve = F.broadcast(marks.select(slot.alias("_slot")).distinct())
    rows = docs.select(_mark(docs, key, text), F.col(key).alias("id"),
                       F.coalesce(text, F.lit("")).cast("binary").alias("kept"))
    same = lambda df: df.select("id", F.octet_length("kept").cast("bigint").alias("n_bytes"),
                                F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"), "kept")
    untouched = same(rows.join(sieve, slot == F.col("_slot"), "left_anti"))
    beside = same(rows.join(sieve, slot == F.col("_slot"), "left_semi").join(marks.select("key"), "key", "left_anti"))
    return untouched.unionByName(beside).unionByName(changed).withColumnRenamed("id", key)
