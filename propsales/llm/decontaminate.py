"""Benchmark passages in documents, found by the q-gram lemma.

Texts are compared by their letters and digits in lower case; white space,
punctuation and case don't count.  Each benchmark text is cut into overlapping
segments.  A place in a document that is a segment with at most ``k`` edits
shares at least ``length + 1 - q (k + 1)`` q-grams with it, all on diagonals at
most ``k`` apart.  So shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach the bound are aligned, for all candidates
of a slice of texts at a time.

So an excerpt of a benchmark text is found wherever it starts if it has at least
``SEGMENT + STEP - 1`` letters.  Benchmark texts shorter than a segment are
searched for as a whole.

Null and empty texts match nothing.  Nor do benchmark texts with fewer than
``Q`` letters: a few common words are no evidence of a leak.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.llm.batches import text_function

Q = 12
SEGMENT, STEP = 64, 16  # letters of a segment, and from one's start to the next's
EDITS = 1 / 16  # of a segment's letters
BLOCK_BYTES = 2_000_000  # of benchmark text that are searched for in one pass
BITS = 22

FACTOR = np.uint32(0x9E3779B1)
BAND = int(SEGMENT * EDITS) + 1


def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter or digit, else 0."""
    codes = np.zeros(0x110000, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalnum():
            codes[ord(c)] = ord(c.lower()[0])
    return codes


def grams(letters: np.ndarray) -> np.ndarray:
    """A hash of the Q = 8 + 4 letters from each place on."""
    with np.errstate(over="ignore"):
        one = letters * FACTOR
        two = one[:-1] * FACTOR ^ one[1:] >> np.uint32(7)
        four = two[:-2] * FACTOR ^ two[2:] >> np.uint32(5)
        eight = four[:-4] * FACTOR ^ four[4:] >> np.uint32(3)
        return (eight[:-4] * FACTOR ^ four[8:]) * FACTOR


class Segments:
    """The segments of a block of benchmark texts and their q-gram index."""

    def __init__(self, texts: list[str]):
        self.codes = letter_codes()
        rows, self.text, sizes = [], [], []
        for number, text in enumerate(texts):
            letters = self.letters(text)[0]
            if len(letters) < Q:
                continue
            last = max(0, len(letters) - SEGMENT)
            for start in sorted({*range(0, last, STEP), last}):
                rows.append(np.resize(letters[start:start + SEGMENT], SEGMENT))
                sizes.append(min(SEGMENT, len(letters)))
                self.text.append(number)
        self.rows = np.array(rows, np.uint32).reshape(-1, SEGMENT)
        self.text, self.sizes = np.array(self.text, int), np.array(sizes, int)
        # With more edits than the second term, a match might share no q-gram.
        self.edits = np.minimum(self.sizes * EDITS, self.sizes // Q - 1).astype(int)
        self.least = self.sizes + 1 - Q * (self.edits + 1)
        found = [grams(r[:n]) for r, n in zip(self.rows, self.sizes)]
        gram = np.concatenate(found) if found else np.zeros(0, np.uint32)
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        lengths = np.array([len(g) for g in found], int)
        self.segment = np.repeat(np.arange(len(found)), lengths)[order]
        self.offset = np.concatenate([np.arange(n) for n in lengths] or [np.zeros(0, int)])[order]
        self.known = np.zeros(1 << BITS, bool)
        self.known[self.gram >> np.uint32(32 - BITS)] = True

    def letters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The letters of a text and their places in it."""
        codes = self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        places = np.flatnonzero(codes)
        return codes[places], places

    def candidates(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and the first diagonals of bands with enough shared q-grams."""
        none = np.zeros(0, int), np.zeros(0, int)
        if len(letters) < Q or not len(self.gram):
            return none
        gram = grams(letters)
        at = np.flatnonzero(self.known[gram >> np.uint32(32 - BITS)])
        first, last = (np.searchsorted(self.gram, gram[at], side) for side in ("left", "right"))
        count = last - first
        entry = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        if not len(entry):
            return none
        segment = self.segment[entry]
        diagonal = np.repeat(at, count) - self.offset[entry] + SEGMENT  # from 0 on
        band = diagonal // BAND
        key = np.r_[segment * (1 << 40) + band, segment * (1 << 40) + band - 1]
        key.sort()
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        shared = np.diff(np.r_[start, len(key)])
        segment, band = np.divmod(key[start] + 1, 1 << 40)  # a band can be -1
        enough = shared >= self.least[segment]
        return segment[enough], (band[enough] - 1) * BAND - SEGMENT

    def align(self, letters: np.ndarray, segment: np.ndarray, diagonal: np.ndarray,
              low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least edits that turn each segment into letters of its band, and
        where these end.  Only letters from ``low`` to before ``high`` count."""
        width = 4 * BAND
        column = np.arange(width)
        cost = np.zeros((len(segment), width), np.int32)  # free start in the band
        best = np.full(len(segment), SEGMENT)
        end = np.zeros(len(segment), int)
        for i in range(SEGMENT):
            # Column j of row i is diagonal + j - BAND, moved on by i letters.
            place = (diagonal - BAND + i)[:, None] + column
            inside = (place >= low[:, None]) & (place < high[:, None])
            letter = letters[np.clip(place, 0, len(letters) - 1)]
            new = cost + (~inside | (letter != self.rows[segment, i][:, None]))
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)  # a letter left out
            new = np.minimum.accumulate(new - column, axis=1) + column  # letters put in
            cost = new.astype(np.int32)
            over = self.sizes[segment] == i + 1
            if over.any():
                best[over] = cost[over].min(axis=1)
                end[over] = place[over, cost[over].argmin(axis=1)] + 1
        return best, end

    def matches(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """For each text the benchmark texts found: number, first and last code
        point of what matches, and the fewest edits of a segment."""
        found: list[dict] = [{} for _ in texts]
        letters, places = self.letters("".join(texts))
        cuts = np.searchsorted(places, np.cumsum([0, *map(len, texts)]))
        segment, diagonal = self.candidates(letters)
        middle = np.clip(diagonal + BAND + self.sizes[segment] // 2, 0, max(0, len(letters) - 1))
        owner = np.searchsorted(cuts, middle, side="right") - 1
        starts = np.cumsum([0, *map(len, texts)])
        for a in range(0, len(segment), 2000):
            some = slice(a, a + 2000)
            own = owner[some]
            best, end = self.align(letters, segment[some], diagonal[some], cuts[own], cuts[own + 1])
            good = np.flatnonzero(best <= self.edits[segment[some]])
            first = np.maximum(end - self.sizes[segment[some]], cuts[own])
            for i in good.tolist():
                text, o = int(self.text[segment[a + i]]), int(own[i])
                low, high = int(places[first[i]] - starts[o]), int(places[end[i] - 1] - starts[o] + 1)
                old = found[o].get(text, (low, high, SEGMENT))
                found[o][text] = min(old[0], low), max(old[1], high), min(old[2], int(best[i]))
        return [[(text, *where) for text, where in sorted(f.items())] for f in found]


MATCHES = "array<struct<text int, start int, end int, edits int>>"


def matches_of(block: Block, text: Column | str) -> Column:
    """What a document's text has of a block of benchmark texts."""
    shared = block.segments
    kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("text", "start", "end", "edits")]))

    def work(part: pa.Array) -> pa.Array:
        found = shared.value.matches([t or "" for t in part.to_pylist()])
        return pa.array([[dict(zip(("text", "start", "end", "edits"), m)) for m in f] for f in found], kind)

    return text_function(lambda: work, MATCHES, 1 << 19)(text)


class Block:
    """Benchmark texts of a bounded size, ready to be searched for."""

    def __init__(self, benchmark: DataFrame, item: str, text: str):
        items = defaultdict(list)  # repeated texts are searched for once
        for row in benchmark.select(item, text).collect():
            items[row[1]].append(row[0])
        texts = sorted(items)
        spark = benchmark.sparkSession
        self.segments = spark.sparkContext.broadcast(Segments(texts))
        self.members = spark.createDataFrame(
            [(i, x) for i, t in enumerate(texts) for x in items[t]],
            f"_text int, item_id {benchmark.schema[item].dataType.simpleString()}")


def blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> list[Block]:
    """The benchmark in parts of about ``BLOCK_BYTES``; one, if it is small."""
    known = benchmark.where(F.col(text).isNotNull())
    size = known.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    part = F.pmod(F.xxhash64(text), F.lit(max(1, count)))
    return [Block(known.where(part == i), item, text) for i in range(count)]


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and benchmark item that it has a segment of:
    ``key``, ``item_id``, ``start`` and ``end`` of what matches in code points,
    and the ``edits`` of the closest segment.

    Other columns are left out, so their names can't clash.  Repeated documents
    and items give repeated rows, an empty table on either side none.
    """
    found = [docs.select(key, F.explode(matches_of(block, text)).alias("_m"))
                 .join(F.broadcast(block.members), F.col("_m.text") == F.col("_text"))
                 .select(key, "item_id", "_m.start", "_m.end", "_m.edits")
             for block in blocks(benchmark)]
    if not found:
        item = benchmark.schema["item_id"].dataType
        return docs.limit(0).select(key, F.lit(None).cast(item).alias("item_id"),
                                    *(F.lit(0).alias(n) for n in ("start", "end", "edits")))
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that have no benchmark passage, with all their columns."""
    for block in blocks(benchmark):
        docs = docs.where(F.size(matches_of(block, text)) == 0)
    return docs
