"""Groups of documents whose word n-gram sets are similar, by prefix filtering.

Two sets with a Jaccard similarity of at least ``t`` share one of their first
``n - ceil(t n) + 1`` n-grams, in any order that is the same for all sets.  The
order here puts n-grams that many documents have last.  Documents that share a
prefix n-gram are compared once, after filters by length, by the n-gram's
position, and by how the rest of the n-grams spreads over ranges of hashes.

Equal sets are joined into one before that.  An n-gram in the prefixes of more
than ``COMMON`` sets would give too many pairs, so its sets are laid out in
blocks, each two blocks meet in one task, and only a link to the smallest
connected document leaves the task.  The exact comparison works alike: what
candidate pairs connect meets in blocks, and a matrix product counts what each
two sets share.

Words are what lies between ASCII white space, A-Z in lower case.  A text with
fewer than ``n`` words is one n-gram; one without words has none and is linked
with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.llm.batches import slices, text_function
from propsales.llm.graph import components
from propsales.session import shared_root

COMMON = 48  # sets under one n-gram that are still compared as pairs
BLOCK, BLOCK_SETS = 1_500_000, 1000  # n-grams and sets in a block of the others
SIEVE = 1 << 20
SLOTS = 22  # bits of an n-gram's hash by which it is counted
IN_RANGE = 4  # n-grams in a range of hashes, at most, on average: a byte holds any count
SLICE_BYTES = 1 << 18  # of text at a time: hashing takes some forty times as much memory
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * ODD[1]
    return (h ^ h >> np.uint64(29)) * ODD[2]


def ngrams(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    letter = ~SPACE[data]
    edge = np.flatnonzero(np.diff(np.r_[False, letter]))  # texts end in a space
    starts, stops = edge[::2], edge[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    # A word's hash: the sum of a value for each byte times one for its place.
    size = stops - starts
    word_ends = np.cumsum(size)
    place = np.arange(word_ends[-1]) - np.repeat(word_ends - size, size)
    by_place = mixed(np.arange(1, size.max() + 1, dtype=np.uint64) * ODD[0]) | np.uint64(1)
    word = mixed(np.add.reduceat(BYTE_VALUES[data[letter]] * by_place[place], word_ends - size))
    first = np.searchsorted(starts, np.r_[0, ends])  # of each text's words
    gram = np.full(len(word), n, np.uint64)
    for k in range(n):
        gram = mixed(gram[:len(word) - k] * ODD[0] + word[k:]) if k < len(word) else gram[:0]
    rows = []
    for at, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - at >= n:
            own = np.sort(gram[at:end - n + 1])
            rows.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:  # all words as one
            own = np.full(min(1, end - at), end - at, np.uint64)
            for k in range(at, end):
                own = mixed(own * ODD[0] + word[k])
            rows.append(own)
    return rows


def spread_of(gram: np.ndarray) -> np.ndarray:
    """How many n-grams end in each value of some bits; longer sets take more bits."""
    count = 1 << max(3, math.ceil(math.log2(max(1, len(gram)) / IN_RANGE)))
    return np.bincount((gram & np.uint64(count - 1)).astype(int), minlength=count).astype(np.int8)


def spreads(ranges: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(ranges.value_lengths().to_numpy())
    return np.split(ranges.flatten().to_numpy(), ends[:-1])


def difference(a: np.ndarray, b: np.ndarray) -> int:
    """At least so many n-grams are in only one of two sets with these spreads."""
    count = min(len(a), len(b))
    return int(np.abs(a.reshape(-1, count).sum(axis=0) - b.reshape(-1, count).sum(axis=0)).sum())


def set_mark(gram: np.ndarray) -> bytes | None:
    """A digest that only equal sets have in common; None for an empty one."""
    return blake2b(gram.tobytes(), digest_size=16).digest() if len(gram) else None


def common_slots(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """Counts by hash slot, over all documents, of slots that hold more than
    their even share of n-grams; 0 for others.  At most one slot in ``2**20``
    parts of the total is kept, so the table is small for any corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOTS, np.int32)
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                for gram in ngrams(part.to_pylist(), n):
                    seen[gram >> np.uint64(64 - SLOTS)] += 1
            pa.default_memory_pool().release_unused()
        total = int(seen.sum(dtype=np.int64))
        often = np.flatnonzero(seen > 4 + 4 * total // len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, often]), pa.array(np.r_[total, seen[often]].astype(np.int64))],
                                         ["slot", "n"])

    seen = docs.select(text).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    seen = seen.checkpoint()
    total = (seen.where("slot < 0").first() or [0, 0])[1]
    table = np.zeros(1 << SLOTS, np.float32)  # each Python process holds it
    for slot, often in seen.where((F.col("slot") >= 0) & (F.col("n") > total >> 20)).collect():
        table[slot] = often
    return table


def _need(similar: float, a: Column, b: Column) -> Column:
    """The least number of n-grams that similar sets of these sizes share."""
    return F.ceil((a + b) * (similar / (1 + similar)) - 1e-6)


def in_blocks(rows: DataFrame, by: str) -> DataFrame:
    """Lays out the sets under each value of ``by``, so that each two of them
    meet under one ``cell``, which has a bounded number of sets and n-grams.

    ``rows`` has ``rep``, ``sets`` and ``total``: how many sets the value has,
    and their n-grams together.
    """
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK, F.col("sets") / BLOCK_SETS)).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    every = rows.withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    cell = F.struct(by, F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"))
    return every.withColumn("cell", cell).drop("_own", "_other")


def candidates(ways: DataFrame, similar: float, kind: str) -> DataFrame:
    """Pairs ``a`` and ``b`` of sets that share a prefix n-gram and pass the
    filters; of those under a common n-gram, enough to connect them."""
    entries = ways.select("rep", "size", F.posexplode("prefix").alias("at", "gram"))
    seen = (entries.groupBy("gram").agg(F.count("*").alias("sets"), F.sum("size").alias("total"))
                   .where("sets > 1"))
    shared = entries.join(seen, "gram").checkpoint()

    few = shared.where(F.col("sets") <= COMMON)
    one, two = few.alias("one"), few.alias("two")
    need = _need(similar, F.col("one.size"), F.col("two.size"))
    left = F.least(F.col("one.size") - F.col("one.at"), F.col("two.size") - F.col("two.at"))
    pairs = (one.join(two, (F.col("one.gram") == F.col("two.gram")) & (F.col("one.rep") < F.col("two.rep")))
                .where(F.least("one.size", "two.size") >= need)  # length
                .where(left >= need)  # position: true of the first n-gram that similar sets share
                .select(F.col("one.rep").alias("a"), F.col("two.rep").alias("b")).distinct())
    # The rest: n-grams that two sets don't share show in how many fall in each range.
    spread = lambda c: ways.select(F.col("rep").alias(c), F.col("size").alias(f"size_{c}"),
                                   F.col("ranges").alias(f"ranges_{c}"))

    @F.arrow_udf("int")
    def apart(one: pa.Array, two: pa.Array) -> pa.Array:
        rows = (spreads(part) for part in (one, two))
        return pa.array([difference(a, b) for a, b in zip(*rows)], pa.int32())

    pairs = (pairs.join(spread("a"), "a").join(spread("b"), "b")
                  .where(F.col("size_a") + F.col("size_b") - apart("ranges_a", "ranges_b")
                         >= 2 * _need(similar, F.col("size_a"), F.col("size_b")))
                  .select("a", "b"))

    def sift(table: pa.Table) -> pa.Table:
        a, b = could_link(table["rep"].to_numpy(), table["size"].to_numpy(),
                          spreads(table["ranges"].combine_chunks()), similar)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    many = in_blocks(shared.where(F.col("sets") > COMMON).select("gram", "rep", "sets", "total"), "gram")
    common = (many.select("cell", "rep").join(ways.select("rep", "size", "ranges"), "rep")
                  .groupBy("cell").applyInArrow(sift, f"a {kind}, b {kind}").distinct())
    return pairs.unionByName(common)


def links(docs: DataFrame, key: str, text: str, n: int, similar: float, ways: DataFrame) -> DataFrame:
    """Links between different sets: ``a`` and ``b``, enough of them to connect
    what is connected.

    Sets that candidate pairs connect are compared with each other in cells, so
    every text is read and sent once, not once for each pair.
    """
    kind = docs.schema[key].dataType.simpleString()
    near = components(candidates(ways, similar, kind)).withColumnRenamed("node", "rep")
    near = near.join(ways.select("rep", "size"), "rep")
    wide = near.groupBy("component").agg(F.count("*").alias("sets"), F.sum("size").alias("total"))
    cells = in_blocks(near.join(wide, "component"), "component").select("rep", "cell").checkpoint()

    # Most texts are left out before the shuffle, by a table of at most SIEVE rows.
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SIEVE))
    sieve = F.broadcast(cells.select(slot("rep").alias("_slot")).distinct())
    grams = text_function(lambda: lambda part: pa.array(
        [g.view(np.int64) for g in ngrams(part.to_pylist(), n)], pa.list_(pa.int64())), "array<bigint>", SLICE_BYTES)

    def compare(table: pa.Table) -> pa.Table:
        a, b = linked(table["rep"].to_numpy(), table["set"].combine_chunks(), similar)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return (docs.select(F.col(key).alias("rep"), F.col(text).alias("_text"))
                .join(sieve, slot("rep") == F.col("_slot"), "left_semi").join(cells, "rep")
                .select("cell", "rep", grams("_text").alias("set"))
                .groupBy("cell").applyInArrow(compare, f"a {kind}, b {kind}"))


def _smallest_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that links lead to."""
    np.fill_diagonal(near, True)
    label, before = np.arange(len(near)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(near, label, len(near)).min(axis=1)
    return label


def could_link(ids: np.ndarray, sizes: np.ndarray, ranges: list[np.ndarray],
               similar: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids whose sets could be similar to another's by their sizes and
    ranges, each with the smallest id that such links lead to.

    Searches from the smallest id on, among sets not reached so far: a large
    group of near copies is found in one step.
    """
    order = np.argsort(ids)
    ids, sizes, ranges = ids[order], sizes[order].astype(np.int64), [ranges[i] for i in order]
    counts = np.array([len(r) for r in ranges])
    even = {}  # by number of ranges: the sets that have as many, and each one's row
    for count in np.unique(counts).tolist():
        fine = counts >= count
        even[count] = (np.array([ranges[i].reshape(-1, count).sum(axis=0) for i in np.flatnonzero(fine)], np.int32),
                       np.cumsum(fine) - 1)

    def reached(i: int, others: np.ndarray) -> np.ndarray:
        both = sizes[i] + sizes[others]
        room = both - 2 * np.ceil(both * (similar / (1 + similar)) - 1e-6)
        near = room >= np.abs(sizes[i] - sizes[others])
        shared = np.minimum(counts[i], counts[others])
        for count in np.unique(shared[near]).tolist():
            rows, row = even[count]
            at = np.flatnonzero(near & (shared == count))
            near[at] = np.abs(rows[row[others[at]]] - rows[row[i]]).sum(axis=1) <= room[at]
        return near

    label, left = np.arange(len(ids)), np.arange(len(ids))
    while len(left):
        first, left = left[0], left[1:]
        todo = [first]
        while todo and len(left):
            near = reached(todo.pop(), left)
            label[left[near]] = first
            todo += left[near].tolist()
            left = left[~near]
    paired = np.bincount(label, minlength=len(ids))[label] > 1
    return ids[paired], ids[label[paired]]


def linked(ids: np.ndarray, sets: pa.ListArray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Each id, and the smallest one that links lead to, where that is another."""
    order = np.argsort(ids)
    sizes = sets.value_lengths().to_numpy()
    owner = np.repeat(np.argsort(order), sizes)
    sizes = sizes[order]
    values, column = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    often = np.bincount(column, minlength=len(values)) > 1  # others are in no two sets
    column, owner = (np.cumsum(often) - 1)[column][often[column]], owner[often[column]]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for low in range(0, int(often.sum()), 4096):
        inside = (column >= low) & (column < low + 4096)
        has = np.zeros((len(ids), 4096), np.float32)
        has[owner[inside], column[inside] - low] = 1
        shared += has @ has.T
    label = _smallest_linked(shared >= np.ceil((sizes[:, None] + sizes) * (similar / (1 + similar)) - 1e-6))
    moved = label != np.arange(len(ids))
    return ids[order][moved], ids[order][label[moved]]


def groups(docs: DataFrame, n: int = 5, similar: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``key``, ``n_shingles`` (the size of its n-gram set) and
    ``component_id``, the smallest key that links lead to, its own included.

    Keys are integers.  Other columns are left out, so their names can't clash;
    repeated rows give repeated results, an empty table an empty one.
    """
    spark = docs.sparkSession
    shared_root(spark)  # sets a checkpoint folder in a local session
    weight = spark.sparkContext.broadcast(common_slots(docs, text, n))

    def describe(part: pa.Array) -> pa.Array:
        marks, prefixes, ranges, sizes = [], [], [], []
        for gram in ngrams(part.to_pylist(), n):
            often = weight.value[gram >> np.uint64(64 - SLOTS)]
            prefix = len(gram) - math.ceil(similar * len(gram) - 1e-6) + 1
            sizes.append(len(gram))
            marks.append(set_mark(gram))
            prefixes.append(gram[np.argsort(often, kind="stable")[:prefix]].view(np.int64))
            ranges.append(spread_of(gram))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(marks, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())),
             pa.array(ranges, pa.list_(pa.int8()))], ["size", "mark", "prefix", "ranges"])

    def measure(part: pa.Array) -> pa.Array:
        found = ngrams(part.to_pylist(), n)
        return pa.StructArray.from_arrays([pa.array(map(len, found), pa.int32()),
                                           pa.array(map(set_mark, found), pa.binary())], ["size", "mark"])

    full = text_function(lambda: describe,
                         "struct<size int, mark binary, prefix array<bigint>, ranges array<tinyint>>", SLICE_BYTES,
                         filtered=True)
    ways = (docs.select(F.col(key).alias("key"), full(text).alias("_f")).where("_f.mark is not null")
                .groupBy("_f.mark").agg(F.min("key").alias("rep"), F.min_by("_f", "key").alias("_f"))
                .select("rep", "_f.*").checkpoint())
    joined = components(links(docs, key, text, n, similar, ways))
    reps = (ways.select("mark", "rep").join(joined, F.col("rep") == F.col("node"), "left")
                .select("mark", F.coalesce("component", "rep").alias("component_id")))
    # A second reading of the texts costs less than keeping the first one's results.
    brief = text_function(lambda: measure, "struct<size int, mark binary>", SLICE_BYTES)
    rows = docs.select(F.col(key).alias("key"), brief(text).alias("_f")).select("key", "_f.*")
    return (rows.join(reps, "mark", "left")
                .select(F.col("key").alias(key), F.col("size").cast("bigint").alias("n_shingles"),
                        F.coalesce("component_id", "key").alias("component_id")))
