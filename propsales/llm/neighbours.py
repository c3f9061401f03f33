"""Nearest vectors by inner product, with query-centred collision counting.

Every vector is projected on ``PROJECTIONS`` random lines, and the projections
of a block of rows are sorted, one array for each line.  A query opens a window
around its own projection in every array and widens all of them step by step
(virtual rehashing: nothing is hashed anew).  A row that lies in the windows of
at least half of the lines is verified: its inner product is computed exactly.
The search ends once the windows reach nearly as far as the last of the ``k``
nearest rows found; on hard data, without close neighbours, about one in fifty
of the true ones has then been in too few windows and is missed.

For the windows only, rows get one more component that gives all of a block the
same length, so the largest inner product is the smallest distance.

Rows and queries are dealt into blocks of a bounded size, and every block of
queries meets every block of rows in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 16
ROWS, QUERIES = 16_000, 20_000  # in a block
ENOUGH = 8  # lines on which a row must be in the window
REACH = 0.9  # of the distance of the last neighbour, where windows end
WIDER = 1.3


class SortedLines:
    """A block of vectors, sorted along random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 11):
        self.ids, self.vectors, self.rough = ids, vectors, vectors.astype(np.float32)
        length = (vectors ** 2).sum(axis=1)
        self.longest = length.max()
        rest = np.sqrt(np.maximum(self.longest - length, 0))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        places = (vectors @ self.lines[:-1] + rest[:, None] * self.lines[-1]).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.start = self.least = max(1e-9, 1e-3 * float(np.sqrt(self.longest)))

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the block with the largest inner products, and these; equal
        ones by id.  The row whose id is ``own`` takes no part."""
        n = len(self.ids)
        length = float(query @ query)
        centre = query * np.sqrt(self.longest / length) @ self.lines[:-1]
        seen, verified = np.zeros(n, int), np.zeros(n, bool)
        verified[self.ids == own] = True
        rows, scores = np.zeros(0, int), np.zeros(0)
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre)])
        query32, slack = query.astype(np.float32), 1e-4 * np.sqrt(self.longest * length)
        width = self.start
        while True:
            new_low = [p.searchsorted(c - width) for p, c in zip(self.places, centre)]
            new_high = [p.searchsorted(c + width, "right") for p, c in zip(self.places, centre)]
            entered = [part for order, a, b, c, d in zip(self.order, new_low, low, high, new_high)
                       for part in (order[a:b], order[c:d])]
            seen += np.bincount(np.concatenate(entered), minlength=n)
            low, high = new_low, new_high
            new = np.flatnonzero((seen >= ENOUGH) & ~verified)
            if len(new):
                verified[new] = True
                # Single precision first; what could be among the best is kept.
                rough = self.rough[new] @ query32
                if len(new) > k:
                    new = new[rough >= np.partition(rough, -k)[-k] - slack]
                rows = np.r_[rows, new]
                scores = np.r_[scores, (self.vectors[new] * query).sum(axis=1)]
                best = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
            if len(rows) >= k:
                apart = 2 * self.longest - 2 * scores[-1] * np.sqrt(self.longest / length)
                if width * width >= apart * REACH * REACH:
                    break
            elif verified.all():
                break
            width *= WIDER
        # The next query starts a little below the width that this one needed.
        self.start = max(width / WIDER ** 2, self.least)
        return rows, scores


def usable(vector: Column | str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row
    of ``queries``: ``query_id``, ``rank`` from 1, ``key`` and ``score``.  A row
    with the query's own key is left out; equal scores go by key.  Queries that are
    equal are one query; other rows count as often as they are stored.

    Keys are integers.  Null vectors, zeros, and ones with null or non-finite
    components take no part; vectors of different lengths don't meet.  Other
    columns are left out, so their names can't clash.
    """
    def rows(df: DataFrame) -> DataFrame:
        return (df.where(usable(vector))
                  .select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
                  .withColumn("size", F.size("v")))

    base, asked = rows(vectors), rows(queries).distinct()
    n_rows, n_queries = (max(1, -(-df.count() // most)) for df, most in ((base, ROWS), (asked, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    base = base.select("*", deal(n_rows).alias("i"), every(n_queries).alias("j"))
    asked = asked.select("*", every(n_rows).alias("i"), deal(n_queries).alias("j"))

    def search(of: pa.Table, to: pa.Table) -> pa.Table:
        out = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(of) and len(to):
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            block = SortedLines(to["id"].to_numpy(), matrix(to))
            for own, query in zip(of["id"].to_numpy(), matrix(of)):
                found, scores = block.nearest(own, query, k)
                out.append((np.full(len(found), own), block.ids[found], scores))
        return pa.table(dict(zip(("query_id", "found", "score"), map(np.concatenate, zip(*out)))))

    by = "size", "i", "j"
    found = (asked.groupBy(*by).cogroup(base.groupBy(*by))
                  .applyInArrow(search, "query_id bigint, found bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", F.col("found").alias(key), "score"))
