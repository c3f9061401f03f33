"""Hard negatives of labelled vectors, found by summaries of vector segments.

A vector is cut into segments, and each segment is described by its mean and its
deviation.  For two vectors, the product of a segment's means, plus or minus the
product of its deviations, bounds what the segment adds to the inner product.
Few long segments rule out most rows; the rows that are left are judged by more
and shorter segments, and only those that still may be among the best are scored
exactly.

An anchor's positives are the highest scoring rows of its own label.  The hard
negatives for one of them are the highest scoring rows of other labels whose
score lies in a band below that of the positive: above it, a row may well be a
positive with a wrong label.

Rows and anchors are dealt into blocks of a bounded size, and every block of
anchors meets every block of rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propsales.session import shared_root

LEVELS = 8, 32  # segments of a vector, coarse to fine
ROWS, ANCHORS = 8_000, 50_000  # in a block
TOGETHER = 256  # anchors that are compared with a block at once
ROUNDING = 1e-7  # of the lengths' product, which bounds may be off by

Band = tuple[float, float]


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length."""
    size = vectors.shape[1]
    cuts = np.unique(np.linspace(0, size, segments + 1).astype(int)[:-1])
    mean = np.add.reduceat(vectors, cuts, axis=1) / np.sqrt(np.diff(np.r_[cuts, size]))
    return mean, np.sqrt(np.maximum(np.add.reduceat(vectors ** 2, cuts, axis=1) - mean ** 2, 0))


def in_reach(low: np.ndarray, high: np.ndarray, bands: list[Band], k: int) -> np.ndarray:
    """Whether a score between ``low`` and ``high`` may be one of the ``k``
    highest inside any band."""
    out = np.zeros(len(low), bool)
    for least, most in bands:
        sure = low[(low >= least) & (high <= most)]
        if len(sure) >= k:
            least = np.partition(sure, -k)[-k]
        out |= (high >= least) & (low <= most)
    return out


class Block:
    """Rows with whole components, and their summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.int64)
        self.levels = [summary(vectors, n) for n in LEVELS]
        self.length = np.sqrt((vectors ** 2).sum(axis=1))

    def best(self, of: "Block", bands: list[list[Band]], k: int, same: bool) -> Iterator[tuple]:
        """For every row of ``of`` and each of its bands, the ``k`` rows that score
        highest inside the band: row, band, ids and scores.  They have the same
        label or, unless ``same``, another one."""
        for first in range(0, len(of.ids), TOGETHER):
            some = slice(first, first + TOGETHER)
            middle, spread = (a @ b[some].T for a, b in zip(self.levels[0], of.levels[0]))
            for i in range(first, min(first + TOGETHER, len(of.ids))):
                rows = np.flatnonzero(((self.labels == of.labels[i]) == same) & (self.ids != of.ids[i]))
                at, apart = middle[rows, i - first], spread[rows, i - first]
                for k_level, level in enumerate(self.levels):
                    if k_level:
                        at, apart = (a[rows] @ b[i] for a, b in zip(level, of.levels[k_level]))
                    apart = apart + ROUNDING * self.length[rows] * of.length[i]
                    rows = rows[in_reach(at - apart, at + apart, bands[i], k)]
                scores, ids = self.vectors[rows] @ of.vectors[i], self.ids[rows]
                for n, (least, most) in enumerate(bands[i]):
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    yield i, n, ids[inside], scores[inside]


def usable(vector: Column | str) -> Column:
    """Whether a vector has components, and only finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _search(anchors: DataFrame, rows: DataFrame, k: int, same: bool,
            bands: Callable[[list[int]], list[Band]]) -> DataFrame:
    """``anchor``, ``band``, ``id`` and ``score`` of the ``k`` best rows for each
    anchor and band; ``bands`` makes them of the scores in column ``given``."""
    n_rows, n_anchors = (max(1, -(-df.count() // most)) for df, most in ((rows, ROWS), (anchors, ANCHORS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    by = F.size("v").alias("size"), "i", "j"

    def work(of: pa.Table, to: pa.Table) -> pa.Table:
        block = lambda t: Block(t["id"].to_numpy(), t["label"].to_numpy(), np.floor(
            t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) * t["scale"][0].as_py()))
        out = [(np.zeros(0, int),) * 4]
        if len(of) and len(to):
            asked = block(of)
            for i, band, ids, scores in block(to).best(asked, [bands(g) for g in of["given"].to_pylist()], k, same):
                out.append((np.full(len(ids), asked.ids[i]), np.full(len(ids), band), ids, scores))
        return pa.table(dict(zip(("anchor", "band", "id", "score"), map(np.concatenate, zip(*out)))))

    fresh = [F.col(c).alias(c) for c in anchors.columns]  # both sides may come from one table
    dealt = [anchors.select(*fresh, every(n_rows).alias("i"), deal(n_anchors).alias("j")),
             rows.select("*", deal(n_rows).alias("i"), every(n_anchors).alias("j"))]
    found = (dealt[0].groupBy(*by).cogroup(dealt[1].groupBy(*by))
                     .applyInArrow(work, "anchor bigint, band bigint, id bigint, score bigint"))
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95, scale: float = 256.0, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row that ``anchors`` selects and each of its ``positives``, up to
    ``negatives`` rows of other labels that score between ``lowest`` and ``highest``
    percent of the positive: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products of components times ``scale``, rounded down, and have
    to fit 64 bits; equal ones go by key.  Keys and labels are integers.  Rows with
    a null key or label, or with a vector that is null, empty or not finite, take no
    part; vectors of different lengths don't meet.  Of rows with one key, that with
    the least label and vector counts.  Other columns are left out.
    """
    shared_root(vectors.sparkSession)  # sets a checkpoint folder in a local session
    rows = (vectors.where(usable(vector) & F.col(key).isNotNull() & F.col(label).isNotNull())
                   .select(F.col(key).cast("bigint").alias("id"), anchors.alias("asked"), F.struct(
                       F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("v")).alias("r"))
                   .groupBy("id").agg(F.min("r").alias("r"), F.max("asked").alias("asked"))
                   .select("id", "r.*", "asked", F.lit(float(scale)).alias("scale")).checkpoint())
    asked = rows.where("asked")
    near = _search(asked.withColumn("given", F.array().cast("array<bigint>")), rows, positives, True,
                   lambda _: [(-np.inf, np.inf)])
    near = near.select("anchor", "rank", F.col("id").alias("positive"), F.col("score").alias("given")).checkpoint()
    given = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "given")))["given"].alias("given"))
    far = _search(asked.join(given, "id"), rows, negatives, False,
                  lambda scores: [(-(-lowest * s // 100), highest * s // 100) for s in scores])
    return (far.join(near.select("anchor", (F.col("rank") - 1).alias("band"), "positive", "given"), ["anchor", "band"])
               .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                       F.col("id").alias("negative_id"), F.col("given").alias("positive_score"),
                       F.col("score").alias("negative_score")))
