"""Whole texts in bounded slices, and labelled samples of a bounded size.

Arrow hands a task ten thousand rows at a time, whatever their length.  The
numpy steps of this package need several times the memory of their input, so
they take those rows in slices of about ``SLICE_BYTES`` of text each; a longer
text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` with about ``slice_bytes`` each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def text_function(start: Callable[[], Callable[[pa.Array], pa.Array]], returns: str,
                  slice_bytes: int = SLICE_BYTES, filtered: bool = False) -> Callable[..., Column]:
    """A column function over whole texts.

    ``start()`` runs once in each task and returns the function that turns one
    slice of texts into as many results.  Say ``filtered`` where rows are
    filtered by a result that is used again: Spark would otherwise work it out
    once for the filter and once more after it, in two Python processes a task.
    """
    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            part = None
            for part in slices(batch, slice_bytes):
                yield work(part)
            del batch, part
            pa.default_memory_pool().release_unused()  # Python processes outlive their tasks

    return run.asNondeterministic() if filtered else run  # Spark never repeats what may differ


def shares(texts: DataFrame, label: str, per_label: int) -> dict:
    """For each non-null label, the share of its rows that gives about
    ``per_label`` of them."""
    counts = texts.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    return {row[0]: min(1.0, per_label / row[1]) for row in counts}


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``: the
    same rows in every run, however the table is split into files."""
    spark = rows.sparkSession
    share = shares(rows, label, per_label)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if not share:
        return rows.limit(0)
    kept = spark.createDataFrame([(k, v) for k, v in share.items()],
                                 f"_label {rows.schema[label].dataType.simpleString()}, _share double")
    return (rows.join(F.broadcast(kept), F.col(label) == F.col("_label"))
                .where(place < F.col("_share")).drop("_label", "_share"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: a quarter, by its key's checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2
