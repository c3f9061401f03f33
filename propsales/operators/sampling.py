"""Reproducible stratified sampling with a fixed share of every stratum.

Each row gets a pseudo-random 62-bit key from a hash of the seed and the
whole row, so the same seed and input always give the same rows and every
row of a stratum is equally likely.  A stratum of n rows contributes
fraction * n rows, those with the smallest keys; a broken number is rounded up
or down at random, in proportion, so that small strata are drawn as well and
the whole sample has its intended size.  The cut-off is found
without sorting any stratum in one task: a histogram of the top key bits per
stratum (aggregated map-side) locates the bucket holding the cut-off, and
only the rows of that one bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propsales.operators.relational import sized_broadcast

BUCKET_BITS = 16
KEY_BITS = 62


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    keyed = df.withColumn("_key", key).withColumn(
        "_bucket", F.shiftrightunsigned("_key", KEY_BITS - BUCKET_BITS))
    hist = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.lit("stratum"), stratum), F.lit(1 << 30)) / F.lit(float(1 << 30))
    w = Window.partitionBy(stratum).orderBy("_bucket")
    whole = Window.partitionBy(stratum)
    cum = (hist.withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_total", F.sum("_n").over(whole))
               .withColumn("_k", F.floor(F.col("_total") * F.lit(fraction) + chance)))
    cut = (cum.where((F.col("_upto") - F.col("_n") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
              .select(F.col(stratum).alias("_s"), F.col("_bucket").alias("_cut"),
                      (F.col("_k") - (F.col("_upto") - F.col("_n"))).alias("_need")))
    on = keyed[stratum].eqNullSafe(cut["_s"])
    joined = keyed.join(sized_broadcast(cut), on, "inner")
    below = joined.where(F.col("_bucket") < F.col("_cut"))
    edge = joined.where(F.col("_bucket") == F.col("_cut"))
    ranked = edge.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(stratum).orderBy("_key", *cols)))
    picked = ranked.where(F.col("_rank") <= F.col("_need")).drop("_rank")
    return below.unionByName(picked).select(*cols)
