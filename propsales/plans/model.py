"""An additive log-price model fitted with grouped aggregations.

log(price) = year's mean + property-kind effect (type, new build, tenure) +
outward-code effect + city effect.  Each effect is the mean residual of its
group shrunk towards zero (``SHRINK`` pseudo-rows), fitted in sequence.  The
mean for the predicted year continues a straight line fitted through the last
six training years' means.  The training rows are read once, into counts and
sums per year, kind, code and city; every effect is fitted to these.  Only the
yearly means reach the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.columns import outward_code, sale_year
from propsales.operators.relational import sized_broadcast
from propsales.session import shared_root
from propsales.sources.tables import load

SHRINK = 5.0
TREND_YEARS = 6
KIND = ["type", "new_build", "estate_type"]
EFFECTS = [(KIND, "_kind"), (["_oc"], "_area"), (["city"], "_city")]  # in the order of fitting
CUTOFF = dt.date(2026, 1, 1)


def _effect(cells: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Shrunken mean residual per group, keyed by ``_key0``, ``_key1``, ..."""
    effect = cells.groupBy(*keys).agg((F.sum("_r") / (F.sum("_n") + F.lit(SHRINK))).alias(name))
    return sized_broadcast(effect.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], name))


def _join_effect(df: DataFrame, effect: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add a group effect to every row (0 for groups without one); keys
    compare NULL-safely, so NULL is a group of its own."""
    cond = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)))
    joined = df.join(effect, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col(name), F.lit(0.0)).alias(name))


def _extrapolate(years: dict[int, float], target: int, window: int = TREND_YEARS) -> float:
    """The year effect for ``target`` from a least-squares line through the
    last ``window`` training years' effects."""
    recent = sorted(years)[-window:]
    if len(recent) < 2:
        return years[recent[-1]]
    xs = [float(y) for y in recent]
    ys = [years[y] for y in recent]
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    return my + slope * (target - mx)


def price_model(sales: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Predict prices of sales dated in ``cutoff``'s year from earlier sales."""
    base = (sales.where(F.col("transaction_date").isNotNull() & (F.col("price") > 0))
                 .select("id", "transaction_date", "price", "type", "new_build", "estate_type", "city",
                         outward_code().alias("_oc"), sale_year().alias("_yr"),
                         F.ln(F.col("price").cast("double")).alias("_y")))
    test = base.where(F.col("_yr") == cutoff.year)
    shared_root(sales.sparkSession)  # sets a checkpoint folder in a local session
    cells = (base.where(F.col("transaction_date") < F.lit(cutoff)).groupBy("_yr", *KIND, "_oc", "city")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_s")).checkpoint())

    years = {r["_yr"]: r["_t"] for r in
             cells.groupBy("_yr").agg((F.sum("_s") / F.sum("_n")).alias("_t")).collect()}
    if not years:
        return test.select("id", "transaction_date", "price",
                           F.lit(None).cast("double").alias("predicted_price"))
    year_map = F.create_map(*[x for y, t in years.items() for x in (F.lit(y), F.lit(t))])

    rest = cells.withColumn("_r", F.col("_s") - F.col("_n") * year_map[F.col("_yr")])
    scored = test
    for keys, name in EFFECTS:
        effect = _effect(rest, keys, name)
        rest = _join_effect(rest, effect, keys, name).withColumn("_r", F.col("_r") - F.col("_n") * F.col(name))
        scored = _join_effect(scored, effect, keys, name)
    log_pred = reduce(add, (F.col(name) for _, name in EFFECTS), F.lit(_extrapolate(years, cutoff.year)))
    return scored.select("id", "transaction_date", "price", F.exp(log_pred).alias("predicted_price"))


def price_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_model(load(spark, tables_dir, "sold_homes"))
