"""Repeat sales: consecutive sales of the same property, and an annual
price index fitted to them by least squares.

A property is an exact (postcode, building_1, building_2, street).  Its
sales are reduced to distinct (date, price) pairs with ambiguous dates
(two prices on one day) dropped, so a property's window holds at most one
row per calendar day however often its rows repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsales.operators.relational import in_city
from propsales.sources.tables import load

PROPERTY = ["postcode", "building_1", "building_2", "street"]
BASE_YEAR = 1995
INDEX_CITY = "LONDON"


def repeat_sales_pairs(sales: DataFrame) -> DataFrame:
    """One row per two consecutive sales of a property."""
    kept = sales.where(F.col("transaction_date").isNotNull() & F.col("price").isNotNull()
                       & F.col("postcode").isNotNull() & (F.col("postcode") != ""))
    # One grouping finds each property-day's price; a day whose rows carry
    # two different prices is ambiguous and dropped.
    daily = (kept.groupBy(*PROPERTY, "transaction_date")
                 .agg(F.min("price").alias("price"), F.max("price").alias("_max"))
                 .where(F.col("price") == F.col("_max")))
    w = Window.partitionBy(*PROPERTY).orderBy("transaction_date")
    paired = (daily.withColumn("second_date", F.lead("transaction_date").over(w))
                   .withColumn("second_price", F.lead("price").over(w))
                   .where(F.col("second_date").isNotNull()))
    return paired.select(*PROPERTY, F.col("transaction_date").alias("first_date"),
                         F.col("price").alias("first_price"), "second_date", "second_price")


def pair_statistics(pairs: DataFrame) -> DataFrame:
    """Sufficient statistics of the least-squares fit: per (first year,
    second year) the number of pairs and the sum of log price ratios.  At
    most one row per pair of years, whatever the table size."""
    y1, y2 = F.year("first_date"), F.year("second_date")
    ratio = F.ln(F.try_divide(F.col("second_price").cast("double"), F.col("first_price").cast("double")))
    return (pairs.select(y1.alias("y1"), y2.alias("y2"), ratio.alias("d"))
                 .where((F.col("y1") != F.col("y2")) & F.col("d").isNotNull())
                 .groupBy("y1", "y2").agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("s")))


def solve_index(stats: list[tuple[int, int, int, float]], base_year: int = BASE_YEAR) -> dict[int, float]:
    """Minimise sum (d - b[y2] + b[y1])^2 with b[base] = 0 over the years
    connected to the base year; returns exp(b) per year."""
    parent: dict[int, int] = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for y1, y2, _, _ in stats:
        parent[find(y1)] = find(y2)
    if base_year not in parent:
        return {}
    years = sorted(y for y in parent if find(y) == find(base_year))
    free = [y for y in years if y != base_year]
    pos = {y: i for i, y in enumerate(free)}
    lap = np.zeros((len(free), len(free)))
    rhs = np.zeros(len(free))
    for y1, y2, n, s in stats:
        if y1 not in pos and y1 != base_year or y2 not in pos and y2 != base_year:
            continue
        for y, sign in ((y2, 1.0), (y1, -1.0)):
            if y in pos:
                rhs[pos[y]] += sign * s
                lap[pos[y], pos[y]] += n
        if y1 in pos and y2 in pos:
            lap[pos[y1], pos[y2]] -= n
            lap[pos[y2], pos[y1]] -= n
    beta = np.linalg.solve(lap, rhs) if free else np.zeros(0)
    out = {base_year: 1.0}
    out.update({y: float(np.exp(beta[pos[y]])) for y in free})
    return out


def repeat_sales_index(sales: DataFrame, city: str = INDEX_CITY, base_year: int = BASE_YEAR) -> DataFrame:
    """Annual repeat-sales price index for one city, 1.0 in the base year.

    Spark reduces the pairs to per-year-pair statistics; the small normal
    equations (one unknown per year) are solved on the driver.
    """
    stats = [(r["y1"], r["y2"], r["n"], r["s"])
             for r in pair_statistics(repeat_sales_pairs(in_city(sales, city))).collect()]
    index = solve_index(stats, base_year)
    spark = sales.sparkSession
    return spark.createDataFrame(sorted(index.items()), "sale_year int, price_index double")


def repeat_sales_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_sales_pairs(load(spark, tables_dir, "sold_homes"))


def repeat_sales_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_sales_index(load(spark, tables_dir, "sold_homes"))


# Check SQL (DuckDB dialect, over the tables as views of the same names).

REPEAT_SALES_PAIRS_SQL = """
WITH d AS (
  SELECT postcode, building_1, building_2, street, transaction_date, min(price) AS price
  FROM (SELECT DISTINCT postcode, building_1, building_2, street, transaction_date, price FROM sold_homes
        WHERE transaction_date IS NOT NULL AND price IS NOT NULL AND postcode IS NOT NULL AND postcode <> '')
  GROUP BY ALL HAVING count(*) = 1),
w AS (
  SELECT *, lead(transaction_date) OVER p AS second_date, lead(price) OVER p AS second_price FROM d
  WINDOW p AS (PARTITION BY postcode, building_1, building_2, street ORDER BY transaction_date))
SELECT postcode, building_1, building_2, street, transaction_date AS first_date, price AS first_price,
       second_date, second_price
FROM w WHERE second_date IS NOT NULL
"""
