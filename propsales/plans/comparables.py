"""Sales and homes set against what homes nearby sold for.

Comparables are never paired with sales.  Prices are summed by outward code, type
and month first; what nearby codes sold in the year before is then a sum of these
sums, whose number depends on places and months and not on how many homes were sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsales.functions.columns import month_index, outward_code
from propsales.operators.geo import neighbour_codes
from propsales.operators.relational import sized_broadcast
from propsales.plans.reports import HALF_WIDTH
from propsales.plans.resales import PROPERTY
from propsales.sources.tables import load

GROUP = ["outward_code", "type", "_month"]


def going_prices(sales: DataFrame, areas: DataFrame, half_width, months: int) -> DataFrame:
    """For each outward code, type and month with sales: number and mean log price
    of the sales of that type in the ``months`` before, in the code itself and the
    codes around it."""
    sums = sales.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.log("price")).alias("_log"))
    near = neighbour_codes(areas, half_width).where(F.col("postcode") != F.col("neighbour"))
    # What a code sold counts for every code around it; there, months without own
    # sales are needed for the sums only.
    around = (sums.withColumnRenamed("outward_code", "neighbour").join(sized_broadcast(near), "neighbour")
                  .select(F.col("postcode").alias("outward_code"), "type", "_month", "_n", "_log", F.lit(0).alias("_own")))
    every = (sums.withColumn("_own", F.lit(1)).unionByName(around)
                 .groupBy(*GROUP).agg(F.sum("_n").alias("_n"), F.sum("_log").alias("_log"), F.max("_own").alias("_own")))
    before = Window.partitionBy("outward_code", "type").orderBy("_month").rangeBetween(-months, -1)
    return (every.select(*GROUP, "_own", F.sum("_n").over(before).alias("_count"), F.sum("_log").over(before).alias("_total"))
                 .where("_own = 1").drop("_own"))


def comparable_sales(sales: DataFrame, areas: DataFrame, half_width=HALF_WIDTH, months: int = 12) -> DataFrame:
    """Every sale with the number and the geometric mean price of its comparables:
    sales of the same type in the ``months`` calendar months before its own, in its
    outward code or one whose point lies within the square around it.

    Sales without a date, type, price or outward code neither get nor are
    comparables.  A code without a point has only itself as neighbour.
    """
    rows = (sales.select("id", outward_code().alias("outward_code"), "type", "transaction_date", "price",
                         month_index().alias("_month"))
                 .where(F.col("_month").isNotNull() & F.col("type").isNotNull() & (F.col("price") >= 1)
                        & (F.col("outward_code") != "")))
    typical = F.exp(F.col("_total") / F.col("_count"))
    return (rows.join(sized_broadcast(going_prices(rows, areas, half_width, months)), GROUP, "left")
                .select("id", "outward_code", "type", "transaction_date", "price",
                        F.coalesce("_count", F.lit(0)).cast("bigint").alias("n_comparables"),
                        typical.alias("typical_price"), (F.col("price") / typical).alias("ratio")))


def price_levels(sales: DataFrame, areas: DataFrame, half_width) -> DataFrame:
    """For each outward code and year, the geometric mean price in the code and the
    codes around it, from sums per code."""
    sums = sales.groupBy("outward_code", "year").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.log("price")).alias("_log"))
    near = neighbour_codes(areas, half_width).where(F.col("postcode") != F.col("neighbour"))
    around = (sums.withColumnRenamed("outward_code", "neighbour").join(sized_broadcast(near), "neighbour")
                  .select(F.col("postcode").alias("outward_code"), "year", "_n", "_log"))
    return (sums.unionByName(around).groupBy("outward_code", "year")
                .agg(F.exp(F.sum("_log") / F.sum("_n")).alias("level")))


def revalued_homes(sales: DataFrame, areas: DataFrame, half_width=HALF_WIDTH) -> DataFrame:
    """Every home's last sale, and its price brought to the level of the latest year
    by how the prices around it moved; NULL if nothing nearby was sold in that year.

    Sales without a date, price or outward code don't count, nor do days on which a
    home has several prices.
    """
    rows = (sales.where(F.col("transaction_date").isNotNull() & (F.col("price") >= 1) & (outward_code() != ""))
                 .select(*PROPERTY, "transaction_date", "price", outward_code().alias("outward_code"),
                         F.year("transaction_date").alias("year")))
    levels = price_levels(rows, areas, half_width)
    now = levels.where(F.col("year") == rows.agg(F.max("year")).first()[0]).select("outward_code", F.col("level").alias("_now"))
    last = F.max(F.struct("transaction_date", "price")).alias("last")
    homes = (rows.groupBy(*PROPERTY, "transaction_date").agg(F.min("price").alias("price"), F.max("price").alias("_max"))
                 .where(F.col("price") == F.col("_max")).groupBy(*PROPERTY).agg(last)
                 .select(*PROPERTY, F.col("last.transaction_date").alias("last_date"), F.col("last.price").alias("last_price"),
                         outward_code().alias("outward_code"), F.year("last.transaction_date").alias("year")))
    return (homes.join(sized_broadcast(levels), ["outward_code", "year"]).join(sized_broadcast(now), "outward_code", "left")
                 .select(*PROPERTY, "last_date", "last_price",
                         (F.col("last_price") * F.col("_now") / F.col("level")).alias("estimate")))


def revalue_homes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revalued_homes(load(spark, tables_dir, "sold_homes"), load(spark, tables_dir, "outcodes"))


def comparable_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparable_sales(load(spark, tables_dir, "sold_homes"), load(spark, tables_dir, "outcodes"))


# Check SQL (DuckDB dialect, over the tables as views of the same names).  It pairs
# every sale with its comparables, which only suits small tables.
COMPARABLE_SALES_SQL = """
WITH located AS (SELECT DISTINCT postcode, x, y FROM outcodes
                 WHERE postcode IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
near AS (SELECT DISTINCT a.postcode, b.postcode AS neighbour FROM located a JOIN located b
         ON abs(a.x - b.x) < 0.1 AND abs(a.y - b.y) < 0.1),
coded AS (SELECT *, row_number() OVER () AS row, date_trunc('month', transaction_date) AS month,
                 CASE WHEN contains(postcode, ' ') THEN regexp_extract(postcode, '^[^ ]*?([A-Z0-9]*) ', 1) END
                   AS outward_code FROM sold_homes),
sales AS (SELECT * FROM coded WHERE transaction_date IS NOT NULL AND type IS NOT NULL AND price >= 1
                                AND outward_code <> ''),
around AS (SELECT postcode, neighbour FROM near UNION SELECT outward_code, outward_code FROM sales),
typical AS (
  SELECT s.row, count(*) AS n, exp(avg(ln(c.price))) AS typical_price
  FROM sales s JOIN around a ON a.postcode = s.outward_code
  JOIN sales c ON c.outward_code = a.neighbour AND c.type = s.type
              AND c.month < s.month AND c.month >= s.month - INTERVAL 12 MONTH
  GROUP BY 1)
SELECT id, outward_code, type, transaction_date, price, coalesce(n, 0) AS n_comparables, typical_price,
       price / typical_price AS ratio
FROM sales LEFT JOIN typical USING (row)
"""

REVALUE_HOMES_SQL = """
WITH located AS (SELECT DISTINCT postcode, x, y FROM outcodes
                 WHERE postcode IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
coded AS (SELECT *, year(transaction_date) AS y,
                 CASE WHEN contains(postcode, ' ') THEN regexp_extract(postcode, '^[^ ]*?([A-Z0-9]*) ', 1) END AS code
          FROM sold_homes),
sales AS (SELECT * FROM coded WHERE transaction_date IS NOT NULL AND price >= 1 AND code <> ''),
around AS (SELECT DISTINCT a.postcode AS code, b.postcode AS neighbour FROM located a JOIN located b
           ON abs(a.x - b.x) < 0.1 AND abs(a.y - b.y) < 0.1 UNION SELECT code, code FROM sales),
levels AS (SELECT around.code, y, exp(avg(ln(price))) AS level
           FROM around JOIN sales ON sales.code = around.neighbour GROUP BY 1, 2),
days AS (SELECT postcode, building_1, building_2, street, code, transaction_date, min(price) AS price
         FROM sales GROUP BY ALL HAVING min(price) = max(price)),
homes AS (SELECT postcode, building_1, building_2, street, code, max(transaction_date) AS last_date,
                 arg_max(price, transaction_date) AS last_price FROM days GROUP BY ALL)
SELECT postcode, building_1, building_2, street, last_date, last_price, last_price * now.level / past.level AS estimate
FROM homes JOIN levels past ON past.code = homes.code AND past.y = year(last_date)
LEFT JOIN levels now ON now.code = homes.code AND now.y = (SELECT max(y) FROM sales)
"""
