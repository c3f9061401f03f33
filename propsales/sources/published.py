"""SQL on the newest published tables.

Users name the tables ``sales`` and ``areas`` and never see folders or versions.
Sales are stored by the year of their date, a column that isn't part of the table.
A condition on ``transaction_date`` still reads only the years it concerns: sales
are joined with a calendar by year and date, Spark applies the condition to the
calendar too, and the years that are left prune the folders before they are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.schema import AREAS, PARTITION_COLUMN, SALES_COLUMNS
from propsales.sinks import store
from propsales.sinks.folders import file_system

EPOCH = dt.date(1970, 1, 1)


def stored_years(spark: SparkSession, path: str) -> list[int] | None:
    """Years that have a folder of their own; None if the table isn't stored
    that way."""
    fs, jpath = file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.getFileStatus(jpath).isDirectory() else []
    values = [n.partition("=")[2] for n in names if n.startswith(f"{PARTITION_COLUMN}=")]
    return [int(v) for v in values if v.lstrip("-").isdigit()] if values else None


def calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every ``day`` of some years, with its ``year``: 366 rows a year at most."""
    start, stop = ((dt.date(y, 1, 1) - EPOCH).days for y in (first_year, min(last_year + 1, 9999)))
    day = F.date_add(F.lit(EPOCH), F.col("id").cast("int"))
    return spark.range(start, stop).select(day.alias("day"), F.year(day).alias("year"))


def sales_by_date(spark: SparkSession, path: str) -> DataFrame:
    """A stored sales version in which conditions on the date skip other years."""
    years = stored_years(spark, path)
    if years is None:
        return spark.read.schema(store.SALES).parquet(path).select(*SALES_COLUMNS)
    rows = spark.read.schema(store.STORED_SALES).parquet(path)
    undated = rows.where(F.col(PARTITION_COLUMN).isNull()).withColumn("transaction_date", F.lit(None).cast("date"))
    if not years:
        return undated.select(*SALES_COLUMNS)
    days = F.broadcast(calendar(spark, min(years), max(years)))
    dated = rows.join(days, (F.col(PARTITION_COLUMN) == F.col("year")) & (F.col("transaction_date") == F.col("day")),
                      "left_semi")
    return dated.select(*SALES_COLUMNS).unionByName(undated.select(*SALES_COLUMNS))


def query(spark: SparkSession, root: str, statement: str, args: dict | None = None) -> DataFrame:
    """The result of a SELECT on ``sales`` and ``areas`` as they are published
    under ``root`` when the statement starts.

    The names are bound anew as temporary views for every statement, and each
    statement keeps the versions it started with.
    """
    row = store.current(spark, root, "sales")
    if row is None:
        raise store.NoSuchVersion(f"no published version of sales under {root}")
    sales_by_date(spark, row["path"]).createOrReplaceTempView("sales")
    if store.current(spark, root, "areas") is not None:
        store.read_current(spark, root, "areas", AREAS).createOrReplaceTempView("areas")
    return spark.sql(statement, args=args)


# Sales of each city in known areas since a day: how many, at what mean price,
# and when the last of them was loaded.
CITY_SALES_SINCE = """
SELECT city, count(*) AS n_sales, avg(price) AS avg_price, max(created) AS last_loaded
FROM sales
WHERE transaction_date >= :since
  AND CASE WHEN contains(postcode, ' ') THEN regexp_extract(postcode, '^[^ ]*?([A-Z0-9]*) ', 1) END
      IN (SELECT postcode FROM areas WHERE postcode IS NOT NULL)
GROUP BY city
"""
