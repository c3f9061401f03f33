"""The six standing reports on the sales table and the postcode lookup.

Each report is a function from DataFrames to a DataFrame with the report's
literals as parameters, plus a ``*_job`` that reads the stored tables from a
folder and runs it with the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.columns import (in_box, like_pattern, month_start, sale_month,
                                         sale_year, year_start)
from propsales.operators.relational import (count_by, in_areas, in_city, in_price_band,
                                            newest_first, oldest_first, price_stats_by, since,
                                            with_postcode_prefix)
from propsales.sources.tables import load

# The point the reports look around: central London (WC1), as latitude and
# longitude, with a half width of 0.1 degrees.
CENTRE_X = "51.525"
CENTRE_Y = "-0.116"
HALF_WIDTH = "0.1"


def monthly_sales_by_prefix(sales: DataFrame, prefix: str = "SW8") -> DataFrame:
    """Sales per calendar year and month for postcodes starting with
    ``prefix``, oldest first, undated sales last."""
    kept = with_postcode_prefix(sales, prefix)
    counted = count_by(kept, sale_year().alias("sale_year"), sale_month().alias("sale_month"))
    return oldest_first(counted.select("n_sales", "sale_year", "sale_month"),
                        "sale_year", "sale_month")


def monthly_sales_by_city(sales: DataFrame, city: str = "LONDON") -> DataFrame:
    """Sales per month in one city, oldest month first, undated last."""
    counted = count_by(in_city(sales, city), month_start().alias("month_start"))
    return oldest_first(counted.select("n_sales", "month_start"), "month_start")


def nearby_postcode_patterns(areas: DataFrame, x=CENTRE_X, y=CENTRE_Y,
                             half_width=HALF_WIDTH) -> DataFrame:
    """A prefix pattern for every lookup row strictly inside the square;
    repeated rows and codes are kept."""
    return areas.where(in_box(x, y, half_width)).select(like_pattern("postcode").alias("pattern"))


def monthly_sales_near_point(sales: DataFrame, areas: DataFrame, x=CENTRE_X, y=CENTRE_Y,
                             half_width=HALF_WIDTH) -> DataFrame:
    """Sales per month whose outward code is a lookup area inside the
    square, newest month first and undated sales first."""
    codes = areas.where(in_box(x, y, half_width)).select("postcode")
    counted = count_by(in_areas(sales, codes), month_start().alias("month_start"))
    return newest_first(counted.select("n_sales", "month_start"), "month_start")


def yearly_price_summary(sales: DataFrame, city: str = "LONDON", lo: int = 0,
                         hi: int = 1_000_000, start="2014-01-01") -> DataFrame:
    """Count and mean price per year for one city, within an open price
    band, from a start date.  Unordered."""
    kept = since(in_price_band(in_city(sales, city), lo, hi), start)
    return price_stats_by(kept, year_start().alias("year_start")).select(
        "n_sales", "avg_price", "year_start")


def sample_rows(sales: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` stored rows with the least non-NULL ids (binary order)."""
    return sales.where(F.col("id").isNotNull()).orderBy("id").limit(n)


# Jobs over a folder of stored tables.

def monthly_sales_by_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_sales_by_prefix(load(spark, tables_dir, "sold_homes"))


def monthly_sales_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_sales_by_city(load(spark, tables_dir, "sold_homes"))


def nearby_postcode_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby_postcode_patterns(load(spark, tables_dir, "outcodes"))


def monthly_sales_near_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_sales_near_point(load(spark, tables_dir, "sold_homes"),
                                    load(spark, tables_dir, "outcodes"))


def yearly_price_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_price_summary(load(spark, tables_dir, "sold_homes"))


# Check SQL (DuckDB dialect, over the tables as views of the same names)
# that states what each report returns; the test suite compares against it.

OUTWARD_CODE_SQL = "CASE WHEN contains(postcode, ' ') THEN regexp_extract(postcode, '^[^ ]*?([A-Z0-9]*) ', 1) END"
BOX_SQL = "x > 51.425 AND x < 51.625 AND y > -0.216 AND y < -0.016"

MONTHLY_SALES_BY_PREFIX_SQL = """
SELECT count(*) AS n_sales, CAST(year(transaction_date) AS INTEGER) AS sale_year,
       CAST(month(transaction_date) AS INTEGER) AS sale_month
FROM sold_homes WHERE starts_with(postcode, 'SW8')
GROUP BY 2, 3 ORDER BY 2 NULLS LAST, 3 NULLS LAST
"""

MONTHLY_SALES_BY_CITY_SQL = """
SELECT count(*) AS n_sales, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start
FROM sold_homes WHERE city = 'LONDON' GROUP BY 2 ORDER BY 2 NULLS LAST
"""

NEARBY_POSTCODE_PATTERNS_SQL = f"SELECT postcode || '%' AS pattern FROM outcodes WHERE {BOX_SQL}"

MONTHLY_SALES_NEAR_POINT_SQL = f"""
SELECT count(*) AS n_sales, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start
FROM sold_homes
WHERE {OUTWARD_CODE_SQL} IN (SELECT postcode FROM outcodes WHERE {BOX_SQL})
GROUP BY 2 ORDER BY 2 DESC NULLS FIRST
"""

YEARLY_PRICE_SUMMARY_SQL = """
SELECT count(*) AS n_sales, avg(price) AS avg_price,
       CAST(date_trunc('year', transaction_date) AS DATE) AS year_start
FROM sold_homes
WHERE city = 'LONDON' AND price > 0 AND price < 1000000 AND transaction_date >= DATE '2014-01-01'
GROUP BY 3
"""
