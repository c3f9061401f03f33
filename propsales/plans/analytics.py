"""Market analytics over the whole sales table: counts, prices, mixes,
rankings, rolling windows, roll-ups and location-based counts.

Every report is a grouping with map-side partial aggregation; windows only
ever run over already-aggregated rows (per city or year), never over raw
sales, so a city holding a third of all sales is no hotter than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsales.functions.columns import (band_floor, month_index, month_start, outward_code,
                                         sale_year)
from propsales.operators.geo import codes_within_km, neighbour_codes
from propsales.operators.relational import in_areas
from propsales.operators.sampling import stratified_sample
from propsales.plans.reports import CENTRE_X, CENTRE_Y, HALF_WIDTH
from propsales.schema import SALES_COLUMNS
from propsales.sources.tables import load

RADIUS_KM = 10.0
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20261101
FIRST_FULL_MONTH = "2015-07-01"  # the month after the first load


def completed_counts(sales: DataFrame, since=FIRST_FULL_MONTH, months: int = 12) -> DataFrame:
    """Sales per month, and how many there will be once late ones are registered.

    Growth from one month after the sale to the next is measured on all months that
    are old enough, and applied to those that aren't.  Sales are counted by month of
    sale and of load first; the rest works on these few counts.
    """
    created = F.col("created").cast("date")
    counts = (sales.where(F.col("created").isNotNull() & (F.col("transaction_date") >= F.lit(since).cast("date")))
                   .groupBy(month_index().alias("m"), month_index(created).alias("c"), month_start().alias("month_start"))
                   .agg(F.count(F.lit(1)).alias("n")))
    newest = counts.agg(F.max("c")).first()[0]
    steps = (counts.select("m", "c", "n", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"))
                   .where(F.col("m") + F.col("k") + 1 <= F.lit(newest)))
    upto = lambda k: F.sum(F.when(F.col("c") <= F.col("m") + k, F.col("n")).otherwise(0))
    growth = steps.groupBy("k").agg(upto(F.col("k")).alias("before"), upto(F.col("k") + 1).alias("after"))
    factor = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    growth = F.broadcast(growth.select("k", factor.alias("growth")))  # one row per step
    by_month = counts.groupBy("m", "month_start").agg(F.sum("n").alias("n_loaded"))
    return (by_month.join(growth, F.col("k") >= F.lit(newest) - F.col("m"), "left").groupBy("month_start", "n_loaded")
                    .agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"))
                    .select("month_start", "n_loaded", (F.col("n_loaded") * F.col("growth")).alias("n_expected")))


def complete_recent_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completed_counts(load(spark, tables_dir, "sold_homes"))


def new_build_premium_by_city_year(sales: DataFrame) -> DataFrame:
    """Per city and year with priced new-build ('Y') and other ('N') sales:
    both counts and mean prices and the new-build premium, avg_new /
    avg_other - 1."""
    new = F.col("new_build") == "Y"
    other = F.col("new_build") == "N"
    out = (sales.where(F.col("city").isNotNull() & F.col("transaction_date").isNotNull()
                       & F.col("price").isNotNull())
                .groupBy("city", sale_year().alias("sale_year"))
                .agg(F.count_if(new).alias("n_new"), F.count_if(other).alias("n_other"),
                     F.avg(F.when(new, F.col("price"))).alias("avg_new"),
                     F.avg(F.when(other, F.col("price"))).alias("avg_other")))
    return (out.where((F.col("n_new") > 0) & (F.col("n_other") > 0))
               .withColumn("premium", F.when(F.col("avg_other") != 0,
                                             F.col("avg_new") / F.col("avg_other") - 1)))


def monthly_price_stats_by_outcode(sales: DataFrame) -> DataFrame:
    """Sales count and mean price per outward code and month."""
    return (sales.groupBy(outward_code().alias("outward_code"), month_start().alias("month_start"))
                 .agg(F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("avg_price")))


def yearly_stats_by_city(sales: DataFrame) -> DataFrame:
    """Per city and year: rows, priced rows and min, max and mean price."""
    return (sales.groupBy("city", sale_year().alias("sale_year"))
                 .agg(F.count(F.lit(1)).alias("n_sales"), F.count("price").alias("n_priced"),
                      F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                      F.avg("price").alias("avg_price")))


def price_band_counts(sales: DataFrame) -> DataFrame:
    """Sales per year in fixed price bands."""
    return (sales.groupBy(sale_year().alias("sale_year"), band_floor().alias("band_floor"))
                 .agg(F.count(F.lit(1)).alias("n_sales")))


def property_mix_by_year(sales: DataFrame) -> DataFrame:
    """Share of each (type, new_build) among a year's sales."""
    counts = (sales.groupBy(sale_year().alias("sale_year"), "type", "new_build")
                   .agg(F.count(F.lit(1)).alias("n_sales")))
    year_total = F.sum("n_sales").over(Window.partitionBy("sale_year"))
    return counts.withColumn("share", F.col("n_sales") / year_total)


def median_price_by_city_year(sales: DataFrame) -> DataFrame:
    """Exact median price per city and year (mean of the middle two for an
    even count).  The exact percentile aggregate keeps a value-to-count map
    per group, merged map-side, so its size follows distinct prices, not
    rows."""
    return (sales.where(F.col("price").isNotNull())
                 .groupBy("city", sale_year().alias("sale_year"))
                 .agg(F.count("price").alias("n_priced"),
                      F.percentile(F.col("price"), F.lit(0.5)).cast("double").alias("median_price")))


def monthly_median_price_by_county(sales: DataFrame) -> DataFrame:
    """Exact median price per county and month: the series a price
    dashboard draws.  NULL county and undated sales form groups of their
    own."""
    return (sales.where(F.col("price").isNotNull())
                 .groupBy("county", month_start().alias("month_start"))
                 .agg(F.count("price").alias("n_priced"),
                      F.percentile(F.col("price"), F.lit(0.5)).cast("double").alias("median_price")))


def top_outcodes_by_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` outward codes with most sales per year; ties by code."""
    code = outward_code()
    counts = (sales.where(F.col("transaction_date").isNotNull())
                   .select(sale_year().alias("sale_year"), code.alias("outward_code"))
                   .where(F.col("outward_code").isNotNull() & (F.col("outward_code") != ""))
                   .groupBy("sale_year", "outward_code").agg(F.count(F.lit(1)).alias("n_sales")))
    w = Window.partitionBy("sale_year").orderBy(F.desc("n_sales"), F.asc("outward_code"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("sale_year", "rank", "outward_code", "n_sales")


def sales_within_km_of_point(sales: DataFrame, areas: DataFrame, lat=CENTRE_X, lon=CENTRE_Y,
                             radius_km: float = RADIUS_KM) -> DataFrame:
    """Sales per month whose outward code has a lookup point within a
    great-circle radius of the point."""
    kept = in_areas(sales, codes_within_km(areas, lat, lon, radius_km))
    return (kept.groupBy(month_start().alias("month_start"))
                .agg(F.count(F.lit(1)).alias("n_sales")))


def rolling_12m_price_by_city(sales: DataFrame) -> DataFrame:
    """Trailing twelve-month count and mean price per city, for each month
    in which the city has sales."""
    monthly = (sales.where(F.col("city").isNotNull() & F.col("transaction_date").isNotNull()
                           & F.col("price").isNotNull())
                    .groupBy("city", month_index().alias("_m"))
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("price").cast("long")).alias("_s")))
    w = Window.partitionBy("city").orderBy("_m").rangeBetween(-11, 0)
    out = monthly.select("city", "_m", F.sum("_n").over(w).alias("n_12m"),
                         F.sum("_s").over(w).alias("_s12"))
    month = F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    return out.select("city", month.alias("month_start"), "n_12m",
                      (F.col("_s12") / F.col("n_12m")).alias("avg_12m"))


def year_over_year_change_by_city(sales: DataFrame) -> DataFrame:
    """Mean price per city and year next to the previous calendar year's."""
    yearly = (sales.where(F.col("city").isNotNull() & F.col("transaction_date").isNotNull()
                          & F.col("price").isNotNull())
                   .groupBy("city", sale_year().alias("sale_year"))
                   .agg(F.avg("price").alias("avg_price")))
    prev = yearly.select("city", (F.col("sale_year") + 1).alias("sale_year"),
                         F.col("avg_price").alias("prev_avg_price"))
    out = yearly.join(prev, ["city", "sale_year"], "left")
    change = F.when(F.col("prev_avg_price") != 0, F.col("avg_price") / F.col("prev_avg_price") - 1)
    return out.select("city", "sale_year", "avg_price", "prev_avg_price", change.alias("change"))


def price_summary_rollup(sales: DataFrame) -> DataFrame:
    """Count and mean price per (county, district), per county and overall;
    ``level`` tells subtotals from data NULLs."""
    rolled = (sales.rollup("county", "district")
                   .agg(F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("avg_price"),
                        F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return rolled.select("county", "district", level.cast("int").alias("level"), "n_sales", "avg_price")


def registration_lag_by_month(sales: DataFrame) -> DataFrame:
    """Days from sale to load, per load month."""
    lag = F.datediff(F.to_date(F.col("created")), F.col("transaction_date"))
    kept = (sales.where(F.col("created").isNotNull() & F.col("transaction_date").isNotNull())
                 .select(month_start("created").alias("load_month"), lag.alias("lag_days")))
    return (kept.groupBy("load_month")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("lag_days").alias("avg_lag_days"),
                     F.max("lag_days").alias("max_lag_days"),
                     F.count_if(F.col("lag_days") > 365).alias("n_late")))


def sales_count_by_outcode(sales: DataFrame) -> DataFrame:
    """Rows per outward code, with '' and NULL as groups of their own."""
    return sales.groupBy(outward_code().alias("outward_code")).agg(F.count(F.lit(1)).alias("n_sales"))


def neighbourhood_sales_counts(sales: DataFrame, areas: DataFrame,
                               half_width=HALF_WIDTH) -> DataFrame:
    """For each located lookup code: its neighbour codes within the square
    and the sales carrying any of them."""
    pairs = neighbour_codes(areas, half_width)
    per_code = (sales.select(outward_code().alias("neighbour"))
                     .where(F.col("neighbour").isNotNull())
                     .groupBy("neighbour").agg(F.count(F.lit(1)).alias("_n")))
    joined = pairs.join(per_code, "neighbour", "left")
    return (joined.groupBy("postcode")
                  .agg(F.count(F.lit(1)).alias("n_neighbour_codes"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_sales")))


def approx_price_quantiles_by_city_year(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile prices per city and year from
    mergeable quantile summaries (rank error about n / accuracy)."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    out = (sales.where(F.col("price").isNotNull())
                .groupBy("city", sale_year().alias("sale_year"))
                .agg(F.count("price").alias("n_priced"), q.alias("_q")))
    return out.select("city", "sale_year", "n_priced", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_postcodes_by_outcode(sales: DataFrame) -> DataFrame:
    """Rows and distinct full postcodes per outward code.

    The count is exact: grouping by (code, postcode) first, with map-side
    combining, shuffles at most one row per postcode and task, and the
    number of postcodes in a country is small.  A HyperLogLog sketch would
    save nothing here and, on the small sets most codes hold, its register
    collisions already cost more than the allowed error.
    """
    code = outward_code()
    per_postcode = (sales.select(code.alias("outward_code"), "postcode")
                         .where(F.col("outward_code").isNotNull() & (F.col("outward_code") != ""))
                         .groupBy("outward_code", "postcode").agg(F.count(F.lit(1)).alias("_n")))
    return (per_postcode.groupBy("outward_code")
                        .agg(F.sum("_n").alias("n_sales"),
                             F.count("postcode").alias("approx_postcodes")))


def top_streets_by_city(sales: DataFrame, min_city_rows: int = 1000,
                        min_share: float = 0.015) -> DataFrame:
    """Heavy-hitter streets of large cities: streets holding more than
    ``min_share`` of the city's rows.  Counts come from one grouping by
    (city, street) with map-side combining, so they are exact at the cost
    of a sketch."""
    per_street = (sales.where(F.col("city").isNotNull())
                       .groupBy("city", "street").agg(F.count(F.lit(1)).alias("est_rows")))
    per_city = per_street.groupBy("city").agg(F.sum("est_rows").alias("_city_rows"))
    big = per_city.where(F.col("_city_rows") >= min_city_rows)
    return (per_street.where(F.col("street").isNotNull() & (F.col("street") != ""))
                      .join(big, "city")
                      .where(F.col("est_rows") > F.col("_city_rows") * F.lit(min_share))
                      .select("city", "street", "est_rows"))


def sample_sales_by_city(sales: DataFrame, fraction: float = SAMPLE_FRACTION,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of stored rows, stratified by city."""
    return stratified_sample(sales.select(*SALES_COLUMNS), "city", fraction, seed)


# Jobs over a folder of stored tables.

def _sales(spark, tables_dir):
    return load(spark, tables_dir, "sold_homes")


def new_build_premium_by_city_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_build_premium_by_city_year(_sales(spark, tables_dir))


def monthly_price_stats_by_outcode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_price_stats_by_outcode(_sales(spark, tables_dir))


def yearly_stats_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_stats_by_city(_sales(spark, tables_dir))


def price_band_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_band_counts(_sales(spark, tables_dir))


def property_mix_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return property_mix_by_year(_sales(spark, tables_dir))


def median_price_by_city_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_price_by_city_year(_sales(spark, tables_dir))


def monthly_median_price_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_median_price_by_county(_sales(spark, tables_dir))


def top_outcodes_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_outcodes_by_year(_sales(spark, tables_dir))


def sales_within_km_of_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_within_km_of_point(_sales(spark, tables_dir), load(spark, tables_dir, "outcodes"))


def rolling_12m_price_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_12m_price_by_city(_sales(spark, tables_dir))


def year_over_year_change_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_over_year_change_by_city(_sales(spark, tables_dir))


def price_summary_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_summary_rollup(_sales(spark, tables_dir))


def registration_lag_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registration_lag_by_month(_sales(spark, tables_dir))


def sales_count_by_outcode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_count_by_outcode(_sales(spark, tables_dir))


def neighbourhood_sales_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbourhood_sales_counts(_sales(spark, tables_dir), load(spark, tables_dir, "outcodes"))


def approx_price_quantiles_by_city_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_price_quantiles_by_city_year(_sales(spark, tables_dir))


def approx_distinct_postcodes_by_outcode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_postcodes_by_outcode(_sales(spark, tables_dir))


def approx_top_streets_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_streets_by_city(_sales(spark, tables_dir))


def sample_sales_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_sales_by_city(_sales(spark, tables_dir))


# Check SQL (DuckDB dialect, over the tables as views of the same names).

_OC = "CASE WHEN contains(postcode, ' ') THEN regexp_extract(postcode, '^[^ ]*?([A-Z0-9]*) ', 1) END"
_YEAR = "CAST(year(transaction_date) AS INTEGER)"
_MONTH = "CAST(date_trunc('month', transaction_date) AS DATE)"

MONTHLY_PRICE_STATS_BY_OUTCODE_SQL = f"""
SELECT {_OC} AS outward_code, {_MONTH} AS month_start, count(*) AS n_sales, avg(price) AS avg_price
FROM sold_homes GROUP BY 1, 2
"""

YEARLY_STATS_BY_CITY_SQL = f"""
SELECT city, {_YEAR} AS sale_year, count(*) AS n_sales, count(price) AS n_priced,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM sold_homes GROUP BY 1, 2
"""

PRICE_BAND_COUNTS_SQL = f"""
SELECT {_YEAR} AS sale_year,
       CASE WHEN price >= 1000000 THEN 1000000 WHEN price >= 500000 THEN 500000
            WHEN price >= 250000 THEN 250000 WHEN price >= 100000 THEN 100000
            WHEN price >= 0 THEN 0 END AS band_floor,
       count(*) AS n_sales
FROM sold_homes GROUP BY 1, 2
"""

PROPERTY_MIX_BY_YEAR_SQL = f"""
SELECT sale_year, type, new_build, n_sales, n_sales / sum(n_sales) OVER (PARTITION BY sale_year) AS share
FROM (SELECT {_YEAR} AS sale_year, type, new_build, count(*) AS n_sales FROM sold_homes GROUP BY 1, 2, 3)
"""

MEDIAN_PRICE_BY_CITY_YEAR_SQL = f"""
SELECT city, {_YEAR} AS sale_year, count(price) AS n_priced,
       CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price
FROM sold_homes WHERE price IS NOT NULL GROUP BY 1, 2
"""

TOP_OUTCODES_BY_YEAR_SQL = f"""
SELECT sale_year, CAST(rank AS INTEGER) AS rank, outward_code, n_sales FROM (
  SELECT sale_year, outward_code, n_sales,
         row_number() OVER (PARTITION BY sale_year ORDER BY n_sales DESC, outward_code ASC) AS rank
  FROM (SELECT {_YEAR} AS sale_year, {_OC} AS outward_code, count(*) AS n_sales
        FROM sold_homes WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
  WHERE outward_code IS NOT NULL AND outward_code <> '')
WHERE rank <= 10
"""

SALES_WITHIN_KM_OF_POINT_SQL = f"""
WITH near AS (
  SELECT DISTINCT postcode FROM outcodes
  WHERE postcode IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    AND 2 * 6371.0088 * asin(least(1, sqrt(
          pow(sin(radians(CAST(x AS DOUBLE) - 51.525) / 2), 2)
          + cos(radians(51.525)) * cos(radians(CAST(x AS DOUBLE)))
            * pow(sin(radians(CAST(y AS DOUBLE) + 0.116) / 2), 2)))) <= 10)
SELECT {_MONTH} AS month_start, count(*) AS n_sales
FROM sold_homes WHERE {_OC} IN (SELECT postcode FROM near) GROUP BY 1
"""

ROLLING_12M_PRICE_BY_CITY_SQL = """
WITH m AS (
  SELECT city, year(transaction_date) * 12 + month(transaction_date) - 1 AS mi,
         count(*) AS n, sum(price) AS s
  FROM sold_homes WHERE city IS NOT NULL AND transaction_date IS NOT NULL AND price IS NOT NULL
  GROUP BY 1, 2)
SELECT city, make_date(CAST(mi // 12 AS INTEGER), CAST(mi % 12 + 1 AS INTEGER), 1) AS month_start,
       CAST(sum(n) OVER w AS BIGINT) AS n_12m, sum(s) OVER w / sum(n) OVER w AS avg_12m
FROM m WINDOW w AS (PARTITION BY city ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

YEAR_OVER_YEAR_CHANGE_BY_CITY_SQL = f"""
WITH y AS (
  SELECT city, {_YEAR} AS sale_year, avg(price) AS avg_price FROM sold_homes
  WHERE city IS NOT NULL AND transaction_date IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT a.city, a.sale_year, a.avg_price, b.avg_price AS prev_avg_price,
       CASE WHEN b.avg_price <> 0 THEN a.avg_price / b.avg_price - 1 END AS change
FROM y a LEFT JOIN y b ON a.city = b.city AND b.sale_year = a.sale_year - 1
"""

PRICE_SUMMARY_ROLLUP_SQL = """
SELECT county, district, 0 AS level, count(*) AS n_sales, avg(price) AS avg_price FROM sold_homes GROUP BY 1, 2
UNION ALL SELECT county, NULL, 1, count(*), avg(price) FROM sold_homes GROUP BY 1
UNION ALL SELECT NULL, NULL, 2, count(*), avg(price) FROM sold_homes
"""

REGISTRATION_LAG_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created) AS DATE) AS load_month, count(*) AS n_rows,
       avg(lag) AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag > 365) AS n_late
FROM (SELECT created, date_diff('day', transaction_date, CAST(created AS DATE)) AS lag FROM sold_homes
      WHERE created IS NOT NULL AND transaction_date IS NOT NULL)
GROUP BY 1
"""

SALES_COUNT_BY_OUTCODE_SQL = f"SELECT {_OC} AS outward_code, count(*) AS n_sales FROM sold_homes GROUP BY 1"

NEIGHBOURHOOD_SALES_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT postcode, x, y FROM outcodes
           WHERE postcode IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
pairs AS (SELECT DISTINCT a.postcode, b.postcode AS neighbour FROM p a JOIN p b
          ON abs(a.x - b.x) < 0.1 AND abs(a.y - b.y) < 0.1),
per AS (SELECT {_OC} AS code, count(*) AS n FROM sold_homes GROUP BY 1)
SELECT pairs.postcode, count(*) AS n_neighbour_codes, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n_sales
FROM pairs LEFT JOIN per ON per.code = pairs.neighbour GROUP BY 1
"""

NEW_BUILD_PREMIUM_BY_CITY_YEAR_SQL = f"""
SELECT * , CASE WHEN avg_other <> 0 THEN avg_new / avg_other - 1 END AS premium FROM (
  SELECT city, {_YEAR} AS sale_year, count(*) FILTER (WHERE new_build = 'Y') AS n_new,
         count(*) FILTER (WHERE new_build = 'N') AS n_other,
         avg(price) FILTER (WHERE new_build = 'Y') AS avg_new,
         avg(price) FILTER (WHERE new_build = 'N') AS avg_other
  FROM sold_homes WHERE city IS NOT NULL AND transaction_date IS NOT NULL AND price IS NOT NULL
  GROUP BY 1, 2)
WHERE n_new > 0 AND n_other > 0
"""

MONTHLY_MEDIAN_PRICE_BY_COUNTY_SQL = f"""
SELECT county, {_MONTH} AS month_start, count(price) AS n_priced,
       CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price
FROM sold_homes WHERE price IS NOT NULL GROUP BY 1, 2
"""

COMPLETE_RECENT_COUNTS_SQL = """
WITH r AS (SELECT date_trunc('month', transaction_date)::DATE AS month_start,
                  year(transaction_date) * 12 + month(transaction_date) AS m, year(created) * 12 + month(created) AS c
           FROM sold_homes WHERE created IS NOT NULL AND transaction_date >= DATE '2015-07-01'),
newest AS (SELECT max(c) AS l FROM r),
g AS (SELECT k, CASE WHEN count(*) FILTER (WHERE c <= m + k) > 0
                     THEN count(*) FILTER (WHERE c <= m + k + 1) / count(*) FILTER (WHERE c <= m + k) ELSE 1 END AS growth
      FROM r, newest, range(12) t(k) WHERE m + k + 1 <= l GROUP BY 1)
SELECT month_start, n AS n_loaded,
       n * coalesce((SELECT product(growth) FROM g WHERE k >= l - m), 1) AS n_expected
FROM (SELECT month_start, m, count(*) AS n FROM r GROUP BY ALL), newest
"""
