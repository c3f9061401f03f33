"""Data-quality reports on the stored tables: repeated payloads, shared
ids, codes missing from the lookup, conflicting lookup rows, postcode
shapes, city spellings, NULL profiles and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from propsales.functions.columns import outward_code, postcode_format, sale_year
from propsales.operators.relational import sized_broadcast
from propsales.schema import PAYLOAD, SALES_COLUMNS
from propsales.sources.tables import load

MIN_GROUP_PRICES = 20
OUTLIER_FACTOR = 10


def duplicate_payloads_report(sales: DataFrame) -> DataFrame:
    """Payloads stored on two or more rows, with how many rows and distinct
    non-NULL load stamps they have."""
    return (sales.groupBy(*PAYLOAD)
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("created").alias("n_created"))
                 .where(F.col("n_rows") >= 2))


def shared_id_report(sales: DataFrame) -> DataFrame:
    """Non-NULL ids carried by two or more distinct payloads."""
    per_payload = (sales.where(F.col("id").isNotNull()).groupBy(*PAYLOAD)
                        .agg(F.count(F.lit(1)).alias("_n")))
    return (per_payload.groupBy("id")
                       .agg(F.count(F.lit(1)).alias("n_payloads"), F.sum("_n").alias("n_rows"))
                       .where(F.col("n_payloads") >= 2))


def sales_without_lookup_area(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Outward codes used by sales that no lookup row lists, with counts."""
    counts = (sales.select(outward_code().alias("outward_code"))
                   .where(F.col("outward_code").isNotNull() & (F.col("outward_code") != ""))
                   .groupBy("outward_code").agg(F.count(F.lit(1)).alias("n_sales")))
    known = areas.select(F.col("postcode").alias("outward_code")).where(
        F.col("outward_code").isNotNull()).distinct()
    return counts.join(sized_broadcast(known), "outward_code", "left_anti")


def lookup_code_conflicts(areas: DataFrame) -> DataFrame:
    """Lookup codes listed with two or more distinct (name, x, y)."""
    versions = (areas.where(F.col("postcode").isNotNull())
                     .groupBy("postcode", "name", "x", "y").agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("postcode")
                    .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
                    .where(F.col("n_versions") >= 2))


def postcode_format_report(sales: DataFrame) -> DataFrame:
    """Rows per postcode shape."""
    return sales.groupBy(postcode_format().alias("format")).agg(F.count(F.lit(1)).alias("n_rows"))


def city_spelling_variants(sales: DataFrame) -> DataFrame:
    """Raw city values sharing a canonical form (trimmed, upper case) with
    another raw value, with their row counts."""
    per_city = (sales.where(F.col("city").isNotNull()).groupBy("city")
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    canonical = F.upper(F.regexp_replace("city", r"^\s+|\s+$", ""))
    keyed = per_city.withColumn("canonical", canonical)
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (keyed.withColumn("_k", n_spellings).where(F.col("_k") >= 2)
                 .select("city", "canonical", "n_rows"))


def column_null_profile(sales: DataFrame) -> DataFrame:
    """NULL and empty-string counts for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in sales.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"{f.name}__empty"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{f.name}__empty"))
    totals = sales.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("n_rows"),
                 F.col(f"{f.name}__null").alias("n_null"), F.col(f"{f.name}__empty").alias("n_empty"))
        for f in sales.schema.fields]))
    return totals.select(stacked)


def price_outliers_by_outcode(sales: DataFrame, min_prices: int = MIN_GROUP_PRICES,
                              factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Sales priced more than ``factor`` times above or below the exact
    median of their (outward code, year) group, for groups with at least
    ``min_prices`` prices."""
    keyed = (sales.select("id", "price", outward_code().alias("outward_code"),
                          sale_year().alias("sale_year"))
                  .where(F.col("outward_code").isNotNull() & (F.col("outward_code") != "")
                         & F.col("sale_year").isNotNull()))
    groups = (keyed.where(F.col("price").isNotNull())
                   .groupBy("outward_code", "sale_year")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.percentile(F.col("price"), F.lit(0.5)).cast("double").alias("group_median"))
                   .where(F.col("_n") >= min_prices))
    joined = keyed.where(F.col("price").isNotNull()).join(sized_broadcast(groups), ["outward_code", "sale_year"])
    flagged = joined.where((F.col("price") > F.col("group_median") * factor)
                           | (F.col("price") < F.col("group_median") / factor))
    return flagged.select("id", "outward_code", "sale_year", "price", "group_median",
                          F.try_divide(F.col("price").cast("double"), F.col("group_median")).alias("ratio"))


# Jobs over a folder of stored tables.

def _sales(spark, tables_dir):
    return load(spark, tables_dir, "sold_homes")


def duplicate_payloads_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_payloads_report(_sales(spark, tables_dir))


def shared_id_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_id_report(_sales(spark, tables_dir))


def sales_without_lookup_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_without_lookup_area(_sales(spark, tables_dir), load(spark, tables_dir, "outcodes"))


def lookup_code_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_code_conflicts(load(spark, tables_dir, "outcodes"))


def postcode_format_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postcode_format_report(_sales(spark, tables_dir))


def city_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_spelling_variants(_sales(spark, tables_dir))


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(_sales(spark, tables_dir).select(*SALES_COLUMNS))


def price_outliers_by_outcode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers_by_outcode(_sales(spark, tables_dir))


# Check SQL (DuckDB dialect, over the tables as views of the same names).

_P = ", ".join(PAYLOAD)
_OC = "CASE WHEN contains(postcode, ' ') THEN regexp_extract(postcode, '^[^ ]*?([A-Z0-9]*) ', 1) END"

DUPLICATE_PAYLOADS_REPORT_SQL = f"""
SELECT {_P}, count(*) AS n_rows, count(DISTINCT created) AS n_created
FROM sold_homes GROUP BY ALL HAVING count(*) >= 2
"""

SHARED_ID_REPORT_SQL = f"""
SELECT id, count(*) AS n_payloads, sum(n)::BIGINT AS n_rows
FROM (SELECT {_P}, count(*) AS n FROM sold_homes WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""

SALES_WITHOUT_LOOKUP_AREA_SQL = f"""
SELECT outward_code, count(*) AS n_sales FROM (SELECT {_OC} AS outward_code FROM sold_homes)
WHERE outward_code IS NOT NULL AND outward_code <> ''
  AND outward_code NOT IN (SELECT postcode FROM outcodes WHERE postcode IS NOT NULL)
GROUP BY 1
"""

LOOKUP_CODE_CONFLICTS_SQL = """
SELECT postcode, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM (SELECT postcode, name, x, y, count(*) AS n FROM outcodes WHERE postcode IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING count(*) >= 2
"""

POSTCODE_FORMAT_REPORT_SQL = """
SELECT CASE WHEN postcode IS NULL THEN 'null' WHEN postcode = '' THEN 'empty'
            WHEN regexp_full_match(postcode, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}') THEN 'standard'
            WHEN regexp_full_match(postcode, '[A-Z]{1,2}[0-9][A-Z0-9]?') THEN 'outward_only'
            ELSE 'other' END AS format,
       count(*) AS n_rows
FROM sold_homes GROUP BY 1
"""

CITY_SPELLING_VARIANTS_SQL = r"""
WITH c AS (SELECT city, upper(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS n_rows
           FROM sold_homes WHERE city IS NOT NULL GROUP BY 1)
SELECT city, canonical, n_rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY 1 HAVING count(*) >= 2)
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} = '')" if c not in ("created", "price", "transaction_date")
       else "CAST(0 AS BIGINT)")
    + " AS n_empty FROM sold_homes"
    for c in SALES_COLUMNS)

PRICE_OUTLIERS_BY_OUTCODE_SQL = f"""
WITH k AS (SELECT id, price, {_OC} AS outward_code, CAST(year(transaction_date) AS INTEGER) AS sale_year
           FROM sold_homes WHERE price IS NOT NULL),
k2 AS (SELECT * FROM k WHERE outward_code IS NOT NULL AND outward_code <> '' AND sale_year IS NOT NULL),
g AS (SELECT outward_code, sale_year, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS group_median
      FROM k2 GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT k2.id, k2.outward_code, k2.sale_year, k2.price, g.group_median, k2.price / g.group_median AS ratio
FROM k2 JOIN g USING (outward_code, sale_year)
WHERE k2.price > 10 * g.group_median OR k2.price < g.group_median / 10
"""
