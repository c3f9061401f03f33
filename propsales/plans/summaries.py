"""A stored table of monthly sales figures per city that follows the published
versions of the sales table.

A refresh can publish what it changed.  An update adds up these few rows and adds the
result to the stored figures, so it reads no sales that stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propsales.functions.columns import month_start
from propsales.plans.streams import follow_into
from propsales.schema import PAYLOAD_SCHEMA
from propsales.session import fresh_dir
from propsales.sinks import store

CHANGES = T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField("times", T.LongType())])
KEYS = ["city", "month_start"]
FIGURES = ["n_sales", "n_priced", "total_price"]
SUMMARY = T.StructType([T.StructField("city", T.StringType()), T.StructField("month_start", T.DateType()),
                        *[T.StructField(name, T.LongType()) for name in FIGURES]])


def monthly_figures(rows: DataFrame, times: str | None = None) -> DataFrame:
    """Sales, priced sales and total price per city and month; NULL is a group of
    its own.  A row counts ``times`` times, which may be below zero."""
    n = F.lit(1) if times is None else F.col(times)
    price = F.col("price").cast("bigint")
    return (rows.groupBy("city", month_start().alias("month_start"))
                .agg(F.sum(n).cast("bigint").alias("n_sales"),
                     F.coalesce(F.sum(F.when(price.isNotNull(), n)), F.lit(0)).cast("bigint").alias("n_priced"),
                     F.coalesce(F.sum(price * n), F.lit(0)).cast("bigint").alias("total_price")))


def updated(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """The figures after some changes; groups without sales are left out."""
    both = summary.unionByName(monthly_figures(changes, "times"))
    return both.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in FIGURES]).where("n_sales > 0")


def catch_up(spark: SparkSession, root: str, sales: str = "sales", table: str = "monthly_summary") -> int:
    """Bring the stored figures in line with every published version of ``sales``
    that they lack, one after the other; returns how many there were.

    A version without published changes, such as the first or a restored one, is
    counted afresh.  The figures carry the number of the version that they reflect,
    so a run that was cut short, or is repeated, adds nothing twice.
    """
    row = store.current(spark, root, table)
    done = 0 if row is None else row["snapshot"]
    versions = store.version_history(spark, root, sales).where(F.col("version") > done).orderBy("version").collect()
    for version in (r["version"] for r in versions):
        changes = store.published_for(spark, root, f"{sales}_changes", version) if done else None
        if changes is None:
            figures = monthly_figures(store.read_sales_version(spark, root, version, sales))
        else:
            figures = updated(read_summary(spark, root, table), spark.read.schema(CHANGES).parquet(changes))
        store.publish_rows(spark, figures, root, table, f"version {version} of {sales}", version)
        done = version
    return len(versions)


def read_summary(spark: SparkSession, root: str, table: str = "monthly_summary") -> DataFrame:
    return store.read_current(spark, root, table, SUMMARY)


def maintain_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the landed snapshots and keep the monthly figures in step."""
    root = fresh_dir(spark, "summary")
    follow_into(spark, tables_dir, root, keep_changes=True)
    catch_up(spark, root)
    return read_summary(spark, root)
