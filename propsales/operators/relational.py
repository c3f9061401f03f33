"""Relational building blocks: projections, filters, semi joins, grouping
and ordering with the NULL placement the reports need.

Filters compare bare columns with literals so that Catalyst pushes them into
the Parquet scan; predicates combine with AND and a NULL operand drops the
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.functions.columns import in_box, outward_code
from propsales.schema import PARTITION_COLUMN, PAYLOAD

# Lookups at or below this many rows are broadcast to every task; larger ones
# are joined with a shuffle.  The postcode lookup is a few thousand rows.
BROADCAST_ROW_LIMIT = 200_000


def payload(sales: DataFrame) -> DataFrame:
    """The 16 payload columns in feed order."""
    return sales.select(*PAYLOAD)


def with_postcode_prefix(sales: DataFrame, prefix: str) -> DataFrame:
    """Case-sensitive, untrimmed prefix match ('SW1' also matches 'SW10')."""
    return sales.where(F.col("postcode").startswith(prefix))


def in_city(sales: DataFrame, city: str) -> DataFrame:
    """Exact, case-sensitive city match."""
    return sales.where(F.col("city") == F.lit(city))


def in_price_band(sales: DataFrame, lo: int, hi: int) -> DataFrame:
    """lo < price < hi: both ends excluded."""
    return sales.where((F.col("price") > F.lit(lo)) & (F.col("price") < F.lit(hi)))


def since(sales: DataFrame, day) -> DataFrame:
    """transaction_date on or after ``day``.  On a table partitioned by sale
    year the matching year bound is added too, so whole partitions are
    skipped."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    out = sales.where(F.col("transaction_date") >= F.lit(day))
    if PARTITION_COLUMN in sales.columns:
        out = out.where(F.col(PARTITION_COLUMN) >= F.lit(day.year))
    return out


def in_box_areas(areas: DataFrame, x, y, half_width) -> DataFrame:
    """Lookup rows whose point is strictly inside the square, exactly."""
    return areas.where(in_box(x, y, half_width))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most
    ``max_rows`` rows; otherwise leave the join strategy to the planner (a
    shuffle join, which adaptive execution may still turn into a broadcast
    once it has measured the real size)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def in_areas(sales: DataFrame, codes: DataFrame, code_col: str = "postcode") -> DataFrame:
    """Sales whose outward code is one of ``codes`` (a left semi join, so a
    code listed twice does not multiply sales)."""
    keys = codes.select(F.col(code_col).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    keyed = sales.withColumn("_outward", outward_code("postcode"))
    return (keyed.join(sized_broadcast(keys), F.col("_outward") == F.col("_code"), "left_semi")
                 .drop("_outward"))


def count_by(df: DataFrame, *keys: Column | str, name: str = "n_sales") -> DataFrame:
    """count(*) per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def price_stats_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Row count and mean price per group, in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sales"),
                                 F.avg("price").alias("avg_price"))


def oldest_first(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending order with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def newest_first(df: DataFrame, *keys: str) -> DataFrame:
    """Descending order with NULLs first."""
    return df.orderBy(*[F.desc_nulls_first(k) for k in keys])


def first_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """n rows; the first n in ``order_by`` order (ascending, NULLs last) when
    given, which Spark runs as a per-task top-n plus a small merge."""
    if order_by:
        df = oldest_first(df, *order_by)
    return df.limit(n)
