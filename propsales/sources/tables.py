"""Reading stored tables with their fixed schemas.

Schemas are always given, never inferred, so a scan reads no footers up
front and column pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propsales.schema import AREAS, FEED_LINES, KEYED_SALES, LOOKUP_LINES, MANIFEST, SALES

# Table name -> schema for the tables a deployment keeps side by side.
KNOWN_TABLES: dict[str, StructType] = {
    "sold_homes": SALES,
    "outcodes": AREAS,
    "feed_rows": FEED_LINES,
    "outcode_file": LOOKUP_LINES,
    "snapshot_manifest": MANIFEST,
    "keyed_sales": KEYED_SALES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table under a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known tables from a folder holding ``<name>.parquet``."""
    return read_table(spark, table_path(tables_dir, name), KNOWN_TABLES.get(name))
