"""Headered CSV change files read by field position.

The first line of every file is skipped whatever names it carries, and fields
bind to the payload columns by position.  Lines are split and validated with
the feed-line rules, so quoting, NULLs and invalid values behave exactly as
for landed snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from propsales.functions.feedline import parse_date, parse_int
from propsales.operators.relational import BROADCAST_ROW_LIMIT
from propsales.schema import SALES
from propsales.sources.feed import parse_lines, payloads_or_fail

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
EMPTY = "\x01"  # stands for a quoted empty value while reading, to tell it from NULL


def lines_without_headers(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path`` except each file's first line.

    A file's first line is the earliest row read from the split that starts
    at byte 0 of that file; the per-file minimum is one small aggregate, so
    files of any number and size are read in parallel.  That aggregate has
    one row per file, and the file listing bounds it before it is broadcast.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    n_files = len(raw.inputFiles())
    text = (raw.select(F.col("value").alias("line"),
                         F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_start"))
                 .withColumn("_row", F.monotonically_increasing_id()))
    firsts = (text.where(F.col("_start") == 0).groupBy("_file")
                  .agg(F.min("_row").alias("_row")).select("_row"))
    small = n_files <= BROADCAST_ROW_LIMIT
    body = text.join(F.broadcast(firsts) if small else firsts, "_row", "left_anti")
    return body.select(F.col("_row").alias("line_no"), "line")


def read_headered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Payload rows of headered change files; any invalid line fails the
    load."""
    return payloads_or_fail(parse_lines(lines_without_headers(spark, path)))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a headered CSV export of the sales table, typed as the table:
    17 fields by position, minimal quoting, NULL as a bare empty field and
    ``created`` with microseconds.  Quoted values may hold line breaks."""
    text = StructType([StructField(name, StringType()) for name in SALES.fieldNames()])
    rows = (spark.read.schema(text).option("header", True).option("multiLine", True).option("lineSep", "\n")
                 .option("escape", '"').option("nullValue", "").option("emptyValue", EMPTY).csv(path))
    typed = {"created": lambda v: F.to_timestamp_ntz(v, F.lit(TIMESTAMP_TEXT)),
             "price": parse_int, "transaction_date": parse_date}
    value = lambda name: F.when(F.col(name) == EMPTY, "").otherwise(F.col(name))
    return rows.select(*[typed.get(name, lambda v: v)(value(name)).alias(name) for name in SALES.fieldNames()])
