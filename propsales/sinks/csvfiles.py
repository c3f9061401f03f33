"""CSV exports built from column expressions.

Spark's CSV writer rewrites carriage returns inside values and cannot write
"every value quoted, NULL bare", so lines are assembled with expressions and
written as text.  Each output part file gets its own header line, added while
the partition is streamed out, so the export stays parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from propsales.schema import PAYLOAD

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
PLACE_BITS = 33  # of a row id


def value_text(df: DataFrame, name: str) -> Column:
    """A column rendered as text: integers in plain decimal, dates as
    yyyy-mm-dd, timestamps with microseconds, strings unchanged."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def quoted_always(v: Column) -> Column:
    """Feed form: a non-NULL value in double quotes with inner quotes doubled;
    NULL as a bare empty field."""
    return F.when(v.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))


def quoted_if_needed(v: Column) -> Column:
    """Minimal quoting: only an empty string or a value holding a comma,
    quote or line break is quoted; NULL is a bare empty field."""
    needs = (v == "") | v.rlike('[,"\r\n]')
    return (F.when(v.isNull(), F.lit(""))
             .when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
             .otherwise(v))


def feed_line(df: DataFrame, columns=PAYLOAD) -> Column:
    """The feed's line form of a row: every value quoted, NULL bare."""
    return F.concat_ws(",", *[quoted_always(value_text(df, c)) for c in columns])


def csv_line(df: DataFrame, columns=None) -> Column:
    """A CSV line with minimal quoting."""
    return F.concat_ws(",", *[quoted_if_needed(value_text(df, c)) for c in (columns or df.columns)])


def with_header(lines: DataFrame, header: str) -> DataFrame:
    """Put ``header`` in front of every partition's lines, so every part
    file written from it starts with the header."""
    def prepend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"value": [header]})
        for b in batches:
            yield b

    return lines.select(F.col(lines.columns[0]).alias("value")).mapInPandas(prepend, "value string")


def write_lines(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Write one text line per row (a single string column) to a new folder
    ``path``."""
    out = with_header(lines, header) if header is not None else lines
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_small_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header and minimal quoting, for small results
    such as a sample: header and rows are ordered into a single task without
    leaving the JVM."""
    spark = df.sparkSession
    header = spark.createDataFrame([(",".join(df.columns),)], "value string").withColumn("_o", F.lit(0))
    rows = df.select(csv_line(df).alias("value"), F.lit(1).alias("_o"))
    one = header.unionByName(rows).repartition(1).sortWithinPartitions("_o").select("value")
    one.write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header of the column names and minimal quoting."""
    write_lines(df.select(csv_line(df).alias("value")), path, ",".join(df.columns))


def write_feed_form(df: DataFrame, path: str, header: str | None = None) -> None:
    """Payload rows as feed lines, no header unless one is given."""
    write_lines(df.select(feed_line(df).alias("value")), path, header)


def sorted_lines(df: DataFrame) -> DataFrame:
    """Distinct feed lines of the payloads in UTF-8 byte order, with their
    1-based position.

    The global order comes from a range-partitioned sort.  A line's position is its
    place in its sorted partition, which Spark's row ids carry, plus the size of the
    partitions before (one small aggregate), so lines are shuffled once and no task
    ever holds them all.  The numbered lines are checkpointed, so positions stay the
    same even if a task is retried.
    """
    lines = df.select(feed_line(df).alias("line")).distinct()
    key = F.col("line").cast("binary")
    numbered = (lines.repartitionByRange(key).sortWithinPartitions(key)
                     .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True))
    # A row id is the partition's number and, in the lower bits, the row's place in it.
    numbered = numbered.select("line", F.shiftright("_id", PLACE_BITS).alias("_part"),
                               F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1).alias("_place"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before")))  # a row per partition
    return numbered.join(offsets, "_part").select(
        (F.col("_before") + F.col("_place") + 1).cast("bigint").alias("position"), "line")
