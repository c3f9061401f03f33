"""Landed feed snapshots: raw lines in, typed payload rows or rejections out.

A snapshot is a set of lines ``(snapshot, line_no, line)``.  Lines either come
from the landed files themselves (``read_landed``) or from a table that holds
them.  ``parse_lines`` turns every line into typed payload columns plus a
``reason`` that is NULL exactly for valid lines; ``valid_rows`` and
``line_errors`` split that result, so every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.feedline import rejection_reason, typed_payload, with_fields
from propsales.schema import PAYLOAD


class InvalidFeed(ValueError):
    """A snapshot that must not be loaded: invalid lines, or no lines at all."""


def read_landed(spark: SparkSession, path: str, snapshot: int) -> DataFrame:
    """Lines of a landed snapshot file (or folder of files).

    Lines split on ``\\n`` only, so a carriage return inside a field stays in
    its line and is removed by parsing.  ``line_no`` identifies a line within
    the snapshot; it is unique but, to keep the read fully parallel, not
    consecutive.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.lit(snapshot).cast("bigint").alias("snapshot"),
                       (F.monotonically_increasing_id() + 1).alias("line_no"),
                       F.col("value").alias("line"))


def spread(lines: DataFrame) -> DataFrame:
    """Lines of fewer files than there are cores, dealt to all of them.

    A Parquet file may hold all its lines in one block, which a single task has to
    read, and parsing takes far longer than reading.  A table of many files, as
    large ones are, is parsed where it is read.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines if lines.isStreaming or len(lines.inputFiles()) >= cores else lines.repartition(cores)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed payload and a rejection ``reason``.

    Output columns: snapshot, line_no, line, the 16 payload columns and
    reason (NULL for a valid line).  Payload values of invalid lines are not
    meaningful.
    """
    keys = [c for c in ("snapshot", "line_no") if c in lines.columns]
    staged = with_fields(spread(lines.select(*keys, "line")))
    typed = staged.select("*", *typed_payload())
    return typed.select(*keys, "line", *PAYLOAD, rejection_reason().alias("reason"))


def _keys(df: DataFrame) -> list[str]:
    return [c for c in ("snapshot", "line_no") if c in df.columns]


def _rows_where(cond, cols: list[str], otherwise=None):
    """Generate the row (as ``cols``) where ``cond`` holds, nothing otherwise.

    Splitting parsed lines with a generator instead of a filter keeps the
    parse evaluated once per line: a filter would be pushed below the parse
    and repeat the line-splitting expression for every field it looks at.
    """
    row = F.array(F.struct(*[F.col(c) for c in cols]))
    empty = F.array_remove(row, F.struct(*[F.col(c) for c in cols])) if otherwise is None else otherwise
    return F.inline(F.when(cond, row).otherwise(empty))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as (snapshot, line_no, payload...)."""
    keys = _keys(parsed)
    return parsed.select(_rows_where(F.col("reason").isNull(), keys + PAYLOAD))


def line_errors(parsed: DataFrame) -> DataFrame:
    """Invalid lines as (snapshot, line_no, line, reason)."""
    keys = _keys(parsed)
    return parsed.select(_rows_where(F.col("reason").isNotNull(), keys + ["line", "reason"]))


def payloads_or_fail(parsed: DataFrame) -> DataFrame:
    """Payload rows of a snapshot that must be wholly valid.

    The check runs inside the same scan that produces the rows: the first
    invalid line met by any task fails the job with its position and reason,
    so nothing built from this DataFrame can be published.
    """
    where = F.concat_ws(":", *[F.col(c).cast("string") for c in _keys(parsed)])
    failure = F.raise_error(F.concat(F.lit("invalid feed line "), where, F.lit(": "),
                                     F.coalesce(F.col("reason"), F.lit(""))))
    return parsed.select(_rows_where(F.col("reason").isNull(), PAYLOAD, failure))


def checked_payloads(parsed: DataFrame) -> DataFrame:
    """Every line's payload and ``invalid_line``: NULL for a valid line; the line
    number of an invalid one, whose payload is all NULL.

    Lets one pass over the lines load a snapshot and find out whether it may be
    loaded at all.
    """
    valid = F.col("reason").isNull()
    return parsed.select(*[F.when(valid, F.col(c)).alias(c) for c in PAYLOAD],
                         F.when(~valid, F.coalesce("line_no", F.lit(-1))).alias("invalid_line"))


def snapshot_lines(feed_rows: DataFrame, snapshot: int) -> DataFrame:
    """The lines of one snapshot from a table of landed lines."""
    return feed_rows.where(F.col("snapshot") == F.lit(snapshot).cast("bigint"))
