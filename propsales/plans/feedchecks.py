"""Validation of landed feed lines and of the lookup text file.

These jobs run before anything is loaded: they turn raw lines into typed
rows, list every rejected line with its reason, and summarise each announced
snapshot so that a broken or empty delivery is caught at the gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.lookuptext import parse_lookup_lines
from propsales.schema import PAYLOAD
from propsales.sources.feed import line_errors, parse_lines, valid_rows
from propsales.sources.tables import load


def parsed_feed(feed_rows: DataFrame) -> DataFrame:
    """Valid lines as (snapshot, line_no, typed payload)."""
    return valid_rows(parse_lines(feed_rows))


def feed_errors(feed_rows: DataFrame) -> DataFrame:
    """Rejected lines as (snapshot, line_no, raw line, reason)."""
    return line_errors(parse_lines(feed_rows))


def snapshot_health(manifest: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Per announced snapshot: lines, invalid lines, distinct valid payloads
    and whether it can be loaded.

    Lines are first grouped by (snapshot, payload), with every invalid line
    of a snapshot falling into one group, then per snapshot; both steps
    aggregate map-side, so a much repeated line is never shuffled row by
    row.
    """
    parsed = parse_lines(feed_rows)
    valid = F.col("reason").isNull()
    per_payload = (parsed.groupBy("snapshot", valid.alias("_valid"),
                                  *[F.when(valid, F.col(c)).alias(c) for c in PAYLOAD])
                         .agg(F.count(F.lit(1)).alias("_n")))
    per_snapshot = per_payload.groupBy("snapshot").agg(
        F.sum("_n").alias("n_lines"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_n"))), F.lit(0)).alias("n_invalid"),
        F.count_if(F.col("_valid")).alias("n_payloads"))
    seqs = manifest.select(F.col("seq").alias("snapshot")).distinct()
    out = seqs.join(per_snapshot, "snapshot", "left")
    return out.select(
        F.col("snapshot").alias("seq"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        F.coalesce("n_payloads", F.lit(0)).cast("bigint").alias("n_payloads"),
        ((F.coalesce("n_lines", F.lit(0)) > 0) & (F.coalesce("n_invalid", F.lit(0)) == 0))
        .alias("loadable"))


def load_lookup(lookup_lines: DataFrame) -> DataFrame:
    """Typed lookup rows (line_no, postcode, name, x, y); one invalid line
    fails the whole load, inside the same scan."""
    parsed = parse_lookup_lines(lookup_lines)
    checked = parsed.where(F.assert_true(
        F.col("reason").isNull(),
        F.concat(F.lit("invalid lookup line "), F.col("line_no").cast("string"), F.lit(": "),
                 F.coalesce("reason", F.lit("")))).isNull())
    return checked.select("line_no", "postcode", "name", "x", "y")


def parse_feed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_feed(load(spark, tables_dir, "feed_rows"))


def feed_line_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_errors(load(spark, tables_dir, "feed_rows"))


def snapshot_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_health(load(spark, tables_dir, "snapshot_manifest"),
                           load(spark, tables_dir, "feed_rows"))


def load_outcode_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lookup(load(spark, tables_dir, "outcode_file"))


# Check SQL (DuckDB dialect, over the tables as views of the same names).

_Q_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_PAYLOAD_SQL = ", ".join(
    f"v[{i + 1}] AS {c}" if c not in ("price", "transaction_date") else
    ("CAST(v[2] AS INTEGER) AS price" if c == "price" else
     "CAST(left(v[3], 10) AS DATE) AS transaction_date")
    for i, c in enumerate(PAYLOAD))

# Every feed line with its decoded fields and validity (``ok``).
PARSED_LINES_CTE = f"""
cleaned AS (SELECT snapshot, line_no, line, replace(line, chr(13), '') AS c FROM feed_rows),
split AS (
  SELECT *, regexp_full_match(c, '{_Q_FIELD}(?:,{_Q_FIELD})*') AS quoted_ok,
         list_transform(regexp_extract_all(',' || c, ',({_Q_FIELD})', 1),
                        lambda x: CASE WHEN x = '' THEN NULL
                                  WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                  ELSE x END) AS v
  FROM cleaned),
checked AS (
  SELECT *, c <> '' AND quoted_ok AND len(v) = 16
        AND (v[2] IS NULL OR (regexp_full_match(v[2], '[+-]?[0-9]+') AND TRY_CAST(v[2] AS INTEGER) IS NOT NULL))
        AND (v[3] IS NULL OR (regexp_full_match(v[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00)?')
                              AND TRY_CAST(left(v[3], 10) AS DATE) IS NOT NULL))
        AND coalesce(length(v[5]) <= 1, true) AND coalesce(length(v[6]) <= 1, true)
        AND coalesce(length(v[7]) <= 1, true) AND coalesce(length(v[15]) <= 1, true)
        AND coalesce(length(v[16]) <= 1, true) AS ok
  FROM split),
parsed AS (SELECT snapshot, line_no, {_PAYLOAD_SQL} FROM checked WHERE ok)
"""

PARSE_FEED_LINES_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed"

FEED_LINE_ERRORS_SQL = f"WITH {PARSED_LINES_CTE} SELECT snapshot, line_no, line FROM checked WHERE NOT ok"

SNAPSHOT_HEALTH_SQL = f"""
WITH {PARSED_LINES_CTE},
per AS (
  SELECT snapshot, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_invalid FROM checked GROUP BY 1),
pay AS (SELECT snapshot, count(*) AS n_payloads FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM parsed) GROUP BY 1)
SELECT s.seq, coalesce(per.n_lines, 0) AS n_lines, coalesce(per.n_invalid, 0) AS n_invalid,
       coalesce(pay.n_payloads, 0) AS n_payloads,
       coalesce(per.n_lines, 0) > 0 AND coalesce(per.n_invalid, 0) = 0 AS loadable
FROM (SELECT DISTINCT seq FROM snapshot_manifest) s
LEFT JOIN per ON per.snapshot = s.seq LEFT JOIN pay ON pay.snapshot = s.seq
"""
