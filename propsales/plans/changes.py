"""What a snapshot changes: added and removed payloads, deletions by id,
appends, the synced table, and id-level comparisons of two snapshots.

All of them rest on grouping by the 16 payload columns (see
``propsales.operators.reconcile``), so NULL matches NULL and '' does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.columns import month_start
from propsales.operators import reconcile as R
from propsales.plans.feedchecks import PARSED_LINES_CTE, load_lookup
from propsales.schema import PAYLOAD, SALES_COLUMNS
from propsales.sources.feed import parse_lines, snapshot_lines, valid_rows
from propsales.sources.tables import load

# The snapshot compared with the stored table by default, the one after it,
# and the load time stamped on rows it adds.
SNAPSHOT = 1005
NEXT_SNAPSHOT = 1006
LOADED_AT = "2026-11-01 00:00:00"


def snapshot_payloads(feed_rows: DataFrame, snapshot: int) -> DataFrame:
    """Valid parsed lines of one snapshot, with their line keys."""
    return valid_rows(parse_lines(snapshot_lines(feed_rows, snapshot)))


def compare_payloads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct payloads of two inputs with ``in_old`` and ``in_new`` flags,
    from one grouped shuffle."""
    a = old.select(*PAYLOAD, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    b = new.select(*PAYLOAD, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    return (a.unionByName(b).groupBy(*PAYLOAD)
             .agg((F.max("_old") == 1).alias("in_old"), (F.max("_new") == 1).alias("in_new")))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per sale id (NULL ids as one group): distinct payloads removed and
    added between two snapshots, classified as added, withdrawn or
    corrected."""
    cmp = compare_payloads(old, new)
    per_id = cmp.groupBy("id").agg(
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("n_removed"),
        F.count_if(F.col("in_new") & ~F.col("in_old")).alias("n_added"))
    change = (F.when(F.col("n_removed") == 0, "added")
               .when(F.col("n_added") == 0, "withdrawn").otherwise("corrected"))
    return (per_id.where((F.col("n_removed") > 0) | (F.col("n_added") > 0))
                  .select("id", "n_removed", "n_added", change.alias("change")))


def snapshot_change_summary(parsed: DataFrame) -> DataFrame:
    """For every snapshot whose predecessor (number minus one) also has
    lines: distinct payloads added and removed, and ids newly added,
    withdrawn or corrected, as ``snapshot_changes`` classifies them.

    Each line counts once for its own snapshot and once as the previous state
    of the next number; one grouping then tells, per snapshot, which payloads
    came and went, and whether both snapshots landed.  So lines are parsed
    once, and no payload is joined.
    """
    own = F.array(F.struct(F.col("snapshot"), F.lit(True).alias("_cur")),
                  F.struct((F.col("snapshot") + 1).alias("snapshot"), F.lit(False).alias("_cur")))
    flags = (parsed.select(F.inline(own), *PAYLOAD).groupBy("snapshot", *PAYLOAD)
                   .agg(F.max("_cur").alias("_in_new"), (~F.min("_cur")).alias("_in_old")))
    added = F.col("_in_new") & ~F.col("_in_old")
    removed = F.col("_in_old") & ~F.col("_in_new")
    # Payloads that stay, which are most, share a row: they only tell what landed.
    per_id = (flags.groupBy("snapshot", F.when(added | removed, F.col("id")).alias("id"))
                   .agg(F.count_if(added).alias("_a"), F.count_if(removed).alias("_r"),
                        F.max("_in_new").alias("_in_new"), F.max("_in_old").alias("_in_old")))
    out = per_id.groupBy("snapshot").agg(
        F.sum("_a").alias("n_added_payloads"), F.sum("_r").alias("n_removed_payloads"),
        F.count_if((F.col("_a") > 0) & (F.col("_r") == 0)).alias("n_new_ids"),
        F.count_if((F.col("_r") > 0) & (F.col("_a") == 0)).alias("n_withdrawn_ids"),
        F.count_if((F.col("_a") > 0) & (F.col("_r") > 0)).alias("n_corrected_ids"),
        (F.max("_in_new") & F.max("_in_old")).alias("_both"))
    counts = ["n_added_payloads", "n_removed_payloads", "n_new_ids", "n_withdrawn_ids", "n_corrected_ids"]
    return out.where("_both").select("snapshot", (F.col("snapshot") - 1).alias("previous"), *counts)


def corrected_fields(old: DataFrame, new: DataFrame) -> DataFrame:
    """For ids with exactly one removed and one added payload, the names of
    the other payload columns whose values differ (NULL-aware), in feed
    order."""
    cmp = compare_payloads(old, new).where(F.col("id").isNotNull() & (F.col("in_old") != F.col("in_new")))
    rest = PAYLOAD[1:]
    version = F.struct(*rest)
    per_id = cmp.groupBy("id").agg(
        F.count_if(F.col("in_old")).alias("_n_old"),
        F.count_if(F.col("in_new")).alias("_n_new"),
        F.first(F.when(F.col("in_old"), version), ignorenulls=True).alias("_old"),
        F.first(F.when(F.col("in_new"), version), ignorenulls=True).alias("_new"))
    names = F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in rest])
    return (per_id.where((F.col("_n_old") == 1) & (F.col("_n_new") == 1))
                  .select("id", F.filter(names, lambda x: x.isNotNull()).alias("changed_columns")))


def change_counts_by_month(rec: DataFrame) -> DataFrame:
    """Added and removed distinct payloads per sale month (NULL for undated
    payloads), months with no change left out."""
    added = F.col("in_feed") & ~F.col("in_table")
    removed = F.col("in_table") & ~F.col("in_feed")
    out = (rec.where(added | removed)
              .groupBy(month_start().alias("month_start"))
              .agg(F.count_if(added).alias("n_added"), F.count_if(removed).alias("n_removed")))
    return out


def lookup_release_diff(current: DataFrame, release: DataFrame) -> DataFrame:
    """Postcode codes added, dropped or changed (sets of distinct name and
    point differ) between the stored lookup and a new release; NULL is a
    code of its own."""
    triple = ["postcode", "name", "x", "y"]
    a = current.select(*triple, F.lit(1).alias("_cur"), F.lit(0).alias("_rel"))
    b = release.select(*triple, F.lit(0).alias("_cur"), F.lit(1).alias("_rel"))
    versions = (a.unionByName(b).groupBy(*triple)
                 .agg(F.max("_cur").alias("_cur"), F.max("_rel").alias("_rel")))
    per_code = versions.groupBy("postcode").agg(
        F.max("_cur").alias("_has_cur"), F.max("_rel").alias("_has_rel"),
        F.count_if(F.col("_cur") != F.col("_rel")).alias("_n_diff"))
    status = (F.when(F.col("_has_cur") == 0, "added")
               .when(F.col("_has_rel") == 0, "dropped")
               .when(F.col("_n_diff") > 0, "changed"))
    return per_code.select("postcode", status.alias("status")).where(F.col("status").isNotNull())


# Jobs over a folder of stored tables.

def _sales_and_feed(spark: SparkSession, tables_dir: str, snapshot: int = SNAPSHOT):
    sales = load(spark, tables_dir, "sold_homes")
    feed = snapshot_payloads(load(spark, tables_dir, "feed_rows"), snapshot)
    return sales, feed


def feed_added_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return R.added_rows(sales, feed)


def feed_removed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return R.removed_rows(sales, feed)


def distinct_stored_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_payload(load(spark, tables_dir, "sold_homes"))


def delete_sales_by_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return R.delete_ids(sales, R.removed_rows(sales, feed)).select(*SALES_COLUMNS)


def append_loaded_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return R.append_rows(sales, R.added_rows(sales, feed), LOADED_AT)


def sync_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return R.sync(sales, feed, LOADED_AT)


def change_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return R.change_counts(sales, feed)


def change_counts_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales, feed = _sales_and_feed(spark, tables_dir)
    return change_counts_by_month(R.reconcile(sales.select(*SALES_COLUMNS), feed))


def snapshot_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_rows = load(spark, tables_dir, "feed_rows")
    return snapshot_changes(snapshot_payloads(feed_rows, SNAPSHOT),
                            snapshot_payloads(feed_rows, NEXT_SNAPSHOT))


def snapshot_change_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_change_summary(valid_rows(parse_lines(load(spark, tables_dir, "feed_rows"))))


def corrected_sale_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_rows = load(spark, tables_dir, "feed_rows")
    return corrected_fields(snapshot_payloads(feed_rows, SNAPSHOT),
                            snapshot_payloads(feed_rows, NEXT_SNAPSHOT))


def lookup_release_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    release = load_lookup(load(spark, tables_dir, "outcode_file"))
    return lookup_release_diff(load(spark, tables_dir, "outcodes"), release)


# Check SQL (DuckDB dialect, over the tables as views of the same names).

_P = ", ".join(PAYLOAD)
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in PAYLOAD)
_FEED = f"{PARSED_LINES_CTE}, feed AS (SELECT * FROM parsed WHERE snapshot = {SNAPSHOT})"

FEED_ADDED_ROWS_SQL = f"""
WITH {_FEED},
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_P} ORDER BY line_no) AS rn FROM feed)
SELECT {_P} FROM numbered a
WHERE rn > 1 OR NOT EXISTS (SELECT 1 FROM sold_homes b WHERE {_SAME})
"""

FEED_REMOVED_ROWS_SQL = f"""
WITH {_FEED}
SELECT {_P} FROM sold_homes EXCEPT SELECT {_P} FROM feed
"""

DISTINCT_STORED_PAYLOADS_SQL = f"SELECT DISTINCT {_P} FROM sold_homes"

DELETE_SALES_BY_IDS_SQL = f"""
WITH {_FEED},
removed AS (SELECT {_P} FROM sold_homes EXCEPT SELECT {_P} FROM feed)
SELECT * FROM sold_homes WHERE id IS NULL OR id NOT IN (SELECT id FROM removed WHERE id IS NOT NULL)
"""

APPEND_LOADED_ROWS_SQL = f"""
WITH {_FEED},
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_P} ORDER BY line_no) AS rn FROM feed),
added AS (SELECT {_P} FROM numbered a WHERE rn > 1 OR NOT EXISTS (SELECT 1 FROM sold_homes b WHERE {_SAME}))
SELECT * FROM sold_homes
UNION ALL
SELECT id, TIMESTAMP '{LOADED_AT}' AS created, {", ".join(PAYLOAD[1:])} FROM added
"""

SYNC_SNAPSHOT_SQL = f"""
WITH {_FEED},
kept AS (SELECT DISTINCT {_P} FROM feed),
stored AS (SELECT {_P}, min(created) AS created FROM sold_homes GROUP BY ALL)
SELECT a.id, CASE WHEN EXISTS (SELECT 1 FROM stored b WHERE {_SAME})
                  THEN (SELECT b.created FROM stored b WHERE {_SAME})
                  ELSE TIMESTAMP '{LOADED_AT}' END AS created,
       {", ".join("a." + c for c in PAYLOAD[1:])}
FROM kept a
"""

CHANGE_COUNTS_SQL = f"""
WITH {_FEED}
SELECT (SELECT count(*) FROM (SELECT {_P} FROM feed EXCEPT SELECT {_P} FROM sold_homes)) AS n_added,
       (SELECT count(*) FROM (SELECT {_P} FROM sold_homes EXCEPT SELECT {_P} FROM feed)) AS n_removed
"""

CHANGE_COUNTS_BY_MONTH_SQL = f"""
WITH {_FEED},
added AS (SELECT {_P} FROM feed EXCEPT SELECT {_P} FROM sold_homes),
removed AS (SELECT {_P} FROM sold_homes EXCEPT SELECT {_P} FROM feed),
tagged AS (SELECT transaction_date, 1 AS a, 0 AS r FROM added
           UNION ALL SELECT transaction_date, 0, 1 FROM removed)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       sum(a)::BIGINT AS n_added, sum(r)::BIGINT AS n_removed
FROM tagged GROUP BY 1
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH {PARSED_LINES_CTE},
old AS (SELECT DISTINCT {_P} FROM parsed WHERE snapshot = {SNAPSHOT}),
new AS (SELECT DISTINCT {_P} FROM parsed WHERE snapshot = {NEXT_SNAPSHOT}),
gone AS (SELECT id, count(*) AS n FROM (SELECT * FROM old EXCEPT SELECT * FROM new) GROUP BY id),
came AS (SELECT id, count(*) AS n FROM (SELECT * FROM new EXCEPT SELECT * FROM old) GROUP BY id),
ids AS (SELECT id FROM gone UNION SELECT id FROM came)
SELECT ids.id, coalesce(gone.n, 0) AS n_removed, coalesce(came.n, 0) AS n_added,
       CASE WHEN coalesce(gone.n, 0) = 0 THEN 'added' WHEN coalesce(came.n, 0) = 0 THEN 'withdrawn'
            ELSE 'corrected' END AS change
FROM ids LEFT JOIN gone ON gone.id IS NOT DISTINCT FROM ids.id
         LEFT JOIN came ON came.id IS NOT DISTINCT FROM ids.id
"""

SNAPSHOT_CHANGE_SUMMARY_SQL = f"""
WITH {PARSED_LINES_CTE},
present AS (SELECT DISTINCT snapshot, {_P} FROM parsed),
snaps AS (SELECT DISTINCT snapshot FROM present),
pairs AS (SELECT s.snapshot FROM snaps s JOIN snaps p ON p.snapshot = s.snapshot - 1),
flags AS (
  SELECT pairs.snapshot, {", ".join("n." + c for c in PAYLOAD)}, true AS in_new,
         EXISTS (SELECT 1 FROM present b WHERE b.snapshot = pairs.snapshot - 1 AND
                 {" AND ".join(f"b.{c} IS NOT DISTINCT FROM n.{c}" for c in PAYLOAD)}) AS in_old
  FROM pairs JOIN present n ON n.snapshot = pairs.snapshot
  UNION ALL
  SELECT pairs.snapshot, {", ".join("o." + c for c in PAYLOAD)}, false, true
  FROM pairs JOIN present o ON o.snapshot = pairs.snapshot - 1
  WHERE NOT EXISTS (SELECT 1 FROM present b WHERE b.snapshot = pairs.snapshot AND
                    {" AND ".join(f"b.{c} IS NOT DISTINCT FROM o.{c}" for c in PAYLOAD)})),
per_id AS (
  SELECT snapshot, id, count(*) FILTER (WHERE in_new AND NOT in_old) AS a,
         count(*) FILTER (WHERE in_old AND NOT in_new) AS r
  FROM flags WHERE in_new <> in_old GROUP BY 1, 2)
SELECT pairs.snapshot, pairs.snapshot - 1 AS previous,
       coalesce(sum(a), 0)::BIGINT AS n_added_payloads, coalesce(sum(r), 0)::BIGINT AS n_removed_payloads,
       count(*) FILTER (WHERE r = 0) AS n_new_ids, count(*) FILTER (WHERE a = 0) AS n_withdrawn_ids,
       count(*) FILTER (WHERE a > 0 AND r > 0) AS n_corrected_ids
FROM pairs LEFT JOIN per_id USING (snapshot) GROUP BY 1, 2
"""
