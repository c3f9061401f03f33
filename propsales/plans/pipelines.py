"""Batch jobs that write: nightly refresh, first load, backups and restores,
the clustered table layout, staging and CSV exports.

Writes go to new folders and become visible only when complete (see
``propsales.sinks.store``); each job returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from propsales.operators import reconcile as R
from propsales.plans.changes import SNAPSHOT, snapshot_payloads
from propsales.plans.feedchecks import load_lookup
from propsales.plans.reports import sample_rows
from propsales.schema import PAYLOAD, SALES, SALES_COLUMNS
from propsales.session import fresh_dir
from propsales.sinks import csvfiles, store
from propsales.sources.csvfiles import read_headered_csv, read_sales_csv
from propsales.sources.feed import InvalidFeed, checked_payloads, parse_lines, snapshot_lines
from propsales.sources.tables import load, table_path

BACKUP_DAY = dt.date(2026, 11, 1)

log = logging.getLogger(__name__)


@dataclass
class RefreshResult:
    version: int
    n_added: int
    n_removed: int
    n_rows: int


def earliest_notice(manifest: DataFrame, snapshot: int):
    """The earliest load time among a snapshot's notices."""
    row = manifest.where(F.col("seq") == snapshot).agg(F.min("loaded_at").alias("t")).first()
    if row is None or row["t"] is None:
        raise InvalidFeed(f"snapshot {snapshot} has no notice")
    return row["t"]


def counted(rec: DataFrame, snapshot: int, allow_empty: bool = False) -> Row:
    """Rows, additions and removals of a reconciliation with a snapshot, which
    must have no invalid line and, unless ``allow_empty``, some valid ones."""
    stats = rec.agg(
        F.count_if(F.col("in_feed")).alias("n_rows"),
        F.count_if(F.col("in_feed") & ~F.col("in_table")).alias("n_added"),
        F.count_if(F.col("in_table") & ~F.col("in_feed")).alias("n_removed"),
        F.sum("n_invalid").alias("n_invalid"), F.min("first_invalid").alias("first_invalid")).first()
    if stats["n_invalid"]:
        raise InvalidFeed(f"snapshot {snapshot} has {stats['n_invalid']} invalid lines, "
                          f"the first of them line {stats['first_invalid']}")
    if stats["n_rows"] == 0 and not allow_empty:
        raise InvalidFeed(f"snapshot {snapshot} has no lines")
    return stats


def refresh(spark: SparkSession, lines: DataFrame, root: str, snapshot: int, loaded_at,
            allow_empty: bool = False, table: str = "sales", keep_changes: bool = False) -> RefreshResult:
    """Bring the current sales version in line with one full snapshot and
    publish the result as a new version.

    Lines are parsed once: invalid ones are counted by the reconciliation, and a
    single one fails the job before anything is written.  An empty snapshot is
    refused unless ``allow_empty``.  The reconciliation is kept (memory and disk)
    between the counts and the write so the inputs are read once; a lost block is
    simply recomputed.

    With ``keep_changes``, what the new version changes is published too, as a
    version of ``<table>_changes`` whose snapshot is the number of the sales version,
    for jobs that would otherwise have to read whole versions.
    """
    row = store.current(spark, root, table)
    if row is None:
        # Nothing published yet: the first snapshot builds the table from empty.
        current, version = spark.createDataFrame([], SALES), 1
    else:
        current, version = store.read_current_sales(spark, root, table, row), row["version"] + 1
    rec = R.reconcile(current, checked_payloads(parse_lines(lines))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = counted(rec, snapshot, allow_empty)
        if keep_changes:
            store.publish_rows(spark, R.row_changes(rec), root, f"{table}_changes", f"snapshot {snapshot}", version)
        version = store.publish_sales(spark, R.synced(rec, loaded_at), root, f"snapshot {snapshot}", snapshot,
                                      table, version, stats["n_rows"])
    finally:
        rec.unpersist()
    log.info("snapshot %s published as version %s: %s payloads added, %s removed, %s rows",
             snapshot, version, stats["n_added"], stats["n_removed"], stats["n_rows"])
    return RefreshResult(version, stats["n_added"], stats["n_removed"], stats["n_rows"])


def seed(spark: SparkSession, lookup_lines: DataFrame, lines: DataFrame, root: str,
         snapshot: int, loaded_at) -> RefreshResult:
    """First load: store the lookup from its text lines, then build the sales
    table from one full snapshot starting empty.  Both are validated and
    written before either is published."""
    areas = load_lookup(lookup_lines).select("postcode", "name", "x", "y")
    areas_path = store.version_path(root, "areas", store.next_version(spark, root, "areas"))
    areas.write.mode("errorifexists").parquet(areas_path)
    empty = spark.createDataFrame([], SALES)
    rec = R.reconcile(empty, checked_payloads(parse_lines(lines))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = counted(rec, snapshot)["n_rows"]
        sales_version = store.next_version(spark, root, "sales")
        sales_path = store.version_path(root, "sales", sales_version)
        store.write_clustered(R.synced(rec, loaded_at), sales_path)
    finally:
        rec.unpersist()
    store.publish(spark, root, "areas", areas_path, "seed")
    version = store.publish(spark, root, "sales", sales_path, f"seed from snapshot {snapshot}", snapshot, n_rows=n)
    return RefreshResult(version, n, 0, n)


def backup_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                  day: dt.date) -> DataFrame:
    """Dated copies of several tables; one row per table with the row count
    read back from its copy."""
    rows = [(name, day, store.backup(df, root, day, name)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, backup_day date, n_rows bigint")


def export_change_files(added: DataFrame, removed: DataFrame, path: str) -> DataFrame:
    """Write added and removed payloads as headered feed-form CSV folders
    ``<path>/added`` and ``<path>/removed``; returns both read back by field
    position with a ``kind`` column."""
    header = ",".join(PAYLOAD)
    spark = added.sparkSession
    out = None
    for kind, rows in (("added", added), ("removed", removed)):
        csvfiles.write_feed_form(rows, f"{path}/{kind}", header)
        back = read_headered_csv(spark, f"{path}/{kind}").select(F.lit(kind).alias("kind"), *PAYLOAD)
        out = back if out is None else out.unionByName(back)
    return out


def export_sample(sales: DataFrame, path: str, n: int = 1) -> DataFrame:
    """Write the ``n`` rows with the least ids as one CSV file with a header
    (minimal quoting) and return them read back with the table's types."""
    csvfiles.write_small_csv(sample_rows(sales, n).select(*SALES_COLUMNS), path)
    return read_sales_csv(sales.sparkSession, path)


# Jobs over a folder of stored tables.  Each writes under a fresh folder in
# the session's shared checkpoint location.

def _store_with_current_sales(spark: SparkSession, tables_dir: str, label: str) -> str:
    root = fresh_dir(spark, label)
    store.adopt(spark, root, "sales", table_path(tables_dir, "sold_homes"),
                "stored sales through snapshot 1004", 1004)
    return root


def refresh_from_snapshot_job(spark: SparkSession, tables_dir: str,
                              snapshot: int = SNAPSHOT) -> DataFrame:
    root = _store_with_current_sales(spark, tables_dir, "refresh")
    loaded_at = earliest_notice(load(spark, tables_dir, "snapshot_manifest"), snapshot)
    lines = snapshot_lines(load(spark, tables_dir, "feed_rows"), snapshot)
    refresh(spark, lines, root, snapshot, loaded_at)
    return store.read_current_sales(spark, root)


def seed_tables_job(spark: SparkSession, tables_dir: str, snapshot: int = SNAPSHOT) -> DataFrame:
    root = fresh_dir(spark, "seed")
    loaded_at = earliest_notice(load(spark, tables_dir, "snapshot_manifest"), snapshot)
    seed(spark, load(spark, tables_dir, "outcode_file"),
         snapshot_lines(load(spark, tables_dir, "feed_rows"), snapshot), root, snapshot, loaded_at)
    return store.read_current_sales(spark, root)


def backup_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "backups")
    return backup_tables(spark, {"sold_homes": load(spark, tables_dir, "sold_homes"),
                                 "outcodes": load(spark, tables_dir, "outcodes")}, root, BACKUP_DAY)


def cluster_sales_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "clustered")
    store.write_clustered(load(spark, tables_dir, "sold_homes"), path)
    return spark.read.schema(store.STORED_SALES).parquet(path)


def stage_change_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = load(spark, tables_dir, "sold_homes")
    feed = snapshot_payloads(load(spark, tables_dir, "feed_rows"), SNAPSHOT)
    return store.stage(R.added_rows(sales, feed), fresh_dir(spark, "staging"))


def export_change_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = load(spark, tables_dir, "sold_homes").select(*SALES_COLUMNS)
    feed = snapshot_payloads(load(spark, tables_dir, "feed_rows"), SNAPSHOT)
    rec = R.reconcile(sales, feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = export_change_files(R.added_from(rec), R.removed_from(rec), fresh_dir(spark, "changes"))
    finally:
        rec.unpersist()
    return out


def export_feed_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "feed-form")
    csvfiles.write_feed_form(load(spark, tables_dir, "sold_homes").select(*PAYLOAD), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def sorted_export_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csvfiles.sorted_lines(load(spark, tables_dir, "sold_homes").select(*PAYLOAD))


def export_sample_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_sample(load(spark, tables_dir, "sold_homes"), fresh_dir(spark, "sample-csv"))
