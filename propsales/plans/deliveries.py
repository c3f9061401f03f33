"""Deliveries that aren't complete snapshots: merging the sales they do have, and
installing a new release of the postcode lookup."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsales.functions.columns import outward_code
from propsales.operators import reconcile as R
from propsales.plans.feedchecks import load_lookup
from propsales.plans.pipelines import earliest_notice
from propsales.schema import AREAS, PAYLOAD, SALES_COLUMNS
from propsales.session import fresh_dir
from propsales.sinks import store
from propsales.sources.feed import line_errors, parse_lines, snapshot_lines, valid_rows
from propsales.sources.tables import load

AREA = ["postcode", "name", "x", "y"]


def merged(sales: DataFrame, rec: DataFrame, loaded_at) -> DataFrame:
    """Stored rows with the new and corrected sales of an incomplete delivery, from
    their reconciliation (see ``operators.reconcile``).

    A stored row goes if the delivery has its id but not its payload; sales that
    the delivery lacks stay, and so do rows without an id.  Payloads that aren't
    stored are added once, stamped with ``loaded_at``.  Replaced payloads, which are
    few, are found by grouping and then looked up, first by a hash.
    """
    ids = rec.where(F.col("in_feed") & F.col("id").isNotNull()).select("id").distinct()
    look = [F.xxhash64(*PAYLOAD).alias("_hash"), F.struct(*PAYLOAD).alias("_payload")]
    old = R.removed_from(rec).join(ids, "id", "left_semi").select(*look).alias("old")
    rows = sales.select(*SALES_COLUMNS, *look).alias("rows")
    same = (F.col("rows._hash") == F.col("old._hash")) & F.col("rows._payload").eqNullSafe(F.col("old._payload"))
    kept = rows.join(old, same, "left_anti").select(*SALES_COLUMNS)
    return kept.unionByName(R.stamp_created(rec.where(F.col("in_feed") & ~F.col("in_table")), loaded_at))


def merge_partial(spark: SparkSession, lines: DataFrame, root: str, snapshot: int, loaded_at,
                  table: str = "sales") -> None:
    """Merge an incomplete delivery into the current sales version and publish the
    result.  Invalid lines are set aside with their reasons and fail nothing.

    The reconciliation is kept (memory and disk) until the result is written, as
    it is read three times; a lost block is simply recomputed."""
    parsed = parse_lines(lines)
    rejected = store.version_path(root, "rejected_lines", snapshot)
    line_errors(parsed).write.mode("errorifexists").parquet(rejected)
    current = store.read_current_sales(spark, root, table)
    rec = R.reconcile(current, valid_rows(parsed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The version keeps the snapshot it reflects: a partial delivery is no new state of the feed.
        version = store.publish_sales(spark, merged(current, rec, loaded_at), root,
                                      f"merge of incomplete snapshot {snapshot}",
                                      store.applied_snapshot(spark, root, table), table)
    finally:
        rec.unpersist()
    store.publish(spark, root, "rejected_lines", rejected, f"version {version} of {table}", snapshot)


def new_lookup(areas: DataFrame, release: DataFrame, sales: DataFrame) -> DataFrame:
    """The distinct rows of a lookup release, and those stored ones whose code the
    release lacks while sales still use it."""
    released = release.select(*AREA).distinct()
    codes = released.select("postcode").where(F.col("postcode").isNotNull()).distinct()
    used = sales.select(outward_code().alias("postcode")).where(F.col("postcode").isNotNull()).distinct()
    dropped = areas.select(*AREA).distinct().join(codes, "postcode", "left_anti").join(used, "postcode", "left_semi")
    return released.unionByName(dropped.select(*AREA))


def install_release(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Replace the published lookup with a new release.  The whole result is written
    before it is published, so a line that can't be read leaves the lookup as it is."""
    areas, sales = store.read_current(spark, root, "areas", AREAS), store.read_current_sales(spark, root)
    path = store.version_path(root, "areas", store.next_version(spark, root, "areas"))
    new_lookup(areas, load_lookup(lines), sales).write.mode("errorifexists").parquet(path)
    store.publish(spark, root, "areas", path, "lookup release")


def _published(spark: SparkSession, tables_dir: str, label: str) -> str:
    root = fresh_dir(spark, label)
    for name, table in (("sales", "sold_homes"), ("areas", "outcodes")):
        store.adopt(spark, root, name, f"{tables_dir}/{table}.parquet", "stored table")
    return root


def merge_partial_snapshots_job(spark: SparkSession, tables_dir: str, snapshots=(1006, 1007)) -> DataFrame:
    root = _published(spark, tables_dir, "merge")
    notices = load(spark, tables_dir, "snapshot_manifest")
    for snapshot in snapshots:
        lines = snapshot_lines(load(spark, tables_dir, "feed_rows"), snapshot)
        merge_partial(spark, lines, root, snapshot, earliest_notice(notices, snapshot))
    return store.read_current_sales(spark, root)


def install_lookup_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _published(spark, tables_dir, "lookup")
    install_release(spark, load(spark, tables_dir, "outcode_file"), root)
    return store.read_current(spark, root, "areas", AREAS)
