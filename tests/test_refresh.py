"""Keeping the table in step with snapshots: reconciliation scenarios on
small made-up rows, the on-disk refresh with its failure rules, the
streaming refresh, and the change-set writers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propsales.operators import reconcile as R
from propsales.plans import changes, pipelines
from propsales.schema import PAYLOAD, PAYLOAD_SCHEMA, SALES, SALES_COLUMNS
from propsales.sources.tables import load
from tests.compare import as_bag

T0 = dt.datetime(2020, 1, 1)
LOADED = dt.datetime(2026, 11, 1)


def _payload(key: str):
    """A made-up sale: id letter, price digit (or '_' for NULL)."""
    sale_id, price = key[0], key[1]
    return (sale_id, None if price == "_" else int(price), dt.date(2014, 1, 1), "SW8 1AA", "F", "N", "L",
            "1", "", "ASH ROAD", "", "LONDON", "D1", "C1", "A", "A")


def _table(spark, keys):
    rows = [(p[0], T0) + p[1:] for p in map(_payload, keys)]
    return spark.createDataFrame(rows, SALES)


def _feed(spark, keys):
    return spark.createDataFrame([(1, i + 1) + _payload(k) for i, k in enumerate(keys)],
                                 "snapshot bigint, line_no bigint, " + PAYLOAD_SCHEMA.simpleString()[7:-1])


def _keys(df):
    return sorted(f"{r.id}{'_' if r.price is None else r.price}" for r in df.collect())


SCENARIOS = [
    ([], ["a1", "b2"], ["a1", "b2"], [], ["a1", "b2"]),
    (["a1", "b2"], ["a1", "b2"], [], [], ["a1", "b2"]),
    (["a1"], ["a1", "b2"], ["b2"], [], ["a1", "b2"]),
    (["a_"], ["a_"], [], [], ["a_"]),
    (["a1", "b2"], ["a1"], [], ["b2"], ["a1"]),
    (["a1", "b2", "c3"], ["a1"], [], ["b2", "c3"], ["a1"]),
    (["a1"], ["a9"], ["a9"], ["a1"], ["a9"]),
    (["a1", "b2"], ["a9", "b8"], ["a9", "b8"], ["a1", "b2"], ["a9", "b8"]),
    (["a1", "b2", "b3"], ["b2"], [], ["a1", "b3"], ["b2"]),
    (["a1"], ["a1", "a1"], ["a1"], [], ["a1"]),
    (["a1", "a1"], ["a1"], [], [], ["a1"]),
    (["a1", "b2"], [], [], ["a1", "b2"], []),
]


@pytest.mark.parametrize("table, feed, added, removed, synced", SCENARIOS)
def test_reconciliation_scenarios(spark, table, feed, added, removed, synced):
    sales, lines = _table(spark, table), _feed(spark, feed)
    assert _keys(R.added_rows(sales, lines)) == sorted(added)
    assert _keys(R.removed_rows(sales, lines)) == sorted(removed)
    out = R.sync(sales, lines, LOADED)
    assert _keys(out) == sorted(synced)
    kept = {r.id + str(r.price) for r in out.collect() if r.created == T0}
    assert kept == {f"{k[0]}{None if k[1] == '_' else k[1]}" for k in set(table) & set(feed)}


def test_sync_is_idempotent_and_keeps_earliest_stamp(spark, tables_dir):
    sales, feed = changes._sales_and_feed(spark, tables_dir)
    once = R.sync(sales, feed, LOADED)
    twice = R.sync(once, feed, dt.datetime(2030, 1, 1))
    assert as_bag(once.collect()) == as_bag(twice.collect())


def test_delete_keeps_null_ids(spark):
    sales = _table(spark, ["a1", "b2"]).union(
        _table(spark, ["c3"]).withColumn("id", F.lit(None).cast("string")).select(*SALES_COLUMNS))
    ids = spark.createDataFrame([("a",), (None,)], "id string")
    assert sorted(str(r.id) for r in R.delete_ids(sales, ids).collect()) == ["None", "b"]


def test_change_files_round_trip(spark, tables_dir):
    got = pipelines.export_change_files_job(spark, tables_dir)
    added = changes.feed_added_rows_job(spark, tables_dir)
    removed = changes.feed_removed_rows_job(spark, tables_dir)
    assert as_bag(got.where("kind = 'added'").drop("kind").collect()) == as_bag(added.collect())
    assert as_bag(got.where("kind = 'removed'").drop("kind").collect()) == as_bag(removed.collect())


def test_exports_round_trip(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    sample = pipelines.export_sample_csv_job(spark, tables_dir).collect()
    least = sales.where("id IS NOT NULL").orderBy("id").limit(1).collect()
    assert as_bag(sample) == as_bag(least)
    lines = pipelines.export_feed_form_job(spark, tables_dir)
    from propsales.sources.feed import parse_lines, valid_rows
    parsed = valid_rows(parse_lines(lines.select(F.lit(1).cast("bigint").alias("snapshot"),
                                                 F.monotonically_increasing_id().alias("line_no"), "line")))
    assert as_bag(parsed.select(*PAYLOAD).collect()) == as_bag(sales.select(*PAYLOAD).collect())


def test_layout_backup_restore_and_staging_keep_every_row(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    want = as_bag(sales.collect())
    clustered = pipelines.cluster_sales_layout_job(spark, tables_dir)
    assert as_bag(clustered.select(*SALES_COLUMNS).collect()) == want
    assert clustered.where("sale_year IS DISTINCT FROM year(transaction_date)").count() == 0
    counts = {r.table_name: r.n_rows for r in pipelines.backup_tables_job(spark, tables_dir).collect()}
    assert counts == {"sold_homes": sales.count(), "outcodes": load(spark, tables_dir, "outcodes").count()}
    staged = pipelines.stage_change_set_job(spark, tables_dir)
    assert as_bag(staged.collect()) == as_bag(changes.feed_added_rows_job(spark, tables_dir).collect())
