"""Reconciling the stored table with a full feed snapshot.

Payloads are the 16 feed columns compared by value: NULL equals NULL, ''
differs from NULL, case and spaces matter.  Grouping compares exactly that
way, so every difference here is computed by grouping rather than by equi
joins (which would never match NULL to NULL).

``reconcile`` is the one shuffle behind all of it: both inputs are tagged,
unioned and grouped by the payload, with map-side partial aggregation
collapsing repeated payloads before they are shuffled.  A payload repeated on
a third of all rows therefore costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsales.schema import PAYLOAD, SALES_COLUMNS

# Copies of one payload that a single row is turned into at a time.
COPIES = 10_000


def ntz_literal(ts) -> Column:
    """A timestamp_ntz literal that does not depend on the session time zone."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if isinstance(ts, dt.date) and not isinstance(ts, dt.datetime):
        ts = dt.datetime(ts.year, ts.month, ts.day)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_created(rows: DataFrame, loaded_at) -> DataFrame:
    """Payload rows with ``created`` set to one load time, in table order."""
    return rows.select(F.col("id"), ntz_literal(loaded_at).alias("created"), *PAYLOAD[1:])


def distinct_payload(sales: DataFrame) -> DataFrame:
    """Stored rows collapsed to distinct payloads, ignoring ``created``."""
    return sales.select(*PAYLOAD).distinct()


def reconcile(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per distinct payload present in either input.

    Columns: the payload, ``in_feed`` and ``in_table`` flags, ``created`` (the
    earliest non-NULL stored stamp of that payload), ``n_lines`` and ``n_stored``
    (feed lines and stored rows carrying it).  A feed with a column ``invalid_line`` (see
    ``sources.feed.checked_payloads``) also gives ``n_invalid`` and
    ``first_invalid``, on one row for all invalid lines.  All aggregates keep
    fixed-width buffers, so the grouping runs as a hash aggregate.
    """
    checked = "invalid_line" in feed.columns
    invalid = F.col("invalid_line") if checked else F.lit(None).cast("bigint")
    stored = sales.select(*PAYLOAD, F.col("created"), F.lit(0).alias("_feed"), F.lit(1).alias("_table"),
                          F.lit(None).cast("bigint").alias("_invalid"))
    fed = feed.select(*PAYLOAD, F.lit(None).cast("timestamp_ntz").alias("created"),
                      invalid.isNull().cast("int").alias("_feed"), F.lit(0).alias("_table"),
                      invalid.alias("_invalid"))
    more = [F.count("_invalid").alias("n_invalid"), F.min("_invalid").alias("first_invalid")] if checked else []
    return (stored.unionByName(fed)
                  .groupBy(*PAYLOAD)
                  .agg((F.max("_feed") == 1).alias("in_feed"),
                       (F.max("_table") == 1).alias("in_table"),
                       F.min("created").alias("created"),
                       F.sum("_feed").cast("bigint").alias("n_lines"),
                       F.sum("_table").cast("bigint").alias("n_stored"), *more))


def synced(rec: DataFrame, loaded_at) -> DataFrame:
    """The table brought in line with the feed, from a reconciliation: one
    row per feed payload, keeping the stored stamp of payloads already held
    (even a NULL one) and stamping new payloads with ``loaded_at``."""
    created = F.when(F.col("in_table"), F.col("created")).otherwise(ntz_literal(loaded_at))
    return rec.where(F.col("in_feed")).select(F.col("id"), created.alias("created"), *PAYLOAD[1:])


def row_changes(rec: DataFrame) -> DataFrame:
    """Payloads that the synced table has on more or fewer rows than the table
    before, with ``times``, the difference."""
    times = F.col("in_feed").cast("bigint") - F.col("n_stored")
    return rec.select(*PAYLOAD, times.alias("times")).where("times <> 0")


def sync(sales: DataFrame, feed: DataFrame, loaded_at) -> DataFrame:
    """Stored table in line with a full snapshot (see ``synced``)."""
    return synced(reconcile(sales.select(*SALES_COLUMNS), feed), loaded_at)


def removed_from(rec: DataFrame) -> DataFrame:
    """Distinct stored payloads the feed no longer carries."""
    return rec.where(F.col("in_table") & ~F.col("in_feed")).select(*PAYLOAD)


def removed_rows(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct stored payloads absent from the feed: withdrawn sales and
    superseded versions of corrected ones."""
    return removed_from(reconcile(sales.select(*SALES_COLUMNS), feed))


def added_from(rec: DataFrame) -> DataFrame:
    """Feed rows the table lacks, as a bag difference.

    A payload on k feed lines yields k rows when it is not stored and k - 1
    when it is.  A payload of many lines is first split into runs of copies
    that are dealt to all tasks, so that none has to write them all.
    """
    n = F.col("n_lines") - F.col("in_table").cast("int")
    runs = (rec.withColumn("_n", n).where(F.col("_n") > 0)
               .select(*PAYLOAD, "_n", F.explode(F.sequence(F.lit(0), F.expr(f"(_n - 1) div {COPIES}"))).alias("_run"))
               .repartition(*PAYLOAD, "_run"))
    copies = F.least(F.lit(COPIES), F.col("_n") - F.col("_run") * COPIES)
    return runs.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int")))).select(*PAYLOAD)


def added_rows(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows the table lacks, keeping repeated feed lines (bag
    difference against the distinct stored payloads)."""
    return added_from(reconcile(sales.select(*SALES_COLUMNS), feed))


def change_counts_from(rec: DataFrame) -> DataFrame:
    """Distinct payloads added and removed, as one row."""
    return rec.agg(
        F.count_if(F.col("in_feed") & ~F.col("in_table")).alias("n_added"),
        F.count_if(F.col("in_table") & ~F.col("in_feed")).alias("n_removed"))


def change_counts(sales: DataFrame, feed: DataFrame) -> DataFrame:
    return change_counts_from(reconcile(sales.select(*SALES_COLUMNS), feed))


def delete_ids(sales: DataFrame, ids: DataFrame) -> DataFrame:
    """Every stored row whose id is not listed; rows with a NULL id stay.

    Rows with a NULL id never take part in the join, so however many there
    are they cannot pile up in one shuffle partition.
    """
    listed = ids.select("id").where(F.col("id").isNotNull()).distinct()
    keep_null = sales.where(F.col("id").isNull())
    kept = sales.where(F.col("id").isNotNull()).join(listed, "id", "left_anti")
    return kept.select(*sales.columns).unionByName(keep_null)


def append_rows(sales: DataFrame, rows: DataFrame, loaded_at) -> DataFrame:
    """Stored rows plus the change set stamped with ``loaded_at``; nothing
    is deduplicated."""
    return sales.select(*SALES_COLUMNS).unionByName(stamp_created(rows, loaded_at))
