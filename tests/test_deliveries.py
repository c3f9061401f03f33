"""Incomplete deliveries, lookup releases and the monthly summary, against plain
Python on the same tables."""

from __future__ import annotations

import pytest

from propsales.functions.columns import outward_code
from propsales.plans import changes, deliveries, feedchecks, pipelines
from propsales.schema import PAYLOAD, SALES_COLUMNS
from propsales.sources.tables import load
from tests.compare import as_bag


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_partial_deliveries_replace_and_add_but_never_withdraw(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in load(spark, folder, "sold_homes").select("created", *PAYLOAD).collect()]
    notices = load(spark, folder, "snapshot_manifest")
    for snapshot in (1006, 1007):
        lines = changes.snapshot_payloads(load(spark, folder, "feed_rows"), snapshot).select(*PAYLOAD).collect()
        new, held = {tuple(r) for r in lines}, {r[1:] for r in rows}
        ids = {p[0] for p in new} - {None}
        stamp = pipelines.earliest_notice(notices, snapshot)
        rows = [r for r in rows if r[1] not in ids or r[1:] in new] + [(stamp, *p) for p in new - held]
    got = deliveries.merge_partial_snapshots_job(spark, folder)
    assert got.columns == SALES_COLUMNS
    assert as_bag(got.select("created", *PAYLOAD).collect()) == as_bag(rows)


def test_a_release_keeps_dropped_areas_in_use(spark, tables_dir, scratch):
    release = {tuple(r)[1:] for r in feedchecks.load_outcode_file_job(spark, tables_dir).collect()}
    used = {r[0] for r in load(spark, tables_dir, "sold_homes").select(outward_code()).distinct().collect()}
    codes = {r[0] for r in release}
    stored = {tuple(r) for r in load(spark, tables_dir, "outcodes").collect()}
    kept = {r for r in stored if r[0] is not None and r[0] not in codes and r[0] in used}
    assert kept
    assert as_bag(deliveries.install_lookup_release_job(spark, tables_dir).collect()) == as_bag(release | kept)
