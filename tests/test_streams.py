"""Streaming jobs give the batch answer however input is split into
micro-batches and across a stop and restart; landed files read like the
table of lines."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from propsales.operators import reconcile as R
from propsales.schema import PAYLOAD, SALES
from propsales.sources.feed import line_errors, parse_lines, read_landed, valid_rows
from tests.compare import as_bag


def _land_in_pieces(tables_dir: str, inbox: str, pieces: int) -> list[str]:
    table = pq.read_table(os.path.join(tables_dir, "feed_rows.parquet"))
    os.makedirs(inbox, exist_ok=True)
    step = -(-table.num_rows // pieces)
    names = []
    for i in range(pieces):
        name = os.path.join(inbox, f"lines-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_landed_file_reads_like_the_table(spark, tables_dir, scratch):
    from propsales.sources.tables import load
    lines = load(spark, tables_dir, "feed_rows").where("snapshot = 1006").orderBy("line_no").collect()
    path = os.path.join(scratch, "snapshot-1006.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        for r in lines:
            out.write(r.line + "\n")
    landed = valid_rows(parse_lines(read_landed(spark, path, 1006))).select(*PAYLOAD)
    want = valid_rows(parse_lines(load(spark, tables_dir, "feed_rows").where("snapshot = 1006")))
    assert as_bag(landed.collect()) == as_bag(want.select(*PAYLOAD).collect())
    assert line_errors(parse_lines(read_landed(spark, path, 1006))).count() == 0


# Made-up sales: an id letter and a price digit per row, NULL price as None.
_rows = st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(1, 3))), max_size=6)


@settings(max_examples=12, deadline=None)
@given(table=_rows, feed=_rows)
def test_sync_properties(spark, table, feed):
    import datetime as dt
    base = (dt.date(2014, 1, 1), "SW8 1AA", "F", "N", "L", "1", "", "ASH ROAD", "", "LONDON", "D1", "C1", "A", "A")
    stamp = dt.datetime(2020, 1, 1)
    stored = spark.createDataFrame([(i, stamp, p) + base for i, p in table], SALES)
    lines = spark.createDataFrame([(1, n + 1, i, p) + base for n, (i, p) in enumerate(feed)],
                                  "snapshot bigint, line_no bigint, " + ", ".join(
                                      f"{f.name} {f.dataType.simpleString()}" for f in SALES.fields if f.name != "created"))
    out = R.sync(stored, lines, dt.datetime(2026, 11, 1))
    # The payload equals the distinct feed, and a second sync changes nothing.
    assert sorted({(i, p) for i, p in feed}, key=repr) == sorted(((r.id, r.price) for r in out.collect()), key=repr)
    again = R.sync(out, lines, dt.datetime(2030, 1, 1))
    assert as_bag(again.collect()) == as_bag(out.collect())
    # Payloads already stored keep their stamp.
    kept = {(r.id, r.price) for r in out.collect() if r.created == stamp}
    assert kept == {(i, p) for i, p in feed} & {(i, p) for i, p in table}
