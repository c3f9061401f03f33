"""The six reports on ten sales and nine areas, with answers worked out by hand.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propsales.operators.reconcile import stamp_created
from propsales.plans import feedchecks, pipelines, reports
from propsales.sources.feed import parse_lines, payloads_or_fail
from tests.compare import normalise

FEED = '''"A01","250000","2014-01-15 00:00","SW8 1AA","F","N","L","1","FLAT 2","ASH ROAD","","LONDON","D1","C1","A","A"
"A02","350001","2014-01-31 00:00","SW8 2BB","T","N","F","MILL HOUSE, 4","","ELM ROAD","","LONDON","D1","C1","A","A"
"A03","1000000","2014-02-01 00:00","WC1 1AA","D","Y","F","THE ""OLD"" FORGE","","OAK ROAD","","LONDON","D2","C1","A","A"
"A04","0","2014-02-10 00:00","WC1A 1AA","F","N","L","7",,"OAK ROAD","","LONDON","D2","C1","A","A"
"A05","500000","2013-12-31 00:00","SW8 1AA","F","N","L","1","FLAT 2","ASH ROAD","","LONDON","D1","C1","A","A"
"A06","999999","2014-01-01 00:00","W10 4AA","S","N","F","9","","YEW ROAD","","LONDON","D3","C1","A","A"
"A07","120000","2015-06-30 00:00","M1 1AE","F","Y","L","3","","FIR ROAD","","MANCHESTER","D4","C2","A","A"
"A08","400000","2015-06-01 00:00","","T","N","F","5","","BOX ROAD","","LONDON","D1","C1","A","A"
"A09","300000","2016-02-29 00:00","SW8","T","N","F","6","","BAY ROAD","","London","D1","C1","A","A"
"A10","200000",,"SW8 3CC","T","N","F","8","","IVY ROAD","","LONDON","D1","C1","A","A"'''
AREAS = r"""WC1,Centre,51.525,-0.116
WC1,Centre again,51.526,-0.117
SW8,Inside,51.476,-0.128
N8,North edge,51.625,-0.116
SW16,South edge,51.425,-0.116
W10,West edge,51.525,-0.216
E3,East edge,51.525,-0.016
M1,Far away,53.478,-2.235
ZZ1,No position,\N,\N"""


@pytest.fixture(scope="module")
def sales(spark):
    lines = [(1, i, line + "\r") for i, line in enumerate(FEED.split("\n"), 1)]
    feed = spark.createDataFrame(lines, "snapshot bigint, line_no bigint, line string")
    return stamp_created(payloads_or_fail(parse_lines(feed)), dt.datetime(2020, 1, 1)).persist()


@pytest.fixture(scope="module")
def areas(spark):
    lines = spark.createDataFrame(list(enumerate(AREAS.split("\n"), 1)), "line_no bigint, line string")
    return feedchecks.load_lookup(lines).persist()


def day(*parts):
    return dt.date(*parts)


def test_monthly_sales_by_prefix(sales):
    assert normalise(reports.monthly_sales_by_prefix(sales).collect()) == [
        (1, 2013, 12), (2, 2014, 1), (1, 2016, 2), (1, None, None)]


def test_monthly_sales_by_city(sales):
    assert normalise(reports.monthly_sales_by_city(sales).collect()) == [
        (1, day(2013, 12, 1)), (3, day(2014, 1, 1)), (2, day(2014, 2, 1)), (1, day(2015, 6, 1)), (1, None)]


def test_areas_inside_the_square_and_their_sales(sales, areas):
    assert sorted(r[0] for r in reports.nearby_postcode_patterns(areas).collect()) == ["SW8%", "WC1%", "WC1%"]
    assert normalise(reports.monthly_sales_near_point(sales, areas).collect()) == [
        (1, None), (1, day(2014, 2, 1)), (2, day(2014, 1, 1)), (1, day(2013, 12, 1))]


def test_yearly_price_summary(sales):
    got = sorted(normalise(reports.yearly_price_summary(sales).collect()), key=repr)
    assert got == sorted(normalise([(3, 1600000 / 3, day(2014, 1, 1)), (1, 400000.0, day(2015, 1, 1))]), key=repr)


def test_sample_export(sales, scratch):
    got = pipelines.export_sample(sales, f"{scratch}/csv").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in sales.where(F.col("id") == "A01").collect()]
