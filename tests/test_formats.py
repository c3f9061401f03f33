"""Feed lines, CSV exports and the lookup text format, checked as literal
text on small rows built here (all values are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propsales.functions.columns import STANDARD_POSTCODE, outward_code
from propsales.plans.feedchecks import load_lookup
from propsales.plans.pipelines import export_sample
from propsales.schema import PAYLOAD
from propsales.sinks import csvfiles
from propsales.sources.feed import line_errors, parse_lines, valid_rows
from propsales.sources.tables import load


def _line(*fields):
    return ",".join(fields)


GOOD = ['"A01"', '"250000"', '"2014-01-15 00:00"', '"SW8 1AA"', '"F"', '"N"', '"L"', '"1"',
        '"FLAT 2"', '"ASH ROAD"', '""', '"LONDON"', '"D1"', '"C1"', '"A"', '"A"']


def _parse(spark, lines):
    df = spark.createDataFrame([(1, i + 1, l) for i, l in enumerate(lines)],
                               "snapshot bigint, line_no bigint, line string")
    parsed = parse_lines(df)
    return valid_rows(parsed).orderBy("line_no").collect(), line_errors(parsed).orderBy("line_no").collect()


def test_quoting_and_nulls(spark):
    fields = list(GOOD)
    fields[7] = '"a""b"'
    fields[8] = '"c,d"'
    fields[9] = '"x\\y"'
    fields[12] = '" p "'
    fields[13] = ""          # bare empty field: NULL
    ok, bad = _parse(spark, [_line(*fields) + "\r"])
    assert not bad
    row = ok[0]
    assert (row.building_1, row.building_2, row.street, row.district, row.county) == ('a"b', "c,d", "x\\y", " p ", None)
    assert row.town == ""
    assert row.price == 250000 and str(row.transaction_date) == "2014-01-15"


def test_carriage_return_inside_a_field_is_removed(spark):
    fields = list(GOOD)
    fields[9] = '"ASH\r ROAD"'
    ok, bad = _parse(spark, [_line(*fields)])
    assert not bad and ok[0].street == "ASH ROAD"


@pytest.mark.parametrize("change", [
    ("count", 15), ("count", 17), ("price", '"1.5"'), ("price", '"2147483648"'), ("price", '""'),
    ("date", '"2014-02-30"'), ("date", '"2014"'), ("type", '"AB"'), ("quote", '"unclosed'),
])
def test_invalid_lines_are_rejected_once(spark, change):
    kind, value = change
    fields = list(GOOD)
    if kind == "count":
        fields = fields[:15] if value == 15 else fields + ['"A"']
    elif kind == "price":
        fields[1] = value
    elif kind == "date":
        fields[2] = value
    elif kind == "type":
        fields[4] = value
    else:
        fields[3] = value
    ok, bad = _parse(spark, [_line(*fields), ""])
    assert not ok
    assert [r.line_no for r in bad] == [1, 2]
    assert all(r.reason for r in bad)


def test_signed_and_padded_integers(spark):
    fields = list(GOOD)
    fields[1] = '"+0100"'
    ok, _ = _parse(spark, [_line(*fields)])
    assert ok[0].price == 100


@pytest.mark.parametrize("value, code", [
    ("SW8 1AB", "SW8"), ("A B C", "A"), ("sw8 1ab", "8"), ("SW8", None), ("", None), (None, None),
    ("ab c", ""), (" SW8 1AB", ""),
])
def test_outward_code(spark, value, code):
    df = spark.createDataFrame([(value,)], "postcode string")
    assert df.select(outward_code()).first()[0] == code


def test_csv_and_feed_form_quoting(spark):
    df = spark.createDataFrame([("1", "", None, 'a"b')], "a string, b string, c string, d string")
    assert df.select(csvfiles.csv_line(df)).first()[0] == '1,"",,"a""b"'
    assert df.select(csvfiles.feed_line(df, df.columns)).first()[0] == '"1","",,"a""b"'


def test_feed_form_round_trip(spark):
    fields = list(GOOD)
    fields[8] = '"q,""r"" "'
    fields[13] = ""
    ok, _ = _parse(spark, [_line(*fields)])
    from propsales.schema import PAYLOAD_SCHEMA
    rows = spark.createDataFrame([tuple(r)[2:] for r in ok], PAYLOAD_SCHEMA)
    line = rows.select(csvfiles.feed_line(rows)).first()[0]
    again, _ = _parse(spark, [line])
    assert [tuple(r)[2:] for r in again] == [tuple(r)[2:] for r in ok]


def test_lookup_text_escapes(spark):
    lines = spark.createDataFrame(
        [(1, r"WC1,a\,b,51.525,-0.116"), (2, r"SW8,,51.476000,-0.128"), (3, r"ZZ1,\N,\N,\N"),
         (4, r"N8,back\\slash,51.6,-0.1")], "line_no bigint, line string")
    rows = {r.line_no: r for r in load_lookup(lines).collect()}
    assert rows[1].name == "a,b" and str(rows[1].x) == "51.525000000000000"
    assert rows[2].name == ""
    assert rows[3].name is None and rows[3].x is None
    assert rows[4].name == "back\\slash"


@pytest.mark.parametrize("bad", [r"WC1,a\tb,51.5,-0.1", "WC1,a,51.5", "WC1,a,north,-0.1",
                                 "WC1,a,51.1234567890123456,-0.1"])
def test_lookup_text_failures_fail_the_load(spark, bad):
    lines = spark.createDataFrame([(1, bad)], "line_no bigint, line string")
    with pytest.raises(Exception):
        load_lookup(lines).collect()


def test_sorted_lines_are_in_byte_order(spark, tables_dir):
    from propsales.sources.tables import load
    out = csvfiles.sorted_lines(load(spark, tables_dir, "sold_homes").select(*PAYLOAD)).orderBy("position").collect()
    lines = [r.line for r in out]
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    assert lines == sorted(set(lines), key=lambda s: s.encode("utf-8"))


@pytest.mark.parametrize("line", [r"AB1,a\Nb,1.5,2.5", r"AB1,\N\N,1.5,2.5", "AB1,a,51.5250000000000000001,2.5"])
def test_lookup_text_takes_only_whole_nulls_and_exact_decimals(spark, line):
    lines = spark.createDataFrame([(1, line)], "line_no long, line string")
    with pytest.raises(Exception):
        load_lookup(lines).collect()


def test_postcode_with_a_line_break_is_not_standard(spark):
    # Made-up postcodes.
    rows = spark.createDataFrame([("SW8 1AB",), ("SW8 1AB\n",)], "postcode string")
    assert [r[0] for r in rows.select(F.col("postcode").rlike(STANDARD_POSTCODE)).collect()] == [True, False]


def test_exported_values_with_line_breaks_read_back(spark, tables_dir, scratch):
    # A stored sale with made-up texts in it.
    row = (load(spark, tables_dir, "sold_homes").limit(1).withColumn("street", F.lit('A\nB\r\n"C",\rD'))
           .withColumn("town", F.lit("")).withColumn("city", F.lit(None).cast("string")))
    assert export_sample(row, f"{scratch}/sample").collect() == row.collect()
