"""Sampling, sketches, the price index and the price model, checked against
brute-force computations and held-out accuracy."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from propsales.functions.columns import outward_code, sale_year
from propsales.operators.sampling import stratified_sample
from propsales.plans import analytics, changes, matching, model, resales
from propsales.sources.tables import load
from tests.compare import as_bag


def test_sample_sizes_are_exact_per_city_and_reproducible(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    got = analytics.sample_sales_by_city(sales, 0.01, 7)
    again = analytics.sample_sales_by_city(sales, 0.01, 7)
    assert as_bag(got.collect()) == as_bag(again.collect())
    sizes = {r.city: r.n for r in sales.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken = {r.city: r.n for r in got.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    for city, n in sizes.items():
        assert abs(taken.get(city, 0) - 0.01 * n) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    stored = as_bag(sales.collect())
    assert all(r in stored for r in as_bag(got.collect()))


def test_small_cities_are_sampled_too(spark):
    # Made-up rows: 3,000 cities with ten sales each.
    rows = spark.range(30_000).select("id", F.concat(F.lit("C"), F.col("id") % 3000).alias("city"))
    sizes = [stratified_sample(rows, "city", 0.01, seed).count() for seed in range(3)]
    assert all(240 <= n <= 360 for n in sizes)


def test_quantile_ranks_are_within_bounds(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    got = {(r.city, r.sale_year): r for r in analytics.approx_price_quantiles_by_city_year(sales).collect()}
    groups = (sales.where("price IS NOT NULL").groupBy("city", sale_year().alias("y"))
                   .agg(F.sort_array(F.collect_list("price")).alias("p")).collect())
    for g in groups:
        row, prices = got[(g.city, g.y)], g.p
        n = len(prices)
        assert row.n_priced == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_postcode_estimates(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    got = {r.outward_code: r for r in analytics.approx_distinct_postcodes_by_outcode(sales).collect()}
    exact = (sales.select(outward_code().alias("c"), "postcode").where("c IS NOT NULL AND c <> ''")
                  .groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("postcode").alias("d")))
    for r in exact.collect():
        assert got[r.c].n_sales == r.n
        assert abs(got[r.c].approx_postcodes - r.d) <= 0.1 * r.d


def test_top_streets_thresholds(spark):
    # Made-up city: one street with 30% of rows, one with 1.6%, one with 0.5%.
    rows = ([("BIG", "MAIN ST")] * 600 + [("BIG", "MID ST")] * 32 + [("BIG", "SMALL ST")] * 10
            + [("BIG", f"ST {i}") for i in range(1358)] + [("TINY", "MAIN ST")] * 50)
    df = spark.createDataFrame(rows, "city string, street string")
    got = {(r.city, r.street): r.est_rows for r in analytics.top_streets_by_city(df).collect()}
    assert got[("BIG", "MAIN ST")] == 600 and ("BIG", "SMALL ST") not in got
    assert not any(c == "TINY" for c, _ in got)


def test_repeat_sales_index_matches_least_squares(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    got = {r.sale_year: r.price_index for r in resales.repeat_sales_index(sales).collect()}
    pairs = resales.repeat_sales_pairs(sales.where("city = 'LONDON'")).collect()
    pairs = [(p.first_date.year, p.second_date.year, math.log(p.second_price / p.first_price))
             for p in pairs if p.first_date.year != p.second_date.year]
    years = sorted(got)
    assert got[resales.BASE_YEAR] == 1.0
    free = [y for y in years if y != resales.BASE_YEAR]
    used = [p for p in pairs if p[0] in got and p[1] in got]
    x = np.zeros((len(used), len(free)))
    for i, (y1, y2, _) in enumerate(used):
        if y2 in free:
            x[i, free.index(y2)] += 1
        if y1 in free:
            x[i, free.index(y1)] -= 1
    beta = np.linalg.lstsq(x, np.array([p[2] for p in used]), rcond=None)[0]
    for y, b in zip(free, beta):
        assert math.isclose(got[y], math.exp(b), rel_tol=1e-6)


def test_price_model_beats_area_median(spark, tables_dir):
    sales = load(spark, tables_dir, "sold_homes")
    pred = model.price_model(sales).collect()
    base = sales.where("transaction_date IS NOT NULL AND price > 0")
    test = base.where("year(transaction_date) = 2026")
    assert len(pred) == test.count() and all(r.predicted_price > 0 for r in pred)
    y25 = base.where("year(transaction_date) = 2025")
    by_code = {r.c: r.m for r in y25.groupBy(outward_code().alias("c"))
               .agg(F.percentile("price", 0.5).alias("m")).collect()}
    by_city = {r.city: r.m for r in y25.groupBy("city").agg(F.percentile("price", 0.5).alias("m")).collect()}
    overall = y25.agg(F.percentile("price", 0.5)).first()[0]
    rows = test.select("price", "city", outward_code().alias("c")).collect()
    baseline = statistics.median(
        abs(math.log((by_code.get(r.c) or by_city.get(r.city) or overall) / r.price)) for r in rows)
    ours = statistics.median(abs(math.log(r.predicted_price / r.price)) for r in pred)
    assert ours <= 0.95 * baseline


def test_price_model_equals_effects_fitted_row_by_row(spark):
    # Made-up sales: two codes, two cities, missing values and repeated rows.
    rows = [(f"{i}", dt.date(2020 + i % 7, 1 + i % 12, 1), 100_000 + 7_919 * (i * i % 83), "DFS"[i % 3], "YN"[i % 2],
             None if i % 11 == 0 else "F", ["SW8 1AA", "N1 2BB", None][i * i % 5 % 3], ["LONDON", "YORK", None][i % 5 % 3])
            for i in range(210)] * 2
    sales = spark.createDataFrame(rows, "id string, transaction_date date, price int, type string, new_build string, "
                                        "estate_type string, postcode string, city string")
    code = lambda r: r[6] and r[6].split()[0]
    train = [r for r in rows if r[1].year < 2026]
    years = {y: statistics.mean(math.log(r[2]) for r in train if r[1].year == y) for y in range(2020, 2026)}
    line = np.polyfit(list(years), list(years.values()), 1)
    rest = [math.log(r[2]) - years[r[1].year] for r in train]
    want = {r[0]: np.polyval(line, 2026) for r in rows if r[1].year == 2026}
    for group in (lambda r: r[3:6], code, lambda r: r[7]):
        of = collections.defaultdict(list)
        for r, left in zip(train, rest):
            of[group(r)].append(left)
        effect = {k: sum(v) / (len(v) + model.SHRINK) for k, v in of.items()}
        rest = [left - effect[group(r)] for r, left in zip(train, rest)]
        want |= {r[0]: want[r[0]] + effect.get(group(r), 0) for r in rows[:210] if r[0] in want}
    got = model.price_model(sales).collect()
    assert len(got) == 2 * len(want)
    assert all(math.isclose(math.log(r.predicted_price), want[r.id], abs_tol=1e-6) for r in got)


def test_corrected_fields_and_lookup_diff(spark, tables_dir):
    fields = changes.corrected_sale_fields_job(spark, tables_dir).collect()
    assert fields and all(r.changed_columns and "id" not in r.changed_columns for r in fields)
    diff = {r.postcode: r.status for r in changes.lookup_release_diff_job(spark, tables_dir).collect()}
    assert set(diff.values()) <= {"added", "dropped", "changed"}


def test_address_variants_share_a_key(spark):
    # Made-up addresses: three spellings of one property, one other property.
    rows = [("SW8 1AA", "1", "", "ASH RD"), ("SW8 1AA", "1", "", "ASH ROAD"), ("sw8  1aa", "1", "", "Ash Road."),
            ("SW8 1AB", "2", "", "ASH ROAD")]
    df = spark.createDataFrame(rows, "postcode string, building_1 string, building_2 string, street string")
    got = matching.address_variants(df).collect()
    assert len(got) == 3 and len({r.match_key for r in got}) == 1


def test_address_variants_with_typing_errors_and_missing_parts(spark):
    # Made-up addresses: a missing flat, a mistyped street, and true neighbours.
    rows = [("SW8 1AA", "1", None, "ASHGROVE ROAD"), ("SW8 1AA", "1", "", "ASHGROVE ROAD"),
            ("SW8 1AA", "1", "", "ASHGORVE ROAD"), ("SW8 1AA", "1", "", "ASHGROVF ROAD"),
            ("SW8 1AA", "2", "", "ASHGROVE ROAD"), ("SW8 1AA", "1", "FLAT 1", "ASHGROVE ROAD")]
    df = spark.createDataFrame(rows, "postcode string, building_1 string, building_2 string, street string")
    got = {(r.building_2, r.street) for r in matching.address_variants(df).collect()}
    assert got == {(None, "ASHGROVE ROAD"), ("", "ASHGROVE ROAD"), ("", "ASHGROVF ROAD")}


def test_address_variants_of_stored_sales(spark, odd_dir):
    found = matching.address_variants(load(spark, odd_dir, "sold_homes"))
    assert found.select("match_key").distinct().count() >= 23
