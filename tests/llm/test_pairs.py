"""Operators that compare rows, against brute force.  All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from propsales.llm import jaccard, neighbours, repeats
from propsales.llm.graph import components


def similar_by_brute_force(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_of_similar_documents(spark, n, percent):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [None, "", "a", "A", "a b c", "a  B\tC "]
    for size, copies in ((6, 3), (30, 5), (150, 4), (40, 90)):  # the last shares n-grams more often than COMMON
        base = draw.choices(words, k=size)
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(size)] = draw.choice(words)
            rows.append(" ".join(own))
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, rep string")
    got = {r[0]: (r[1], r[2]) for r in jaccard.groups(docs, n, percent / 100).collect()}
    assert got == similar_by_brute_force(rows, n, percent)
    assert jaccard.groups(docs.limit(0), n, percent / 100).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (4, 5), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {
        (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8)}


def without_repeats_by_brute_force(rows, length):
    data = {key: (text or "").encode() for key, text in rows}
    seen = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for key, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.r_[False, gone].astype(int)) > 0).sum())
        out[key] = len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g)
    return out


def test_repeated_passages(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    some = lambda n: " ".join(draw.choices(words, k=n))
    passages = [some(40) for _ in range(4)]
    rows = [None, "", "a" * 700, "ab " * 200, "xyz " * 40, some(20) + "xyz " * 45]
    for i in range(60):
        text = some(draw.randint(5, 60))
        for _ in range(draw.randint(0, 2)):
            text += draw.choice(passages)[draw.randint(0, 80):] + some(draw.randint(0, 30))
        rows.append(text if i % 9 else draw.choice(rows))
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, kept string")
    left = repeats.without_repeats(docs, 100).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in left.collect()} == without_repeats_by_brute_force(rows, 100)
    assert repeats.without_repeats(docs.limit(0), 100).count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_repeated_passages_of_rows_that_share_a_key_or_have_none(spark, kind):
    draw = random.Random(2)
    some = lambda n: "".join(draw.choices("abcdefg ", k=n))
    shared = [some(250) for _ in range(3)]
    texts = [some(draw.randint(0, 150)) + draw.choice(shared)[draw.randint(0, 60):] + some(90) for _ in range(24)]
    texts += [some(300), some(300), texts[0], None, None, ""]
    keys = [None if i % 3 == 0 else i % 7 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").withColumn(
        "doc_id", F.col("doc_id").cast(kind))
    left = repeats.without_repeats(docs, 100).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    want = without_repeats_by_brute_force(list(enumerate(texts)), 100)
    assert Counter((None if r[0] is None else int(r[0]), *r[1:4], bytes(r[4])) for r in left) == Counter(
        (key, *want[i]) for i, key in enumerate(keys))


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((1500, 16)) * draw.lognormal(0, 0.5, 1500)[:, None]
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, rows in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len({r[0] for r in rows} & set(best.tolist()))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in rows) and len(rows) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(table.limit(0), table, 10).count() == 0


def test_sets_are_ruled_out_only_where_their_ranges_differ_too_much():
    draw, similar = np.random.default_rng(0), 0.85
    sets = []
    for size in [5, 30, 70, 130, 260] * 5:
        base = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        for changed in (0, 0.03, 0.1):
            other = base.copy()
            other[draw.random(size) < changed] += np.uint64(12345)
            sets.append(other)
    ids = draw.permutation(1000)[:len(sets)]
    ranges = [jaccard.spread_of(s) for s in sets]
    smallest, before = {i: i for i in ids.tolist()}, None
    while smallest != before:
        before = dict(smallest)
        for a, one in enumerate(ids.tolist()):
            for b, two in enumerate(ids.tolist()):
                both = len(sets[a]) + len(sets[b])
                need = 2 * np.ceil(both * similar / (1 + similar) - 1e-6)
                if both - jaccard.difference(ranges[a], ranges[b]) >= need:
                    smallest[one] = min(smallest[one], smallest[two])
    found = dict(zip(*(x.tolist() for x in jaccard.could_link(ids, np.array([len(s) for s in sets]), ranges, similar))))
    groups = list(smallest.values())
    assert found == {i: first for i, first in smallest.items() if groups.count(first) > 1}
