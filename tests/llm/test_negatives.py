"""Hard negatives against a comparison of all vectors.  All vectors are made up
for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propsales.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"  # the last two clash with results


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "other", "column") for i, v, label in rows], SCHEMA)


def by_comparing_all(rows, anchors, positives=5, most=3):
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label) for i, v, label in rows]
    out = []
    for i, v, label in rows:
        if i % anchors:
            continue
        scored = sorted(((-int(v @ w), j, other) for j, w, other in rows if j != i and len(w) == len(v)))
        for given, positive in [(-s, j) for s, j, other in scored if other == label][:positives]:
            fits = [(j, -s) for s, j, other in scored if other != label and 50 * given <= -100 * s <= 95 * given]
            out += [(i, positive, r, j, given, s) for r, (j, s) in enumerate(fits[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 5, 64])
def test_same_as_comparing_all(spark, size, monkeypatch):
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((6, size))
    rows = [(i, (centres[i % 6] + draw.standard_normal(size) * (i % 5) / 4).tolist(), int(draw.integers(0, 4)))
            for i in range(300)]
    rows += [(i, rows[i % 7][1], i % 3) for i in range(300, 400)]  # ties
    rows += [(400, [0.0] * size, 1), (401, [0.5] * (size + 1), 1)]
    assert sorted(map(tuple, negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 20 == 0).collect())) \
        == by_comparing_all(rows, 20)


def test_summaries_bound_the_score_and_rule_rows_out():
    draw = np.random.default_rng(2)
    vectors = np.round(np.repeat(draw.standard_normal((200, 8)), 8, axis=1) * 99 + draw.standard_normal((200, 64)))
    for segments in (*negatives.LEVELS, 7):
        mean, deviation = negatives.summary(vectors, segments)
        exact, middle, apart = vectors @ vectors.T, mean @ mean.T, deviation @ deviation.T
        assert (np.abs(exact - middle) <= apart + 1e-3).all()
        left = negatives.in_reach(middle[0] - apart[0], middle[0] + apart[0], [(-np.inf, np.inf)], 5)
        assert left[np.argsort(-exact[0])[:5]].all() and (left.sum() < 20 or segments == 7)
    assert negatives.in_reach(*(s * deviation[0] for s in (-1, 1)), [(1e9, 1e10)], 1).sum() == 0


def test_unusable_and_repeated_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 2), (3, [0.8, 0.5], 2)]
    odd = [(4, None, 1), (5, [float("nan"), 1.0], 1), (6, [float("inf"), 1.0], 2), (7, [None, 1.0], 2),
           (8, [1.0, 1.0], None), (9, [], 1), (None, [1.0, 1.0], 1)]
    got = negatives.hard_negatives(frame(spark, good + odd + good), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [r for r in by_comparing_all(good, 4) if r[0] == 0]
    assert len(got) == 2
    assert negatives.hard_negatives(frame(spark, []), F.col("vec_id") == 0).count() == 0
