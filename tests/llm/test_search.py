"""Exact search against all inner products, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import search


def vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) / 9).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)]  # ties
    odd = [None, [], [1.0, None], [math.nan] * 8, [math.inf] * 8, [0.5, 2.0]]
    return rows + [(400 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 8), (7, [-9.0] * 8)]


@pytest.mark.parametrize("part", [10_000, 50])
def test_matches_are_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(search, "QUERIES", part)
    monkeypatch.setattr(search, "CANDIDATES", part)
    whole: dict = {}
    for i, v in vectors():
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(10 * x) for x in v]
            whole[i] = min(whole.get(i, v), v)
    want = {}
    for q in (i for i in whole if i % 4 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:3], 1)}
    table = spark.createDataFrame(vectors(), "id long, vector array<double>").withColumn("part", F.lit("clash"))
    got = search.top_matches(table, F.col("id") % 4 == 0, k=3, scale=10).collect()
    assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in got} == want and len(got) == len(want)


def test_pivots_rule_out_most_candidates():
    draw = np.random.default_rng(1)
    items = (np.repeat(draw.normal(size=(20, 16)), 100, 0) * 200 + draw.normal(size=(2000, 16)) * 5).astype(np.int64)
    ids = np.arange(len(items))
    pivots = np.concatenate([np.zeros((1, 16), np.int64), items[::125]])
    *_, computed = search.best_matches(items[:50], ids[:50], items, ids, pivots, 5)
    assert computed < 50 * len(items) / 4


def test_no_vectors_and_fewer_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, vector array<double>")
    assert search.top_matches(rows.limit(0), F.lit(True)).count() == 0
    assert [tuple(r) for r in search.top_matches(rows, F.col("id") == 0, scale=1).collect()] == [(0, 1, 1, 2)]
