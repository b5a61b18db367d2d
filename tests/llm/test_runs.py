"""Periodic runs against a search of every period, on texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.runs import collapse_runs, find_runs


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Every period in turn; of equal stretches the smallest period counts."""
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def periodic(seed: int, before: int, period: int, count: int, alphabet: int = 50) -> list[int]:
    draw = np.random.default_rng(seed)
    root = draw.integers(0, alphabet, period)
    return [*draw.integers(0, alphabet, before), *np.resize(root, count), *draw.integers(0, alphabet, 9)]


def as_text(words) -> str:
    return " ".join(f"w{w}" for w in words)


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 40), st.integers(1, 90), st.integers(3, 6), st.integers(0, 30), st.sampled_from([2, 3, 50]))
def test_runs_are_those_of_every_period(seed, before, period, times, more, alphabet):
    words = periodic(seed, before, period, times * period + more, alphabet)
    got = find_runs(np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    assert [tuple(r) for r in got.tolist()] == runs_of(words)


def test_runs_inside_runs():
    inner = [1, 2] * 20 + [3]
    words = np.array(inner * 4 + [9], np.uint64)
    assert [tuple(r) for r in find_runs(words).tolist()] == runs_of(words.tolist())


def test_collapsed_texts(spark):
    texts = [
        None, "", " \n\t ", "one", "a b " * 400, "\ta  b\n" * 12, as_text(periodic(1, 5, 30, 100)), "x" * 3000,
        as_text(periodic(2, 0, 700, 2100)), "é ü ö " * 30 + "ende", as_text(range(40)), as_text(range(40)),
        as_text(periodic(3, 50_000, 3000, 9001)),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, runs string")
    got = {r["id"]: r for r in collapse_runs(docs.coalesce(1)).collect()}
    assert collapse_runs(docs.limit(0)).count() == 0
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(r) for r in got[i]["runs"]]
        if i < 12:
            assert runs == runs_of(words)
        again = {w for a, n, p in runs for w in range(a + p, a + n)}
        assert got[i]["n_words"] == len(words)
        assert got[i]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in again)
    assert len(got[12]["runs"]) == 1 and got[12]["runs"][0]["period"] == 3000


def test_repeated_rows_stay(spark):
    row = spark.createDataFrame([(1, "a b " * 20)], "id long, text string")
    assert [r["n"] for r in collapse_runs(row.union(row)).select(F.size("runs").alias("n")).collect()] == [1, 1]
