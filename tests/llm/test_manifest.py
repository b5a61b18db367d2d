"""The manifest against a tree built level by level, on small records made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest as m

ROWS = [(None, 5, "x"), (3, None, ""), (4, 1, None)] + [(i, i % 3, f"t{i}") for i in range(10, 60)] + [(20, 2, "t20")]
SCHEMA = "id long, kind long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaf_of(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 13, 64, 100])
def test_appended_leaves_make_the_tree_built_by_levels(count):
    leaves = [sha(str(i)) for i in range(count)]
    root, witnesses = m.append_all(leaves)
    assert root == root_of(leaves)
    for leaf, witness in zip(leaves, witnesses, strict=True):
        for digest, before in witness:
            leaf = sha(digest, leaf) if before else sha(leaf, digest)
        assert leaf == root


@pytest.mark.parametrize("levels", [3, 12])
def test_every_record_is_proven_and_a_changed_one_is_not(spark, levels):
    series = F.when(F.col("kind") != 1, F.concat(F.lit("é"), F.col("kind").cast("string")))
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("series", series).withColumn("root", F.lit("clash"))
    records = docs.withColumn("leaf", m.record_digest(*map(F.col, ("id", "kind", "text"))))
    built = m.manifest(records, "leaf", "id", "series", levels)
    assert sorted(built.columns) == sorted([*records.columns, "subroot", "witness"])
    got = built.withColumn("again", m.folded_root(F.col("leaf"), F.col("witness"))).withColumn(
        "other", m.folded_root(m.record_digest(F.lit("other")), F.col("witness"))
    ).collect()
    groups: dict = {}
    for i, kind, text in ROWS:
        name = None if kind in (1, None) else f"é{kind}"
        groups.setdefault(name, []).append((i is not None, i or 0, leaf_of(i, kind, text)))
    subroots = {k: root_of([leaf for *_, leaf in sorted(v)]) for k, v in groups.items()}
    root = root_of([subroots[k] for k in sorted(subroots, key=lambda k: (k is not None, (k or "").encode()))])
    assert len(got) == len(ROWS)
    assert {r["leaf"] for r in got} == {leaf_of(*row) for row in ROWS}
    assert all(r["subroot"] == subroots[r["series"]] for r in got)
    assert {r["root"] for r in got} == {r["again"] for r in got} == {root}
    assert root not in {r["other"] for r in got}


def test_no_records(spark):
    docs = spark.createDataFrame([], "id long, leaf string, series string")
    assert m.manifest(docs, "leaf", "id", "series").count() == 0
