"""Deduplication and text standardisation."""

from __future__ import annotations

import pytest

from strata.operators.cleaning import dedup_by_key, standardize_text
from strata.plans.silver import curate
from strata.plans.specs import SPECS, TableSpec
from tests.helpers import plan_text

CUSTOMERS = "customer_id string, customer_city string, customer_state string"


def test_curated_table_has_one_clean_row_for_each_key(spark):
    rows = [("u1", "belém do pará ", "pa")] * 3 + [("U1", " natal", "Rn "), (None, "JOÃO PESSOA", None)]
    df = spark.createDataFrame(rows, CUSTOMERS)
    spec = TableSpec("customers", dedup_keys=("customer_id",),
                     text_rules={"customer_city": "title", "customer_state": "upper"})
    got = [tuple(r) for r in curate(df, spec).collect()]
    assert len(got) == 3
    assert set(got) == {("u1", "Belém Do Pará", "PA"), ("U1", "Natal", "RN"), (None, "João Pessoa", None)}


def test_key_spelling_counts_and_null_is_one_key(spark):
    df = spark.createDataFrame([("a", 1), ("A", 2), ("a ", 3), (None, 4), (None, 5)], "k string, v int")
    assert dedup_by_key(df, ["k"]).count() == 4


def test_ordered_dedup_picks_first_row(spark):
    df = spark.createDataFrame(
        [("k", 1, "b"), ("k", 1, "a"), ("k", 1, None), ("j", 2, "z")], "k string, n int, city string"
    )
    got = sorted(tuple(r) for r in dedup_by_key(df, ["k", "n"], ["city"]).collect())
    assert got == [("j", 2, "z"), ("k", 1, None)]


def test_ordered_dedup_limits_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS k", "id AS v")
    out = dedup_by_key(df, ["k"], ["v"])
    assert sorted(r.v for r in out.collect()) == [0, 1, 2]
    assert "WindowGroupLimit" in plan_text(out)


def test_no_keys_means_no_dedup(spark):
    df = spark.createDataFrame([("a",), ("a",)], "k string")
    assert dedup_by_key(df, []).count() == 2


def test_unknown_rule_rejected_before_running(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        standardize_text(df, {"k": "snake"})
    with pytest.raises(ValueError):
        TableSpec("t", text_rules={"k": "snake"})


def test_standardize_is_idempotent(spark):
    df = spark.createDataFrame([(" rio  de janeiro ", " rj ")], "city string, state string")
    rules = {"city": "title", "state": "upper"}
    once = standardize_text(df, rules)
    assert once.collect() == standardize_text(once, rules).collect()


def test_marketplace_specs_cover_eight_tables():
    assert set(SPECS) == {
        "purchases", "shoppers", "payments", "purchase_lines", "goods", "merchants",
        "category_names", "geo_points",
    }
    assert SPECS["purchases"].month_of == "order_purchase_timestamp"


def test_stated_row_survives_over_one_without_state(spark):
    rows = [("c1", "recife", None), ("c1", "recife", " pe"), ("c2", None, None), ("c3", "natal", "rn")]
    spec = SPECS["shoppers"]
    for parts in (1, 3):
        df = spark.createDataFrame(rows * 2, CUSTOMERS).repartition(parts)
        got = {r.customer_id: r.customer_state for r in curate(df, spec).collect()}
        assert got == {"c1": "PE", "c2": None, "c3": "RN"}
