"""Screening of raw rows: every row ends up on one side, with all of its reasons."""

from __future__ import annotations

from strata.operators.screening import Checks, screen, store_screened
from tests.helpers import spark_rows

CHECKS = Checks(required=("price",), times=("sold_at",), references=(("seller", "sellers"),))
GOOD = "2023-01-05 10:00:00"


def test_rows_are_split_with_their_reasons(spark, folder):
    rows = spark.createDataFrame(
        [
            (1, "s1", 5.0, GOOD), (2, "s1", None, "2023-02-30 10:00:00"), (3, "gone", 1.0, GOOD), (4, None, 1.0, GOOD),
            (5, "s1", 2.0, GOOD), (5, "s1", 2.0, GOOD), (5, "s1", 2.0, GOOD), (6, "gone", None, None), (6, "gone", None, None),
        ],
        "id int, seller string, price double, sold_at string",
    )
    sellers = spark.createDataFrame([("s1",), ("s1",), (None,)], "seller string")
    accepted, bad = store_screened(screen(rows, CHECKS, {"sellers": sellers}), f"{folder}/rows")
    assert sorted(r["id"] for r in accepted.collect()) == [1, 4, 5]
    every = ["missing_value", "bad_time", "unknown_id"]
    assert sorted((r["id"], r["reasons"]) for r in bad.collect()) == [
        (2, ["missing_value", "bad_time"]), (3, ["unknown_id"]), (5, ["repeated_row"]), (5, ["repeated_row"]),
        (6, every), (6, [*every, "repeated_row"]),
    ]
    assert spark_rows(accepted.unionByName(bad.drop("reasons"))) == spark_rows(rows)
    assert screen(accepted, CHECKS, {"sellers": sellers}).where("size(reasons) > 0").isEmpty()


def test_nothing_to_screen(spark, folder):
    rows = spark.createDataFrame([], "id int, seller string, price double, sold_at string")
    accepted, bad = store_screened(screen(rows, CHECKS, {"sellers": rows.select("seller")}), f"{folder}/none")
    assert accepted.isEmpty() and bad.isEmpty()
