"""Join strategies, enrichment and salted joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import (
    broadcast_if_small,
    keyed_join,
    replicate_over_salts,
    row_bytes,
    salted_join,
)
from tests.helpers import plan_text, spark_rows

LINES = "order_id string, seller_id string, price double"
SELLERS = "seller_id string, seller_city string"


def hot_seller_case(spark):
    lines = [(f"o{i}", "hot", float(i)) for i in range(98)] + [("o98", "ghost", 1.0), ("o99", None, 2.0)]
    sellers = [("hot", "Recife"), ("cold", "Natal")]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(sellers, SELLERS)


def test_shuffle_join_broadcasts_neither_side(spark):
    a = spark.range(50).selectExpr("id AS k", "id * 2 AS v")
    b = spark.range(10).selectExpr("id AS k", "id * 3 AS w")
    out = keyed_join(a, b, "k", "inner", "shuffle")
    assert out.count() == 10
    plan = plan_text(out)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_broadcast_join_broadcasts_small_side(spark):
    a = spark.range(50).selectExpr("id AS k")
    b = spark.range(10).selectExpr("id AS k", "'x' AS w")
    out = keyed_join(a, b, "k", "left", "broadcast")
    assert out.count() == 50
    assert "BroadcastHashJoin" in plan_text(out)


def test_broadcast_falls_back_beyond_the_bound(spark):
    b = spark.range(1000).selectExpr("id AS k", "repeat('x', 100) AS w")
    assert row_bytes(b) > 100_000
    _, chosen = broadcast_if_small(b, max_bytes=1000)
    assert not chosen
    _, chosen = broadcast_if_small(b, max_bytes=50_000)
    assert not chosen
    _, chosen = broadcast_if_small(b, max_bytes=200_000)
    assert chosen


def test_replicate_over_salts(spark):
    dim = spark.createDataFrame([("s1", "a"), ("s1", "a")], SELLERS)
    out = replicate_over_salts(dim, 8, "salt")
    assert out.count() == 16
    assert sorted(r.salt for r in out.collect()) == sorted(list(range(8)) * 2)
    assert dict(out.dtypes)["salt"] == "bigint"


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("salt", [{"spread_by": "order_id"}, {"seed": 3}, {"seed": 11}])
@pytest.mark.parametrize("hot_share", [0.01, None])
def test_salted_join_equals_plain_join(spark, how, salt, hot_share):
    lines, sellers = hot_seller_case(spark)
    plain = lines.join(sellers, ["seller_id"], how)
    salted = salted_join(lines, sellers, "seller_id", how, 8, hot_share=hot_share, **salt)
    assert salted.columns == plain.columns
    assert spark_rows(salted) == spark_rows(plain)
    if how == "left":
        assert salted.count() == 100
        assert salted.where(F.col("seller_city").isNull()).count() == 2


@pytest.mark.parametrize("partitions", [8, 13])
@pytest.mark.parametrize("salt", [{"spread_by": "order_id"}, {"seed": 5}])
def test_salted_join_spreads_nearly_all_rows_over_all_tasks(spark, partitions, salt):
    lines, sellers = hot_seller_case(spark)
    out = salted_join(lines, sellers, "seller_id", "left", 8, partitions=partitions, **salt)
    parts = out.where(F.col("seller_id") == "hot").select(F.spark_partition_id().alias("p")).distinct()
    assert parts.count() == partitions
    assert "SortMergeJoin" in plan_text(out)


@pytest.mark.parametrize("salt", [{"spread_by": "order_id"}, {"seed": 5}])
def test_salted_join_gives_large_and_missing_keys_more_tasks(spark, salt):
    lines = spark.range(4000).selectExpr(
        "concat('o', id) AS order_id", "CASE WHEN id < 2000 THEN 'hot' WHEN id < 3000 THEN NULL ELSE string(id) END AS seller_id"
    )
    sellers = spark.createDataFrame([("hot", "Recife")], SELLERS)
    out = salted_join(lines, sellers, "seller_id", "left", 8, partitions=64, **salt)
    tasks = {r[0]: r[1] for r in out.withColumn("task", F.spark_partition_id()).groupBy(
        F.coalesce("seller_id", F.lit("none"))).agg(F.countDistinct("task")).collect()}
    assert tasks["hot"] == 32
    assert tasks["none"] > 32
    assert out.count() == 4000


def test_salted_join_fixes_the_tasks_of_hot_rows_only(spark):
    lines, sellers = hot_seller_case(spark)
    plan = plan_text(salted_join(lines, sellers, "seller_id", "left", 8, spread_by="order_id"))
    fixed = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert plan.count("SortMergeJoin LeftOuter") >= 2
    assert len(fixed) == 2 and all("_salt" in line for line in fixed)


def test_salted_join_rejects_outer_types(spark):
    lines, sellers = hot_seller_case(spark)
    with pytest.raises(ValueError):
        salted_join(lines, sellers, "seller_id", "full", 8, spread_by="order_id")
