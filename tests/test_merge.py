"""Keyed upsert into a date-partitioned table."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from strata.operators.merge import upsert_by_key
from strata.sources.readers import read_path
from strata.sources.schemas import GOLD
from strata.sources.writers import write_path

D1, D2, D3 = dt.date(2018, 1, 1), dt.date(2018, 1, 2), dt.date(2018, 1, 3)
KEYS = ["order_date", "customer_state"]


def gold_df(spark, rows):
    return spark.createDataFrame(rows, GOLD)


def table(spark, path):
    return {(r[0], r[1]): r[2] for r in read_path(spark, path, GOLD).collect()}


def test_replace_insert_and_keep(spark, folder):
    target = f"{folder}/gold"
    write_path(gold_df(spark, [(D1, "SP", 1.0), (D2, "SP", 2.0), (D2, None, 3.0), (D3, "RJ", 4.0)]),
               target, ["order_date"], layout="cluster")
    untouched = sorted(glob.glob(f"{target}/order_date=2018-01-01/*.parquet"))
    mtimes = [os.path.getmtime(f) for f in untouched]
    source = gold_df(spark, [(D2, "SP", 20.0), (D2, None, None), (D3, "MG", 5.0)])
    upsert_by_key(spark, target, source, KEYS, "order_date", GOLD, f"{folder}/stage")
    assert table(spark, target) == {
        (D1, "SP"): 1.0, (D2, "SP"): 20.0, (D2, None): None, (D3, "RJ"): 4.0, (D3, "MG"): 5.0,
    }
    assert sorted(glob.glob(f"{target}/order_date=2018-01-01/*.parquet")) == untouched
    assert [os.path.getmtime(f) for f in untouched] == mtimes


def test_missing_target_is_created(spark, folder):
    target = f"{folder}/gold"
    upsert_by_key(spark, target, gold_df(spark, [(D1, "SP", 1.0), (None, None, 2.0)]), KEYS,
                  "order_date", GOLD, f"{folder}/stage")
    assert table(spark, target) == {(D1, "SP"): 1.0, (None, None): 2.0}


def test_repeated_source_keys_rejected(spark, folder):
    target = f"{folder}/gold"
    source = gold_df(spark, [(D1, None, 1.0), (D1, None, 2.0)])
    with pytest.raises(ValueError):
        upsert_by_key(spark, target, source, KEYS, "order_date", GOLD, f"{folder}/stage")
    assert not os.path.exists(target)


def test_partition_column_must_be_a_key(spark, folder):
    with pytest.raises(ValueError):
        upsert_by_key(spark, f"{folder}/g", gold_df(spark, []), ["customer_state"], "order_date",
                      GOLD, f"{folder}/stage")


def test_repeating_a_run_reuses_its_stage(spark, folder):
    target, stage = f"{folder}/gold", f"{folder}/stage"
    write_path(gold_df(spark, [(D1, "SP", 1.0)]), target, ["order_date"])
    upsert_by_key(spark, target, gold_df(spark, [(D1, "SP", 5.0), (D2, "SP", 6.0)]), KEYS,
                  "order_date", GOLD, stage)
    first = table(spark, target)

    def fail(current):
        raise AssertionError("a completed stage must not be recomputed")

    upsert_by_key(spark, target, fail, KEYS, "order_date", GOLD, stage)
    assert table(spark, target) == first == {(D1, "SP"): 5.0, (D2, "SP"): 6.0}
