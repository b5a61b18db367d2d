"""Personal data of inactive people leaves the stored customer tables, and nothing else changes."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import privacy
from strata.sources.readers import read_path
from strata.sources.schemas import SHOPPERS
from strata.sources.writers import write_path
from tests.helpers import spark_rows

SINCE = dt.datetime(2022, 1, 1)
# People made up for the test.
CUSTOMERS = [
    ("c1", "ann", "100", "Oldtown", "AA"),
    ("c2", "ann", "200", "Newtown", "BB"),  # ann bought under c2 only
    ("c3", "bob", "300", "Bobville", "AA"),
    ("c3", "bob", "300", "Bobville", "AA"),
    ("c4", "eve", "400", "Evecity", None),  # never bought
    ("c5", None, "500", "Nowhere", "CC"),
]
ORDERS = [("c2", SINCE), ("c3", SINCE - dt.timedelta(microseconds=1)), (None, SINCE), ("c9", SINCE), ("c5", SINCE)]
AFTER = [
    *CUSTOMERS[:2], ("c3", None, None, None, "AA"), ("c3", None, None, None, "AA"), ("c4", None, None, None, None),
    ("c5", None, None, None, "CC"),
]


@pytest.fixture
def tables(spark, folder):
    rows = spark.createDataFrame(CUSTOMERS, SHOPPERS)
    write_path(rows, f"{folder}/bronze")
    write_path(rows.distinct(), f"{folder}/silver")
    return f"{folder}/bronze", f"{folder}/silver", spark.createDataFrame(ORDERS, "customer_id string, loaded_at timestamp_ntz")


def stored(spark, path):
    return spark_rows(read_path(spark, path, SHOPPERS))


def test_both_tables_forget_inactive_people(spark, folder, tables):
    bronze, silver, _ = tables
    for run in ("first", "second"):  # the second run changes nothing
        privacy.forget_inactive(spark, *tables, SINCE, f"{folder}/{run}")
        assert stored(spark, bronze) == spark_rows(spark.createDataFrame(AFTER, SHOPPERS))
        assert stored(spark, silver) == spark_rows(spark.createDataFrame(AFTER, SHOPPERS).distinct())
    everything = spark.read.option("recursiveFileLookup", True).schema(SHOPPERS).parquet(folder)
    assert everything.where("customer_unique_id IN ('bob', 'eve') OR customer_city IN ('Bobville', 'Evecity')").count() == 0


def test_stopped_run_ends_in_the_same_tables(spark, folder, tables, monkeypatch):
    bronze, silver, _ = tables
    write = privacy.write_path

    def stop_at_silver(df, path, *rest):
        if path == silver:
            raise RuntimeError("stopped")
        write(df, path, *rest)

    monkeypatch.setattr(privacy, "write_path", stop_at_silver)
    with pytest.raises(RuntimeError):
        privacy.forget_inactive(spark, *tables, SINCE, f"{folder}/run")
    monkeypatch.undo()
    privacy.forget_inactive(spark, *tables, SINCE, f"{folder}/run")
    assert stored(spark, bronze) == spark_rows(spark.createDataFrame(AFTER, SHOPPERS))
    assert stored(spark, silver) == spark_rows(spark.createDataFrame(AFTER, SHOPPERS).distinct())
