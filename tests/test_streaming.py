"""Structured Streaming jobs: results equal the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.operators import merge
from strata.operators.columns import add_month_key
from strata.operators.revenue import daily_state_revenue
from strata.plans.gold import read_gold
from strata.sources.readers import read_path
from strata.sources.schemas import PAYMENTS, PURCHASES, SHOPPERS, columns
from strata.streaming.bronze_stream import land_orders_stream
from strata.streaming.payment_totals import keep_payment_totals, read_totals
from strata.streaming.revenue_stream import keep_gold_current
from tests.helpers import spark_rows

T = dt.datetime


def orders(spark):
    # Made-up orders; "c" lands late and "x" has a malformed time.
    rows = [
        ("a", "c1", "delivered", "2021-01-10 10:00:00", None, None, None, "2021-01-20 00:00:00", T(2021, 1, 10)),
        ("b", "c2", "shipped", "2021-01-11 00:00:00", None, None, None, "2021-01-20 00:00:00", T(2021, 1, 11)),
        ("b", "c2", "delivered", "2021-01-11 00:00:00", None, None, None, "2021-01-20 00:00:00", T(2021, 2, 1)),
        ("c", "c9", "created", "2021-01-05 09:00:00", None, None, None, "2021-01-20 00:00:00", T(2021, 3, 1)),
        ("x", "c1", "created", "junk", None, None, None, "2021-01-20 00:00:00", T(2021, 1, 12)),
    ]
    return spark.createDataFrame(rows, PURCHASES)


def payments(spark):
    rows = [
        ("a", 1, "boleto", 1, 10.0, T(2021, 1, 10)),
        ("a", 2, "voucher", 1, 5.0, T(2021, 3, 2)),
        ("b", 1, "boleto", 1, None, T(2021, 1, 11)),
        ("c", 1, "boleto", 1, 7.0, T(2021, 1, 6)),
        ("x", 1, "boleto", 1, 1.0, T(2021, 1, 12)),
        ("zz", 1, "boleto", 1, 9.0, T(2021, 1, 12)),
    ]
    return spark.createDataFrame(rows, PAYMENTS)


def land_in_waves(df, folder, cuts):
    """Write rows landed in each window as new files, one folder per wave."""
    lo = None
    for i, hi in enumerate(cuts):
        wave = df.where(df.loaded_at <= hi) if lo is None else df.where((df.loaded_at > lo) & (df.loaded_at <= hi))
        wave.coalesce(1).write.mode("overwrite").parquet(f"{folder}/wave-{i}")
        lo = hi
        yield i


CUTS = [T(2021, 1, 31), T(2021, 2, 28), T(2021, 3, 31)]


def test_bronze_stream_restarts_without_loss_or_repeats(spark, folder):
    src = orders(spark)
    for _ in land_in_waves(src, f"{folder}/landing", CUTS):
        land_orders_stream(spark, f"{folder}/landing", PURCHASES, f"{folder}/bronze", f"{folder}/ck", max_files_per_trigger=1)
    land_orders_stream(spark, f"{folder}/landing", PURCHASES, f"{folder}/bronze", f"{folder}/ck", max_files_per_trigger=1)
    schema = columns(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PURCHASES.fields) + ", order_month string")
    got = read_path(spark, f"{folder}/bronze", schema)
    assert spark_rows(got) == spark_rows(add_month_key(src, "order_purchase_timestamp"))


def test_payment_totals_stream(spark, folder):
    src = payments(spark)
    for _ in land_in_waves(src, f"{folder}/landing", CUTS):
        keep_payment_totals(spark, f"{folder}/landing", PAYMENTS, f"{folder}/totals", f"{folder}/ck", 1)
    got = {r[0]: (r[1], r[2]) for r in read_totals(spark, f"{folder}/totals").collect()}
    assert got == {"a": (2, 15.0), "b": (1, None), "c": (1, 7.0), "x": (1, 1.0), "zz": (1, 9.0)}


def test_payment_totals_folded_into_snapshots(spark, folder):
    src = payments(spark).unionByName(payments(spark).where("order_id = 'a'"))
    want = {"a": (4, 30.0), "b": (1, None), "c": (1, 7.0), "x": (1, 1.0), "zz": (1, 9.0)}
    for fold_every in (1, 2):
        base = f"{folder}/every-{fold_every}"
        for _ in land_in_waves(src, f"{base}/landing", CUTS):
            keep_payment_totals(spark, f"{base}/landing", PAYMENTS, f"{base}/totals", f"{base}/ck", 1,
                                fold_every=fold_every)
        keep_payment_totals(spark, f"{base}/landing", PAYMENTS, f"{base}/totals", f"{base}/ck", 1,
                            fold_every=fold_every)
        got = {r[0]: (r[1], r[2]) for r in read_totals(spark, f"{base}/totals").collect()}
        assert got == want
    folds = [r.upto for r in spark.read.parquet(f"{folder}/every-1/totals/_snapshots").collect()]
    assert sorted(folds) == list(range(len(folds))) and len(folds) >= 3


def test_nothing_stored_reads_as_no_totals(spark, folder):
    assert read_totals(spark, f"{folder}/none").count() == 0


def customers(spark):
    return spark.createDataFrame([("c1", "u1", "01000", "x", "sp"), ("c2", "u2", "02000", "y", "RJ")], SHOPPERS)


def test_gold_is_exact_after_every_run(spark, folder):
    o, p, who = orders(spark), payments(spark), customers(spark)
    waves = zip(land_in_waves(o, f"{folder}/lo", CUTS), land_in_waves(p, f"{folder}/lp", CUTS))
    for i, _ in waves:
        keep_gold_current(spark, f"{folder}/lo", PURCHASES, f"{folder}/lp", PAYMENTS, who,
                          f"{folder}/gold", f"{folder}/ck", 1)
        want = daily_state_revenue(o.where(o.loaded_at <= CUTS[i]), who, p.where(p.loaded_at <= CUTS[i]))
        assert spark_rows(read_gold(spark, f"{folder}/gold")) == spark_rows(want)


def test_stream_stopped_before_the_swap_goes_on(spark, folder, monkeypatch):
    o, p, who = orders(spark), payments(spark), customers(spark)
    paths = (f"{folder}/lo", PURCHASES, f"{folder}/lp", PAYMENTS, who, f"{folder}/gold", f"{folder}/ck", 8)
    write = merge.write_path

    def stopped(df, path, *args, dynamic=False, **kwargs):
        if dynamic:
            raise RuntimeError("stopped before the swap")
        write(df, path, *args, **kwargs)

    for i, _ in zip(land_in_waves(o, f"{folder}/lo", CUTS), land_in_waves(p, f"{folder}/lp", CUTS)):
        with monkeypatch.context() as patch:
            patch.setattr(merge, "write_path", stopped)
            with pytest.raises(StreamingQueryException):
                keep_gold_current(spark, *paths)
        keep_gold_current(spark, *paths)
    assert spark_rows(read_gold(spark, f"{folder}/gold")) == spark_rows(daily_state_revenue(o, who, p))


def test_unfinished_snapshot_is_ignored_and_folds_repeat_safely(spark, folder):
    from strata.sources.writers import write_path
    from strata.streaming.payment_totals import SNAPSHOTS, fold_totals

    src = payments(spark)
    for _ in land_in_waves(src, f"{folder}/landing", CUTS):
        keep_payment_totals(spark, f"{folder}/landing", PAYMENTS, f"{folder}/totals", f"{folder}/ck", 1,
                            fold_every=1000)
    want = {"a": (2, 15.0), "b": (1, None), "c": (1, 7.0), "x": (1, 1.0), "zz": (1, 9.0)}
    last = spark.read.parquet(f"{folder}/totals/updates").agg(F.max("batch")).first()[0]
    for _ in range(2):
        fold_totals(spark, f"{folder}/totals", last)
    assert spark.read.parquet(f"{folder}/totals/_snapshots").count() == 1
    # Made-up rows of a snapshot whose fold stopped before its finishing row was written.
    stray = spark.createDataFrame([("a", 99, 99.0, last + 5, last + 5)], SNAPSHOTS)
    write_path(stray, f"{folder}/totals/snapshots", ["upto"], dynamic=True, layout="keep")
    got = {r[0]: (r[1], r[2]) for r in read_totals(spark, f"{folder}/totals").collect()}
    assert got == want
