"""Jobs whose output is open or approximate, checked by their laws."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata import jobs
from strata.sources.readers import read_source


def test_hash_and_bucket_agree(spark, sf001):
    h = jobs.order_hashes(spark, sf001)
    b = jobs.order_buckets(spark, sf001)
    joined = h.join(b, "order_id")
    assert joined.count() == h.count() == read_source(spark, sf001, "purchase_lines").select("order_id").distinct().count()
    assert joined.where(F.pmod("order_hash", F.lit(8)) != F.col("bucket")).count() == 0


def test_random_salts_repeat_and_stay_in_range(spark, sf001):
    a = jobs.random_line_salts(spark, sf001)
    rows = a.collect()
    assert rows == jobs.random_line_salts(spark, sf001).collect()
    assert all(0 <= r.r < 8 for r in rows)


def test_curated_keyed_tables_have_one_row_per_key(spark, sf001):
    for job, keys, name in [
        (jobs.curated_shoppers, ["customer_id"], "shoppers"),
        (jobs.curated_merchants, ["seller_id"], "merchants"),
        (jobs.curated_purchase_lines, ["order_id", "order_item_id"], "purchase_lines"),
    ]:
        out = job(spark, sf001)
        raw = read_source(spark, sf001, name)
        assert out.count() == out.select(*keys).distinct().count() == raw.select(*keys).distinct().count()


def test_enriched_count_matches_enrichment(spark, sf001):
    n = jobs.enriched_item_count(spark, sf001).first().row_count
    assert n == jobs.enriched_order_items(spark, sf001).count()


def test_seller_shares_sum_to_one(spark, sf001):
    out = jobs.seller_line_counts(spark, sf001)
    total = read_source(spark, sf001, "purchase_lines").count()
    row = out.agg(F.sum("line_count"), F.sum("line_share")).first()
    assert row[0] == total and abs(row[1] - 1) < 1e-9


def test_cut_points_within_rank_error(spark, sf001):
    daily = jobs.daily_revenue(spark, sf001).where("daily_revenue IS NOT NULL")
    values = sorted(r.daily_revenue for r in daily.collect())
    n = len(values)
    cuts = jobs.revenue_cut_points(spark, sf001).orderBy("bucket").collect()
    assert [c.bucket for c in cuts] == list(range(1, 16))
    for c in cuts:
        lo = max(0, int(c.bucket * n / 16 - 0.01 * n) - 1)
        hi = min(n, int(c.bucket * n / 16 + 0.01 * n) + 1)
        assert c.cut_point in values[lo:hi]
    assert [c.cut_point for c in cuts] == sorted(c.cut_point for c in cuts)


def test_row_capped_files(spark, sf001):
    out = jobs.stored_lines_row_capped(spark, sf001)
    assert out.count() == read_source(spark, sf001, "purchase_lines").count()
    for f in out.inputFiles():
        assert pq.ParquetFile(f.replace("file:", "")).metadata.num_rows <= 50_000


def test_repartition_by_month_groups_months(spark, sf001):
    out = jobs.repartitioned_by_month(spark, sf001)
    assert out.rdd.getNumPartitions() == 16
    placed = out.select("order_month", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("order_month").count().where("count > 1").count() == 0


def test_gold_is_partitioned_by_date_with_a_null_folder(spark, sf001):
    out = jobs.gold_initial_write(spark, sf001)
    files = [f.replace("file:", "") for f in out.inputFiles()]
    assert all("/order_date=" in f for f in files)
    assert any("order_date=__HIVE_DEFAULT_PARTITION__" in f for f in files)
    root = files[0].split("/order_date=")[0]
    assert len(glob.glob(f"{root}/order_date=*")) == out.select("order_date").distinct().count()


def test_stopped_run_resumes_without_redoing_finished_steps(spark, data_root, folder):
    import datetime as dt

    import pytest

    from strata.operators.revenue import daily_state_revenue
    from strata.plans import gold
    from strata.plans.run import run_all
    from tests.helpers import spark_rows

    sf = f"{data_root}/sf0.001"
    now = dt.datetime(2024, 1, 7)
    run = f"{folder}/run"
    with pytest.raises(Exception):
        run_all(spark, sf, run, now, inventory_table="no_such_table")
    layers = sorted(glob.glob(f"{run}/bronze/**/*.parquet", recursive=True)
                    + glob.glob(f"{run}/silver/**/*.parquet", recursive=True)
                    + glob.glob(f"{run}/gold_job/**/*.parquet", recursive=True))
    assert layers
    path = run_all(spark, sf, run, now)
    again = sorted(glob.glob(f"{run}/bronze/**/*.parquet", recursive=True)
                   + glob.glob(f"{run}/silver/**/*.parquet", recursive=True)
                   + glob.glob(f"{run}/gold_job/**/*.parquet", recursive=True))
    assert again == layers
    raw = [read_source(spark, sf, n) for n in ("purchases", "shoppers", "payments")]
    assert spark_rows(gold.read_gold(spark, path)) == spark_rows(daily_state_revenue(*raw))
    assert glob.glob(f"{run}/expired_files/*.parquet")
