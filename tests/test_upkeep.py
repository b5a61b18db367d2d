"""Compaction, Z-order clustering, cut points and file expiry."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata import jobs
from strata.operators.upkeep import compact, cut_points, expired_files, file_layout, text_cut_points, zorder, zorder_plan
from strata.sources.readers import read_path
from strata.sources.schemas import GOLD, GOLD_FILES
from strata.sources.writers import write_path
from tests.helpers import spark_rows


def sample_gold(spark, n=400):
    return spark.range(n).select(
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 5).cast("int")).alias("order_date"),
        F.concat(F.lit("S"), (F.col("id") % 17).cast("string")).alias("customer_state"),
        (F.col("id") * 1.5).alias("daily_revenue"),
    )


def files_in(path):
    return glob.glob(f"{path}/**/*.parquet", recursive=True)


def test_compact_keeps_rows_and_leaves_one_file_per_date(spark, folder):
    df = sample_gold(spark)
    write_path(df.repartition(8), f"{folder}/small", ["order_date"], max_rows_per_file=3, layout="keep")
    before = read_path(spark, f"{folder}/small", GOLD)
    compact(before, f"{folder}/big", "order_date", 50_000)
    after = read_path(spark, f"{folder}/big", GOLD)
    assert spark_rows(after) == spark_rows(df)
    assert len(files_in(f"{folder}/big")) == 5 < len(files_in(f"{folder}/small"))


def test_zorder_keeps_rows_and_narrows_file_ranges(spark, folder):
    df = sample_gold(spark, 2000)
    write_path(df, f"{folder}/gold", ["order_date"], layout="cluster")
    zorder(read_path(spark, f"{folder}/gold", GOLD), f"{folder}/z", "order_date",
           ["customer_state", "daily_revenue"], max_rows_per_file=40)
    after = read_path(spark, f"{folder}/z", GOLD)
    assert spark_rows(after) == spark_rows(df)
    write_path(df.repartition(50), f"{folder}/plain", ["order_date"], max_rows_per_file=40, layout="keep")
    assert mean_width(f"{folder}/z") < 0.5 * mean_width(f"{folder}/plain")


def mean_width(path):
    """Mean revenue range of the files under ``path``, from Parquet statistics."""
    widths = []
    for f in files_in(path):
        stats = pq.ParquetFile(f).metadata.row_group(0).column(1).statistics
        widths.append(stats.max - stats.min)
    return sum(widths) / len(widths)


def test_cut_points_rank_law(spark):
    df = spark.range(10_000).select((F.col("id") * 7 % 10_000).cast("double").alias("v"))
    cuts = cut_points(df, "v", 16)
    assert len(cuts) == 15 and cuts == sorted(cuts)
    for b, c in enumerate(cuts, start=1):
        assert abs((c + 1) - b * 10_000 / 16) <= 0.01 * 10_000


def test_cut_points_of_nothing(spark):
    assert cut_points(spark.range(0).selectExpr("CAST(id AS DOUBLE) AS v"), "v") == []


def test_text_cut_points_tell_apart_long_common_prefixes(spark):
    df = spark.range(1600).select(F.format_string("warehouse/region/%05d", "id").alias("v"))
    cuts = text_cut_points(df.repartition(7), "v")
    assert cuts == [f"warehouse/region/{b * 100 - 1:05d}" for b in range(1, 16)]
    z, rows = zorder_plan(df, ["v"])
    assert rows == 1600
    assert [r["count"] for r in df.groupBy(z.alias("z")).count().orderBy("z").collect()] == [100] * 16


def test_text_cut_points_of_few_values(spark):
    df = spark.createDataFrame([("b",)] * 97 + [("a",), ("é",), (None,)], "v string")
    assert text_cut_points(df, "v") == ["b"]
    assert text_cut_points(df.where("v IS NULL"), "v") == []


def test_expiry_boundary_and_live_files(spark):
    now = dt.datetime(2024, 1, 7)
    rows = [
        ("a", dt.date(2023, 1, 1), 1, 1, now - dt.timedelta(days=400), now - dt.timedelta(hours=167)),
        ("b", dt.date(2023, 1, 1), 1, 1, now - dt.timedelta(days=400), now - dt.timedelta(hours=168)),
        ("c", dt.date(2023, 1, 1), 1, 1, now - dt.timedelta(days=400), now - dt.timedelta(hours=169)),
        ("d", dt.date(2020, 1, 1), 1, 1, now - dt.timedelta(days=900), None),
    ]
    inv = spark.createDataFrame(rows, GOLD_FILES)
    got = [r.path for r in expired_files(inv, now).collect()]
    assert got == ["c"]


def listed_layout(path):
    """(files, rows, bytes, smallest, largest) per partition folder (date text or
    None), from the file system."""
    sizes, rows = {}, Counter()
    for f in files_in(path):
        value = os.path.basename(os.path.dirname(f)).split("=", 1)[1]
        value = None if value == "__HIVE_DEFAULT_PARTITION__" else value
        sizes.setdefault(value, []).append(os.path.getsize(f))
        rows[value] += pq.ParquetFile(f).metadata.num_rows
    return {v: (len(s), rows[v], sum(s), min(s), max(s)) for v, s in sizes.items()}


def test_file_layout_matches_the_files_on_disk(spark, folder):
    df = sample_gold(spark, 300).unionByName(
        spark.createDataFrame([(None, "SP", 1.0), (None, None, None)], GOLD)
    )
    write_path(df.repartition(6), f"{folder}/g", ["order_date"], max_rows_per_file=7, layout="keep")
    got = {
        (r.order_date.isoformat() if r.order_date else None): (
            r.files, r.rows, r.bytes, r.smallest_file_bytes, r.largest_file_bytes
        )
        for r in file_layout(read_path(spark, f"{folder}/g", GOLD), "order_date").collect()
    }
    assert got == listed_layout(f"{folder}/g")
    assert got[None][1] == 2


def test_gold_file_layout_keeps_rows_per_date(spark, data_root):
    report = jobs.gold_file_layout(spark, f"{data_root}/sf0.001").collect()
    gold = jobs.daily_revenue(spark, f"{data_root}/sf0.001")
    want = Counter(r.order_date for r in gold.select("order_date").collect())
    for layout in ("stored", "clustered"):
        rows = {r.order_date: r.rows for r in report if r.layout == layout}
        assert rows == dict(want)
    stored = [r for r in report if r.layout == "stored"]
    assert all(r.files == 1 for r in stored)
    assert all(r.smallest_file_bytes <= r.largest_file_bytes <= r.bytes for r in report)


def test_compact_spreads_a_hot_date_over_tasks(spark, folder):
    hot = spark.range(1000).select(
        F.lit("2021-02-01").cast("date").alias("order_date"),
        F.concat(F.lit("S"), F.col("id").cast("string")).alias("customer_state"),
        F.col("id").cast("double").alias("daily_revenue"),
    )
    df = sample_gold(spark, 50).unionByName(hot).unionByName(
        spark.createDataFrame([(None, "SP", 1.0), (None, "RJ", None)], GOLD)
    )
    write_path(df.repartition(7), f"{folder}/small", ["order_date"], max_rows_per_file=2, layout="keep")
    compact(read_path(spark, f"{folder}/small", GOLD), f"{folder}/big", "order_date", 100)
    assert spark_rows(read_path(spark, f"{folder}/big", GOLD)) == spark_rows(df)
    layout = listed_layout(f"{folder}/big")
    for value, (files, rows, _, _, _) in layout.items():
        if value != "2021-02-01":
            assert files == 1
    hot_files = files_in(f"{folder}/big/order_date=2021-02-01")
    assert all(pq.ParquetFile(f).metadata.num_rows <= 100 for f in hot_files)
    tasks = {os.path.basename(f).split("-")[1] for f in hot_files}
    assert len(tasks) >= 5
