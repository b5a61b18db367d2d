"""Sinks and scans: overwrite, partitions, row caps, catalog tables and CSV."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.sources.readers import read_csv, read_path, read_table
from strata.sources.schemas import columns
from strata.sources.writers import write_csv, write_path, write_table


def data_files(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_overwrite_replaces_all_files(spark, folder):
    path = f"{folder}/t"
    write_path(spark.range(10).repartition(3), path)
    first = set(data_files(path))
    write_path(spark.range(5), path)
    assert not first & set(data_files(path))
    assert read_path(spark, path).count() == 5


def test_writing_into_a_path_the_job_reads_is_refused(spark, folder):
    path = f"{folder}/t"
    write_path(spark.range(10), path)
    with pytest.raises(ValueError):
        write_path(read_path(spark, path).where("id > 3"), path)
    assert read_path(spark, path).count() == 10


def test_row_cap_splits_files(spark, folder):
    path = f"{folder}/t"
    write_path(spark.range(0, 25, 1, 1), path, max_rows_per_file=10)
    counts = sorted(pq.ParquetFile(f).metadata.num_rows for f in data_files(path))
    assert counts == [5, 10, 10]


def test_partition_folders_include_null(spark, folder):
    path = f"{folder}/t"
    df = spark.createDataFrame([("a", "2021-01"), ("b", None), ("c", "2021-01")], "v string, m string")
    write_path(df, path, ["m"])
    dirs = sorted(os.path.basename(d) for d in glob.glob(f"{path}/m=*"))
    assert dirs == ["m=2021-01", "m=__HIVE_DEFAULT_PARTITION__"]
    back = read_path(spark, path, columns("v string, m string"))
    assert back.columns == ["v", "m"]
    assert sorted((r.v, r.m) for r in back.collect()) == [("a", "2021-01"), ("b", None), ("c", "2021-01")]


def test_cluster_layout_writes_one_file_per_value(spark, folder):
    path = f"{folder}/t"
    df = spark.range(200).select((F.col("id") % 7).alias("k"), "id").repartition(5)
    write_path(df, path, ["k"], layout="cluster")
    for d in glob.glob(f"{path}/k=*"):
        assert len(data_files(d)) == 1


def test_catalog_table_name_and_path_agree(spark, folder):
    path = f"{folder}/named"
    write_table(spark, spark.range(7), "strata_test_named", path)
    assert read_table(spark, "strata_test_named").count() == 7
    assert read_path(spark, path).count() == 7
    write_table(spark, spark.range(3), "strata_test_named", path)
    assert read_table(spark, "strata_test_named").count() == 3


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_keeps_values(spark, folder, multiline):
    # Made-up customer rows with awkward text, for the round trip only.
    rows = [
        ("c1", "u1", "01001", "  são paulo ", "SP"),
        ("c2", "u2", "00020", 'a, "quoted"\tcity', "rj"),
        ("c3", "u3", "99999", None, None),
        ("c4", "u4", "12345", "", " "),
        ("c5", "u5", "\\N", "N", "\\N"),
    ]
    schema = columns(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    )
    rows += [("c6", "u6", "1", "two\nlines", "x")] if multiline else []
    df = spark.createDataFrame(rows, schema)
    path = f"{folder}/csv"
    write_csv(df, path)
    back = read_csv(spark, path, schema, multiline=multiline)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
    assert back.columns == schema.fieldNames()


def test_silver_orders_from_bronze_keep_month_folders(spark, folder):
    from strata.plans import bronze, silver
    from strata.plans.specs import SPECS
    from strata.sources.schemas import PURCHASES

    spec = SPECS["purchases"]
    # Made-up orders: one malformed purchase time lands in the NULL month.
    rows = [
        ("o1", "c1", " Delivered", "2021-01-10 10:00:00", None, None, None, "2021-01-20 00:00:00", None),
        ("o2", "c2", "shipped", "2021-02-11 00:00:00", None, None, None, "2021-02-20 00:00:00", None),
        ("o3", "c2", "shipped", "2021-2-11 00:00:00", None, None, None, "2021-02-20 00:00:00", None),
    ]
    raw = spark.createDataFrame(rows, PURCHASES).withColumn("loaded_at", F.lit("2021-03-01 00:00:00").cast("timestamp_ntz"))
    bronze.land(raw, spec, f"{folder}/bronze")
    stored = silver.store(spark, bronze.read_bronze(spark, spec, f"{folder}/bronze"), spec, f"{folder}/silver")
    months = sorted(os.path.basename(p) for p in glob.glob(f"{folder}/silver/purchases_clean/order_month=*"))
    assert months == ["order_month=2021-01", "order_month=2021-02", "order_month=__HIVE_DEFAULT_PARTITION__"]
    got = {r.order_id: (r.order_status, r.order_month) for r in stored.collect()}
    assert got == {"o1": ("delivered", "2021-01"), "o2": ("shipped", "2021-02"), "o3": ("shipped", None)}
    plain = silver.store(spark, raw, spec, f"{folder}/silver_raw")
    assert "order_month" not in plain.columns


@pytest.mark.parametrize("form", ["{0}", "file:{0}", "file://{0}/", "relative"])
def test_overwriting_an_input_is_refused_in_every_spelling(spark, folder, form):
    path = f"{folder}/with space"
    spark.range(5).write.parquet(path)
    named = os.path.relpath(path) if form == "relative" else form.format(path)
    with pytest.raises(ValueError, match="refusing"):
        write_path(spark.read.parquet(path), named)
    with pytest.raises(ValueError, match="refusing"):
        write_path(spark.read.parquet(named), path)
    assert spark.read.parquet(path).count() == 5
