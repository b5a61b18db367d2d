"""Silver: deduplicate where specified, then standardise text, and store by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import TEXT_RULES, check_rules
from strata.operators.cleaning import dedup_by_key, standardize_text
from strata.operators.columns import MONTH_KEY, add_month_key
from strata.operators.merge import try_read
from strata.plans.specs import MARKETPLACE, TableSpec
from strata.sources.readers import qualified, read_table
from strata.sources.writers import SILVER_ROWS_PER_FILE, write_path, write_table

#: Folder column naming the batch that added a row.
BATCH_KEY = "landed_batch"


def curate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Dedup on the spec's keys, then apply its text rules.

    The row with the smallest cleaned ``prefer_present`` values survives, and a
    missing value comes last: a customer listed with several states keeps the
    one that the gold revenue lookup over the raw rows takes.
    """
    prefer = [TEXT_RULES["upper"](F.col(c)).asc_nulls_last() for c in spec.prefer_present] or None
    return standardize_text(dedup_by_key(df, spec.dedup_keys, prefer), spec.text_rules)


def store(spark: SparkSession, df: DataFrame, spec: TableSpec, silver_root: str) -> DataFrame:
    """Curate ``df`` and store it as catalog table ``<name>_clean`` at
    ``silver_root/<name>_clean``; returns the stored table read by name.

    A table landed by month (its spec names a month column and ``df`` still
    carries bronze's ``order_month``) keeps one folder per month in silver,
    so jobs reading recent orders skip the folders of earlier months.
    """
    by_month = [MONTH_KEY] if spec.month_of and MONTH_KEY in df.columns else []
    write_table(
        spark,
        curate(df, spec),
        spec.silver_name,
        f"{silver_root}/{spec.silver_name}",
        SILVER_ROWS_PER_FILE,
        by_month,
    )
    return read_table(spark, spec.silver_name)


def add_batch(spark: SparkSession, df: DataFrame, spec: TableSpec, silver_root: str, batch: str) -> DataFrame:
    """Curate newly landed rows and add them to the stored table ``<name>_clean``; returns it, read by name.

    Every batch has folders of its own (within the purchase months of a table that has them), so
    adding a batch again replaces it instead of doubling its rows. The first batch makes the
    table. Tables that keep one row per key cannot be added to.
    """
    if spec.dedup_keys:
        raise ValueError(f"{spec.name} keeps one row per key, so its rows cannot just be added")
    if spec.month_of and MONTH_KEY not in df.columns:
        df = add_month_key(df, spec.month_of, MONTH_KEY)
    rows = curate(df, spec).withColumn(BATCH_KEY, F.lit(batch))
    folders = [*([MONTH_KEY] if spec.month_of else []), BATCH_KEY]
    path, name = f"{silver_root}/{spec.silver_name}", qualified(spark, spec.silver_name)
    if try_read(spark, path) is None:
        write_table(spark, rows, name, path, SILVER_ROWS_PER_FILE, folders)
    else:
        write_path(rows, path, folders, SILVER_ROWS_PER_FILE, dynamic=True)
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
    return read_table(spark, name)


def curate_all(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    silver_root: str,
    specs: Sequence[TableSpec] = MARKETPLACE,
    concurrent_writes: int = 4,
) -> DataFrame:
    """Curate and store every table of ``specs``.

    All text rules are checked before the first write; up to
    ``concurrent_writes`` tables are then written at once. Returns
    (table_name, rows_in, rows_out).
    """
    for spec in specs:
        check_rules(spec.text_rules)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        futures = {
            spec.name: pool.submit(store, spark, sources[spec.name], spec, silver_root) for spec in specs
        }
        stored_tables = {name: f.result() for name, f in futures.items()}
    reports = []
    for spec in specs:
        src = sources[spec.name]
        stored = stored_tables[spec.name]
        name = F.lit(spec.name).alias("table_name")
        rows_in = src.agg(name, F.count(F.lit(1)).alias("rows_in"))
        rows_out = stored.agg(name, F.count(F.lit(1)).alias("rows_out"))
        reports.append(rows_in.join(rows_out, ["table_name"]))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
