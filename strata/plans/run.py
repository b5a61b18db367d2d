"""The whole medallion run: raw to bronze to silver to gold, then upkeep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.operators.merge import is_done, mark_done
from strata.operators.revenue import daily_state_revenue
from strata.operators.upkeep import RETENTION_HOURS, expired_files
from strata.plans import bronze, gold, silver
from strata.plans.specs import MARKETPLACE, TableSpec
from strata.sources.readers import read_extract, read_source
from strata.sources.writers import write_path


def land_and_curate(
    spark: SparkSession, read: Callable[[str], DataFrame], folder: str, specs: Sequence[TableSpec] = MARKETPLACE
) -> str:
    """Land every table that ``read`` gives in ``folder/bronze``, curate bronze into ``folder/silver``; returns the latter.

    Finished steps are skipped when a stopped run is started again with the same folder.
    """
    bronze_root, silver_root = f"{folder}/bronze", f"{folder}/silver"
    if not is_done(spark, f"{folder}/_bronze"):
        bronze.ingest(spark, {s.name: read(s.name) for s in specs}, bronze_root, specs)
        mark_done(spark, f"{folder}/_bronze")
    if not is_done(spark, f"{folder}/_silver"):
        landed = {s.name: bronze.read_bronze(spark, s, f"{bronze_root}/{s.name}") for s in specs}
        silver.curate_all(spark, landed, silver_root, specs).collect()
        mark_done(spark, f"{folder}/_silver")
    return silver_root


def build_from_csv(spark: SparkSession, source_dir: str, folder: str) -> str:
    """Headed CSV extracts to bronze, silver and stored gold, all below ``folder``; returns gold's path."""
    silver_root = land_and_curate(spark, lambda name: read_extract(spark, source_dir, name), folder)
    orders, customers, payments = (
        spark.read.parquet(f"{silver_root}/{name}_clean") for name in ("purchases", "shoppers", "payments")
    )
    gold.write_gold(daily_state_revenue(orders, customers, payments), f"{folder}/gold")
    return f"{folder}/gold"


def run_all(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    now: dt.datetime,
    inventory_table: str = "gold_files",
    specs: Sequence[TableSpec] = MARKETPLACE,
    retention_hours: int = RETENTION_HOURS,
) -> str:
    """Run every layer into ``folder`` and return the final gold table's path.

    Steps: land the raw tables in ``folder/bronze``; curate bronze into
    ``folder/silver`` (stored by name and path); build, refresh and cluster
    gold from the curated orders, customers and payments; report the files
    of the inventory table retired longer than the retention at ``now`` to
    ``folder/expired_files``. Each step records completion, so starting the
    run again with the same folder after a stop skips finished steps and
    reaches the same stored tables as one uninterrupted run.
    """
    silver_root = land_and_curate(spark, lambda name: read_source(spark, source_dir, name), folder, specs)

    def curated(name: str):
        return spark.read.parquet(f"{silver_root}/{name}_clean")

    gold_path = gold.publish(
        spark, curated("purchases"), curated("shoppers"), curated("payments"), f"{folder}/gold_job"
    )
    if not is_done(spark, f"{folder}/_expired"):
        inventory = read_source(spark, source_dir, inventory_table)
        write_path(expired_files(inventory, now, retention_hours), f"{folder}/expired_files")
        mark_done(spark, f"{folder}/_expired")
    return gold_path
