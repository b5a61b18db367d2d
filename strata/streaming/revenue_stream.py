"""Gold daily state revenue kept current as order and payment files land.

The stream holds no rows in state. Each micro-batch adds its orders and
payments to stored tables and then recomputes, from those tables, every
purchase date that its rows touch. So gold equals a full build over all rows
landed so far after every batch, however late a payment or a re-sent order is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.columns import MONTH_KEY, add_month_key
from strata.operators.merge import is_done, mark_done, upsert_by_key
from strata.operators.revenue import GOLD_KEYS, ORDER_TIME, customer_states, daily_state_revenue
from strata.plans.gold import STATES, dates_changed_by, revenue_of_dates
from strata.sources.readers import read_path
from strata.sources.schemas import GOLD, columns
from strata.sources.workspace import fresh_folder
from strata.sources.writers import GOLD_ROWS_PER_FILE, write_path
from strata.streaming.trigger import start

# What is kept of the landed rows, with the micro-batch that brought them. Orders lie in folders
# by purchase month, so that a batch reads only the months of the dates that it recomputes.
LANDED = {
    "orders": columns(f"order_id string, customer_id string, {ORDER_TIME} string, {MONTH_KEY} string, batch bigint"),
    "payments": columns("order_id string, payment_value double, batch bigint"),
}


def _landing(spark: SparkSession, kind: str, folder: str, schema: StructType, max_files: int) -> DataFrame:
    """Files that land in ``folder``, as rows of one shape for both kinds."""
    files = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    names = ["order_id", "customer_id", ORDER_TIME, "payment_value"]
    kept = [F.col(n) if n in LANDED[kind].fieldNames() else F.lit(None).alias(n) for n in names]
    return files.select(F.lit(kind).alias("kind"), *kept)


def keep_gold_current(
    spark: SparkSession,
    orders_landing: str,
    orders_schema: StructType,
    payments_landing: str,
    payments_schema: StructType,
    customers: DataFrame,
    gold_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 8,
    trigger_interval: str | None = None,
) -> StreamingQuery | None:
    """Bring stored gold up to date with every order and payment file that lands.

    ``customers`` is read whole once per run into a state lookup. The landed
    rows are kept beside gold, in ``<gold_path>_landed``, by micro-batch. A
    stopped run started again with the same ``checkpoint`` and ``gold_path``
    neither loses nor double-counts rows: a repeated batch replaces what it
    stored before, and its upsert is staged under its batch id. Without
    ``trigger_interval`` the run stops once everything landed so far is in;
    with one it keeps running. Read the result with ``plans.gold.read_gold``.
    """
    states_path = f"{fresh_folder(spark, 'customer_states')}/states"
    write_path(customer_states(customers), states_path)
    states = read_path(spark, states_path, STATES)
    rows = _landing(spark, "orders", orders_landing, orders_schema, max_files_per_trigger).unionByName(
        _landing(spark, "payments", payments_landing, payments_schema, max_files_per_trigger)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        stage = f"{gold_path}_stage/batch-{batch_id:09d}"
        if is_done(spark, f"{stage}/_done"):
            return
        batch.persist()
        landed = {}
        for kind, schema in LANDED.items():
            path = f"{gold_path}_landed/{kind}"
            new = batch.where(F.col("kind") == kind).withColumn("batch", F.lit(batch_id).cast("long"))
            if kind == "orders":
                new = add_month_key(new, ORDER_TIME)
            folders = [c for c in (MONTH_KEY, "batch") if c in new.columns]
            write_path(new.select(*schema.fieldNames()), path, folders, dynamic=True)
            landed[kind] = read_path(spark, path, schema)
        batch.unpersist()
        orders, payments = landed["orders"], landed["payments"]

        def recompute(current: DataFrame | None) -> DataFrame:
            if current is None:
                return daily_state_revenue(orders, None, payments, states=states)
            dates = dates_changed_by(orders, payments, F.col("batch") == batch_id)
            return revenue_of_dates(orders, None, payments, dates, states)

        # A gold date holds at most one row per state, so each date is written whole.
        upsert_by_key(
            spark, gold_path, recompute, GOLD_KEYS, "order_date", GOLD, stage,
            GOLD_ROWS_PER_FILE, layout="cluster", whole_partitions=True,
        )
        mark_done(spark, f"{stage}/_done")

    return start(rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger_interval)
