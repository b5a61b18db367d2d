"""Running payment count and total per order, kept from the payment stream.

A streaming aggregation keeps each order's running count and sum in Spark's
checkpointed state store. The stored totals are merge-on-read, so a
micro-batch writes only what it changed, however large the table has grown:

* ``updates``, partitioned by ``batch``: the new running totals of the orders
  that batch N touched, one row per order, as the aggregation emits them in
  update mode;
* ``snapshots``, partitioned by ``upto``: every order's latest totals as of
  batch N, folded from the previous snapshot and the later updates every
  ``fold_every`` batches;
* ``_snapshots``: one row per finished snapshot.

A reader takes the newest finished snapshot and only the update partitions
after it (partition pruning), and keeps per order the row of the latest batch.
A batch replayed after a stop rewrites its own partition with the same rows,
so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.merge import try_read
from strata.sources.schemas import columns
from strata.sources.writers import write_path
from strata.streaming.trigger import start

# Batches between two snapshots of all totals.
DEFAULT_FOLD_EVERY = 50

TOTALS = columns("order_id string, payment_count bigint, payment_total double")
UPDATES = columns("order_id string, payment_count bigint, payment_total double, batch bigint")
SNAPSHOTS = columns("order_id string, payment_count bigint, payment_total double, batch bigint, upto bigint")
FOLDS = columns("upto bigint")


def _latest(rows: DataFrame) -> DataFrame:
    """Per order, the totals of its latest batch (one row per order and batch).

    Both picks are fixed-width, so Spark aggregates them by hash with a
    map-side partial step.
    """
    return rows.groupBy("order_id").agg(
        F.max_by("payment_count", "batch").alias("payment_count"),
        F.max_by("payment_total", "batch").alias("payment_total"),
    )


def _newest_fold(spark: SparkSession, totals_path: str, upto: int | None = None) -> int | None:
    """Batch of the newest finished snapshot (at or before ``upto``), or None."""
    folds = try_read(spark, f"{totals_path}/_snapshots", FOLDS)
    if folds is None:
        return None
    if upto is not None:
        folds = folds.where(F.col("upto") <= upto)
    return folds.agg(F.max("upto")).first()[0]


def _current_rows(spark: SparkSession, totals_path: str, upto: int | None = None) -> DataFrame | None:
    """Rows of the newest snapshot and of the update batches after it (up to ``upto``)."""
    fold = _newest_fold(spark, totals_path, upto)
    updates = try_read(spark, f"{totals_path}/updates", UPDATES)
    parts = []
    if updates is not None:
        if fold is not None:
            updates = updates.where(F.col("batch") > fold)
        if upto is not None:
            updates = updates.where(F.col("batch") <= upto)
        parts.append(updates)
    if fold is not None:
        snap = try_read(spark, f"{totals_path}/snapshots", SNAPSHOTS)
        parts.append(snap.where(F.col("upto") == fold).drop("upto"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_totals(spark: SparkSession, totals_path: str, upto: int) -> None:
    """Write every order's latest totals as of batch ``upto`` as a snapshot.

    Later readers start from it and skip all earlier update partitions. A
    fold already finished for ``upto`` is not repeated; one stopped before
    its finishing row is written again from the same inputs.
    """
    if _newest_fold(spark, totals_path, upto) == upto:
        return
    rows = _current_rows(spark, totals_path, upto)
    if rows is None:
        return
    snap = _latest(rows).select(
        *TOTALS.fieldNames(), F.lit(upto).cast("long").alias("batch"), F.lit(upto).cast("long").alias("upto")
    )
    write_path(snap, f"{totals_path}/snapshots", ["upto"], dynamic=True, layout="rebalance")
    spark.createDataFrame([(upto,)], FOLDS).write.mode("append").parquet(f"{totals_path}/_snapshots")


def keep_payment_totals(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    totals_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 8,
    trigger_interval: str | None = None,
    fold_every: int = DEFAULT_FOLD_EVERY,
) -> StreamingQuery | None:
    """Fold every payment file that lands into the stored totals.

    In update mode every batch emits the new totals of the orders it touched;
    they are written as that batch's partition of the update log (a dynamic
    partition overwrite, so a replayed batch replaces its own rows), and
    every ``fold_every`` batches the log is folded into a snapshot. Without
    ``trigger_interval`` the run stops once everything landed so far is in.
    """
    if fold_every < 1:
        raise ValueError("fold_every must be positive")
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
    totals = stream.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").alias("payment_total"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*TOTALS.fieldNames(), F.lit(batch_id).cast("long").alias("batch"))
        write_path(rows, f"{totals_path}/updates", ["batch"], dynamic=True, layout="keep")
        if batch_id % fold_every == fold_every - 1:
            fold_totals(spark, totals_path, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return start(writer, trigger_interval)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """(order_id, payment_count, payment_total), the latest totals per order."""
    rows = _current_rows(spark, totals_path)
    if rows is None:
        return spark.createDataFrame([], TOTALS)
    return _latest(rows).select(*TOTALS.fieldNames())
