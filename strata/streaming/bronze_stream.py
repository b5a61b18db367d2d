"""Continuous landing of raw orders into the month-partitioned bronze table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.operators.columns import add_month_key
from strata.streaming.trigger import start


def land_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    bronze_path: str,
    checkpoint: str,
    time_col: str = "order_purchase_timestamp",
    month_col: str = "order_month",
    max_files_per_trigger: int = 8,
    trigger_interval: str | None = None,
) -> StreamingQuery | None:
    """Append every file that lands in ``landing_dir`` to bronze.

    The stream reads Parquet files with the declared ``schema`` (a file that
    does not fit fails the query), adds the purchase month and appends to a
    Parquet table partitioned by month. The file sink commits each batch in
    its own log and the checkpoint records progress, so a stopped run started
    again with the same ``checkpoint`` neither loses nor repeats rows.
    Readers see only committed batches. Without ``trigger_interval`` the run
    stops once everything landed so far is in; with one it keeps running.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
    writer = (
        add_month_key(stream, time_col, month_col)
        .writeStream.format("parquet")
        .partitionBy(month_col)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger_interval, bronze_path)
