"""Table upkeep as plain Spark jobs: compaction, Z-order clustering and file expiry.

Rewrites always go to a new location chosen by the caller, so the original
table stays untouched until the rewrite has completed.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.time import wallclock_literal
from strata.operators.joins import broadcast_if_small
from strata.operators.merge import null_safe_match
from strata.sources.writers import write_path

# Retention of retired files before they may be deleted, as the pipeline fixes it.
RETENTION_HOURS = 168

# Z-order range buckets per column: 16 buckets, bounded by 15 cut points.
ZORDER_BUCKETS = 16


def compact(df: DataFrame, path: str, partition_col: str, max_rows_per_file: int) -> None:
    """Rewrite ``df`` to ``path`` with one file per partition value, split only
    where a value holds more than ``max_rows_per_file`` rows.

    Rows are counted per partition value once (one row per folder, stored
    through the session's checkpoint folder and broadcast behind a size
    check). A value with n rows gets ceil(n / ``max_rows_per_file``) slots,
    and each row a slot by a hash of the whole row; the rows are then
    hash-partitioned on (value, slot), which never splits a slot between
    tasks and needs no sampling pass. An ordinary value is written whole by
    one task, into one file; a hot value holding much of the table has its
    slots spread over many tasks, which write it in parallel.
    """
    if max_rows_per_file < 1:
        raise ValueError("max_rows_per_file must be positive")
    cap = F.lit(max_rows_per_file)
    counts = (
        df.groupBy(partition_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_slots", F.ceil(F.col("_n") / cap).cast("long"))
        .checkpoint()
    )
    totals = counts.agg(F.sum("_n").alias("rows"), F.sum("_slots").alias("slots")).first()
    if not totals["rows"]:
        write_path(df, path, [partition_col], max_rows_per_file, layout="keep")
        return
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(totals["slots"], max(width, math.ceil(totals["rows"] / max_rows_per_file)))
    lookup, _ = broadcast_if_small(counts.select(partition_col, "_slots"))
    rows, per_value, cond = null_safe_match(df, lookup, [partition_col])
    row_hash = F.xxhash64(*[F.col(f"l.`{c}`") for c in df.columns])
    slotted = rows.join(per_value, cond, "inner").select(
        *[F.col(f"l.`{c}`") for c in df.columns],
        F.pmod(row_hash, F.col("r._slots")).alias("_slot"),
    )
    placed = slotted.repartition(max(1, tasks), partition_col, "_slot").drop("_slot")
    write_path(placed, path, [partition_col], max_rows_per_file, layout="keep")


def cut_points(df: DataFrame, column: str, buckets: int = ZORDER_BUCKETS, accuracy: int = 10_000) -> list:
    """``buckets - 1`` approximate quantile cut points of ``column``'s non-NULL values.

    ``percentile_approx`` merges fixed-size sketches, so no task sees all
    values; rank error is at most ``1 / accuracy`` of the count. Empty input
    gives an empty list.
    """
    probs = [b / buckets for b in range(1, buckets)]
    row = df.agg(F.percentile_approx(column, probs, accuracy).alias("q")).first()
    return list(row["q"] or [])


def text_cut_points(df: DataFrame, column: str, buckets: int = ZORDER_BUCKETS) -> list[str]:
    """At most ``buckets - 1`` cut points that part a text column's non-NULL values into equal shares.

    Whole strings are compared, however long a prefix they share. Rows are counted per value, the values
    range-partitioned, and a running count within each partition finds those that cross the bound of a share;
    a value that crosses several bounds is listed once. Only one total per partition and the cut points reach the driver.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
        .repartitionByRange("value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    totals = counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    rows = sum(t["n"] for t in totals)
    if not rows:
        return []
    starts = zip([t["part"] for t in totals], accumulate((t["n"] for t in totals), initial=0))
    before = df.sparkSession.createDataFrame(list(starts), "part int, before long")
    running = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    passed = F.least(F.floor(F.col("upto") * buckets / rows), F.lit(buckets - 1))
    cuts = (
        counts.join(F.broadcast(before), "part")
        .withColumn("upto", running)
        .where(passed > F.floor((F.col("upto") - F.col("n")) * buckets / rows))
    )
    return sorted((r["value"] for r in cuts.select("value").collect()), key=str.encode)


def _orderable(df: DataFrame, column: str) -> Column:
    """``column`` in a type whose quantiles Spark can take, in the same order."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    return c.cast("int") if isinstance(dtype, T.BooleanType) else c


def _bucket_bits(key: Column, cuts: list, bits: int, slot: int, width: int) -> Column:
    """The range bucket of ``key`` among ``cuts`` (NULL first, as bucket 0),
    its ``bits`` low bits spread to positions ``slot``, ``slot + width``, ..."""
    below = sum(((F.lit(v) < key).cast("int") for v in cuts), F.lit(0))
    bucket = F.coalesce(below, F.lit(0)).cast("long")
    z: Column = F.lit(0).cast("long")
    for b in range(bits):
        z = z + F.shiftleft(F.getbit(bucket, F.lit(b)).cast("long"), b * width + slot)
    return z


def zorder_plan(
    df: DataFrame, columns: Sequence[str], buckets: int = ZORDER_BUCKETS, accuracy: int = 10_000
) -> tuple[Column, int]:
    """The interleaved Z-value of ``columns`` as one bigint, and the row count.

    Each column maps to a bucket 0 to ``buckets - 1`` by counting the
    quantile cut points below its value (NULL sorts first, as bucket 0);
    bits are then interleaved so rows close in every column get close values.
    The row count and the approximate cut points of all numbers and times come
    from one aggregation over ``df``; each text column takes one of its own.
    """
    bits = max(1, math.ceil(math.log2(buckets)))
    probs = [b / buckets for b in range(1, buckets)]
    texts = [isinstance(df.schema[name].dataType, T.StringType) for name in columns]
    keys = [_orderable(df, name) for name in columns]
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.percentile_approx(k, probs, accuracy).alias(f"_q{i}") for i, k in enumerate(keys) if not texts[i]],
    ).first()
    z: Column = F.lit(0).cast("long")
    for i, (name, key) in enumerate(zip(columns, keys)):
        cuts = text_cut_points(df, name, buckets) if texts[i] else row[f"_q{i}"] or []
        z = z + _bucket_bits(key, cuts, bits, i, len(columns))
    return z, int(row["_rows"])


def zorder(
    df: DataFrame,
    path: str,
    partition_col: str,
    columns: Sequence[str],
    max_rows_per_file: int,
    buckets: int = ZORDER_BUCKETS,
) -> None:
    """Rewrite ``df`` to ``path`` clustered on ``columns`` jointly, keeping
    its partitioning by ``partition_col``.

    Rows are range-partitioned on (partition value, Z-value) and sorted
    within each task, so every file holds a narrow Z range: files of one
    partition overlap little in any of ``columns`` and scans can skip them by
    Parquet min/max statistics. Large partitions spread over many tasks, and
    at least the session's shuffle width of tasks share the writing. The cut
    points and the row count take one pass over ``df`` before the rewrite, and
    one more per text column.
    """
    z, rows = zorder_plan(df, columns, buckets)
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(width, math.ceil(rows / max_rows_per_file))
    clustered = (
        df.withColumn("_z", z)
        .repartitionByRange(tasks, F.col(partition_col).asc_nulls_first(), F.col("_z"))
        .sortWithinPartitions(partition_col, "_z")
        .drop("_z")
    )
    write_path(clustered, path, [partition_col], max_rows_per_file, layout="keep")


def file_layout(stored: DataFrame, partition_col: str) -> DataFrame:
    """Files, rows and bytes per partition value of a stored Parquet table.

    ``stored`` must read the table's files directly (a path or catalog scan,
    optionally projected). Rows are counted per file from Spark's hidden
    ``_metadata`` column, which reads no data columns; the per-file counts
    are summed with a map-side partial step, so one row per file is shuffled
    and then one row per partition value. Files without rows do not show.
    Returns (``partition_col``, files, rows, bytes, smallest_file_bytes,
    largest_file_bytes).
    """
    per_file = (
        stored.select(
            partition_col,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_size").alias("_size"),
        )
        .groupBy(partition_col, "_file")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"))
    )
    return per_file.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_rows").alias("rows"),
        F.sum("_size").alias("bytes"),
        F.min("_size").alias("smallest_file_bytes"),
        F.max("_size").alias("largest_file_bytes"),
    )


def expired_files(
    inventory: DataFrame,
    now: dt.datetime,
    retention_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Inventory rows retired strictly longer than ``retention_hours`` before ``now``.

    Live files (NULL ``removed_at``) never expire, however old. A file retired
    exactly at the boundary stays. This only reports: deleting the files is
    left to the storage's own tools.
    """
    cutoff = now - dt.timedelta(hours=retention_hours)
    return inventory.where(
        F.col("removed_at").isNotNull()
        & (F.col("removed_at") < wallclock_literal(cutoff))
    ).select("path", "order_date", "size_bytes", "removed_at")
