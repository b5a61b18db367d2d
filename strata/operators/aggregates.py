"""Grouped sums, counts, shares and marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str) -> DataFrame:
    """One row per key with the sum of ``value``: NULLs skipped, NULL if all are NULL.

    Spark sums partially on the map side, so a hot key never reaches one task whole.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def high_water_mark(df: DataFrame, column: str, name: str = "max_date") -> DataFrame:
    """One row with the latest non-NULL value of ``column``; NULL if there is none."""
    return df.agg(F.max(column).alias(name))


def key_shares(df: DataFrame, key: str, count_name: str, share_name: str) -> DataFrame:
    """Rows per key (NULL is one key) and each key's share of all rows.

    The total is a single number taken from the table first, so the share is
    a plain division and no single task sees all groups.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    share = F.col(count_name) / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.withColumn(share_name, share)


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Non-NULL keys holding at least ``min_share`` of all rows, each with its ``share``.

    At most ``1 / min_share`` keys qualify, so the result has a proven size
    bound and may be broadcast.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    total = df.count()
    threshold = F.lit(float(total) * min_share)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= threshold)
        .select(key, (F.col("_rows") / F.lit(float(max(total, 1)))).alias("share"))
    )
