"""Projections and derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import day_of, month_of, parse_wallclock

# Name of the purchase-month column that bronze and silver orders are stored by.
MONTH_KEY = "order_month"


def add_month_key(
    df: DataFrame, time_col: str | None = None, name: str = MONTH_KEY
) -> DataFrame:
    """Append ``yyyy-MM`` of ``time_col`` as ``name``.

    String columns are parsed strictly as ``yyyy-MM-dd HH:mm:ss`` (malformed
    values give NULL); timestamp columns use their wall-clock value. Without
    a time column the input is returned unchanged.
    """
    if time_col is None:
        return df
    return df.withColumn(name, month_of(_as_time(df, time_col)))


def add_day_key(df: DataFrame, time_col: str, name: str) -> DataFrame:
    """Append the calendar date of ``time_col`` as ``name`` (strict parse for strings)."""
    return df.withColumn(name, day_of(_as_time(df, time_col)))


def _as_time(df: DataFrame, time_col: str):
    dtype = df.schema[time_col].dataType.typeName()
    return parse_wallclock(time_col) if dtype == "string" else F.col(time_col)


def repartition_by_key(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Hash-partition rows on ``keys`` into ``partitions`` partitions, so all rows
    of one key share a partition; ``None`` leaves the rows where they are."""
    if partitions is None:
        return df
    return df.repartition(partitions, *keys)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in that order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; values and the other columns are unchanged."""
    missing = set(mapping) - set(df.columns)
    if missing:
        raise ValueError(f"cannot rename missing columns {sorted(missing)}")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove ``columns``; rows that differed only there stay separate rows."""
    return df.drop(*columns)
