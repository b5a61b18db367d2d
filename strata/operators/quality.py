"""Profiles of raw tables before curation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import is_bad_wallclock


def profile(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    time_columns: Sequence[str] = (),
) -> DataFrame:
    """One row describing ``df``.

    row_count: rows. distinct_rows: distinct rows over all columns (NULL equal
    to NULL). null_key_rows: rows with any key column NULL. distinct_keys:
    distinct keys without NULLs. bad_times: non-NULL values of the string
    ``time_columns`` that are not strict ``yyyy-MM-dd HH:mm:ss`` times.

    Equal rows are counted first and then summed per key, each with a map-side
    partial step, so every row is shuffled once and every distinct row once more.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = F.lit(0)
    for c in time_columns:
        bad = bad + is_bad_wallclock(c).cast("int")
    distinct = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_rows"))
    per_key = distinct.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_distinct"), F.sum(bad * F.col("_rows")).alias("_bad")
    )

    def total(c: Column | str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        total("_rows").alias("row_count"),
        total("_distinct").alias("distinct_rows"),
        total(F.when(null_key, F.col("_rows"))).alias("null_key_rows"),
        F.count_if(~null_key).alias("distinct_keys"),
        total("_bad").alias("bad_times"),
    )
