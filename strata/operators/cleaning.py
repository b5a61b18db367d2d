"""Deduplication and text standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import TEXT_RULES, check_rules


def standardize_text(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply named text rules (``lower``, ``upper``, ``title``; each trims first)
    to columns in place, in one projection. Unknown rule names raise ValueError
    before anything runs."""
    check_rules(dict(rules))
    missing = set(rules) - set(df.columns)
    if missing:
        raise ValueError(f"cannot standardize missing columns {sorted(missing)}")
    if not rules:
        return df
    return df.withColumns({c: TEXT_RULES[r](F.col(c)) for c, r in rules.items()})


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] | None,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keep one row per key (NULL is one key value).

    Without ``order_by`` any one row survives; Spark plans this as an
    aggregation with a map-side partial step, so a hot key collapses before
    the shuffle. With ``order_by`` the first row in that order survives (string
    columns compare by code point, NULLs first for ascending names); the window
    is planned with a group limit that also runs before the shuffle. No keys
    means no deduplication.
    """
    if not keys:
        return df
    keys = list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    ordering = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
