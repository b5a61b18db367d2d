"""Screening of raw rows: accepted ones apart from those with faults, each with its reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import parse_wallclock
from strata.sources.writers import write_path


@dataclass(frozen=True)
class Checks:
    """What a table's rows must hold.

    ``required`` columns are never NULL, ``times`` are valid ``yyyy-MM-dd HH:mm:ss`` texts, and
    ``references`` pairs a column with the table that lists its values in a column of the same name.
    """

    required: Sequence[str] = ()
    times: Sequence[str] = ()
    references: Sequence[tuple[str, str]] = ()


def screen(rows: DataFrame, checks: Checks, tables: dict[str, DataFrame]) -> DataFrame:
    """All rows with their ``reasons``, an array that is empty for accepted rows.

    Reasons are ``missing_value``, ``bad_time``, ``unknown_id`` (a value that the table referred to lacks; NULL refers
    to nothing) and ``repeated_row`` (all but one of the rows that are equal in every column). Equal rows are
    counted first, checked once and written out again at the end, so a row that fills a table is looked up once.
    """
    columns = rows.columns
    out = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    unknown = F.lit(False)
    for i, (column, table) in enumerate(checks.references):
        listed = tables[table].select(F.col(column)).distinct().withColumn(f"_listed{i}", F.lit(True))
        out = out.join(listed, column, "left")
        unknown = unknown | (F.col(column).isNotNull() & F.col(f"_listed{i}").isNull())
    missing, bad_time = F.lit(False), F.lit(False)
    for column in checks.required:
        missing = missing | F.col(column).isNull()
    for column in checks.times:
        bad_time = bad_time | parse_wallclock(column).isNull()
    faults = {"missing_value": missing, "bad_time": bad_time, "unknown_id": unknown, "repeated_row": F.col("_copy") > 1}
    reasons = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    return out.withColumn("_copy", copies).select(*columns, reasons.alias("reasons"))


def store_screened(screened: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Stores accepted and quarantined rows in one pass, each kind in a folder of its own below ``path``.

    Returns both, read back: accepted rows in the columns of the raw table, quarantined ones with their ``reasons``.
    """
    flagged = screened.withColumn("accepted", (F.size("reasons") == 0).cast("int"))
    write_path(flagged, path, ["accepted"])
    stored = screened.sparkSession.read.schema(flagged.schema).parquet(path)
    return stored.where("accepted = 1").drop("accepted", "reasons"), stored.where("accepted = 0").drop("accepted")
