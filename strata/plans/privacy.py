"""Removing personal data of people who stopped buying from the stored customer tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import wallclock_literal
from strata.operators.merge import is_done, mark_done
from strata.plans.bronze import BRONZE_ROWS_PER_FILE
from strata.sources.readers import read_path
from strata.sources.schemas import SHOPPERS
from strata.sources.writers import write_path

PERSON = "customer_unique_id"
#: What tells who or where a person is; the state stays, for revenue is reported by it.
PERSONAL = (PERSON, "customer_zip_code_prefix", "customer_city")


def active_persons(customers: DataFrame, orders: DataFrame, since: dt.datetime) -> DataFrame:
    """The people of whom any customer id has an order that landed at or after ``since``."""
    recent = orders.where(F.col("loaded_at") >= wallclock_literal(since)).select("customer_id")
    return customers.join(recent, "customer_id", "left_semi").select(PERSON).distinct()


def without_personal_data(customers: DataFrame, active: DataFrame) -> DataFrame:
    """All customer rows; those of people who are not ``active`` have NULL in the personal columns."""
    known = customers.join(active.withColumn("_active", F.lit(True)), PERSON, "left")
    return known.select(*(F.when(F.col("_active"), F.col(c)).alias(c) if c in PERSONAL else c for c in customers.columns))


def forget_inactive(
    spark: SparkSession, bronze_path: str, silver_path: str, orders: DataFrame, since: dt.datetime, run_path: str
) -> None:
    """Rewrites the stored bronze and silver customers without the personal data of inactive people.

    Who is active is decided once, from all bronze rows, since silver keeps one row per customer id. Both tables are staged below
    ``run_path`` before either is replaced, so a run that was stopped and is repeated with the same folder
    ends in the same tables. The staged rows hold no removed values either. A later run changes only people who became inactive since.
    """
    tables = {"bronze": bronze_path, "silver": silver_path}
    if not is_done(spark, f"{run_path}/_staged"):
        active = active_persons(read_path(spark, bronze_path, SHOPPERS), orders, since)
        for name, path in tables.items():
            write_path(without_personal_data(read_path(spark, path, SHOPPERS), active), f"{run_path}/{name}")
        mark_done(spark, f"{run_path}/_staged")
    for name, path in tables.items():
        write_path(read_path(spark, f"{run_path}/{name}", SHOPPERS), path, (), BRONZE_ROWS_PER_FILE)
