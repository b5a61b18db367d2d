"""The stored history of every order's status.

An order row says which status the order had when the row landed. The table keeps one row for
each landing time of an order, with the validity interval that it belongs to, so rows
that land late can split or join stored intervals. ``read_history`` gives one row per interval.

An order's rows stay in the folder of the month in which it was first stored. A merge
therefore rewrites only the months of the orders that it touches, mostly the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import TEXT_RULES
from strata.functions.time import month_of
from strata.operators.merge import in_partitions, is_done, mark_done, upsert_by_key
from strata.sources.readers import read_path
from strata.sources.schemas import columns

HISTORY = columns(
    "order_id string, order_status string, seen_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, first_month string"
)


def with_intervals(seen: DataFrame) -> DataFrame:
    """Validity intervals of (order_id, order_status, seen_at, first_month) rows.

    Neighbouring equal statuses form one interval; NULL is a status of its own. Of several
    statuses at one time, the greatest counts, NULL being the least.
    """
    order = Window.partitionBy("order_id")
    by_time = order.orderBy("seen_at")
    before = F.lag(F.struct("order_status")).over(by_time)
    start = F.when(before.isNull() | ~before["order_status"].eqNullSafe(F.col("order_status")), F.col("seen_at"))
    month = F.coalesce(F.min("first_month").over(order), month_of(F.min("seen_at").over(order)))
    once = seen.groupBy("order_id", "seen_at").agg(F.max("order_status").alias("order_status"), F.min("first_month").alias("first_month"))
    return (
        once.withColumn("start", start)
        .withColumn("valid_from", F.max("start").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("valid_to", F.min("start").over(by_time.rowsBetween(1, Window.unboundedFollowing)))
        .withColumn("first_month", month)
        .select(*HISTORY.fieldNames())
    )


def merge_statuses(spark: SparkSession, path: str, orders: DataFrame, run_folder: str) -> None:
    """Merges order rows (``order_id``, ``order_status``, ``loaded_at``) into the history at ``path``.

    The first merge builds the table. Merging the same rows again changes nothing, whatever their order,
    and a stopped merge is finished by repeating it with the same ``run_folder``.
    """
    if is_done(spark, f"{run_folder}/_done"):
        return
    new = orders.select(
        "order_id", TEXT_RULES["lower"](F.col("order_status")).alias("order_status"), F.col("loaded_at").alias("seen_at"),
        F.lit(None).cast("string").alias("first_month"),
    )

    def merged(current: DataFrame | None) -> DataFrame:
        if current is None:
            return with_intervals(new)
        known = current.join(new.select("order_id").distinct(), "order_id", "left_semi").select("first_month")
        first = new.groupBy("order_id").agg(month_of(F.min("seen_at")).alias("first_month")).select("first_month")
        months = [r[0] for r in known.unionByName(first).distinct().collect()]  # calendar months, so few
        touched = in_partitions(current, "first_month", months).select(new.columns)
        return with_intervals(touched.unionByName(new))

    upsert_by_key(
        spark, path, merged, ["order_id", "seen_at", "first_month"], "first_month", HISTORY, f"{run_folder}/stage", whole_partitions=True
    )
    mark_done(spark, f"{run_folder}/_done")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """(order_id, order_status, valid_from, valid_to), one row per unbroken status; the latest has no end."""
    stored = read_path(spark, path, HISTORY)
    return stored.where("seen_at = valid_from").select("order_id", "order_status", "valid_from", "valid_to")
