"""Gold: the stored daily revenue per purchase date and customer state.

Gold is Parquet partitioned by ``order_date`` (NULL dates in their own
folder), at most 50,000 rows per file. It is built once, then kept current by
incremental refreshes that recompute recent dates and upsert them by
(order_date, customer_state), NULL matching NULL.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import day_of, month_of, parse_wallclock, wallclock_literal
from strata.operators.columns import MONTH_KEY
from strata.operators.merge import in_partitions, is_done, mark_done, null_safe_match, upsert_by_key
from strata.operators.revenue import GOLD_KEYS, ORDER_TIME, condense_landings, daily_state_revenue
from strata.operators.upkeep import zorder
from strata.plans.specs import SPECS
from strata.sources.readers import read_path, read_table
from strata.sources.schemas import GOLD, columns
from strata.sources.writers import GOLD_ROWS_PER_FILE, write_path

# Columns gold is clustered on after each publish.
CLUSTER_COLUMNS = ("customer_state", "daily_revenue")

# Stored customer-state lookup of a replay.
STATES = columns("customer_id string, customer_state string")

# Stored condensed orders of a replay.
LANDINGS = columns(
    "order_id string, order_purchase_timestamp string, customer_state string, payment_value double, loaded_at timestamp_ntz"
)

# Relative difference below which two revenues count as equal.
REVENUE_TOLERANCE = 1e-9


def write_gold(daily: DataFrame, path: str) -> None:
    """Store daily revenue at ``path``, replacing the whole table.

    All rows of a date go to one writer task, so each date folder holds one
    file unless it exceeds the row cap.
    """
    write_path(daily.select(*GOLD.fieldNames()), path, ["order_date"], GOLD_ROWS_PER_FILE, layout="cluster")


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The stored gold table with its declared types and column order."""
    return read_path(spark, path, GOLD)


def gold_mark(gold: DataFrame | None) -> dt.date | None:
    """Latest non-NULL order date in gold; None when there is none."""
    if gold is None:
        return None
    return gold.agg(F.max("order_date").alias("m")).first()["m"]


def refresh_gold(
    spark: SparkSession,
    path: str,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    run_folder: str,
    lookback_days: int = 0,
    states: DataFrame | None = None,
    inclusive: bool = True,
    null_safe: bool = True,
) -> None:
    """One incremental refresh of the gold table at ``path``.

    The mark M is the latest date already in gold. Orders purchased at or
    after midnight of (M minus ``lookback_days``) are recomputed, with all of
    their payments, and upserted: matched groups take the new revenue, new
    groups are inserted, nothing is deleted, and only their date folders are
    rewritten. A missing or empty gold table (no mark) gets a full build.

    ``run_folder`` holds this run's staged rows: repeating a stopped run with
    the same folder finishes it without recomputing, so the table ends up as
    after one uninterrupted run. A finished run is not applied twice.
    ``states`` optionally replaces ``customers`` with a prepared
    ``customer_states`` lookup.

    Two switches reproduce a plainer refresh when results must match one:
    ``inclusive=False`` recomputes only orders placed strictly after
    midnight of the start date (orders at exactly midnight are then left out
    of the recomputed groups), and ``null_safe=False`` matches keys with
    plain equality, so a NULL-state group is inserted again by every refresh
    that covers its date.
    """
    done = f"{run_folder}/_done"
    if is_done(spark, done):
        return

    def recompute(current: DataFrame | None) -> DataFrame:
        mark = gold_mark(current)
        since = None if mark is None else mark - dt.timedelta(days=lookback_days)
        return daily_state_revenue(orders, customers, payments, since, states, inclusive)

    # A gold date holds at most one row per state, so each date is written whole.
    upsert_by_key(
        spark,
        path,
        recompute,
        GOLD_KEYS,
        "order_date",
        GOLD,
        f"{run_folder}/stage",
        GOLD_ROWS_PER_FILE,
        layout="cluster",
        null_safe=null_safe,
    )
    mark_done(spark, done)


def silver_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored silver orders, customers and payments, by name."""
    return tuple(read_table(spark, SPECS[name].silver_name) for name in ("purchases", "shoppers", "payments"))


def refresh_from_silver(spark: SparkSession, path: str, run_folder: str, lookback_days: int = 0) -> None:
    """The scheduled refresh: ``refresh_gold`` from the stored silver tables alone.

    Silver keeps orders in one folder per purchase month, so the refresh opens only the
    months since the latest date in gold.
    """
    refresh_gold(spark, path, *silver_inputs(spark), run_folder, lookback_days)


def month_end_cuts(loaded_at_max: dt.datetime, first_month: dt.date) -> list[dt.datetime]:
    """The last second of each month from ``first_month`` until one covers
    ``loaded_at_max``."""
    cuts = []
    year, month = first_month.year, first_month.month
    while True:
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        cut = dt.datetime(nxt.year, nxt.month, nxt.day) - dt.timedelta(seconds=1)
        cuts.append(cut)
        if cut >= loaded_at_max:
            return cuts
        year, month = nxt.year, nxt.month


def replay_inputs(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    cuts: Sequence[dt.datetime],
    run_folder: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders, payments and customer-state lookup for refreshes at ``cuts``.

    They give the revenue of the given tables at every cut, from one condensed
    order per cut, date and state (``condense_landings``). The full tables are
    joined once for all refreshes and the result is stored in ``run_folder``,
    where a replay of the same cuts finds it again.
    """
    folder = f"{run_folder}/landings-{hashlib.sha256(repr(list(cuts)).encode()).hexdigest()[:12]}"
    if not is_done(spark, f"{folder}/_done"):
        write_path(condense_landings(orders, customers, payments, cuts), f"{folder}/orders")
        states = read_path(spark, f"{folder}/orders", LANDINGS).select("customer_state").distinct()
        write_path(states.select(F.col("customer_state").alias("customer_id"), "customer_state"), f"{folder}/states")
        mark_done(spark, f"{folder}/_done")
    landed = read_path(spark, f"{folder}/orders", LANDINGS)
    return (
        landed.select("order_id", F.col("customer_state").alias("customer_id"), ORDER_TIME, "loaded_at"),
        landed.select("order_id", "payment_value", "loaded_at"),
        read_path(spark, f"{folder}/states", STATES),
    )


def replay_refreshes(
    spark: SparkSession,
    path: str,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    cuts: Sequence[dt.datetime],
    run_folder: str,
    lookback_days: int = 0,
) -> None:
    """Run the scheduled refresh once per landing cut, in order.

    Run i sees the order and payment rows landed by cut i (all customers).
    The first run on an empty table is a full build; gold is stored after
    every run. Each run keeps its own folder, so a stopped replay can be
    started again with the same ``run_folder``: finished runs are skipped and
    the interrupted one is completed.

    The full tables are joined once for all runs (``replay_inputs``), so the
    work of a run does not grow with the orders that landed before it.
    """
    orders, payments, states = replay_inputs(spark, orders, customers, payments, cuts, run_folder)
    for i, cut in enumerate(cuts):
        bound = wallclock_literal(cut)
        refresh_gold(
            spark,
            path,
            orders.where(F.col("loaded_at") <= bound),
            customers,
            payments.where(F.col("loaded_at") <= bound),
            f"{run_folder}/run-{i:05d}",
            lookback_days,
            states,
        )


def touched_dates(
    orders: DataFrame, payments: DataFrame, after: dt.datetime, until: dt.datetime
) -> DataFrame:
    """Purchase dates (NULL for malformed times) whose revenue the rows landed
    in (``after``, ``until``] change: the dates of the orders landed then, and
    the dates of every order row (landed by ``until``) of the payments landed
    then. One row per date; at most one per calendar day, so it is small.
    """
    lo, hi = wallclock_literal(after), wallclock_literal(until)
    window = (F.col("loaded_at") > lo) & (F.col("loaded_at") <= hi)
    return dates_changed_by(orders.where(F.col("loaded_at") <= hi), payments, window)


def dates_changed_by(orders: DataFrame, payments: DataFrame, new: Column) -> DataFrame:
    """Purchase dates of the orders that are ``new`` or have a ``new`` payment."""
    dated = orders.withColumn("order_date", day_of(parse_wallclock(ORDER_TIME)))
    from_orders = dated.where(new).select("order_date")
    paid = payments.where(new).select("order_id")
    from_payments = dated.join(paid, ["order_id"], "left_semi").select("order_date")
    return from_orders.unionByName(from_payments).distinct()


def orders_of_dates(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Order rows whose purchase date (NULL for malformed times) is among
    ``dates`` (column ``order_date``, one row per date).

    When the orders carry their stored purchase month, the months of those
    dates (a calendar-bounded list) prune the scan to their folders first;
    the dates then select rows through a NULL-safe semi join, which Spark
    plans as a hash join on the few dates.
    """
    if MONTH_KEY in orders.columns:
        months = [r[0] for r in dates.select(month_of(F.col("order_date"))).distinct().collect()]
        orders = in_partitions(orders, MONTH_KEY, months)
    dated = orders.withColumn("_date", day_of(parse_wallclock(ORDER_TIME)))
    left, right, cond = null_safe_match(dated, dates.withColumnRenamed("order_date", "_date"), ["_date"])
    return left.join(right, cond, "left_semi").drop("_date")


def revenue_of_dates(
    orders: DataFrame, customers: DataFrame | None, payments: DataFrame, dates: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Daily revenue of the given purchase dates, from all of their orders and payments."""
    dates = dates.checkpoint()  # both the order and the payment side are cut by it
    chosen = orders_of_dates(orders, dates)
    paid = payments.join(chosen.select("order_id"), ["order_id"], "left_semi")
    return daily_state_revenue(chosen, customers, paid, states=states)


def refresh_touched(
    spark: SparkSession,
    path: str,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    after: dt.datetime | None,
    until: dt.datetime,
    run_folder: str,
    states: DataFrame | None = None,
) -> None:
    """Bring gold at ``path``, exact for rows landed by ``after``, to exact for
    rows landed by ``until``.

    Unlike ``refresh_gold``, which recomputes from the latest stored date, this
    recomputes every purchase date that a row landed in (``after``,
    ``until``] touches, however old: a late payment or a re-sent order
    repairs its own date. Each touched date is recomputed whole from all of
    its orders landed by ``until`` and all of their payments (a semi join on
    the few touched dates, then on their order ids), and replaces what is
    stored for it, so a group goes when its customers have another state by
    now; other dates are not read or rewritten. ``after=None`` (or a
    missing table) builds gold from everything landed by ``until``. Run
    folders make a stopped refresh repeatable, as in ``refresh_gold``.
    Customers carry no landing time and are taken as they are: a changed
    customer state repairs no date by itself; a full build takes it in.
    """
    done = f"{run_folder}/_done"
    if is_done(spark, done):
        return
    hi = wallclock_literal(until)
    landed_orders = orders.where(F.col("loaded_at") <= hi)
    landed_payments = payments.where(F.col("loaded_at") <= hi)

    def recompute(current: DataFrame | None) -> DataFrame:
        if current is None or after is None:
            return daily_state_revenue(landed_orders, customers, landed_payments, states=states)
        dates = touched_dates(orders, payments, after, until)
        return revenue_of_dates(landed_orders, customers, landed_payments, dates, states)

    # A gold date holds at most one row per state, so each date is written whole.
    upsert_by_key(
        spark, path, recompute, GOLD_KEYS, "order_date", GOLD, f"{run_folder}/stage",
        GOLD_ROWS_PER_FILE, layout="cluster", whole_partitions=True,
    )
    mark_done(spark, done)


def replay_touched(
    spark: SparkSession,
    path: str,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    cuts: Sequence[dt.datetime],
    run_folder: str,
) -> None:
    """Run ``refresh_touched`` once per landing cut, each from the one before.

    The first run builds gold from the rows landed by the first cut; every
    later run recomputes only the dates touched by rows landed since the
    previous cut. After each run gold equals a full build over the rows
    landed by its cut. As in ``replay_refreshes``, the full tables are joined
    once for all runs, and a stopped replay resumes where it stopped.
    """
    orders, payments, states = replay_inputs(spark, orders, customers, payments, cuts, run_folder)
    previous = None
    for i, cut in enumerate(cuts):
        refresh_touched(
            spark, path, orders, customers, payments, previous, cut, f"{run_folder}/run-{i:05d}", states
        )
        previous = cut


def publish(
    spark: SparkSession,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    folder: str,
) -> str:
    """The gold job: build and store gold, refresh it, then cluster its files.

    Gold is built at ``folder/gold``, refreshed once with the same inputs, and
    rewritten clustered by (customer_state, daily_revenue) to
    ``folder/gold_clustered``, whose path is returned. Each step records
    completion, so a stopped publish can be repeated with the same folder.
    """
    gold_path = f"{folder}/gold"
    built = f"{folder}/_built"
    if not is_done(spark, built):
        write_gold(daily_state_revenue(orders, customers, payments), gold_path)
        mark_done(spark, built)
    refresh_gold(spark, gold_path, orders, customers, payments, f"{folder}/refresh")
    clustered = f"{folder}/gold_clustered"
    finished = f"{folder}/_clustered"
    if not is_done(spark, finished):
        zorder(read_gold(spark, gold_path), clustered, "order_date", CLUSTER_COLUMNS, GOLD_ROWS_PER_FILE)
        mark_done(spark, finished)
    return clustered


def reconcile(maintained: DataFrame, full: DataFrame) -> DataFrame:
    """Groups whose maintained revenue differs from a full rebuild.

    Keys match NULL-safe. A group differs when it is on one side only, NULL on
    one side only, or the values differ by more than a relative 1e-9.
    Returns (order_date, customer_state, gold_revenue, full_revenue).
    """
    m = maintained.select(*GOLD_KEYS, F.col("daily_revenue").alias("gold_revenue"), F.lit(True).alias("_m"))
    f = full.select(*GOLD_KEYS, F.col("daily_revenue").alias("full_revenue"), F.lit(True).alias("_f"))
    left, right, cond = null_safe_match(m, f, GOLD_KEYS)
    joined = left.join(right, cond, "full")
    g, r = F.col("gold_revenue"), F.col("full_revenue")
    scale = F.greatest(F.abs(g), F.abs(r))
    differs = (
        F.col("_m").isNull()
        | F.col("_f").isNull()
        | (g.isNull() != r.isNull())
        | (F.abs(g - r) > F.lit(REVENUE_TOLERANCE) * scale)
    )
    return joined.where(F.coalesce(differs, F.lit(False))).select(
        F.coalesce(F.col("l.order_date"), F.col("r.order_date")).alias("order_date"),
        F.when(F.col("_m").isNotNull(), F.col("l.customer_state"))
        .otherwise(F.col("r.customer_state"))
        .alias("customer_state"),
        "gold_revenue",
        "full_revenue",
    )


def late_arrivals(orders: DataFrame, payments: DataFrame, cut: dt.datetime) -> DataFrame:
    """Rows landed after ``cut`` that belong to dates before the gold mark.

    The mark M is the latest purchase date among orders landed by the cut.
    Per purchase date before M: late_orders counts order rows landed after
    the cut; late_payments counts payment rows landed after the cut whose
    order's earliest purchase date is before M. Dates without late rows and
    NULL dates are left out.

    Only orders that have late payments are grouped for their earliest date
    (a semi join on the late payments' ids, which adaptive execution
    broadcasts when they are few), so the order history is scanned but not
    shuffled whole.
    """
    bound = wallclock_literal(cut)
    dated = orders.select("order_id", "loaded_at", day_of(parse_wallclock(ORDER_TIME)).alias("order_date"))
    mark = dated.where(F.col("loaded_at") <= bound).agg(F.max("order_date").alias("m")).first()["m"]
    if mark is None:
        return dated.where(F.lit(False)).select(
            "order_date", F.lit(0).cast("long").alias("late_orders"), F.lit(0).cast("long").alias("late_payments")
        )
    before = F.col("order_date") < F.lit(mark)
    late_orders = (
        dated.where((F.col("loaded_at") > bound) & before)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("late_orders"))
    )
    late_ids = payments.where(F.col("loaded_at") > bound).select("order_id")
    first_dates = (
        dated.join(late_ids.distinct(), ["order_id"], "left_semi")
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
        .where(before)
    )
    late_payments = (
        late_ids.join(first_dates, ["order_id"])
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("late_payments"))
    )
    return late_orders.join(late_payments, ["order_date"], "full").select(
        "order_date",
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
        F.coalesce("late_payments", F.lit(0)).cast("long").alias("late_payments"),
    )
