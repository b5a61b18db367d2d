"""Revenue per purchase date (or month) and customer state.

Revenue is the sum of payments, dated by purchase time:

* payments are totalled per order first (NULL values skipped, every row
  counts, repeated rows too), so the order side is never multiplied;
* every order row with a total contributes it once (repeated or re-sent
  order rows each count); orders without payments drop out and payments
  of unknown orders are ignored;
* the state comes from one customer row per id, trimmed and upper-cased;
  unknown or NULL customers give a NULL state;
* a malformed or NULL purchase time gives a NULL date; NULL date and NULL
  state are ordinary groups. Order status is ignored and nothing is rounded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import TEXT_RULES
from strata.operators.columns import MONTH_KEY
from strata.functions.time import (
    day_of,
    midnight,
    month_of,
    parse_wallclock,
    wallclock_literal,
    wallclock_text_at_or_after,
)

ORDER_TIME = "order_purchase_timestamp"
GOLD_KEYS = ("order_date", "customer_state")


def customer_states(customers: DataFrame) -> DataFrame:
    """One cleaned state per customer id: the smallest of its rows' states (NULL
    only when none has one), so that every run of a refresh chooses alike."""
    return customers.groupBy("customer_id").agg(
        F.min(TEXT_RULES["upper"](F.col("customer_state"))).alias("customer_state")
    )


def orders_since(orders: DataFrame, since: dt.date | None, inclusive: bool = True) -> DataFrame:
    """Orders purchased at or after midnight of ``since`` (all when None);
    strictly after midnight when ``inclusive`` is False.

    When the orders carry the stored purchase month (``order_month``, as
    bronze and silver store them, one folder per month), a bound on it lets
    Spark skip the folders of earlier months without opening them. A text
    bound on the raw column follows so Parquet can skip row groups; the
    strict parsed bound then decides. Malformed or NULL times are dropped
    when a bound is given (their month is NULL too).
    """
    if since is None:
        return orders
    if MONTH_KEY in orders.columns:
        orders = orders.where(F.col(MONTH_KEY) >= F.lit(f"{since.year:04d}-{since.month:02d}"))
    parsed = parse_wallclock(ORDER_TIME)
    exact = parsed >= midnight(since) if inclusive else parsed > midnight(since)
    return orders.where(wallclock_text_at_or_after(ORDER_TIME, since)).where(exact)


def paid_orders(orders: DataFrame, payments: DataFrame, only_listed: bool = False) -> DataFrame:
    """(order_id, customer_id, purchase_time, payment_total) for every order
    row that has payments.

    ``only_listed`` first keeps the payments whose order is among ``orders``
    (a semi join), so a refresh over recent orders does not total the whole
    payment history; when the recent orders are few, adaptive execution
    broadcasts their ids and old payments are never shuffled.
    """
    if only_listed:
        payments = payments.join(orders.select("order_id"), ["order_id"], "left_semi")
    totals = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payment_total"))
    slim = orders.select(
        "order_id", "customer_id", parse_wallclock(ORDER_TIME).alias("purchase_time")
    )
    return slim.join(totals, ["order_id"], "inner")


def state_revenue(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    grain: str = "day",
    since: dt.date | None = None,
    states: DataFrame | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Revenue per (period, customer_state) for ``grain`` ``day`` or ``month``.

    ``since`` restricts the orders to those purchased at or after midnight of
    that date; their totals still use all of their payments. ``states`` is
    an already built ``customer_states`` lookup to use instead of
    ``customers`` (for jobs that run many refreshes over one customer table).

    The plan shuffles payments once (after a map-side partial sum), orders
    once on order_id, the joined rows once on customer_id and the small
    per-group partial sums once; adaptive execution broadcasts the state
    lookup when it turns out small and splits a hot customer id otherwise.
    """
    if grain == "day":
        period, value = day_of("purchase_time").alias("order_date"), "daily_revenue"
        key = "order_date"
    elif grain == "month":
        period, value = month_of("purchase_time").alias("order_month"), "monthly_revenue"
        key = "order_month"
    else:
        raise ValueError(f"unknown grain {grain!r}")
    paid = paid_orders(orders_since(orders, since, inclusive), payments, only_listed=since is not None)
    lookup = customer_states(customers) if states is None else states
    with_state = paid.join(lookup, ["customer_id"], "left")
    return (
        with_state.select(period, "customer_state", "payment_total")
        .groupBy(key, "customer_state")
        .agg(F.sum("payment_total").alias(value))
    )


def daily_state_revenue(
    orders: DataFrame,
    customers: DataFrame | None,
    payments: DataFrame,
    since: dt.date | None = None,
    states: DataFrame | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """(order_date date, customer_state string, daily_revenue double)."""
    return state_revenue(orders, customers, payments, "day", since, states, inclusive)


def condense_landings(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, cuts: Sequence[dt.datetime]
) -> DataFrame:
    """One paid order for each landing cut, purchase date and customer state,
    with the revenue that those rows add to the date.

    A payment of an order counts from the first cut by which both have landed.
    So for each of ``cuts`` the rows up to it give the same daily revenue as the
    tables themselves, but their number depends on the calendar, not on the
    orders. Rows landed after the last cut are left out. Returns (order_id,
    order_purchase_timestamp, customer_state, payment_value, loaded_at), where
    the time is midnight of the date and ``loaded_at`` is the cut.

    Payments are totalled per order and cut before the join, so an order
    repeated with many payments is multiplied by the cuts at most.
    """
    bounds = [wallclock_literal(cut) for cut in sorted(cuts)]
    unknown = F.when(F.col("loaded_at").isNull(), None)
    cut = reduce(lambda c, bound: c.when(F.col("loaded_at") <= bound, bound), bounds, unknown).cast("timestamp_ntz")
    totals = (
        payments.select("order_id", "payment_value", cut.alias("_paid"))
        .where("_paid IS NOT NULL")
        .groupBy("order_id", "_paid")
        .agg(F.sum("payment_value").alias("payment_value"))
    )
    placed = orders.select(
        "order_id", "customer_id", day_of(parse_wallclock(ORDER_TIME)).alias("_date"), cut.alias("_placed")
    ).where("_placed IS NOT NULL")
    paid = placed.join(totals, ["order_id"]).select(
        "customer_id", "_date", F.greatest("_placed", "_paid").alias("loaded_at"), "payment_value"
    )
    groups = (
        paid.join(customer_states(customers), ["customer_id"], "left")
        .groupBy("loaded_at", "_date", "customer_state")
        .agg(F.sum("payment_value").alias("payment_value"))
    )
    return groups.select(
        F.monotonically_increasing_id().cast("string").alias("order_id"),
        F.concat(F.col("_date").cast("string"), F.lit(" 00:00:00")).alias(ORDER_TIME),
        "customer_state",
        "payment_value",
        "loaded_at",
    )


def monthly_state_revenue(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """(order_month string, customer_state string, monthly_revenue double)."""
    return state_revenue(orders, customers, payments, "month")


def seller_states(sellers: DataFrame) -> DataFrame:
    """One cleaned state per seller id: the smallest of its rows' states."""
    return sellers.groupBy("seller_id").agg(F.min(TEXT_RULES["upper"](F.col("seller_state"))).alias("seller_state"))


def seller_month_revenue(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item revenue per ship-by month and seller state.

    ``lines`` holds one row per order line. Lines are first summed per
    (seller, month) with a map-side partial step, so a hot seller collapses
    to one row per month before the state lookup shuffles anything; the
    per-seller sums are then summed per (month, state). Unknown or NULL
    sellers give a NULL state; a malformed or NULL ship-by time a NULL month.
    Returns (ship_month, seller_state, line_count, item_revenue, freight_revenue).
    """
    per_seller = (
        lines.select(
            "seller_id",
            month_of(parse_wallclock("shipping_limit_date")).alias("ship_month"),
            "price",
            "freight_value",
        )
        .groupBy("seller_id", "ship_month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("p"),
            F.sum("freight_value").alias("f"),
        )
    )
    return (
        per_seller.join(seller_states(sellers), ["seller_id"], "left")
        .groupBy("ship_month", "seller_state")
        .agg(
            F.sum("n").alias("line_count"),
            F.sum("p").alias("item_revenue"),
            F.sum("f").alias("freight_revenue"),
        )
    )
