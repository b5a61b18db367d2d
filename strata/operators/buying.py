"""Who buys how much, and which products are bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import day_of, parse_wallclock
from strata.operators.revenue import ORDER_TIME

#: Score and the column that it ranks.
SCORES = {"recency_score": "last_purchase", "frequency_score": "order_count", "value_score": "total_paid"}


def person_totals(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """(customer_unique_id, last_purchase, order_count, total_paid), one row per person who bought.

    A customer id belongs to the smallest ``customer_unique_id`` of its rows. Orders of unlisted customers and
    malformed purchase times do not count. Each order counts once, with all of its payments.
    """
    persons = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    bought = (
        orders.select("order_id", "customer_id", day_of(parse_wallclock(ORDER_TIME)).alias("day"))
        .where("day IS NOT NULL")
        .join(persons.where("customer_unique_id IS NOT NULL"), "customer_id")
        .groupBy("order_id", "customer_unique_id")
        .agg(F.max("day").alias("day"))
    )
    return (
        bought.join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("day").alias("last_purchase"),
            F.count("*").alias("order_count"),
            F.round(F.coalesce(F.sum("paid"), F.lit(0.0)), 2).alias("total_paid"),
        )
    )


def _upper_fifths(rows: DataFrame, column: str) -> Column:
    """The largest values of the first, second, third and fourth fifth of the rows, as an array.

    The rows are counted per value first. Only the different values are put in order as a whole: days, counts or
    amounts of two decimals, whose number is bounded by their range however many rows there are.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranked = counts.select(
        "value",
        F.sum("n").over(Window.orderBy("value")).alias("up_to"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    ends = (F.min(F.when(5 * F.col("up_to") >= fifth * F.col("total"), F.col("value"))) for fifth in range(1, 5))
    return ranked.select(F.array(*ends)).scalar()


def score_persons(totals: DataFrame) -> DataFrame:
    """Adds scores of 1 to 5 for how recently, how often and for how much each person bought.

    A score tells how many fifths of all persons rank lower, plus one; persons with equal values get equal scores.
    ``totals`` is read once for each score, so pass a stored table.
    """

    def score(column: str) -> Column:
        ends = _upper_fifths(totals, column)
        return sum(((ends[fifth] < F.col(column)).cast("int") for fifth in range(4)), F.lit(1))

    return totals.select("*", *(score(column).alias(name) for name, column in SCORES.items()))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance they do.

    Returns (product_a, product_b, pair_orders, orders_a, orders_b, lift), each pair once with the smaller id first.
    Repeated lines and several units of a product count once per order; lines without an order or product are left
    out. Pairs are counted before they leave their task, and Spark may split the pairs of a very large order.
    """
    baskets = lines.select("order_id", "product_id").dropna().distinct()
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    all_orders = baskets.select(F.count_distinct("order_id")).scalar()
    one, other = (baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = (
        one.join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("pair_orders"))
    )
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b",
        (F.col("pair_orders") * all_orders / by_chance).alias("lift"),
    )
