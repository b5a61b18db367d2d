"""Daily and monthly revenue per customer state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.columns import add_month_key
from strata.operators.revenue import customer_states, daily_state_revenue, monthly_state_revenue, orders_since
from strata.sources.readers import read_path
from strata.sources.writers import write_path
from tests.helpers import plan_text

ORDERS = "order_id string, customer_id string, order_purchase_timestamp string"
CUSTOMERS = "customer_id string, customer_state string"
PAYMENTS = "order_id string, payment_value double"

# Made-up orders: one group of two orders, one order paid in two parts.
BASE_ORDERS = [
    ("north-1", "ana", "2021-03-08 07:15:00"),
    ("north-2", "ana", "2021-03-08 21:40:00"),
    ("south-1", "bo", "2021-03-08 13:05:00"),
    ("south-2", "bo", "2021-03-11 16:30:00"),
]
BASE_CUSTOMERS = [("ana", "PA"), ("bo", "RS")]
BASE_PAYMENTS = [("north-1", 12.5), ("north-1", 7.5), ("north-2", 30.0), ("south-1", 64.0), ("south-2", 9.0)]
D1, D2 = dt.date(2021, 3, 8), dt.date(2021, 3, 11)
BASE_REVENUE = {(D1, "PA"): 50.0, (D1, "RS"): 64.0, (D2, "RS"): 9.0}


def revenue(spark, orders=BASE_ORDERS, customers=BASE_CUSTOMERS, payments=BASE_PAYMENTS):
    df = daily_state_revenue(
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(customers, CUSTOMERS),
        spark.createDataFrame(payments, PAYMENTS),
    )
    return {(r.order_date, r.customer_state): r.daily_revenue for r in df.collect()}


def test_groups_sum_all_payments_of_all_orders(spark):
    assert revenue(spark) == BASE_REVENUE


def test_split_payment_adds_up(spark):
    assert revenue(spark, payments=BASE_PAYMENTS + [("south-1", 25.0)])[(D1, "RS")] == 89.0


def test_another_order_joins_its_group(spark):
    got = revenue(spark, orders=BASE_ORDERS + [("north-3", "ana", "2021-03-08 11:00:00")],
                  payments=BASE_PAYMENTS + [("north-3", 5.0)])
    assert got[(D1, "PA")] == 55.0


def test_unpaid_order_drops_out(spark):
    assert (D2, "RS") not in revenue(spark, payments=BASE_PAYMENTS[:-1])


def test_unknown_customer_gives_null_state(spark):
    got = revenue(spark, customers=BASE_CUSTOMERS[:1])
    assert got[(D1, None)] == 64.0


def test_null_payment_gives_null_revenue(spark):
    got = revenue(spark, payments=BASE_PAYMENTS[:-1] + [("south-2", None)])
    assert (D2, "RS") in got and got[(D2, "RS")] is None


def test_repeated_order_row_counts_twice(spark):
    assert revenue(spark, orders=BASE_ORDERS + [BASE_ORDERS[2]])[(D1, "RS")] == 128.0


def test_malformed_time_is_a_null_date_group(spark):
    got = revenue(spark, orders=BASE_ORDERS + [("north-9", "ana", "junk")], payments=BASE_PAYMENTS + [("north-9", 1.0)])
    assert got[(None, "PA")] == 1.0


def test_payments_of_unknown_orders_are_ignored(spark):
    assert revenue(spark, payments=BASE_PAYMENTS + [("zz", 9.0)]) == revenue(spark)


def test_state_is_cleaned_and_one_row_per_customer(spark):
    got = revenue(spark, customers=[("ana", " pa "), ("ana", " pa "), ("bo", "rs")])
    assert got == BASE_REVENUE


def test_monthly_equals_daily_summed_by_month(spark, sf001):
    from strata import jobs

    daily = jobs.daily_revenue(spark, sf001)
    monthly = jobs.monthly_revenue(spark, sf001)
    rolled = (
        daily.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
        .groupBy("order_month", "customer_state")
        .agg(F.sum("daily_revenue").alias("v"))
    )
    a = {(r[0], r[1]): r[2] for r in rolled.collect()}
    b = {(r[0], r[1]): r[2] for r in monthly.collect()}
    assert a.keys() == b.keys()
    assert all(abs((a[k] or 0) - (b[k] or 0)) < 1e-6 for k in a)


def test_month_grain_columns(spark):
    df = monthly_state_revenue(
        spark.createDataFrame(BASE_ORDERS, ORDERS),
        spark.createDataFrame(BASE_CUSTOMERS, CUSTOMERS),
        spark.createDataFrame(BASE_PAYMENTS, PAYMENTS),
    )
    assert df.columns == ["order_month", "customer_state", "monthly_revenue"]
    assert {(r[0], r[1]): r[2] for r in df.collect()} == {("2021-03", "PA"): 50.0, ("2021-03", "RS"): 73.0}


def test_month_folders_are_pruned_and_rows_unchanged(spark, folder):
    orders = spark.createDataFrame(
        BASE_ORDERS + [
            ("late-1", "bo", "2021-03-31 23:59:59"),
            ("late-2", "bo", "2021-04-01 00:00:00"),
            ("odd-1", "ana", "2021-4-02 09:00:00"),  # malformed
            ("odd-2", "ana", None),
        ],
        ORDERS,
    )
    write_path(add_month_key(orders, "order_purchase_timestamp"), f"{folder}/o", ["order_month"])
    stored = read_path(spark, f"{folder}/o")
    since = dt.date(2021, 3, 31)
    recent = orders_since(stored, since)
    assert "(order_month" in plan_text(recent).split("PartitionFilters:")[1].split("\n")[0]
    assert sorted(r.order_id for r in recent.collect()) == ["late-1", "late-2"]
    assert sorted(r.order_id for r in orders_since(orders, since).collect()) == ["late-1", "late-2"]


def test_flagship_plan_reads_only_needed_columns_and_sums_map_side(spark, sf001):
    from strata.sources.readers import read_source

    o, c, p = (read_source(spark, sf001, n) for n in ("purchases", "shoppers", "payments"))
    plan = plan_text(daily_state_revenue(o, c, p))
    schemas = sorted(line.split("ReadSchema:")[1].strip() for line in plan.splitlines() if "ReadSchema:" in line)
    assert schemas == sorted([
        "struct<order_id:string,customer_id:string,order_purchase_timestamp:string>",
        "struct<customer_id:string,customer_state:string>",
        "struct<order_id:string,payment_value:double>",
    ])
    assert plan.count("partial_sum") == 2


def test_refresh_bound_is_pushed_to_the_scan(spark, sf001):
    from strata.sources.readers import read_source

    o, c, p = (read_source(spark, sf001, n) for n in ("purchases", "shoppers", "payments"))
    plan = plan_text(daily_state_revenue(o, c, p, since=dt.date(2023, 6, 30)))
    pushed = [line for line in plan.splitlines() if "PushedFilters:" in line and "order_purchase_timestamp" in line]
    assert pushed and "GreaterThanOrEqual(order_purchase_timestamp" in pushed[0]


def test_a_customer_with_two_states_always_gets_the_smaller(spark):
    rows = [("c", " sp"), ("c", "RJ "), ("c", None), ("d", None)]
    for order in (rows, rows[::-1]):
        customers = spark.createDataFrame(order, "customer_id string, customer_state string").coalesce(1)
        assert dict(map(tuple, customer_states(customers).collect())) == {"c": "RJ", "d": None}
