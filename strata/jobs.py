"""Jobs over a landing folder of raw marketplace tables.

Each job takes a SparkSession and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that store
tables write them below the session's ``spark.checkpoint.dir`` in a fresh
folder per run and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.functions.salt import cast_int, hash_bucket, hash_key, random_scaled
from strata.functions.text import lower_text, title_text, trim_spaces, upper_text
from strata.functions.time import day_of, month_of, parse_wallclock
from strata.operators.aggregates import count_rows, key_shares, sum_by_key
from strata.operators.buying import bought_together, person_totals, score_persons
from strata.operators.cleaning import dedup_by_key, standardize_text
from strata.operators.columns import (
    add_day_key,
    add_month_key,
    drop_columns,
    project_columns,
    rename_columns,
    repartition_by_key,
)
from strata.operators.forecast import forecast_revenue
from strata.operators.joins import (
    SALT_BUCKETS,
    enrich,
    join_preaggregated,
    keyed_join,
    replicate_over_salts,
    salted_join,
)
from strata.operators.revenue import (
    ORDER_TIME,
    daily_state_revenue,
    monthly_state_revenue,
    orders_since,
    seller_month_revenue,
)
from strata.operators.quality import profile
from strata.operators import reports
from strata.operators.screening import Checks, screen, store_screened
from strata.operators.upkeep import ZORDER_BUCKETS, expired_files, file_layout, zorder
from strata.plans import bronze, gold, silver
from strata.plans.run import run_all
from strata.plans.specs import SPECS
from strata.sources.readers import read_path, read_source, read_table
from strata.sources.schemas import PURCHASE_LINES
from strata.sources.workspace import fresh_folder
from strata.sources.writers import GOLD_ROWS_PER_FILE, write_path, write_table

# Landing cut that the example refresh and lateness reports replay.
REFRESH_CUT = dt.datetime(2023, 6, 30, 12, 0, 0)
# Mark date of the example incremental filter.
REFRESH_MARK = dt.date(2023, 6, 30)
# Trailing window a lookback refresh recomputes.
LOOKBACK_DAYS = 7
# Inventory listing time of the example file expiry.
INVENTORY_LISTED_AT = dt.datetime(2024, 1, 7, 0, 0, 0)
# First day of the example revenue forecast.
FORECAST_FROM = dt.date(2023, 12, 4)
# First month of the scheduled refresh replay.
FIRST_REFRESH_MONTH = dt.date(2021, 1, 1)
# Seed of the random salt.
RANDOM_SALT_SEED = 7
# Partitions requested when orders are hash-partitioned by month.
MONTH_PARTITIONS = 16

SELLER_LINE_COLUMNS = ("order_id", "product_id", "seller_id", "price", "freight_value")
SELLER_COLUMNS = ("seller_id", "seller_city", "seller_state")
SALTED_OUTPUT = ("seller_id", "order_id", "product_id", "price", "freight_value", "seller_city", "seller_state")


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _revenue_inputs(spark: SparkSession, source_dir: str):
    return (
        _src(spark, source_dir, "purchases"),
        _src(spark, source_dir, "shoppers"),
        _src(spark, source_dir, "payments"),
    )


# ---------------------------------------------------------------- projections


def purchases_with_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders plus ``order_month`` (yyyy-MM of the purchase time, NULL if malformed)."""
    return add_month_key(_src(spark, source_dir, "purchases"), ORDER_TIME)


def seller_join_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines narrowed to the five columns the seller join needs."""
    return project_columns(_src(spark, source_dir, "purchase_lines"), SELLER_LINE_COLUMNS)


def shoppers_renamed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with ``customer_city`` renamed ``city`` and ``customer_state`` renamed ``state``."""
    return rename_columns(
        _src(spark, source_dir, "shoppers"), {"customer_city": "city", "customer_state": "state"}
    )


def purchases_without_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders without the helper ``loaded_at`` column."""
    return drop_columns(_src(spark, source_dir, "purchases"), ["loaded_at"])


def standardized_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers with city title-cased and state upper-cased (both trimmed)."""
    return standardize_text(
        _src(spark, source_dir, "shoppers"), {"customer_city": "title", "customer_state": "upper"}
    )


def first_line_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One order line per (order_id, order_item_id): the first by the other columns."""
    lines = _src(spark, source_dir, "purchase_lines")
    return dedup_by_key(
        lines,
        ["order_id", "order_item_id"],
        ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    )


def repartitioned_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders plus ``order_month``, hash-partitioned by month into 16 partitions."""
    return repartition_by_key(purchases_with_month(spark, source_dir), MONTH_PARTITIONS, "order_month")


def orders_since_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders purchased at or after midnight of the mark date."""
    return orders_since(_src(spark, source_dir, "purchases"), REFRESH_MARK)


# ---------------------------------------------------------------- scalar functions


def trimmed_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer city with outer spaces removed."""
    s = _src(spark, source_dir, "shoppers")
    return s.select("customer_id", "customer_city", trim_spaces("customer_city").alias("city_trimmed"))


def lowered_payment_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment type lower-cased."""
    p = _src(spark, source_dir, "payments")
    return p.select("order_id", "payment_sequential", "payment_type", lower_text("payment_type").alias("type_lower"))


def uppered_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer state upper-cased."""
    s = _src(spark, source_dir, "shoppers")
    return s.select("customer_id", "customer_state", upper_text("customer_state").alias("state_upper"))


def titled_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location city title-cased, words split on spaces only."""
    g = _src(spark, source_dir, "geo_points")
    return g.select(
        "geolocation_zip_code_prefix", "geolocation_city", title_text("geolocation_city").alias("city_title")
    )


def payment_load_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing month (yyyy-MM) of each payment."""
    p = _src(spark, source_dir, "payments")
    return p.select("order_id", "payment_sequential", "loaded_at", month_of("loaded_at").alias("load_month"))


def payment_load_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing date of each payment."""
    p = _src(spark, source_dir, "payments")
    return p.select("order_id", "payment_sequential", "loaded_at", day_of("loaded_at").alias("load_date"))


def parsed_purchase_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase time parsed strictly as yyyy-MM-dd HH:mm:ss, NULL when malformed."""
    o = _src(spark, source_dir, "purchases")
    return o.select("order_id", ORDER_TIME, parse_wallclock(ORDER_TIME).alias("purchase_time"))


def order_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """XXH64 (seed 42) of every distinct order id of the order lines."""
    ids = _src(spark, source_dir, "purchase_lines").select("order_id").distinct()
    return ids.select("order_id", hash_key("order_id").alias("order_hash"))


def order_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salt bucket 0 to 7 of every distinct order id: its hash modulo 8, non-negative."""
    ids = _src(spark, source_dir, "purchase_lines").select("order_id").distinct()
    return ids.select("order_id", hash_bucket("order_id", SALT_BUCKETS).alias("bucket"))


def random_line_salts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded uniform draw in [0, 8) per order line."""
    lines = _src(spark, source_dir, "purchase_lines")
    return lines.select("order_id", "order_item_id", random_scaled(SALT_BUCKETS, RANDOM_SALT_SEED).alias("r"))


def truncated_payment_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment value truncated toward zero, as int."""
    p = _src(spark, source_dir, "payments")
    return p.select("order_id", "payment_sequential", "payment_value", cast_int("payment_value").alias("value_int"))


# ---------------------------------------------------------------- aggregates


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of payment values per order."""
    return sum_by_key(_src(spark, source_dir, "payments"), "order_id", "payment_value", "payment_total")


def payments_by_load_day_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment values summed per landing date and cleaned payment type."""
    p = _src(spark, source_dir, "payments").select(
        day_of("loaded_at").alias("load_date"),
        lower_text(trim_spaces("payment_type")).alias("payment_type"),
        "payment_value",
    )
    return sum_by_key(p, ["load_date", "payment_type"], "payment_value", "total_value")


def seller_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per seller and each seller's share of all lines, to find hot keys."""
    return key_shares(_src(spark, source_dir, "purchase_lines"), "seller_id", "line_count", "line_share")


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per purchase date and customer state over all raw rows."""
    return daily_state_revenue(*_revenue_inputs(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per purchase month and customer state over all raw rows."""
    return monthly_state_revenue(*_revenue_inputs(spark, source_dir))


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, item revenue and freight per ship-by month and seller state.

    Lines are deduplicated per (order_id, order_item_id), keeping the first
    row by the other columns so the result repeats exactly.
    """
    lines = first_line_per_key(spark, source_dir)
    return seller_month_revenue(lines, _src(spark, source_dir, "merchants"))


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and payments landed after the refresh cut for dates before the gold mark."""
    orders, _, payments = _revenue_inputs(spark, source_dir)
    return gold.late_arrivals(orders, payments, REFRESH_CUT)


def revenue_cut_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 1/16 to 15/16 quantiles of daily revenue, the Z-order range bounds."""
    daily = daily_state_revenue(*_revenue_inputs(spark, source_dir))
    probs = [b / ZORDER_BUCKETS for b in range(1, ZORDER_BUCKETS)]
    sketch = daily.agg(F.percentile_approx("daily_revenue", probs, 10_000).alias("q"))
    return sketch.select(F.posexplode("q").alias("pos", "cut_point")).select(
        (F.col("pos") + 1).cast("int").alias("bucket"), F.col("cut_point").cast("double")
    )


# ---------------------------------------------------------------- joins

_ORDER_CUSTOMER_COLUMNS = [
    "customer_id", "order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "loaded_at", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
]


def _orders_customers(spark: SparkSession, source_dir: str, how: str, strategy: str) -> DataFrame:
    orders = _src(spark, source_dir, "purchases")
    customers = _src(spark, source_dir, "shoppers")
    return keyed_join(orders, customers, "customer_id", how, strategy).select(*_ORDER_CUSTOMER_COLUMNS)


def orders_customers_shuffled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join of orders and customers as a sort-merge join; neither side broadcast."""
    return _orders_customers(spark, source_dir, "inner", "shuffle")


def orders_customers_broadcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join of orders and customers with the customers broadcast (size-checked)."""
    return _orders_customers(spark, source_dir, "inner", "broadcast")


def orders_lookup_customers_broadcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join of orders to customers with the customers broadcast (size-checked)."""
    return _orders_customers(spark, source_dir, "left", "broadcast")


def orders_lookup_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join of orders to customers, strategy chosen by Spark at run time."""
    return _orders_customers(spark, source_dir, "left", "auto")


def orders_with_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with its payment total; orders without payments drop out."""
    orders = _src(spark, source_dir, "purchases")
    payments = _src(spark, source_dir, "payments")
    out = join_preaggregated(orders, payments, "order_id", "payment_value", "payment_total")
    return out.select(
        "order_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        "loaded_at", "customer_id", "payment_total",
    )


def sellers_per_salt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every seller row once per salt value 0 to 7."""
    return replicate_over_salts(_src(spark, source_dir, "merchants"), SALT_BUCKETS, "salt")


def _product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    goods = silver.curate(_src(spark, source_dir, "goods"), SPECS["goods"])
    names = silver.curate(_src(spark, source_dir, "category_names"), SPECS["category_names"])
    return keyed_join(goods, names, "product_category_name", "left", "broadcast")


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product with the English name of its cleaned category."""
    return _product_dimension(spark, source_dir)


def _enriched_items(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = silver.curate(_src(spark, source_dir, "purchase_lines"), SPECS["purchase_lines"])
    sellers = silver.curate(_src(spark, source_dir, "merchants"), SPECS["merchants"])
    return enrich(lines, [(_product_dimension(spark, source_dir), "product_id"), (sellers, "seller_id")])


def enriched_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order lines with their product dimension and seller location."""
    return _enriched_items(spark, source_dir)


def enriched_item_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of enriched order item rows."""
    return count_rows(_enriched_items(spark, source_dir), "row_count")


def _salt_inputs(spark: SparkSession, source_dir: str):
    lines = project_columns(_src(spark, source_dir, "purchase_lines"), SELLER_LINE_COLUMNS)
    sellers = project_columns(_src(spark, source_dir, "merchants"), SELLER_COLUMNS)
    return lines, sellers


def lines_sellers_hash_salted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join of lines to sellers, hot sellers spread over 8 buckets by order-id hash."""
    lines, sellers = _salt_inputs(spark, source_dir)
    out = salted_join(lines, sellers, "seller_id", "left", SALT_BUCKETS, spread_by="order_id")
    return out.select(*SALTED_OUTPUT)


def lines_sellers_random_salted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join of lines to sellers, hot sellers spread over 8 buckets by a seeded draw."""
    lines, sellers = _salt_inputs(spark, source_dir)
    out = salted_join(lines, sellers, "seller_id", "inner", SALT_BUCKETS, seed=RANDOM_SALT_SEED)
    return out.select(*SALTED_OUTPUT)


# ---------------------------------------------------------------- reports

REFERENCES = (
    ("purchases", "customer_id", "shoppers"),
    ("purchase_lines", "order_id", "purchases"),
    ("purchase_lines", "product_id", "goods"),
    ("purchase_lines", "seller_id", "merchants"),
    ("payments", "order_id", "purchases"),
    ("goods", "product_category_name", "category_names"),
)


def state_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold with each state's revenue of the trailing seven days and the seven before."""
    return reports.revenue_trend(gold_initial_write(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people of each month of first purchase buy again in each later month."""
    return reports.retention(_src(spark, source_dir, "purchases"), _src(spark, source_dir, "shoppers"))


def order_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's line and payment totals, and whether it is settled."""
    return reports.settlement(first_line_per_key(spark, source_dir), _src(spark, source_dir, "payments"))


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and categories that raw tables refer to but no table defines."""
    tables = {name: _src(spark, source_dir, name) for name in SPECS}
    return reports.broken_references(tables, REFERENCES, {"product_category_name": "lower"})


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, freight and distance per seller state and customer state."""
    others = (_src(spark, source_dir, name) for name in ("purchases", "shoppers", "merchants", "geo_points"))
    return reports.shipping_lanes(first_line_per_key(spark, source_dir), *others)


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue and freight per purchase month and product category."""
    others = (_src(spark, source_dir, name) for name in ("purchases", "goods", "category_names"))
    return reports.category_sales(first_line_per_key(spark, source_dir), *others)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and late orders and days to delivery per purchase month and customer state."""
    return reports.delivery_performance(_src(spark, source_dir, "purchases"), _src(spark, source_dir, "shoppers"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person who bought, scored by how recently, how often and for how much."""
    path = f"{fresh_folder(spark, 'segments')}/totals"
    write_path(person_totals(*_revenue_inputs(spark, source_dir)), path)
    return score_persons(read_path(spark, path))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance they do."""
    return bought_together(_src(spark, source_dir, "purchase_lines"))


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected revenue per day and customer state for the four weeks after the stored gold ends."""
    past = daily_state_revenue(*_revenue_inputs(spark, source_dir)).where(F.col("order_date") < F.lit(FORECAST_FROM))
    path = f"{fresh_folder(spark, 'forecast')}/history"
    write_path(past, path)
    return forecast_revenue(read_path(spark, path), FORECAST_FROM)


def stored_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per order, stored in place of earlier contents and read back."""
    orders, customers, payments = _revenue_inputs(spark, source_dir)
    path = f"{fresh_folder(spark, 'order_facts')}/order_facts"
    write_path(reports.order_facts(orders, customers, first_line_per_key(spark, source_dir), payments), path)
    return spark.read.parquet(path)


RAW_CHECKS = {
    "purchases": Checks(("customer_id",), (ORDER_TIME,), (("customer_id", "shoppers"),)),
    "purchase_lines": Checks(
        ("seller_id", "price", "freight_value"), ("shipping_limit_date",),
        (("seller_id", "merchants"), ("product_id", "goods"), ("order_id", "purchases")),
    ),
    "payments": Checks(("payment_value",), (), (("order_id", "purchases"),)),
}


def quarantined_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows stored as accepted or quarantined; the quarantined ones per table, order and reason."""
    tables = {name: _src(spark, source_dir, name) for name in SPECS}
    folder = fresh_folder(spark, "screened")
    counts = []
    for name, checks in RAW_CHECKS.items():
        _, quarantined = store_screened(screen(tables[name], checks, tables), f"{folder}/{name}")
        faults = quarantined.select("order_id", F.explode("reasons").alias("reason"))
        counts.append(faults.groupBy(F.lit(name).alias("table_name"), "order_id", "reason").agg(F.count("*").alias("row_count")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# ---------------------------------------------------------------- storage


def stored_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders stored one folder per purchase month, read back."""
    spec = SPECS["purchases"]
    path = f"{fresh_folder(spark, 'orders_by_month')}/purchases"
    bronze.land(_src(spark, source_dir, "purchases"), spec, path)
    return bronze.read_bronze(spark, spec, path)


def stored_customers_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers stored as a named table with an explicit path, read back by name."""
    path = f"{fresh_folder(spark, 'shoppers_table')}/shoppers"
    write_table(spark, _src(spark, source_dir, "shoppers"), "shoppers", path)
    return read_table(spark, "shoppers")


def stored_lines_by_ship_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines stored one folder per ship-by date, read back."""
    path = f"{fresh_folder(spark, 'lines_by_ship_day')}/purchase_lines"
    lines = add_day_key(_src(spark, source_dir, "purchase_lines"), "shipping_limit_date", "ship_date")
    write_path(lines, path, ["ship_date"], layout="rebalance")
    schema = StructType([*PURCHASE_LINES.fields, StructField("ship_date", DateType())])
    return read_path(spark, path, schema)


def stored_lines_row_capped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines stored with at most 50,000 rows per file, read back."""
    path = f"{fresh_folder(spark, 'lines_capped')}/purchase_lines"
    write_path(_src(spark, source_dir, "purchase_lines"), path, (), GOLD_ROWS_PER_FILE)
    return read_path(spark, path, PURCHASE_LINES)


# ---------------------------------------------------------------- layers


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the eight raw tables as bronze; rows per stored table."""
    raw = {s.name: _src(spark, source_dir, s.name) for s in SPECS.values()}
    return bronze.ingest(spark, raw, fresh_folder(spark, "bronze"))


def bronze_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze orders with their purchase month, stored by month and read back."""
    return stored_orders_by_month(spark, source_dir)


def silver_curate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate and store the eight tables; rows in and out per table."""
    raw = {s.name: _src(spark, source_dir, s.name) for s in SPECS.values()}
    return silver.curate_all(spark, raw, fresh_folder(spark, "silver"))


def _curated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    spec = SPECS[name]
    return silver.store(spark, _src(spark, source_dir, name), spec, fresh_folder(spark, "silver"))


def curated_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders (status trimmed and lower-cased), stored as purchases_clean, read back by name."""
    return _curated(spark, source_dir, "purchases")


def curated_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers (one row per id, city title-cased, state upper-cased), stored as shoppers_clean."""
    return _curated(spark, source_dir, "shoppers")


def curated_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments (type trimmed and lower-cased), stored as payments_clean, read back by name."""
    return _curated(spark, source_dir, "payments")


def curated_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver order items (one row per order and line number), stored as purchase_lines_clean."""
    return _curated(spark, source_dir, "purchase_lines")


def curated_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products (category trimmed and lower-cased), stored as goods_clean, read back by name."""
    return _curated(spark, source_dir, "goods")


def curated_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sellers (one row per id, city title-cased, state upper-cased), stored as merchants_clean."""
    return _curated(spark, source_dir, "merchants")


def curated_category_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver category translation (both names trimmed and lower-cased), stored as category_names_clean."""
    return _curated(spark, source_dir, "category_names")


def curated_geo_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver zip-code locations (city title-cased, state upper-cased), stored as geo_points_clean."""
    return _curated(spark, source_dir, "geo_points")


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact repeats, missing and repeated keys and bad times per raw table."""
    reports = [
        profile(_src(spark, source_dir, s.name), s.name, s.profile_keys, s.time_columns)
        for s in SPECS.values()
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- gold


def gold_initial_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build gold from all raw rows, store it by date, and read it back."""
    path = f"{fresh_folder(spark, 'gold')}/gold"
    gold.write_gold(daily_state_revenue(*_revenue_inputs(spark, source_dir)), path)
    return gold.read_gold(spark, path)


def refresh_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold kept current by a refresh at the end of every month; final table."""
    orders, customers, payments = _revenue_inputs(spark, source_dir)
    last = orders.agg(F.max("loaded_at")).first()[0]
    last_payment = payments.agg(F.max("loaded_at")).first()[0]
    latest = max(t for t in (last, last_payment, dt.datetime(FIRST_REFRESH_MONTH.year, 1, 1)) if t)
    cuts = gold.month_end_cuts(latest, FIRST_REFRESH_MONTH)
    folder = fresh_folder(spark, "refresh_sequence")
    path = f"{folder}/gold"
    gold.replay_refreshes(spark, path, orders, customers, payments, cuts, f"{folder}/runs")
    return gold.read_gold(spark, path)


def repaired_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold kept exact by a touched-date refresh at the end of every month; final table."""
    orders, customers, payments = _revenue_inputs(spark, source_dir)
    last = orders.agg(F.max("loaded_at")).first()[0]
    last_payment = payments.agg(F.max("loaded_at")).first()[0]
    latest = max(t for t in (last, last_payment, dt.datetime(FIRST_REFRESH_MONTH.year, 1, 1)) if t)
    cuts = gold.month_end_cuts(latest, FIRST_REFRESH_MONTH)
    folder = fresh_folder(spark, "repaired_sequence")
    path = f"{folder}/gold"
    gold.replay_touched(spark, path, orders, customers, payments, cuts, f"{folder}/runs")
    return gold.read_gold(spark, path)


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold job over the curated tables: build, store, refresh, cluster; final gold."""
    raw = {n: _src(spark, source_dir, n) for n in ("purchases", "shoppers", "payments")}
    cur = {n: silver.curate(df, SPECS[n]) for n, df in raw.items()}
    path = gold.publish(spark, cur["purchases"], cur["shoppers"], cur["payments"], fresh_folder(spark, "publish"))
    return gold.read_gold(spark, path)


def clustered_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold stored by date, then rewritten clustered by state and revenue; read back."""
    folder = fresh_folder(spark, "zorder")
    gold.write_gold(daily_state_revenue(*_revenue_inputs(spark, source_dir)), f"{folder}/gold")
    zorder(gold.read_gold(spark, f"{folder}/gold"), f"{folder}/clustered", "order_date",
           gold.CLUSTER_COLUMNS, GOLD_ROWS_PER_FILE)
    return gold.read_gold(spark, f"{folder}/clustered")


def gold_file_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, rows and bytes per gold date folder, as first stored and after clustering.

    Gold is built from the raw tables and stored one file per date, then
    rewritten clustered by state and revenue as the publish step does. The
    report has one row per (layout, order_date), layout ``stored`` or
    ``clustered``, so the effect of the rewrite on file counts and sizes can be
    read from the files themselves. Both layouts hold the same rows per date.
    """
    folder = fresh_folder(spark, "layout")
    stored, clustered = f"{folder}/gold", f"{folder}/clustered"
    gold.write_gold(daily_state_revenue(*_revenue_inputs(spark, source_dir)), stored)
    zorder(gold.read_gold(spark, stored), clustered, "order_date", gold.CLUSTER_COLUMNS, GOLD_ROWS_PER_FILE)
    reports = [
        file_layout(gold.read_gold(spark, path), "order_date").select(F.lit(name).alias("layout"), "*")
        for name, path in (("stored", stored), ("clustered", clustered))
    ]
    return reports[0].unionByName(reports[1])


def expired_gold_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory files retired longer than 168 hours before the listing time."""
    return expired_files(_src(spark, source_dir, "gold_files"), INVENTORY_LISTED_AT)


def end_to_end_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw to bronze to silver to gold, refreshed, clustered, files expired; final gold."""
    path = run_all(spark, source_dir, fresh_folder(spark, "run"), INVENTORY_LISTED_AT)
    return gold.read_gold(spark, path)

