"""Every job with reference SQL returns the rows that SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from strata import jobs, oracle
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.purchases_with_month, oracle.PURCHASES_WITH_MONTH),
    (jobs.seller_join_lines, oracle.SELLER_JOIN_LINES),
    (jobs.shoppers_renamed, oracle.SHOPPERS_RENAMED),
    (jobs.purchases_without_load_time, oracle.PURCHASES_WITHOUT_LOAD_TIME),
    (jobs.standardized_shoppers, oracle.STANDARDIZED_SHOPPERS),
    (jobs.first_line_per_key, oracle.FIRST_LINE_PER_KEY),
    (jobs.payment_totals, oracle.PAYMENT_TOTALS),
    (jobs.payments_by_load_day_and_type, oracle.PAYMENTS_BY_LOAD_DAY_AND_TYPE),
    (jobs.orders_customers_shuffled, oracle.ORDERS_CUSTOMERS_INNER),
    (jobs.orders_customers_broadcast, oracle.ORDERS_CUSTOMERS_INNER),
    (jobs.orders_lookup_customers_broadcast, oracle.ORDERS_CUSTOMERS_LEFT),
    (jobs.orders_lookup_customers, oracle.ORDERS_CUSTOMERS_LEFT),
    (jobs.orders_with_payment_totals, oracle.ORDERS_WITH_PAYMENT_TOTALS),
    (jobs.sellers_per_salt, oracle.SELLERS_PER_SALT),
    (jobs.product_dimension, oracle.PRODUCT_DIMENSION),
    (jobs.lines_sellers_hash_salted, oracle.LINES_SELLERS_LEFT),
    (jobs.lines_sellers_random_salted, oracle.LINES_SELLERS_INNER),
    (jobs.seller_line_counts, oracle.SELLER_LINE_COUNTS),
    (jobs.daily_revenue, oracle.DAILY_STATE_REVENUE),
    (jobs.monthly_revenue, oracle.MONTHLY_STATE_REVENUE),
    (jobs.seller_monthly_revenue, oracle.SELLER_MONTHLY_REVENUE),
    (jobs.late_rows, oracle.LATE_ARRIVALS),
    (jobs.state_revenue_trend, oracle.STATE_REVENUE_TREND),
    (jobs.shipping_lanes, oracle.SHIPPING_LANES),
    (jobs.customer_retention, oracle.CUSTOMER_RETENTION),
    (jobs.broken_references, oracle.BROKEN_REFERENCES),
    (jobs.order_settlement, oracle.ORDER_SETTLEMENT),
    (jobs.category_monthly_sales, oracle.CATEGORY_MONTHLY_SALES),
    (jobs.delivery_performance, oracle.DELIVERY_PERFORMANCE),
    (jobs.customer_segments, oracle.CUSTOMER_SEGMENTS),
    (jobs.products_bought_together, oracle.BOUGHT_TOGETHER),
    (jobs.stored_order_facts, oracle.ORDER_FACTS),
    (jobs.quarantined_row_counts, oracle.QUARANTINED_ROW_COUNTS),
    (jobs.bronze_ingest, oracle.BRONZE_ROW_COUNTS),
    (jobs.bronze_orders_by_month, oracle.PURCHASES_WITH_MONTH),
    (jobs.silver_curate, oracle.SILVER_ROW_COUNTS),
    (jobs.curated_purchases, oracle.CURATED_PURCHASES),
    (jobs.curated_goods, oracle.CURATED_GOODS),
    (jobs.curated_payments, oracle.CURATED_PAYMENTS),
    (jobs.curated_geo_points, oracle.CURATED_GEO_POINTS),
    (jobs.curated_category_names, oracle.CURATED_CATEGORY_NAMES),
    (jobs.raw_quality_report, oracle.RAW_QUALITY_REPORT),
    (jobs.trimmed_cities, oracle.TRIMMED_CITIES),
    (jobs.lowered_payment_types, oracle.LOWERED_PAYMENT_TYPES),
    (jobs.uppered_states, oracle.UPPERED_STATES),
    (jobs.titled_cities, oracle.TITLED_CITIES),
    (jobs.payment_load_months, oracle.PAYMENT_LOAD_MONTHS),
    (jobs.payment_load_days, oracle.PAYMENT_LOAD_DAYS),
    (jobs.parsed_purchase_times, oracle.PARSED_PURCHASE_TIMES),
    (jobs.truncated_payment_values, oracle.TRUNCATED_PAYMENT_VALUES),
    (jobs.stored_orders_by_month, oracle.PURCHASES_WITH_MONTH),
    (jobs.stored_customers_by_name, oracle.SHOPPERS_AS_STORED),
    (jobs.stored_lines_by_ship_day, oracle.LINES_WITH_SHIP_DATE),
    (jobs.stored_lines_row_capped, oracle.LINES_AS_STORED),
    (jobs.repartitioned_by_month, oracle.PURCHASES_WITH_MONTH),
    (jobs.expired_gold_files, oracle.EXPIRED_GOLD_FILES),
    (jobs.orders_since_mark, oracle.ORDERS_SINCE_MARK),
    (jobs.gold_initial_write, oracle.DAILY_STATE_REVENUE),
    (jobs.clustered_gold, oracle.DAILY_STATE_REVENUE),
    (jobs.gold_publish, oracle.DAILY_STATE_REVENUE),
    (jobs.end_to_end_run, oracle.DAILY_STATE_REVENUE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck, sql))
