"""Reference SQL (DuckDB dialect) stating what the jobs in ``strata.jobs`` return.

Each constant is a query over the raw tables registered as views under their
own names. Tests run it with DuckDB and compare the result with the Spark
job's rows, ignoring row order.
"""

from __future__ import annotations

# The strict wall-clock layout yyyy-MM-dd HH:mm:ss, as a full-string match.
WALLCLOCK_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]"


def parse_sql(col: str) -> str:
    """DuckDB expression parsing ``col`` strictly; NULL when malformed."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{WALLCLOCK_REGEX}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def title_sql(col: str) -> str:
    """DuckDB expression for title case with words split on spaces only."""
    return (
        f"array_to_string(list_transform(string_split({col}, ' '), "
        f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"
    )


def revenue_sql(order_filter: str = "TRUE", payment_filter: str = "TRUE", grain: str = "day") -> str:
    """Revenue per period and customer state over filtered orders and payments."""
    period = (
        f"CAST({parse_sql('order_purchase_timestamp')} AS DATE)"
        if grain == "day"
        else f"strftime({parse_sql('order_purchase_timestamp')}, '%Y-%m')"
    )
    key, value = ("order_date", "daily_revenue") if grain == "day" else ("order_month", "monthly_revenue")
    return f"""
WITH tot AS (
  SELECT order_id, SUM(payment_value) AS t FROM payments WHERE {payment_filter} GROUP BY order_id
),
st AS (
  SELECT customer_id, min(upper(trim(customer_state, ' '))) AS s FROM shoppers GROUP BY customer_id
),
o AS (
  SELECT order_id, customer_id, {period} AS p FROM purchases WHERE {order_filter}
)
SELECT o.p AS {key}, st.s AS customer_state, SUM(tot.t) AS {value}
FROM o JOIN tot ON o.order_id = tot.order_id
LEFT JOIN st ON o.customer_id = st.customer_id
GROUP BY 1, 2
"""


PURCHASES_WITH_MONTH = f"""
SELECT *, strftime({parse_sql('order_purchase_timestamp')}, '%Y-%m') AS order_month FROM purchases
"""

SELLER_JOIN_LINES = "SELECT order_id, product_id, seller_id, price, freight_value FROM purchase_lines"

SHOPPERS_RENAMED = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       customer_city AS city, customer_state AS state
FROM shoppers
"""

PURCHASES_WITHOUT_LOAD_TIME = "SELECT * EXCLUDE (loaded_at) FROM purchases"

STANDARDIZED_SHOPPERS = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {title_sql("trim(customer_city, ' ')")} AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state
FROM shoppers
"""

FIRST_LINE_PER_KEY = """
SELECT * FROM purchase_lines
QUALIFY row_number() OVER (
  PARTITION BY order_id, order_item_id
  ORDER BY product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, shipping_limit_date ASC NULLS FIRST,
           price ASC NULLS FIRST, freight_value ASC NULLS FIRST
) = 1
"""

PAYMENT_TOTALS = "SELECT order_id, SUM(payment_value) AS payment_total FROM payments GROUP BY order_id"

PAYMENTS_BY_LOAD_DAY_AND_TYPE = """
SELECT CAST(loaded_at AS DATE) AS load_date, lower(trim(payment_type, ' ')) AS payment_type,
       SUM(payment_value) AS total_value
FROM payments GROUP BY 1, 2
"""

_ORDER_CUSTOMER_SELECT = """
SELECT o.customer_id, o.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.loaded_at, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM purchases o
"""

ORDERS_CUSTOMERS_INNER = _ORDER_CUSTOMER_SELECT + "JOIN shoppers c ON o.customer_id = c.customer_id"

ORDERS_CUSTOMERS_LEFT = _ORDER_CUSTOMER_SELECT + "LEFT JOIN shoppers c ON o.customer_id = c.customer_id"

ORDERS_WITH_PAYMENT_TOTALS = """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.loaded_at, o.customer_id, t.payment_total
FROM purchases o
JOIN (SELECT order_id, SUM(payment_value) AS payment_total FROM payments GROUP BY order_id) t
  ON o.order_id = t.order_id
"""

SELLERS_PER_SALT = """
SELECT m.*, s.salt FROM merchants m CROSS JOIN (SELECT CAST(range AS BIGINT) AS salt FROM range(8)) s
"""

PRODUCT_DIMENSION = """
WITH g AS (
  SELECT lower(trim(product_category_name, ' ')) AS product_category_name, product_id, product_name_length,
         product_description_length, product_photos_qty, product_weight_g, product_length_cm,
         product_height_cm, product_width_cm
  FROM goods
),
c AS (
  SELECT lower(trim(product_category_name, ' ')) AS product_category_name,
         lower(trim(product_category_name_english, ' ')) AS product_category_name_english
  FROM category_names
)
SELECT g.*, c.product_category_name_english
FROM g LEFT JOIN c ON g.product_category_name = c.product_category_name
"""

_LINES_SELLERS = """
SELECT l.seller_id, l.order_id, l.product_id, l.price, l.freight_value, m.seller_city, m.seller_state
FROM purchase_lines l
"""

LINES_SELLERS_LEFT = _LINES_SELLERS + "LEFT JOIN merchants m ON l.seller_id = m.seller_id"

LINES_SELLERS_INNER = _LINES_SELLERS + "JOIN merchants m ON l.seller_id = m.seller_id"

SELLER_LINE_COUNTS = """
SELECT seller_id, COUNT(*) AS line_count,
       COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM purchase_lines) AS line_share
FROM purchase_lines GROUP BY seller_id
"""

DAILY_STATE_REVENUE = revenue_sql()

SELLER_MONTHLY_REVENUE = f"""
WITH l AS ({FIRST_LINE_PER_KEY}),
st AS (
  SELECT seller_id, min(upper(trim(seller_state, ' '))) AS s FROM merchants GROUP BY seller_id
)
SELECT strftime({parse_sql('l.shipping_limit_date')}, '%Y-%m') AS ship_month, st.s AS seller_state,
       COUNT(*) AS line_count, SUM(l.price) AS item_revenue, SUM(l.freight_value) AS freight_revenue
FROM l LEFT JOIN st ON l.seller_id = st.seller_id
GROUP BY 1, 2
"""

MONTHLY_STATE_REVENUE = revenue_sql(grain="month")

LATE_ARRIVALS = f"""
WITH o AS (
  SELECT order_id, loaded_at, CAST({parse_sql('order_purchase_timestamp')} AS DATE) AS d FROM purchases
),
m AS (SELECT max(d) AS m FROM o WHERE loaded_at <= TIMESTAMP '2023-06-30 12:00:00'),
lo AS (
  SELECT d, COUNT(*) AS n FROM o, m
  WHERE o.loaded_at > TIMESTAMP '2023-06-30 12:00:00' AND o.d < m.m GROUP BY d
),
fd AS (SELECT order_id, min(d) AS d FROM o GROUP BY order_id),
lp AS (
  SELECT fd.d, COUNT(*) AS n FROM payments p JOIN fd ON p.order_id = fd.order_id, m
  WHERE p.loaded_at > TIMESTAMP '2023-06-30 12:00:00' AND fd.d < m.m GROUP BY fd.d
)
SELECT coalesce(lo.d, lp.d) AS order_date, coalesce(lo.n, 0) AS late_orders, coalesce(lp.n, 0) AS late_payments
FROM lo FULL JOIN lp ON lo.d = lp.d
"""

_SOURCE_TABLES = (
    "purchases", "shoppers", "payments", "purchase_lines", "goods", "merchants", "category_names", "geo_points",
)

BRONZE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in _SOURCE_TABLES
)

_DEDUP_KEYS = {
    "shoppers": "customer_id",
    "merchants": "seller_id",
    "purchase_lines": "order_id, order_item_id",
}

SILVER_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_in, "
    + (
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT {_DEDUP_KEYS[t]} FROM {t})) AS rows_out"
        if t in _DEDUP_KEYS
        else f"(SELECT COUNT(*) FROM {t}) AS rows_out"
    )
    for t in _SOURCE_TABLES
)

CURATED_PURCHASES = """
SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, loaded_at
FROM purchases
"""

CURATED_GOODS = """
SELECT product_id, lower(trim(product_category_name, ' ')) AS product_category_name, product_name_length,
       product_description_length, product_photos_qty, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm
FROM goods
"""

CURATED_PAYMENTS = """
SELECT order_id, payment_sequential, lower(trim(payment_type, ' ')) AS payment_type, payment_installments,
       payment_value, loaded_at
FROM payments
"""

CURATED_GEO_POINTS = f"""
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       {title_sql("trim(geolocation_city, ' ')")} AS geolocation_city,
       upper(trim(geolocation_state, ' ')) AS geolocation_state
FROM geo_points
"""

CURATED_CATEGORY_NAMES = """
SELECT lower(trim(product_category_name, ' ')) AS product_category_name,
       lower(trim(product_category_name_english, ' ')) AS product_category_name_english
FROM category_names
"""

_PROFILE_KEYS = {
    "purchases": ("order_id",),
    "shoppers": ("customer_id",),
    "payments": ("order_id", "payment_sequential"),
    "purchase_lines": ("order_id", "order_item_id"),
    "goods": ("product_id",),
    "merchants": ("seller_id",),
    "category_names": ("product_category_name",),
    "geo_points": ("geolocation_zip_code_prefix",),
}

_PROFILE_TIMES = {
    "purchases": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "purchase_lines": ("shipping_limit_date",),
}


def _profile_sql(t: str) -> str:
    keys = _PROFILE_KEYS[t]
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    no_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    bad = " + ".join(
        f"(CASE WHEN {c} IS NOT NULL AND {parse_sql(c)} IS NULL THEN 1 ELSE 0 END)"
        for c in _PROFILE_TIMES.get(t, ())
    ) or "0"
    return f"""SELECT '{t}' AS table_name, COUNT(*) AS row_count,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  CAST(COUNT(*) FILTER (WHERE {any_null}) AS BIGINT) AS null_key_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(keys)} FROM {t} WHERE {no_null})) AS distinct_keys,
  CAST(COALESCE(SUM({bad}), 0) AS BIGINT) AS bad_times
FROM {t}"""


RAW_QUALITY_REPORT = "\nUNION ALL\n".join(_profile_sql(t) for t in _SOURCE_TABLES)

TRIMMED_CITIES = "SELECT customer_id, customer_city, trim(customer_city, ' ') AS city_trimmed FROM shoppers"

LOWERED_PAYMENT_TYPES = """
SELECT order_id, payment_sequential, payment_type, lower(payment_type) AS type_lower FROM payments
"""

UPPERED_STATES = "SELECT customer_id, customer_state, upper(customer_state) AS state_upper FROM shoppers"

TITLED_CITIES = f"""
SELECT geolocation_zip_code_prefix, geolocation_city, {title_sql('geolocation_city')} AS city_title
FROM geo_points
"""

PAYMENT_LOAD_MONTHS = """
SELECT order_id, payment_sequential, loaded_at, strftime(loaded_at, '%Y-%m') AS load_month FROM payments
"""

PAYMENT_LOAD_DAYS = """
SELECT order_id, payment_sequential, loaded_at, CAST(loaded_at AS DATE) AS load_date FROM payments
"""

PARSED_PURCHASE_TIMES = f"""
SELECT order_id, order_purchase_timestamp, {parse_sql('order_purchase_timestamp')} AS purchase_time
FROM purchases
"""

TRUNCATED_PAYMENT_VALUES = """
SELECT order_id, payment_sequential, payment_value, CAST(trunc(payment_value) AS INTEGER) AS value_int
FROM payments
"""

SHOPPERS_AS_STORED = "SELECT * FROM shoppers"

PAYMENTS_AS_STORED = "SELECT * FROM payments"

LINES_AS_STORED = "SELECT * FROM purchase_lines"

LINES_WITH_SHIP_DATE = f"""
SELECT *, CAST({parse_sql('shipping_limit_date')} AS DATE) AS ship_date FROM purchase_lines
"""

PAYMENT_COUNTS_AND_TOTALS = """
SELECT order_id, COUNT(*) AS payment_count, SUM(payment_value) AS payment_total FROM payments GROUP BY order_id
"""

EXPIRED_GOLD_FILES = """
SELECT path, order_date, size_bytes, removed_at FROM gold_files
WHERE removed_at IS NOT NULL AND removed_at < TIMESTAMP '2024-01-07 00:00:00' - INTERVAL 168 HOUR
"""

ORDERS_SINCE_MARK = f"""
SELECT * FROM purchases
WHERE {parse_sql('order_purchase_timestamp')} >= TIMESTAMP '2023-06-30 00:00:00'
"""


def upsert_sql(target: str, source: str) -> str:
    """Every source row plus every target row whose key the source lacks (NULL-safe)."""
    return f"""
WITH t AS ({target}), s AS ({source})
SELECT * FROM s
UNION ALL
SELECT t.* FROM t
WHERE NOT EXISTS (
  SELECT 1 FROM s
  WHERE s.order_date IS NOT DISTINCT FROM t.order_date
    AND s.customer_state IS NOT DISTINCT FROM t.customer_state
)
"""


def refreshed_sql(cut: str, lookback_days: int) -> str:
    """Gold built from rows landed by ``cut``, refreshed from its mark minus lookback."""
    landed = f"loaded_at <= TIMESTAMP '{cut}'"
    built = revenue_sql(landed, landed)
    since = (
        f"{parse_sql('order_purchase_timestamp')} >= "
        f"CAST((SELECT max(order_date) FROM ({built})) - INTERVAL {lookback_days} DAY AS TIMESTAMP)"
    )
    return upsert_sql(built, revenue_sql(since))

STATE_REVENUE_TREND = f"""
WITH g AS ({DAILY_STATE_REVENUE})
SELECT a.order_date, a.customer_state, a.daily_revenue,
  (SELECT SUM(b.daily_revenue) FROM g b WHERE b.customer_state IS NOT DISTINCT FROM a.customer_state
     AND b.order_date BETWEEN a.order_date - 6 AND a.order_date) AS revenue_7d,
  (SELECT SUM(b.daily_revenue) FROM g b WHERE b.customer_state IS NOT DISTINCT FROM a.customer_state
     AND b.order_date BETWEEN a.order_date - 13 AND a.order_date - 7) AS previous_7d
FROM g a WHERE a.order_date IS NOT NULL
"""

CUSTOMER_RETENTION = f"""
WITH p AS (SELECT customer_id, min(customer_unique_id) AS person FROM shoppers GROUP BY 1),
b AS (
  SELECT person, order_id, date_trunc('month', {parse_sql('order_purchase_timestamp')}) AS m
  FROM purchases JOIN p USING (customer_id) WHERE {parse_sql('order_purchase_timestamp')} IS NOT NULL
),
c AS (SELECT *, min(m) OVER (PARTITION BY person) AS cohort FROM b),
s AS (SELECT cohort, count(DISTINCT person) AS n FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, m) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT person) AS buyers, count(DISTINCT order_id) AS order_count, count(DISTINCT person) / any_value(n) AS retention
FROM c JOIN s USING (cohort) GROUP BY cohort, m
"""

ORDER_SETTLEMENT = f"""
WITH v AS (
  SELECT order_id, price AS x FROM ({FIRST_LINE_PER_KEY}) UNION ALL SELECT order_id, freight_value FROM ({FIRST_LINE_PER_KEY})
),
l AS (SELECT order_id, SUM(x) AS line_total, 1 AS sold FROM v GROUP BY 1),
p AS (SELECT order_id, SUM(payment_value) AS payment_total, 1 AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)
SELECT order_id, line_total, payment_total,
  CASE WHEN sold IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'unpaid'
       WHEN abs(coalesce(line_total, 0) - coalesce(payment_total, 0)) < 0.005 THEN 'settled'
       WHEN coalesce(payment_total, 0) < coalesce(line_total, 0) THEN 'underpaid' ELSE 'overpaid' END AS settlement
FROM l FULL JOIN p USING (order_id)
"""


def broken_sql(table: str, column: str, target: str, cleaned: bool = False) -> str:
    """Values of ``table.column`` that the same column of ``target`` lacks, with their rows."""
    value = f"lower(trim({column}, ' '))" if cleaned else column
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {value} AS missing_value, count(*) AS row_count FROM {table}
WHERE {value} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT {value} AS v FROM {target}) t WHERE t.v = {value.replace(column, f'{table}.{column}')})
GROUP BY 3"""


BROKEN_REFERENCES = " UNION ALL ".join((
    broken_sql("purchases", "customer_id", "shoppers"), broken_sql("purchase_lines", "order_id", "purchases"),
    broken_sql("purchase_lines", "product_id", "goods"), broken_sql("purchase_lines", "seller_id", "merchants"),
    broken_sql("payments", "order_id", "purchases"), broken_sql("goods", "product_category_name", "category_names", True),
))


def home_sql(table: str, of: str) -> str:
    """Each id's cleaned state and city, the first by state and then city, with the city's place."""
    return f"""
SELECT h.id, h.state, h.city, lat, lng FROM (
  SELECT {of}_id AS id, upper(trim({of}_state, ' ')) AS state, {title_sql(f"trim({of}_city, ' ')")} AS city FROM {table}
  QUALIFY row_number() OVER (PARTITION BY {of}_id ORDER BY state NULLS LAST, city NULLS LAST) = 1
) h LEFT JOIN g ON h.state = g.state AND h.city = g.city"""


SHIPPING_LANES = f"""
WITH g AS (
  SELECT city, state, median(lat) AS lat, median(lng) AS lng FROM (
    SELECT DISTINCT {title_sql("trim(geolocation_city, ' ')")} AS city, upper(trim(geolocation_state, ' ')) AS state,
           geolocation_lat AS lat, geolocation_lng AS lng FROM geo_points
  ) GROUP BY 1, 2
),
c AS ({home_sql("shoppers", "customer")}), s AS ({home_sql("merchants", "seller")}),
o AS (SELECT order_id, min(customer_id) AS customer_id FROM purchases GROUP BY 1),
x AS (
  SELECT s.state AS seller_state, c.state AS customer_state, freight_value,
         12742 * asin(sqrt(least(1, sin(radians(c.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2))) AS km
  FROM ({FIRST_LINE_PER_KEY}) l LEFT JOIN o USING (order_id) LEFT JOIN c ON c.id = o.customer_id LEFT JOIN s ON s.id = l.seller_id
)
SELECT seller_state, customer_state, count(*) AS line_count, favg(freight_value) AS avg_freight, favg(km) AS avg_distance_km
FROM x GROUP BY 1, 2
"""

ORDER_STATUS_HISTORY = """
WITH s AS (SELECT order_id, loaded_at, max(lower(trim(order_status, ' '))) AS order_status FROM purchases GROUP BY 1, 2),
c AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
)
SELECT order_id, order_status, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS valid_to FROM c
"""

CATEGORY_MONTHLY_SALES = f"""
WITH p AS (SELECT product_id, min(lower(trim(product_category_name, ' '))) AS name FROM goods GROUP BY 1),
e AS (
  SELECT lower(trim(product_category_name, ' ')) AS name, min(lower(trim(product_category_name_english, ' '))) AS category
  FROM category_names GROUP BY 1
),
o AS (SELECT order_id, strftime(min({parse_sql('order_purchase_timestamp')}), '%Y-%m') AS order_month FROM purchases GROUP BY 1)
SELECT order_month, category, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(price) AS item_revenue, sum(freight_value) AS freight_total
FROM ({FIRST_LINE_PER_KEY}) l LEFT JOIN o USING (order_id) LEFT JOIN p USING (product_id) LEFT JOIN e USING (name)
GROUP BY 1, 2
"""

CUSTOMER_STATES = """
SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(upper(trim(customer_state, ' '))) AS customer_state
FROM shoppers GROUP BY 1
"""


def latest_orders_sql(*ties: str) -> str:
    """Each order's row that landed last; of several, the first by the columns ``ties``."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ties)
    return f"""
SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, {order}) = 1"""


DELIVERY_PERFORMANCE = f"""
WITH o AS ({latest_orders_sql(
    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date", "customer_id")}),
t AS (
  SELECT customer_id, {parse_sql('order_purchase_timestamp')} AS bought, {parse_sql('order_delivered_customer_date')} AS delivered,
         {parse_sql('order_estimated_delivery_date')} AS estimated FROM o
)
SELECT strftime(bought, '%Y-%m') AS order_month, customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(delivered AS DATE) > CAST(estimated AS DATE)) AS late_orders,
       avg(epoch(delivered - bought)) / 86400 AS avg_delivery_days
FROM t LEFT JOIN ({CUSTOMER_STATES}) USING (customer_id) WHERE delivered IS NOT NULL GROUP BY 1, 2
"""

ORDER_FACTS = f"""
WITH o AS ({latest_orders_sql("order_status", "order_purchase_timestamp", "order_delivered_customer_date", "customer_id")}),
l AS (
  SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers, sum(price) AS item_revenue, sum(freight_value) AS freight_total
  FROM ({FIRST_LINE_PER_KEY}) GROUP BY 1
)
SELECT order_id, customer_id, customer_unique_id, customer_state, lower(trim(order_status, ' ')) AS order_status,
       {parse_sql('order_purchase_timestamp')} AS purchase_time, {parse_sql('order_delivered_customer_date')} AS delivered_time,
       coalesce(n, 0) AS line_count, coalesce(sellers, 0) AS seller_count, item_revenue, freight_total, payment_total
FROM o LEFT JOIN l USING (order_id) LEFT JOIN ({PAYMENT_TOTALS}) USING (order_id) LEFT JOIN ({CUSTOMER_STATES}) USING (customer_id)
"""


def faults_sql(table: str, missing: str, bad_time: str, *references: tuple[str, str]) -> str:
    """Rows of a table per order and reason for which they are not accepted."""
    unknown = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL))" for c, t in references)
    faults = {"missing_value": missing, "bad_time": bad_time, "unknown_id": unknown, "repeated_row": "copy > 1"}
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, order_id, '{reason}' AS reason, count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY t) AS copy FROM {table} t) WHERE {fault} GROUP BY order_id"""
        for reason, fault in faults.items()
    )


QUARANTINED_ROW_COUNTS = " UNION ALL ".join((
    faults_sql("purchases", "customer_id IS NULL", f"{parse_sql('order_purchase_timestamp')} IS NULL", ("customer_id", "shoppers")),
    faults_sql(
        "purchase_lines", "seller_id IS NULL OR price IS NULL OR freight_value IS NULL", f"{parse_sql('shipping_limit_date')} IS NULL",
        ("seller_id", "merchants"), ("product_id", "goods"), ("order_id", "purchases"),
    ),
    faults_sql("payments", "payment_value IS NULL", "FALSE", ("order_id", "purchases")),
))

CUSTOMER_SEGMENTS = f"""
WITH p AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM shoppers GROUP BY 1),
b AS (
  SELECT customer_unique_id, order_id, max(CAST({parse_sql('order_purchase_timestamp')} AS DATE)) AS day
  FROM purchases JOIN p USING (customer_id) WHERE {parse_sql('order_purchase_timestamp')} IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT customer_unique_id, max(day) AS last_purchase, count(*) AS order_count, round(coalesce(sum(payment_total), 0), 2) AS total_paid
  FROM b LEFT JOIN ({PAYMENT_TOTALS}) USING (order_id) GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER () AS value_score
FROM s
"""

BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders,
       any_value(nx.orders) AS orders_a, any_value(ny.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(nx.orders) * any_value(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""
