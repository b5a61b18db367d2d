"""Declared schemas of the raw marketplace tables.

Raw date-time columns stay strings, exactly as the source delivers them;
``loaded_at`` is the landing time added on arrival.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` with simple types."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

PURCHASES = columns(
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string, loaded_at timestamp_ntz"
)
PURCHASE_LINES = columns(
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date string, price double, freight_value double"
)
PAYMENTS = columns(
    "order_id string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value double, loaded_at timestamp_ntz"
)
SHOPPERS = columns(
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string"
)
MERCHANTS = columns(
    "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
)
GOODS = columns(
    "product_id string, product_category_name string, product_name_length int, "
    "product_description_length int, product_photos_qty int, product_weight_g int, "
    "product_length_cm int, product_height_cm int, product_width_cm int"
)
CATEGORY_NAMES = columns(
    "product_category_name string, product_category_name_english string"
)
GEO_POINTS = columns(
    "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string"
)
GOLD_FILES = columns(
    "path string, order_date date, size_bytes bigint, record_count bigint, "
    "added_at timestamp_ntz, removed_at timestamp_ntz"
)

# Stored daily revenue per purchase date and customer state.
GOLD = columns("order_date date, customer_state string, daily_revenue double")

SOURCES: dict[str, StructType] = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "payments": PAYMENTS,
    "purchase_lines": PURCHASE_LINES,
    "goods": GOODS,
    "merchants": MERCHANTS,
    "category_names": CATEGORY_NAMES,
    "geo_points": GEO_POINTS,
    "gold_files": GOLD_FILES,
}
