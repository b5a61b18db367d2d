"""Table specs for the bronze and silver layers, and the marketplace presets."""

from __future__ import annotations

from dataclasses import dataclass, field

from strata.functions.text import check_rules


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is landed (bronze) and curated (silver).

    ``month_of``: time column whose ``yyyy-MM`` partitions the bronze table.
    ``dedup_keys``: silver keeps one row per key (empty: no deduplication).
    ``prefer_present``: when deduplicating, a key keeps one of its rows where
    these columns are not NULL if it has one, the first column deciding first
    (any one row otherwise).
    ``text_rules``: column to rule name, applied after deduplication.
    ``profile_keys`` and ``time_columns`` describe the raw table for profiling.
    """

    name: str
    month_of: str | None = None
    dedup_keys: tuple[str, ...] = ()
    prefer_present: tuple[str, ...] = ()
    text_rules: dict[str, str] = field(default_factory=dict)
    profile_keys: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        check_rules(self.text_rules)

    @property
    def silver_name(self) -> str:
        return f"{self.name}_clean"


PURCHASE_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The eight marketplace tables: bronze partitioning, silver dedup keys and
# text rules, and the keys used to profile the raw data.
MARKETPLACE: tuple[TableSpec, ...] = (
    TableSpec(
        "purchases",
        month_of="order_purchase_timestamp",
        text_rules={"order_status": "lower"},
        profile_keys=("order_id",),
        time_columns=PURCHASE_TIMES,
    ),
    TableSpec(
        "shoppers",
        dedup_keys=("customer_id",),
        prefer_present=("customer_state",),
        text_rules={"customer_city": "title", "customer_state": "upper"},
        profile_keys=("customer_id",),
    ),
    TableSpec(
        "payments",
        text_rules={"payment_type": "lower"},
        profile_keys=("order_id", "payment_sequential"),
    ),
    TableSpec(
        "purchase_lines",
        dedup_keys=("order_id", "order_item_id"),
        profile_keys=("order_id", "order_item_id"),
        time_columns=("shipping_limit_date",),
    ),
    TableSpec(
        "goods",
        text_rules={"product_category_name": "lower"},
        profile_keys=("product_id",),
    ),
    TableSpec(
        "merchants",
        dedup_keys=("seller_id",),
        prefer_present=("seller_state",),
        text_rules={"seller_city": "title", "seller_state": "upper"},
        profile_keys=("seller_id",),
    ),
    TableSpec(
        "category_names",
        text_rules={"product_category_name": "lower", "product_category_name_english": "lower"},
        profile_keys=("product_category_name",),
    ),
    TableSpec(
        "geo_points",
        text_rules={"geolocation_city": "title", "geolocation_state": "upper"},
        profile_keys=("geolocation_zip_code_prefix",),
    ),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in MARKETPLACE}
