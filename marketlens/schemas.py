"""Declared column types of the raw extracts and of the published tables.

Jobs never infer types: every input is bound by column name and cast to the
types below, so a file with reordered or extra columns still loads the same.
"""

from __future__ import annotations

RAW_TABLES: dict[str, list[tuple[str, str]]] = {
    "market_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ],
    "order_lines": [
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(12,2)"),
        ("freight_value", "decimal(12,2)"),
    ],
    "buyers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "merchants": [
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ],
    "catalog_products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_lenght", "int"),
        ("product_description_lenght", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "int"),
        ("product_length_cm", "int"),
        ("product_height_cm", "int"),
        ("product_width_cm", "int"),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(12,2)"),
    ],
    "order_reviews": [
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"),
        ("review_answer_timestamp", "timestamp_ntz"),
    ],
    "order_events": [
        ("event_id", "bigint"),
        ("order_id", "string"),
        ("order_status", "string"),
        ("event_time", "timestamp_ntz"),
        ("ingest_time", "timestamp_ntz"),
    ],
    "zip_geo": [
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ],
    "category_names": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ],
}

# Keys under which repeated rows of a table are exact copies.
COPY_KEYS: dict[str, list[str]] = {
    "market_orders": ["order_id"],
    "order_lines": ["order_id", "order_item_id"],
    "buyers": ["customer_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "order_events": ["event_id", "ingest_time"],
}

SALES_COLUMNS = [
    ("customer_id", "string"), ("sales_id", "string"), ("seller_id", "string"),
    ("product_category", "string"), ("date", "date"), ("revenue", "double"),
    ("city", "string"), ("state", "string"),
]

DELIVERY_COLUMNS = [
    ("order_id", "string"), ("customer_id", "string"), ("product_id", "string"),
    ("seller_id", "string"), ("delivery_time_days", "int"), ("delivery_delay_days", "int"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"a string, b int"``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
