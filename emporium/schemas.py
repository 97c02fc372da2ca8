"""Schemas of the raw extracts and of the warehouse tables.

Raw extracts keep timestamps as text (parsed by the cleaning steps) and money
as decimal(12,2). Zip prefixes are text so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

ORDER_HEADERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", S), ("order_approved_at", S),
    ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
    ("order_estimated_delivery_date", S),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY),
)
ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)
ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
    ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", D),
    ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S),
)
GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)

# Every raw extract by table name, in load order.
RAW_SCHEMAS: dict[str, StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
    "geolocation": GEOLOCATION,
}

# The extracts the warehouse load needs; geolocation is optional everywhere.
WAREHOUSE_INPUTS = tuple(name for name in RAW_SCHEMAS if name != "geolocation")

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMESTAMPS = ("review_creation_date", "review_answer_timestamp")

L = LongType()
WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _schema(
        ("date_key", L), ("full_date", DateType()), ("day", I), ("month", I), ("year", I),
        ("quarter", I), ("month_name", S),
    ),
    "dim_customers": _schema(("customer_key", L), *[(f.name, f.dataType) for f in CUSTOMERS]),
    "dim_products": _schema(
        ("product_key", L), ("product_id", S), ("product_category_name_english", S),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "dim_sellers": _schema(("seller_key", L), *[(f.name, f.dataType) for f in SELLERS]),
    "fact_orders": _schema(
        ("order_id", S), ("customer_key", L), ("seller_key", L), ("product_key", L),
        ("date_key", L), ("price", MONEY), ("freight_value", MONEY), ("quantity", I),
        ("order_status", S),
    ),
    "fact_payments": _schema(
        ("order_id", S), ("payment_type", S), ("payment_installments", I), ("payment_value", MONEY),
    ),
    "fact_reviews": _schema(
        ("order_id", S), ("review_score", I), ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
}
WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)
