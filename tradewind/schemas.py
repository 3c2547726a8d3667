"""Declared schemas of the eight marketplace source tables.

Files are read with these schemas instead of inferred ones: inference scans a
file twice and turns codes such as zip prefixes into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", T.StringType()),
    ("order_item_id", T.LongType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", T.StringType()),
    ("payment_sequential", T.LongType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.LongType()),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", T.StringType()),
    ("order_id", T.StringType()),
    ("review_score", T.LongType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

CUSTOMERS = _schema(
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

PRODUCTS = _schema(
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_name_length", T.LongType()),
    ("product_description_length", T.LongType()),
    ("product_photos_qty", T.LongType()),
    ("product_weight_g", T.LongType()),
    ("product_length_cm", T.LongType()),
    ("product_height_cm", T.LongType()),
    ("product_width_cm", T.LongType()),
)

SELLERS = _schema(
    ("seller_id", T.StringType()),
    ("seller_zip_code_prefix", T.StringType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
