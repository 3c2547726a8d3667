"""Small hand-built source tables for semantic tests.

Values are made up for the tests; unspecified columns are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tradewind.schemas import SOURCE_SCHEMAS

# Columns given per row, in order, for each table.
GIVEN = {
    "order_headers": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("order_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "order_reviews": ("review_id", "order_id", "review_score", "review_comment_message", "review_creation_date"),
    "customers": ("customer_id", "customer_city", "customer_state"),
    "products": ("product_id", "product_category_name"),
    "sellers": ("seller_id", "seller_city", "seller_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
}


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    given = GIVEN[name]
    full = []
    for row in rows:
        values = dict(zip(given, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def five_orders(spark: SparkSession) -> dict[str, DataFrame]:
    """Five orders covering floored days, lateness, payment order, fills and fan-out."""
    return {
        "order_headers": frame(spark, "order_headers", [
            ("o1", "c1", "delivered", ts("2018-01-10 23:00:00"), ts("2018-01-13 01:00:00"), ts("2018-01-20 00:00:00")),
            ("o2", "c1", "delivered", ts("2018-03-05 10:00:00"), ts("2018-03-25 12:00:00"), ts("2018-03-25 00:00:00")),
            ("o3", "c2", "delivered", ts("2018-03-07 09:00:00"), None, ts("2018-03-20 00:00:00")),
            ("o4", "c3", "canceled", ts("2018-03-08 09:00:00"), None, ts("2018-03-21 00:00:00")),
            ("o5", "c3", "delivered", ts("2018-04-01 08:00:00"), ts("2018-04-05 08:00:00"), ts("2018-04-15 00:00:00")),
        ]),
        "order_items": frame(spark, "order_items", [
            ("o1", "p1", "s1", money("100.00"), money("10.00")),
            ("o1", "p1", "s1", money("100.00"), money("10.00")),
            ("o1", "p2", "s2", money("50.00"), money("5.00")),
            ("o2", "p1", "s1", money("80.00"), money("20.00")),
            ("o3", "p3", "s3", money("30.00"), money("5.00")),
            ("o4", "p1", "s1", money("999.00"), money("1.00")),
        ]),
        "order_payments": frame(spark, "order_payments", [
            ("o1", 2, "voucher", 1, money("25.00")),
            ("o1", 1, "credit_card", 3, money("250.00")),
            ("o2", 1, None, 1, money("40.00")),
            ("o2", 2, "boleto", 1, money("60.00")),
            ("o3", 1, "credit_card", 2, money("35.00")),
        ]),
        "order_reviews": frame(spark, "order_reviews", [
            ("r1", "o1", 5, "ótimo", ts("2018-01-14 00:00:00")),
            ("r2", "o2", 1, 'atrasou,\n"muito"', ts("2018-03-26 00:00:00")),
            ("r3", "o3", 3, None, ts("2018-03-21 00:00:00")),
        ]),
        "customers": frame(spark, "customers", [
            ("c1", "sao paulo", "SP"), ("c1", "sao paulo", "SP"), ("c2", "salvador", "BA"), ("c3", "campinas", "SP"),
        ]),
        "products": frame(spark, "products", [("p1", "beleza"), ("p2", "esporte"), ("p3", "sem_traducao")]),
        "sellers": frame(spark, "sellers", [("s1", "santos", "SP"), ("s2", "campinas", "SP"), ("s3", "manaus", "AM")]),
        "category_translation": frame(spark, "category_translation", [("beleza", "beauty"), ("esporte", "sports")]),
    }


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Selected columns of every row as sorted tuples (NULLs sort first)."""
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
