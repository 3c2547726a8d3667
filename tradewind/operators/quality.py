"""Checks on raw source tables before they are trusted.

Each table is reduced once to its distinct rows with their multiplicities
(an aggregate that combines copies map-side, so a row repeated a million
times costs one row per task); repeated rows, NULL keys and conflicting keys
all follow from that reduction. Broken references are left anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")

_ORPHAN_CHECKS = (
    # (table, column, reference table, reference column, check name)
    ("order_items", "order_id", "order_headers", "order_id", "orphan_order"),
    ("order_payments", "order_id", "order_headers", "order_id", "orphan_order"),
    ("order_reviews", "order_id", "order_headers", "order_id", "orphan_order"),
    ("order_headers", "customer_id", "customers", "customer_id", "orphan_customer"),
    ("order_items", "product_id", "products", "product_id", "orphan_product"),
    ("order_items", "seller_id", "sellers", "seller_id", "orphan_seller"),
    ("products", "product_category_name", "category_translation", "product_category_name",
     "untranslated_category"),
)


def _check_row(name: str, check: str, n: DataFrame) -> DataFrame:
    return n.select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"),
                    F.col("n").cast("bigint").alias("n_rows"))


def table_checks(name: str, df: DataFrame) -> DataFrame:
    """repeated_row, null_key and conflicting_key for one table; the key is its first column."""
    key = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_table = distinct_rows.agg(
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_copies"))), F.lit(0)).alias("null_key"),
    )
    conflicting = (
        distinct_rows.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
        .agg(F.count_if(F.col("_variants") >= 2).alias("n"))
    )
    return (
        _check_row(name, "repeated_row", per_table.select(F.col("repeated").alias("n")))
        .unionByName(_check_row(name, "null_key", per_table.select(F.col("null_key").alias("n"))))
        .unionByName(_check_row(name, "conflicting_key", conflicting))
    )


def orphan_rows(df: DataFrame, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``col`` matches no ``ref_col`` of ``ref``."""
    keys = ref.select(F.col(ref_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_ref"), "left_anti")


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check): repeated rows, NULL keys, conflicting keys and broken references."""
    parts = [table_checks(name, df) for name, df in tables.items()]
    for table, col, ref, ref_col, check in _ORPHAN_CHECKS:
        if table in tables and ref in tables:
            n = orphan_rows(tables[table], col, tables[ref], ref_col).agg(F.count(F.lit(1)).alias("n"))
            parts.append(_check_row(table, check, n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_reasons(orders: DataFrame) -> DataFrame:
    """Distinct raw order rows with their copy count and first failed check (NULL when none).

    Reasons, in order: 'null_purchase', 'unknown_status' (status not exactly
    a known value), 'delivery_before_purchase', and 'repeated_row' for every
    exact copy of an otherwise valid row but one. Copies are counted per
    distinct row, so one valid row per distinct row carries no reason.
    """
    purchase = F.col("order_purchase_timestamp")
    first_reason = (
        F.when(purchase.isNull(), F.lit("null_purchase"))
        .when(~F.coalesce(F.col("order_status").isin(*VALID_STATUSES), F.lit(False)), F.lit("unknown_status"))
        .when(F.col("order_delivered_customer_date") < purchase, F.lit("delivery_before_purchase"))
    )
    return (
        orders.withColumn("reason", first_reason)
        .groupBy(*orders.columns, "reason").agg(F.count(F.lit(1)).alias("copies"))
    )


def order_validation(orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split raw orders into valid rows and quarantined rows with a reason.

    Returns ``(valid, quarantined, summary)``: each distinct valid row once;
    each distinct quarantined row with its reason and its number of copies
    (so valid rows plus the copies equal the input count); and
    ``(order_id, reason, n_rows)``. Copies stay counted rather than expanded,
    so a row repeated a million times never lands whole in one task.
    """
    grouped = order_reasons(orders)
    cols = orders.columns
    valid = grouped.where(F.col("reason").isNull()).select(*cols)
    flagged = grouped.where(F.col("reason").isNotNull()).select(*cols, "reason", "copies")
    repeats = (
        grouped.where(F.col("reason").isNull() & (F.col("copies") > 1))
        .select(*cols, F.lit("repeated_row").alias("reason"), (F.col("copies") - 1).alias("copies"))
    )
    quarantined = flagged.unionByName(repeats)
    summary = quarantined.groupBy("order_id", "reason").agg(F.sum("copies").cast("bigint").alias("n_rows"))
    return valid, quarantined, summary
