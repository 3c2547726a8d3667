"""Gold marts built from the silver order-line table.

All three share these definitions: ``total_orders`` counts distinct
orders, revenue and spend sum ``total_item_value`` (so they include freight),
and ``avg_order_value`` is the mean *line* value, not the mean order.

Every mart takes ``by``: extra grouping columns that make one mart per
segment (for example ``by=("customer_state",)``) in the same single pass.
The distinct count is planned as a two-level aggregate (by group and
order_id, then by group), so a group holding a third of all lines is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import mean_of


def _keys(by: Sequence[str], keys: Sequence[str]) -> list[str]:
    return list(by) + [k for k in keys if k not in by]


def revenue_metrics(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders, revenue, mean line value and mean delivery days per month,
    category, customer state and payment type.

    Lines with a NULL category or month are left out; after the silver fill
    there are none, so '' is an ordinary group.
    """
    keys = _keys(by, ("year_month", "product_category_name_english", "customer_state", "payment_type"))
    return (
        lines.where(F.col("product_category_name_english").isNotNull() & F.col("year_month").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_item_value").cast("decimal(38,2)").alias("total_revenue"),
            mean_of("total_item_value").alias("avg_order_value"),
            mean_of("days_to_deliver").alias("avg_delivery_days"),
        )
    )


def customer_metrics(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders, spend, mean line value and first and last purchase dates per
    customer id, state and city."""
    keys = _keys(by, ("customer_id", "customer_state", "customer_city"))
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_item_value").cast("decimal(38,2)").alias("total_spent"),
            mean_of("total_item_value").alias("avg_order_value"),
            F.min("purchase_date").alias("first_order_date"),
            F.max("purchase_date").alias("last_order_date"),
        )
    )


def seller_metrics(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders, revenue, mean line value and mean delivery days per seller
    id, city and state. A seller listed with two cities forms two groups."""
    keys = _keys(by, ("seller_id", "seller_city", "seller_state"))
    return (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_item_value").cast("decimal(38,2)").alias("total_revenue"),
            mean_of("total_item_value").alias("avg_order_value"),
            mean_of("days_to_deliver").alias("avg_delivery_days"),
        )
    )


def display_revenue_metrics(marts: DataFrame) -> DataFrame:
    """Display order of the revenue mart: month, then revenue descending."""
    return marts.orderBy(F.asc("year_month"), F.desc("total_revenue"),
                         "product_category_name_english", "customer_state", "payment_type")


def display_customer_metrics(marts: DataFrame) -> DataFrame:
    """Display order of the customer mart: spend descending."""
    return marts.orderBy(F.desc("total_spent"), "customer_id", "customer_state", "customer_city")


def display_seller_metrics(marts: DataFrame) -> DataFrame:
    """Display order of the seller mart: revenue descending."""
    return marts.orderBy(F.desc("total_revenue"), "seller_id", "seller_city", "seller_state")
