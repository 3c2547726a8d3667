"""The chance that an order arrives late, estimated when it is placed.

A logistic regression learns from delivered orders and uses only what is known at
purchase. Its probabilities are calibrated on average by construction: over the orders
it learned from, they add up to the number that were late.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import whole_days_between
from tradewind.operators import silver

# The effect of a promised day changes at these points; between them it is linear.
PROMISE_BENDS = (10, 15, 20, 25, 30, 40)
TEXT_FEATURES = ("customer_state", "customer_region", "seller_state", "payment_type", "purchase_month", "purchase_weekday")
HASHED_WIDTH = 4096
REGULARIZATION = 1e-3


def _placed_orders(orders: DataFrame) -> DataFrame:
    """One row per order with a purchase time; copies of an order are merged."""
    placed = orders.where("order_id is not null and order_purchase_timestamp is not null")
    delivered = (F.col("order_status") == "delivered") & F.col("order_estimated_delivery_date").isNotNull()
    late = F.when(delivered, F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    return placed.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased"), F.min("order_estimated_delivery_date").alias("promised"),
        F.min("customer_id").alias("customer_id"), F.max(late).cast("double").alias("late"))


def _amount(name: str) -> Column:
    return F.coalesce(F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))), F.lit(0.0))


def purchase_features(tables: dict[str, DataFrame]) -> DataFrame:
    """What is known of every order when it is placed, and ``late`` if its delivery tells.

    Missing lines, products, sellers, customers or payments count as zero or no value.
    """
    customers = tables["customers"].groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state"), F.min(F.substring("customer_zip_code_prefix", 1, 2)).alias("customer_region"))
    sellers = tables["sellers"].groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    lines = tables["order_items"].join(tables["products"].select("product_id", "product_weight_g"), "product_id", "left").join(
        sellers, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"), F.min("seller_state").alias("seller_state"))
    payments = silver.rollup_payments(tables["order_payments"]).select("order_id", "payment_type", "payment_installments")
    orders = _placed_orders(tables["order_headers"]).join(lines, "order_id", "left").join(payments, "order_id", "left").join(
        customers, "customer_id", "left")
    days = F.coalesce(whole_days_between("purchased", "promised").cast("double"), F.lit(0.0))
    return orders.select(
        "order_id", "purchased", "late", "customer_state", "customer_region", "seller_state", "payment_type",
        F.month("purchased").cast("string").alias("purchase_month"), F.weekday("purchased").cast("string").alias("purchase_weekday"),
        F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("double"), F.lit(0.0)).alias("same_state"),
        F.col("promised").isNull().cast("double").alias("no_promise"), (days / 10).alias("promised_days"),
        *[(F.greatest(days - bend, F.lit(0.0)) / 10).alias(f"promised_beyond_{bend}") for bend in PROMISE_BENDS],
        *[_amount(name).alias(name) for name in ("lines", "price", "freight", "weight", "payment_installments")])


def late_delivery_chances(features: DataFrame, held_out_from: str) -> DataFrame:
    """``order_id``, ``p_late`` and ``held_out`` for every order of :func:`purchase_features`.

    The model learns from orders placed before ``held_out_from`` whose delivery tells
    whether they were late; nothing that happens to later orders changes a chance. If those
    orders were all late or all on time, every order gets their smoothed share.
    ``features`` is read several times, so pass a stored table.
    """
    held_out = F.col("purchased") >= F.lit(held_out_from).cast("timestamp_ntz")
    known = features.where(~held_out & F.col("late").isNotNull())
    seen = known.agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("late"), F.lit(0.0)).alias("late")).first()
    if not 0 < seen.late < seen.orders:
        return features.select("order_id", F.lit((seen.late + 1) / (seen.orders + 2)).alias("p_late"), held_out.alias("held_out"))
    inputs = [name for name in features.columns if name not in ("order_id", "purchased", "late")]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", categoricalCols=list(TEXT_FEATURES), numFeatures=HASHED_WIDTH)
    model = LogisticRegression(labelCol="late", regParam=REGULARIZATION, maxIter=200, tol=1e-8).fit(
        hasher.transform(known).select("features", "late"))
    scored = model.transform(hasher.transform(features))
    return scored.select("order_id", F.round(vector_to_array("probability")[1], 6).alias("p_late"), held_out.alias("held_out"))
