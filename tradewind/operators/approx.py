"""Approximate answers that stay cheap at large scale.

Distinct counts use HyperLogLog sketches (Apache DataSketches) merged
across tasks; percentiles use Spark's mergeable quantile summaries. Neither
gathers a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the sketch's register count: 2^15 registers give a relative
# standard error near 0.6%, so 2% is more than three standard errors. The
# sketch is one binary buffer, about 32 KB at most per group and task.
SKETCH_LG_K = 15
# Below this estimate a month is counted exactly, so small counts carry no
# sketch error; such months are few and small, so the exact pass is cheap.
EXACT_BELOW = 1000
# Quantile summary accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct people buying per purchase month.

    ``delivered`` is the cleaned order table. Months whose estimate is under
    ``EXACT_BELOW`` are recounted exactly over their own orders only.
    """
    orders = delivered.where(F.col("year_month").isNotNull()).select("order_id", "customer_id", "year_month")
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    buyers = orders.join(people, "customer_id", "inner")
    estimates = buyers.groupBy("year_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", SKETCH_LG_K)).alias("estimate"))
    small = estimates.where(F.col("estimate") < EXACT_BELOW).select("year_month")
    exact = (
        orders.join(small, "year_month", "left_semi")
        .join(people, "customer_id", "inner")
        .groupBy("year_month")
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    return estimates.join(exact, "year_month", "left").select(
        "year_month", F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("approx_buyers"))


def approx_delivery_percentiles(lines: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order delivery days per seller state.

    Each (order, seller state) counts once, whatever its line count.
    """
    orders = (
        lines.where(F.col("seller_state").isNotNull() & F.col("days_to_deliver").isNotNull())
        .select("order_id", "seller_state", "days_to_deliver").distinct()
    )
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9], PERCENTILE_ACCURACY)
    return orders.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select("seller_state", "orders", F.col("_q")[0].cast("bigint").alias("p50_days"),
             F.col("_q")[1].cast("bigint").alias("p90_days"))
