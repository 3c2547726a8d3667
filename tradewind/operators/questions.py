"""Business questions answered from the silver order lines.

Silver is one row per item line, while delivery days, lateness and payments
belong to the order. Each question that needs an order-level figure reduces
the lines to one row per order (or per seller and order) first, so an order
is weighed once however many lines it has. These reductions are aggregates
that combine map-side before they shuffle.

``lines`` is the order-line table without fills (``missing="keep"``) unless
a function says otherwise; ``reviews`` is the raw review table, since the
cleaned one drops reviews without a comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import mean_of, percent_rounded, ratio
from tradewind.operators.kpis import sort_columns, top_k


def monthly_revenue_trend(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and change from the previous month with sales.

    The window runs over the per-month aggregate, one row per month.
    """
    monthly = (
        lines.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(
            F.coalesce(F.sum("total_item_value"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    prev = F.lag("revenue").over(Window.orderBy("year_month"))
    return monthly.withColumn("revenue_change", (F.col("revenue") - prev).cast("decimal(38,2)"))


def orders_by_state(lines: DataFrame) -> DataFrame:
    """Distinct delivered orders per customer state; NULL is its own group."""
    return lines.groupBy("customer_state").agg(F.count_distinct("order_id").alias("orders"))


def _per_order(lines: DataFrame) -> DataFrame:
    """One row per order: its line value total and its order-level columns.

    Order-level columns repeat unchanged on every line of an order, so any
    line's value is the order's; ``max`` picks one deterministically.
    """
    return lines.groupBy("order_id").agg(
        F.sum("total_item_value").alias("order_value"),
        F.max("payment_type").alias("payment_type"),
        F.max("payment_value").alias("payment_value"),
        F.max("days_to_deliver").alias("days_to_deliver"),
        F.max("is_late").alias("is_late"),
    )


def order_value_by_payment_type(lines: DataFrame) -> DataFrame:
    """Mean value per order, not per line, for each payment type."""
    orders = _per_order(lines).where(F.col("order_value").isNotNull())
    return orders.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        mean_of("order_value").alias("avg_order_value"),
    )


def average_delivery_time(lines: DataFrame) -> DataFrame:
    """Mean days from purchase to delivery, each order counted once."""
    days = lines.groupBy("order_id").agg(F.max("days_to_deliver").alias("days"))
    return days.agg(
        F.count("days").alias("orders"),
        mean_of("days").alias("avg_delivery_days"),
    )


def _seller_orders(lines: DataFrame) -> DataFrame:
    """Distinct (seller_id, order_id) pairs with the order's delivery facts."""
    return (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.sum("total_item_value").alias("pair_value"),
            F.max("days_to_deliver").alias("days_to_deliver"),
            F.max("is_late").alias("is_late"),
        )
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Each reviewed order's mean score over its distinct reviews.

    Rows equal in (order_id, review_id) are copies of one review, so exact
    repeats count once.
    """
    distinct_reviews = reviews.select("order_id", "review_id", "review_score").distinct()
    return (
        distinct_reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("order_score"))
    )


def seller_late_rate(lines: DataFrame, min_orders: int = 1) -> DataFrame:
    """Per seller, the late share of its orders with a known delivery time."""
    pairs = _seller_orders(lines).where(F.col("days_to_deliver").isNotNull())
    rates = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_late")).alias("late_orders"),
    )
    return (
        rates.where(F.col("orders") >= min_orders)
        .withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))
    )


SELLER_LATE_RATE_ORDER = ("-late_rate", "-orders", "seller_id")


def review_score_by_delivery_time(lines: DataFrame, reviews: DataFrame, width: int = 7) -> DataFrame:
    """Mean review score and order count per band of delivery days.

    band_start is the delivery days rounded down to a multiple of ``width``
    (-1 falls in band -7). Orders without a review are left out.
    """
    days = (
        lines.where(F.col("days_to_deliver").isNotNull())
        .groupBy("order_id").agg(F.max("days_to_deliver").alias("days"))
    )
    scored = days.join(order_review_scores(reviews), "order_id", "inner")
    band = (F.floor(F.col("days") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        scored.groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("avg_review_score"))
    )


def payment_mix(lines: DataFrame) -> DataFrame:
    """Orders, share of all orders and paid value per payment type.

    Payment figures are taken once per order, not once per line. The share's
    divisor, the count of all orders, is a scalar subquery.
    """
    orders = _per_order(lines)
    total = orders.select(F.count(F.lit(1))).scalar()
    return orders.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("paid_value"),
    ).select("payment_type", "orders", ratio(F.col("orders"), total).alias("order_share"), "paid_value")


def seller_review_scores(lines: DataFrame, reviews: DataFrame, min_orders: int = 1) -> DataFrame:
    """Mean review score per seller over the distinct orders it served."""
    pairs = _seller_orders(lines).select("seller_id", "order_id")
    scored = pairs.join(order_review_scores(reviews), "order_id", "inner")
    per_seller = scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("order_score").alias("avg_review_score"),
    )
    return per_seller.where(F.col("orders") >= min_orders)


SELLER_REVIEW_ORDER = ("-avg_review_score", "-orders", "seller_id")


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer-mart rows with the highest spend."""
    return top_k(customers, ("-total_spent", "customer_id", "customer_state", "customer_city"), k)


def top_sellers(sellers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` seller-mart rows with the highest revenue."""
    return top_k(sellers, ("-total_revenue", "seller_id", "seller_city", "seller_state"), k)


def top_category_concentration(revenue: DataFrame, k: int = 10) -> DataFrame:
    """Combined revenue share of the ``k`` highest-revenue categories, unrounded."""
    per_cat = revenue.groupBy("product_category_name_english").agg(
        F.sum("total_revenue").alias("category_revenue"))
    top = per_cat.orderBy(F.desc("category_revenue")).limit(k)
    top_revenue = top.select(F.sum("category_revenue")).scalar()
    return per_cat.agg(F.sum("category_revenue").cast("decimal(38,2)").alias("grand_total")).select(
        top_revenue.cast("decimal(38,2)").alias("top_revenue"),
        "grand_total",
        F.try_divide(top_revenue.cast("double") * F.lit(100.0), F.col("grand_total").cast("double"))
        .alias("top_share_pct"),
    )


def seller_scorecard(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per seller id: orders, revenue, late-delivery rate and mean review score.

    Built in one chain: lines reduce to (seller, order) pairs, the pairs meet
    the order scores on order_id, and one aggregate per seller finishes all
    four figures.
    """
    pairs = _seller_orders(lines).join(order_review_scores(reviews), "order_id", "left")
    known = F.col("days_to_deliver").isNotNull()
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pair_value").cast("decimal(38,2)").alias("revenue"),
        ratio(F.count_if(known & F.col("is_late")), F.count_if(known)).alias("late_rate"),
        F.avg("order_score").alias("avg_review_score"),
    )


def delivery_lane_matrix(lines: DataFrame) -> DataFrame:
    """Delivery days and late share per route from seller state to customer state."""
    lanes = (
        lines.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()
                    & F.col("days_to_deliver").isNotNull())
        .select("order_id", "seller_state", "customer_state", "days_to_deliver", "is_late")
        .distinct()
    )
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        mean_of("days_to_deliver").alias("avg_delivery_days"),
        ratio(F.count_if(F.col("is_late")), F.count(F.lit(1))).alias("late_share"),
    )


def repeat_buyer_rate_by_person(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of people (not per-order customer ids) with two or more delivered orders.

    ``delivered`` is the cleaned order table. An id mapped to two people
    counts for both.
    """
    orders = delivered.select("order_id", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    people = customers.select("customer_id", "customer_unique_id").distinct()
    per_person = (
        orders.join(people, "customer_id", "inner")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )
    return per_person.agg(
        F.count_if(F.col("n_orders") >= 2).alias("repeat_persons"),
        F.count(F.lit(1)).alias("persons"),
    ).withColumn("repeat_pct", percent_rounded(F.col("repeat_persons"), F.col("persons")))


def seller_state_late_rate(lines: DataFrame) -> DataFrame:
    """Per seller state, the share of its orders with a known delivery time that arrived late.

    An order counts once per seller state it was shipped from, whatever its
    line count; the late-delivery question asked of seller states, answered
    as a rate rather than as mean days.
    """
    pairs = (
        lines.where(F.col("seller_state").isNotNull() & F.col("days_to_deliver").isNotNull())
        .groupBy("seller_state", "order_id").agg(F.max("is_late").alias("is_late"))
    )
    return pairs.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_late")).alias("late_orders"),
    ).withColumn("late_rate", ratio(F.col("late_orders"), F.col("orders")))


SELLER_STATE_LATE_RATE_ORDER = ("-late_rate", "-orders", "seller_state")


def customer_state_delivery(lines: DataFrame) -> DataFrame:
    """Delivery performance where customers live: orders, mean days and late rate per state.

    Each delivered order with a known delivery time counts once.
    """
    orders = (
        lines.where(F.col("customer_state").isNotNull() & F.col("days_to_deliver").isNotNull())
        .groupBy("customer_state", "order_id")
        .agg(F.max("days_to_deliver").alias("days"), F.max("is_late").alias("is_late"))
    )
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        mean_of("days").alias("avg_delivery_days"),
        ratio(F.count_if(F.col("is_late")), F.count(F.lit(1))).alias("late_rate"),
    )


CUSTOMER_STATE_DELIVERY_ORDER = ("-avg_delivery_days", "customer_state")


def seller_revenue_concentration(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per purchase month: sellers, revenue, the top ``k`` sellers' share and the Herfindahl index.

    Revenue is summed per (month, seller id) first. The top-k share uses a
    per-month ``row_number`` that Spark pre-limits to ``k`` rows per month
    before its shuffle; the Herfindahl index (the sum of squared percentage
    shares, 10,000 for a single seller) needs only sums, computed exactly in
    decimals and divided once.
    """
    per_seller = (
        lines.where(F.col("year_month").isNotNull() & F.col("seller_id").isNotNull()
                    & F.col("total_item_value").isNotNull())
        .groupBy("year_month", "seller_id")
        .agg(F.sum("total_item_value").alias("seller_revenue"))
    )
    totals = per_seller.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("seller_revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("seller_revenue") * F.col("seller_revenue")).alias("_sum_sq"),
    )
    top = (
        top_k(per_seller, ("-seller_revenue", "seller_id"), k, ("year_month",))
        .groupBy("year_month").agg(F.sum("seller_revenue").alias("_top"))
    )
    return totals.join(top, "year_month", "left").select(
        "year_month", "sellers", "revenue",
        F.try_divide(F.col("_top").cast("double") * F.lit(100.0), F.col("revenue").cast("double"))
        .alias("top_share_pct"),
        F.try_divide(F.col("_sum_sq").cast("double") * F.lit(10_000.0),
                     (F.col("revenue") * F.col("revenue")).cast("double")).alias("hhi"),
    )


def customer_cohort_retention(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """People by month of first delivered purchase, and how many buy again each later month.

    ``delivered`` is the cleaned order table; people are customer_unique_id
    through the per-order customer ids. One row per (cohort_month,
    months_since_first) with active_persons and the cohort's size; offset 0
    is the cohort itself.
    """
    orders = delivered.where(F.col("purchase_date").isNotNull()).select("customer_id", "purchase_date")
    people = customers.select("customer_id", "customer_unique_id").where(
        F.col("customer_unique_id").isNotNull()).distinct()
    month_start = F.trunc(F.col("purchase_date"), "month")
    active = (
        orders.join(people, "customer_id", "inner")
        .select("customer_unique_id", month_start.alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    offsets = active.join(first, "customer_unique_id", "inner").select(
        "customer_unique_id", "cohort",
        F.months_between("month", "cohort").cast("bigint").alias("months_since_first"))
    counts = offsets.groupBy("cohort", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_persons"))
    sizes = counts.where(F.col("months_since_first") == 0).select(
        "cohort", F.col("active_persons").alias("cohort_persons"))
    return counts.join(sizes, "cohort", "inner").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since_first",
        "active_persons", "cohort_persons",
        ratio(F.col("active_persons"), F.col("cohort_persons")).alias("retention"))


def category_delivery_review_gap(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: mean review score of late and of on-time orders, and the gap.

    Orders with a known delivery time and a review count once per category
    they bought from; ``score_gap`` is on-time minus late, so a large value
    marks a category whose buyers punish lateness most.
    """
    pairs = (
        lines.where(F.col("product_category_name_english").isNotNull() & F.col("days_to_deliver").isNotNull())
        .groupBy("product_category_name_english", "order_id").agg(F.max("is_late").alias("is_late"))
        .join(order_review_scores(reviews), "order_id", "inner")
    )
    late = F.col("is_late")
    return pairs.groupBy("product_category_name_english").agg(
        F.count_if(late).alias("late_orders"),
        F.count_if(~late).alias("on_time_orders"),
        F.avg(F.when(late, F.col("order_score"))).alias("late_avg_score"),
        F.avg(F.when(~late, F.col("order_score"))).alias("on_time_avg_score"),
    ).withColumn("score_gap", F.col("on_time_avg_score") - F.col("late_avg_score"))


def freight_share_by_lane(lines: DataFrame) -> DataFrame:
    """Freight as a share of line value per route from seller state to customer state.

    Sums are exact decimals over lines with both a price and a freight
    value; the share divides them once.
    """
    priced = lines.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()
                         & F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    return priced.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").cast("decimal(38,2)").alias("freight"),
        F.sum("total_item_value").cast("decimal(38,2)").alias("line_value"),
    ).withColumn("freight_share", ratio(F.col("freight"), F.col("line_value")))


def seller_cancellation_rate(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, the share of its orders that ended canceled or unavailable.

    ``orders`` and ``items`` are the raw tables. An order counts once for every
    seller with a line in it; lines of unknown orders do not count.
    """
    lost = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    ended = orders.groupBy("order_id").agg(F.max(lost.cast("int")).alias("lost"))
    return (
        items.select("seller_id", "order_id").distinct().join(ended, "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("lost").alias("lost_orders"))
        .withColumn("cancellation_rate", F.col("lost_orders") / F.col("orders"))
    )


def installment_mix_by_state(lines: DataFrame) -> DataFrame:
    """Per customer state, orders and mean order value at each count of payment installments.

    A missing state and missing installments are groups of their own.
    ``order_share`` is the group's share of the state's orders.
    """
    per_order = lines.groupBy("order_id").agg(
        F.max("customer_state").alias("customer_state"),
        F.max("payment_installments").alias("payment_installments"),
        F.sum("total_item_value").alias("order_value"))
    mix = per_order.groupBy("customer_state", "payment_installments").agg(
        F.count(F.lit(1)).alias("orders"), mean_of("order_value").alias("avg_order_value"))
    of_state = F.sum("orders").over(Window.partitionBy("customer_state"))
    return mix.select("customer_state", "payment_installments", "orders",
                      (F.col("orders") / of_state).alias("order_share"), "avg_order_value")


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines, from the raw tables.

    Exact copies of a row count once. Orders known from one table only are
    compared too, so unpaid, overpaid and orphaned orders all show.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    parts = (
        items.distinct().select("order_id", F.lit(None).cast("string").alias("order_status"),
                                value.cast("decimal(38,2)").alias("order_value"), zero.alias("paid_value"))
        .union(payments.distinct().select("order_id", F.lit(None).cast("string"), zero,
                                          F.coalesce("payment_value", F.lit(0)).cast("decimal(38,2)")))
        .union(orders.select("order_id", "order_status", zero, zero))
    )
    sums = parts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.sum("order_value").cast("decimal(38,2)").alias("order_value"),
        F.sum("paid_value").cast("decimal(38,2)").alias("paid_value"))
    difference = (F.col("paid_value") - F.col("order_value")).cast("decimal(38,2)")
    return sums.withColumn("difference", difference).where(F.col("difference") != 0)


def display(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Sort a small answer for display."""
    return df.orderBy(*sort_columns(order))
