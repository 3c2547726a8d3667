"""KPI queries over the gold marts, and their ten-row report forms.

Each KPI takes ``by``, a list of segment columns present in its input mart.
With ``by=()`` a KPI answers over the whole mart: grand totals and means
come from scalar subqueries (one distributed aggregate whose single row is
inlined into the plan) and top-k from ``orderBy().limit()``, which Spark runs
as a per-partition top-k merged at the end. With segments, totals and means
are grouped per segment and joined back, and top-k is a ``row_number`` per
segment that Spark pre-limits before its shuffle. No step gathers a whole
mart into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import mean_of, percent_rounded

# Display orders: a leading "-" sorts descending; NULLs sort last either way.
DECLINE_ORDER = ("revenue_change", "product_category_name_english", "year_month")
STATE_CUSTOMERS_ORDER = ("-total_customers", "customer_state")
SLOW_SELLERS_ORDER = ("-total_revenue", "seller_id", "seller_state", "-avg_delivery_days", "-total_orders")
CATEGORY_SHARE_ORDER = ("-category_revenue", "product_category_name_english")
SLOW_STATES_ORDER = ("-avg_delivery_days", "seller_state")

REPORT_LIMIT = 10


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Sort expressions for a display order written as column names."""
    return [F.desc_nulls_last(o[1:]) if o.startswith("-") else F.asc_nulls_last(o) for o in order]


def top_k(df: DataFrame, order: Sequence[str], k: int | None, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order``, per segment when ``by`` is given.

    ``k=None`` keeps every row. The order must end in a unique tie-break so
    that the rows kept at rank ``k`` are always the same.
    """
    if k is None:
        return df
    if not by:
        return df.orderBy(*sort_columns(order)).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_columns(order)))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def ordered(df: DataFrame, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sort for display, segments first."""
    return df.orderBy(*sort_columns(list(by) + list(order)))


def declining_categories(revenue: DataFrame, by: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Category-months whose revenue fell below the category's previous month with sales.

    Months without sales are skipped rather than counted as zero, so a
    category's first month never qualifies and one that stops selling shows
    no drop. The window runs on the (category, month) aggregate, partitioned
    by category.
    """
    cat = "product_category_name_english"
    monthly = (
        revenue.groupBy(*by, cat, "year_month")
        .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("monthly_revenue"))
    )
    prev = F.lag("monthly_revenue").over(Window.partitionBy(*by, cat).orderBy("year_month"))
    drops = (
        monthly.withColumn("prev_month_revenue", prev)
        .where(F.col("monthly_revenue") < F.col("prev_month_revenue"))
        .select(*by, cat, "year_month", "monthly_revenue", "prev_month_revenue",
                (F.col("monthly_revenue") - F.col("prev_month_revenue"))
                .cast("decimal(38,2)").alias("revenue_change"))
    )
    return top_k(drops, DECLINE_ORDER, limit, by)


def repeat_customer_rate(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Customer-mart rows with more than one order, of all rows, as a percentage."""
    grouped = customers.groupBy(*by) if by else customers
    return grouped.agg(
        F.count_if(F.col("total_orders") > 1).alias("repeat_count"),
        F.count(F.lit(1)).alias("total_count"),
    ).withColumn("repeat_customer_pct", percent_rounded(F.col("repeat_count"), F.col("total_count")))


def customers_by_state(customers: DataFrame, by: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Customers, revenue and mean spend per customer by customer state."""
    keys = list(by) + ([] if "customer_state" in by else ["customer_state"])
    per_state = customers.groupBy(*keys).agg(
        F.count("customer_id").alias("total_customers"),
        F.sum("total_spent").cast("decimal(38,2)").alias("total_revenue"),
        mean_of("total_spent").alias("avg_spent_per_customer"),
    )
    return top_k(per_state, STATE_CUSTOMERS_ORDER, limit, by)


def _segment_stats(df: DataFrame, by: Sequence[str], aggs: dict[str, Column]) -> dict[str, Column] | DataFrame:
    """Whole-mart aggregates as scalar subqueries, or per-segment aggregates as a frame."""
    if not by:
        row = df.agg(F.struct(*[c.alias(n) for n, c in aggs.items()]).alias("s"))
        scalar = row.select("s").scalar()
        return {n: scalar.getField(n) for n in aggs}
    return df.groupBy(*by).agg(*[c.alias(n) for n, c in aggs.items()])


def slow_high_revenue_sellers(sellers: DataFrame, by: Sequence[str] = (),
                              limit: int | None = None) -> DataFrame:
    """Sellers strictly above the mean seller on both revenue and delivery days.

    Both means are over all seller-mart rows (the '' seller included; NULL
    values are left out of a mean and fail the test). The test
    ``value > sum / n`` is evaluated as ``value * n > sum`` in decimals, so a
    seller exactly at the mean is never taken for one above it.
    """
    days = F.col("avg_delivery_days").cast("decimal(24,10)")
    rev = F.col("total_revenue").cast("decimal(24,2)")
    aggs = {
        "_n_rev": F.count(rev).cast("decimal(12,0)"),
        "_sum_rev": F.sum(rev),
        "_n_days": F.count(days).cast("decimal(12,0)"),
        "_sum_days": F.sum(days),
    }
    stats = _segment_stats(sellers, by, aggs)
    base = sellers
    if by:
        base = sellers.join(stats, list(by), "inner")
        stats = {n: F.col(n) for n in aggs}
    above = base.where(
        (rev * stats["_n_rev"] > stats["_sum_rev"]) & (days * stats["_n_days"] > stats["_sum_days"])
    ).select(*by, "seller_id", "seller_state", "total_revenue", "avg_delivery_days", "total_orders")
    return top_k(above, SLOW_SELLERS_ORDER, limit, by)


def category_revenue_share(revenue: DataFrame, by: Sequence[str] = (), limit: int | None = REPORT_LIMIT,
                           with_total: bool = True) -> DataFrame:
    """Top categories by revenue with the grand total and their percentage share.

    The grand total is over every category, taken before the limit.
    """
    cat = "product_category_name_english"
    per_cat = revenue.groupBy(*by, cat).agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("category_revenue"))
    stats = _segment_stats(per_cat, by, {"grand_total": F.sum("category_revenue").cast("decimal(38,2)")})
    if by:
        per_cat = per_cat.join(stats, list(by), "inner")
        total = F.col("grand_total")
    else:
        total = stats["grand_total"]
    shares = per_cat.select(
        *by, cat, "category_revenue", total.cast("decimal(38,2)").alias("grand_total"),
        percent_rounded(F.col("category_revenue"), total).alias("revenue_pct"),
    )
    top = top_k(shares, CATEGORY_SHARE_ORDER, limit, by)
    return top if with_total else top.drop("grand_total")


def seller_state_performance(sellers: DataFrame, by: Sequence[str] = (), limit: int | None = None,
                             with_revenue: bool = True) -> DataFrame:
    """Per seller state: summed orders and revenue and the mean of seller means.

    Each seller-mart row weighs the same in the state's delivery mean, and an
    order served by two sellers is counted twice, as in the marts. The mean
    is taken in decimals and rounded half away from zero to two places.
    """
    mean_days = F.avg(F.col("avg_delivery_days").cast("decimal(24,10)"))
    per_state = sellers.groupBy(*by, "seller_state").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.round(mean_days, 2).cast("double").alias("avg_delivery_days"),
    )
    top = top_k(per_state, SLOW_STATES_ORDER, limit, by)
    return top if with_revenue else top.drop("total_revenue")


# Report forms: the KPI with its ten-row limit, as placed in a brief.

def report_declining_categories(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ten largest month-over-month category revenue drops."""
    return declining_categories(revenue, by, REPORT_LIMIT)


def report_customers_by_state(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ten customer states with most customers."""
    return customers_by_state(customers, by, REPORT_LIMIT)


def report_slow_sellers(sellers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ten highest-revenue sellers above the mean on revenue and delivery days."""
    return slow_high_revenue_sellers(sellers, by, REPORT_LIMIT)


def report_category_share(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The top ten categories with their share, without the grand total column."""
    return category_revenue_share(revenue, by, REPORT_LIMIT, with_total=False)


def report_slow_states(sellers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ten seller states with the highest mean of seller delivery means."""
    return seller_state_performance(sellers, by, REPORT_LIMIT, with_revenue=False)
