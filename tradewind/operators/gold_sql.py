"""DuckDB SQL stating what the gold marts and KPI queries return."""

from tradewind.operators.silver_sql import SILVER_CTES_SQL

GOLD_CTES_SQL = SILVER_CTES_SQL + """,
revenue_metrics AS (
    SELECT year_month, product_category_name_english, customer_state, payment_type,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(total_item_value) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(total_item_value) AS DOUBLE) / count(total_item_value) AS avg_order_value,
           CAST(sum(days_to_deliver) AS DOUBLE) / count(days_to_deliver) AS avg_delivery_days
    FROM lines
    WHERE product_category_name_english IS NOT NULL AND year_month IS NOT NULL
    GROUP BY year_month, product_category_name_english, customer_state, payment_type
),
customer_metrics AS (
    SELECT customer_id, customer_state, customer_city,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(total_item_value) AS DECIMAL(38,2)) AS total_spent,
           CAST(sum(total_item_value) AS DOUBLE) / count(total_item_value) AS avg_order_value,
           min(purchase_date) AS first_order_date,
           max(purchase_date) AS last_order_date
    FROM lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, customer_state, customer_city
),
seller_metrics AS (
    SELECT seller_id, seller_city, seller_state,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           CAST(sum(total_item_value) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(total_item_value) AS DOUBLE) / count(total_item_value) AS avg_order_value,
           CAST(sum(days_to_deliver) AS DOUBLE) / count(days_to_deliver) AS avg_delivery_days
    FROM lines
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id, seller_city, seller_state
)
"""


def _pct_sql(part: str, whole: str) -> str:
    """100 * part / whole rounded half away from zero to two places, exactly."""
    return (f"CASE WHEN {whole} = 0 THEN NULL ELSE "
            f"CAST(round(CAST({part} AS DECIMAL(38,2)) * 100 / CAST({whole} AS DECIMAL(38,2)), 2) "
            f"AS DOUBLE) END")


REVENUE_METRICS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM revenue_metrics"
CUSTOMER_METRICS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM customer_metrics"
SELLER_METRICS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM seller_metrics"

DECLINING_CATEGORIES_SQL = f"""
WITH {GOLD_CTES_SQL},
monthly AS (
    SELECT product_category_name_english, year_month,
           CAST(sum(total_revenue) AS DECIMAL(38,2)) AS monthly_revenue
    FROM revenue_metrics GROUP BY 1, 2
),
prev AS (
    SELECT *, lag(monthly_revenue) OVER (PARTITION BY product_category_name_english
                                         ORDER BY year_month) AS prev_month_revenue
    FROM monthly
)
SELECT product_category_name_english, year_month, monthly_revenue, prev_month_revenue,
       CAST(monthly_revenue - prev_month_revenue AS DECIMAL(38,2)) AS revenue_change
FROM prev WHERE monthly_revenue < prev_month_revenue
ORDER BY revenue_change, product_category_name_english, year_month
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT CAST(count(*) FILTER (WHERE total_orders > 1) AS BIGINT) AS repeat_count,
       CAST(count(*) AS BIGINT) AS total_count,
       {_pct_sql("count(*) FILTER (WHERE total_orders > 1)", "count(*)")} AS repeat_customer_pct
FROM customer_metrics
"""

CUSTOMERS_BY_STATE_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT customer_state, CAST(count(customer_id) AS BIGINT) AS total_customers,
       CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_spent) AS DOUBLE) / count(total_spent) AS avg_spent_per_customer
FROM customer_metrics GROUP BY customer_state
ORDER BY total_customers DESC, customer_state
"""

SLOW_HIGH_REVENUE_SELLERS_SQL = f"""
WITH {GOLD_CTES_SQL},
means AS (
    SELECT avg(total_revenue) AS mean_rev,
           avg(CAST(avg_delivery_days AS DECIMAL(24,10))) AS mean_days
    FROM seller_metrics
)
SELECT seller_id, seller_state, total_revenue, avg_delivery_days, total_orders
FROM seller_metrics, means
WHERE total_revenue > mean_rev AND CAST(avg_delivery_days AS DECIMAL(24,10)) > mean_days
ORDER BY total_revenue DESC, seller_id
"""

CATEGORY_SHARE_CTES_SQL = f"""
{GOLD_CTES_SQL},
per_cat AS (
    SELECT product_category_name_english,
           CAST(sum(total_revenue) AS DECIMAL(38,2)) AS category_revenue
    FROM revenue_metrics GROUP BY 1
),
shares AS (
    SELECT product_category_name_english, category_revenue,
           CAST(sum(category_revenue) OVER () AS DECIMAL(38,2)) AS grand_total
    FROM per_cat
)
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {CATEGORY_SHARE_CTES_SQL}
SELECT product_category_name_english, category_revenue, grand_total,
       {_pct_sql("category_revenue", "grand_total")} AS revenue_pct
FROM shares
ORDER BY category_revenue DESC, product_category_name_english
LIMIT 10
"""

SELLER_STATE_PERFORMANCE_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT seller_state, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(round(avg(CAST(avg_delivery_days AS DECIMAL(24,10))), 2) AS DOUBLE) AS avg_delivery_days
FROM seller_metrics GROUP BY seller_state
ORDER BY avg_delivery_days DESC, seller_state
"""

REPORT_DECLINING_CATEGORIES_SQL = f"SELECT * FROM ({DECLINING_CATEGORIES_SQL}) LIMIT 10"
REPORT_CUSTOMERS_BY_STATE_SQL = f"SELECT * FROM ({CUSTOMERS_BY_STATE_SQL}) LIMIT 10"
REPORT_SLOW_SELLERS_SQL = f"SELECT * FROM ({SLOW_HIGH_REVENUE_SELLERS_SQL}) LIMIT 10"
REPORT_CATEGORY_SHARE_SQL = (
    "SELECT product_category_name_english, category_revenue, revenue_pct "
    f"FROM ({CATEGORY_REVENUE_SHARE_SQL})"
)
REPORT_SLOW_STATES_SQL = (
    f"SELECT seller_state, total_orders, avg_delivery_days FROM ({SELLER_STATE_PERFORMANCE_SQL}) LIMIT 10"
)

TOP_CUSTOMERS_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT * FROM customer_metrics
ORDER BY total_spent DESC, customer_id, customer_state, customer_city LIMIT 10
"""

TOP_SELLERS_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT * FROM seller_metrics
ORDER BY total_revenue DESC, seller_id, seller_city, seller_state LIMIT 10
"""

TOP_CATEGORY_CONCENTRATION_SQL = f"""
WITH {CATEGORY_SHARE_CTES_SQL},
top AS (SELECT category_revenue FROM per_cat ORDER BY category_revenue DESC LIMIT 10)
SELECT CAST((SELECT sum(category_revenue) FROM top) AS DECIMAL(38,2)) AS top_revenue,
       CAST((SELECT sum(category_revenue) FROM per_cat) AS DECIMAL(38,2)) AS grand_total,
       CASE WHEN (SELECT sum(category_revenue) FROM per_cat) = 0 THEN NULL
            ELSE 100 * CAST((SELECT sum(category_revenue) FROM top) AS DOUBLE)
                 / CAST((SELECT sum(category_revenue) FROM per_cat) AS DOUBLE) END AS top_share_pct
"""
