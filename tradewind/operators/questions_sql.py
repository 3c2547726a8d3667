"""DuckDB SQL stating what the business-question operators return."""

from tradewind.operators.gold_sql import GOLD_CTES_SQL, _pct_sql

ORDER_SCORES_CTE_SQL = """
order_scores AS (
    SELECT order_id, avg(review_score) AS order_score
    FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
"""

MONTHLY_REVENUE_TREND_SQL = f"""
WITH {GOLD_CTES_SQL},
monthly AS (
    SELECT year_month, CAST(coalesce(sum(total_item_value), 0) AS DECIMAL(38,2)) AS revenue,
           CAST(count(DISTINCT order_id) AS BIGINT) AS orders
    FROM lines_keep WHERE year_month IS NOT NULL GROUP BY year_month
)
SELECT year_month, revenue, orders,
       CAST(revenue - lag(revenue) OVER (ORDER BY year_month) AS DECIMAL(38,2)) AS revenue_change
FROM monthly ORDER BY year_month
"""

ORDERS_BY_STATE_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM lines_keep GROUP BY customer_state
ORDER BY orders DESC, customer_state NULLS LAST
"""

ORDER_VALUE_BY_PAYMENT_TYPE_SQL = f"""
WITH {GOLD_CTES_SQL},
per_order AS (
    SELECT order_id, max(payment_type) AS payment_type, sum(total_item_value) AS order_value
    FROM lines_keep GROUP BY order_id
)
SELECT payment_type, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(order_value) AS DOUBLE) / count(order_value) AS avg_order_value
FROM per_order WHERE order_value IS NOT NULL GROUP BY payment_type
"""

AVERAGE_DELIVERY_TIME_SQL = f"""
WITH {GOLD_CTES_SQL},
per_order AS (SELECT order_id, max(days_to_deliver) AS days FROM lines_keep GROUP BY order_id)
SELECT CAST(count(days) AS BIGINT) AS orders,
       CAST(sum(days) AS DOUBLE) / nullif(count(days), 0) AS avg_delivery_days
FROM per_order
"""

SELLER_LATE_RATE_SQL = f"""
WITH {GOLD_CTES_SQL},
pairs AS (
    SELECT seller_id, order_id, max(days_to_deliver) AS days, bool_or(is_late) AS is_late
    FROM lines_keep WHERE seller_id IS NOT NULL GROUP BY seller_id, order_id
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_rate
FROM pairs WHERE days IS NOT NULL GROUP BY seller_id HAVING count(*) >= 1
ORDER BY late_rate DESC, orders DESC, seller_id
"""

REVIEW_SCORE_BY_DELIVERY_TIME_SQL = f"""
WITH {GOLD_CTES_SQL}, {ORDER_SCORES_CTE_SQL},
per_order AS (
    SELECT order_id, max(days_to_deliver) AS days FROM lines_keep
    WHERE days_to_deliver IS NOT NULL GROUP BY order_id
)
SELECT CAST(floor(days / 7) * 7 AS BIGINT) AS band_start, CAST(count(*) AS BIGINT) AS orders,
       avg(order_score) AS avg_review_score
FROM per_order JOIN order_scores USING (order_id)
GROUP BY 1 ORDER BY 1
"""

PAYMENT_MIX_SQL = f"""
WITH {GOLD_CTES_SQL},
per_order AS (
    SELECT order_id, max(payment_type) AS payment_type, max(payment_value) AS payment_value
    FROM lines_keep GROUP BY order_id
)
SELECT payment_type, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM per_order) AS order_share,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid_value
FROM per_order GROUP BY payment_type
ORDER BY orders DESC, payment_type NULLS LAST
"""

SELLER_REVIEW_SCORES_SQL = f"""
WITH {GOLD_CTES_SQL}, {ORDER_SCORES_CTE_SQL},
pairs AS (SELECT DISTINCT seller_id, order_id FROM lines_keep WHERE seller_id IS NOT NULL)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, avg(order_score) AS avg_review_score
FROM pairs JOIN order_scores USING (order_id)
GROUP BY seller_id HAVING count(*) >= 1
ORDER BY avg_review_score DESC, orders DESC, seller_id
"""

SELLER_SCORECARD_SQL = f"""
WITH {GOLD_CTES_SQL}, {ORDER_SCORES_CTE_SQL},
pairs AS (
    SELECT seller_id, order_id, sum(total_item_value) AS pair_value,
           max(days_to_deliver) AS days, bool_or(is_late) AS is_late
    FROM lines_keep WHERE seller_id IS NOT NULL GROUP BY seller_id, order_id
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(pair_value) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) FILTER (WHERE days IS NOT NULL AND is_late) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE days IS NOT NULL), 0) AS late_rate,
       avg(order_score) AS avg_review_score
FROM pairs LEFT JOIN order_scores USING (order_id)
GROUP BY seller_id
ORDER BY revenue DESC NULLS LAST, seller_id
"""

DELIVERY_LANE_MATRIX_SQL = f"""
WITH {GOLD_CTES_SQL},
lanes AS (
    SELECT DISTINCT order_id, seller_state, customer_state, days_to_deliver, is_late
    FROM lines_keep
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND days_to_deliver IS NOT NULL
)
SELECT seller_state, customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(days_to_deliver) AS DOUBLE) / count(days_to_deliver) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_share
FROM lanes GROUP BY seller_state, customer_state
"""

REPEAT_BUYER_RATE_BY_PERSON_SQL = f"""
WITH {GOLD_CTES_SQL},
per_person AS (
    SELECT p.customer_unique_id, count(DISTINCT o.order_id) AS n_orders
    FROM (SELECT DISTINCT order_id, customer_id FROM orders_c) o
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) p
      ON o.customer_id = p.customer_id
    WHERE p.customer_unique_id IS NOT NULL
    GROUP BY p.customer_unique_id
)
SELECT CAST(count(*) FILTER (WHERE n_orders >= 2) AS BIGINT) AS repeat_persons,
       CAST(count(*) AS BIGINT) AS persons,
       {_pct_sql("count(*) FILTER (WHERE n_orders >= 2)", "count(*)")} AS repeat_pct
FROM per_person
"""

SELLER_STATE_LATE_RATE_SQL = f"""
WITH {GOLD_CTES_SQL},
pairs AS (
    SELECT seller_state, order_id, bool_or(is_late) AS is_late FROM lines_keep
    WHERE seller_state IS NOT NULL AND days_to_deliver IS NOT NULL GROUP BY seller_state, order_id
)
SELECT seller_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_rate
FROM pairs GROUP BY seller_state
ORDER BY late_rate DESC, orders DESC, seller_state
"""

CUSTOMER_STATE_DELIVERY_SQL = f"""
WITH {GOLD_CTES_SQL},
per_order AS (
    SELECT customer_state, order_id, max(days_to_deliver) AS days, bool_or(is_late) AS is_late
    FROM lines_keep WHERE customer_state IS NOT NULL AND days_to_deliver IS NOT NULL
    GROUP BY customer_state, order_id
)
SELECT customer_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(days) AS DOUBLE) / count(days) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_rate
FROM per_order GROUP BY customer_state
ORDER BY avg_delivery_days DESC, customer_state
"""

SELLER_REVENUE_CONCENTRATION_SQL = f"""
WITH {GOLD_CTES_SQL},
per_seller AS (
    SELECT year_month, seller_id, sum(total_item_value) AS seller_revenue FROM lines_keep
    WHERE year_month IS NOT NULL AND seller_id IS NOT NULL AND total_item_value IS NOT NULL
    GROUP BY year_month, seller_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY seller_revenue DESC, seller_id) AS rn
    FROM per_seller
)
SELECT year_month, CAST(count(*) AS BIGINT) AS sellers,
       CAST(sum(seller_revenue) AS DECIMAL(38,2)) AS revenue,
       100.0 * CAST(sum(seller_revenue) FILTER (WHERE rn <= 10) AS DOUBLE)
           / CAST(sum(seller_revenue) AS DOUBLE) AS top_share_pct,
       10000.0 * CAST(sum(seller_revenue * seller_revenue) AS DOUBLE)
           / CAST(sum(seller_revenue) * sum(seller_revenue) AS DOUBLE) AS hhi
FROM ranked GROUP BY year_month ORDER BY year_month
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {GOLD_CTES_SQL},
active AS (
    SELECT DISTINCT p.customer_unique_id, date_trunc('month', o.purchase_date) AS month
    FROM orders_c o
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers
          WHERE customer_unique_id IS NOT NULL) p ON o.customer_id = p.customer_id
    WHERE o.purchase_date IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(month) AS cohort FROM active GROUP BY 1),
counts AS (
    SELECT f.cohort, CAST(date_diff('month', f.cohort, a.month) AS BIGINT) AS months_since_first,
           count(*) AS active_persons
    FROM active a JOIN firsts f USING (customer_unique_id) GROUP BY 1, 2
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.months_since_first,
       CAST(c.active_persons AS BIGINT) AS active_persons, CAST(s.active_persons AS BIGINT) AS cohort_persons,
       CAST(c.active_persons AS DOUBLE) / s.active_persons AS retention
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.months_since_first = 0
ORDER BY 1, 2
"""

CATEGORY_DELIVERY_REVIEW_GAP_SQL = f"""
WITH {GOLD_CTES_SQL}, {ORDER_SCORES_CTE_SQL},
pairs AS (
    SELECT product_category_name_english, order_id, bool_or(is_late) AS is_late FROM lines_keep
    WHERE product_category_name_english IS NOT NULL AND days_to_deliver IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_category_name_english,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE NOT is_late) AS BIGINT) AS on_time_orders,
       avg(order_score) FILTER (WHERE is_late) AS late_avg_score,
       avg(order_score) FILTER (WHERE NOT is_late) AS on_time_avg_score,
       avg(order_score) FILTER (WHERE NOT is_late) - avg(order_score) FILTER (WHERE is_late) AS score_gap
FROM pairs JOIN order_scores USING (order_id)
GROUP BY 1 ORDER BY score_gap DESC NULLS LAST, 1
"""

FREIGHT_SHARE_BY_LANE_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight,
       CAST(sum(total_item_value) AS DECIMAL(38,2)) AS line_value,
       CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(total_item_value) AS DOUBLE), 0) AS freight_share
FROM lines_keep
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND price IS NOT NULL
  AND freight_value IS NOT NULL
GROUP BY 1, 2 ORDER BY freight_share DESC NULLS LAST, 1, 2
"""
