"""DuckDB SQL stating what the streaming jobs end with once all input is read."""

from tradewind.operators.gold_sql import REVENUE_METRICS_SQL
from tradewind.sources.sources_sql import ROW_COUNTS_SQL

STREAMING_BRONZE_INGEST_SQL = ROW_COUNTS_SQL

STREAMING_REVENUE_METRICS_SQL = REVENUE_METRICS_SQL

STREAMING_DAILY_ORDERS_SQL = """
WITH delivered AS (
    SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date
    FROM order_headers
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
),
per_day AS (SELECT purchase_date, count(DISTINCT order_id) AS orders FROM delivered GROUP BY 1),
per_day_lines AS (
    SELECT d.purchase_date, count(*) AS lines, sum(i.price + i.freight_value) AS revenue
    FROM delivered d JOIN order_items i ON d.order_id = i.order_id GROUP BY 1
)
SELECT p.purchase_date, CAST(p.orders AS BIGINT) AS orders, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(l.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM per_day p LEFT JOIN per_day_lines l USING (purchase_date)
ORDER BY p.purchase_date
"""
