"""DuckDB SQL stating what the layer builds report."""

from tradewind.operators.gold_sql import GOLD_CTES_SQL
from tradewind.operators.silver_sql import CLEAN_REVIEWS_SQL

_SOURCE_COLUMNS = {
    "order_headers": 8, "order_items": 7, "order_payments": 5, "order_reviews": 7,
    "customers": 5, "products": 9, "sellers": 4, "category_translation": 2,
}

BRONZE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST({n} AS BIGINT) AS n_columns FROM {t}"
    for t, n in _SOURCE_COLUMNS.items()
)

SILVER_BUILD_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT 'orders_enriched' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(total_item_value) AS DECIMAL(38,2)) AS revenue FROM lines
UNION ALL
SELECT 'reviews_clean', CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(38,2)) FROM ({CLEAN_REVIEWS_SQL})
"""

GOLD_BUILD_SQL = f"""
WITH {GOLD_CTES_SQL}
SELECT 'revenue_metrics' AS mart, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM revenue_metrics
UNION ALL
SELECT 'customer_metrics', CAST(count(*) AS BIGINT), CAST(sum(total_spent) AS DECIMAL(38,2)) FROM customer_metrics
UNION ALL
SELECT 'seller_metrics', CAST(count(*) AS BIGINT), CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM seller_metrics
"""

END_TO_END_REFRESH_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
     for t in _SOURCE_COLUMNS]
) + f"""
UNION ALL
SELECT 'silver', 'orders_enriched', n_rows FROM ({SILVER_BUILD_SQL}) WHERE table_name = 'orders_enriched'
UNION ALL
SELECT 'silver', 'reviews_clean', n_rows FROM ({SILVER_BUILD_SQL}) WHERE table_name = 'reviews_clean'
UNION ALL
SELECT 'gold', mart, n_rows FROM ({GOLD_BUILD_SQL})
"""
