"""DuckDB SQL stating what the source checks return."""

from tradewind.schemas import SOURCE_SCHEMAS

_FIRST = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}


def _table_checks(t: str) -> str:
    k = _FIRST[t]
    return f"""
SELECT '{t}' AS table_name, 'repeated_row' AS check_name,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_rows
UNION ALL
SELECT '{t}', 'null_key', CAST(count(*) AS BIGINT) FROM {t} WHERE {k} IS NULL
UNION ALL
SELECT '{t}', 'conflicting_key', CAST(count(*) AS BIGINT) FROM (
    SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2)
"""


def _orphans(t: str, c: str, r: str, rc: str, check: str) -> str:
    return f"""
SELECT '{t}', '{check}', CAST(count(*) AS BIGINT) FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {r} WHERE {rc} IS NOT NULL)
"""


SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [_table_checks(t) for t in SOURCE_SCHEMAS]
    + [_orphans("order_items", "order_id", "order_headers", "order_id", "orphan_order"),
       _orphans("order_payments", "order_id", "order_headers", "order_id", "orphan_order"),
       _orphans("order_reviews", "order_id", "order_headers", "order_id", "orphan_order"),
       _orphans("order_headers", "customer_id", "customers", "customer_id", "orphan_customer"),
       _orphans("order_items", "product_id", "products", "product_id", "orphan_product"),
       _orphans("order_items", "seller_id", "sellers", "seller_id", "orphan_seller"),
       _orphans("products", "product_category_name", "category_translation", "product_category_name",
                "untranslated_category")]
)

ORDER_VALIDATION_SQL = """
WITH tagged AS (
    SELECT *, CASE
        WHEN order_purchase_timestamp IS NULL THEN 'null_purchase'
        WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
             'invoiced', 'processing', 'created', 'approved') THEN 'unknown_status'
        WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivery_before_purchase'
        END AS reason
    FROM order_headers
)
SELECT order_id, reason, CAST(sum(n) AS BIGINT) AS n_rows FROM (
    SELECT order_id, reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY order_id, reason
    UNION ALL
    SELECT order_id, 'repeated_row', count(*) - 1 FROM tagged WHERE reason IS NULL
    GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
             order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
    HAVING count(*) > 1
) GROUP BY order_id, reason
"""
