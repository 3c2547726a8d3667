"""DuckDB SQL stating what the silver operators return.

Tests run these over the same Parquet tables, registered as views under the
source-table names, and compare them with the Spark operators.
"""

MISSING_MARKERS_SQL_LIST = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

SILVER_CTES_SQL = """
orders_c AS (
    SELECT order_id, customer_id, order_status,
           CAST(order_purchase_timestamp AS DATE) AS purchase_date,
           strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS year_month,
           CAST(floor(date_diff('microsecond', order_purchase_timestamp,
                                order_delivered_customer_date) / 86400000000.0) AS BIGINT)
               AS days_to_deliver,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late
    FROM order_headers
    WHERE order_status = 'delivered'
),
customers_c AS (
    SELECT DISTINCT customer_id, customer_city, customer_state FROM customers
),
items_c AS (
    SELECT order_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
),
products_c AS (
    SELECT p.product_id, t.product_category_name_english
    FROM products p LEFT JOIN category_translation t
      ON p.product_category_name = t.product_category_name
),
sellers_c AS (
    SELECT seller_id, seller_city, seller_state FROM sellers
),
payments_c AS (
    SELECT order_id,
           first(payment_type ORDER BY payment_sequential, payment_type)
               FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
           max(payment_installments) AS payment_installments,
           CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value
    FROM order_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
),
lines_keep AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.purchase_date, o.year_month,
           o.days_to_deliver, o.is_late, c.customer_city, c.customer_state,
           i.product_id, i.seller_id, i.price, i.freight_value, i.total_item_value,
           p.product_category_name_english, s.seller_city, s.seller_state,
           pay.payment_type, pay.payment_installments, pay.payment_value
    FROM orders_c o
    LEFT JOIN customers_c c ON o.customer_id = c.customer_id
    LEFT JOIN items_c i ON o.order_id = i.order_id
    LEFT JOIN products_c p ON i.product_id = p.product_id
    LEFT JOIN sellers_c s ON i.seller_id = s.seller_id
    LEFT JOIN payments_c pay ON o.order_id = pay.order_id
),
lines AS (
    SELECT coalesce(order_id, '') AS order_id, coalesce(customer_id, '') AS customer_id,
           coalesce(order_status, '') AS order_status, purchase_date,
           coalesce(year_month, '') AS year_month,
           coalesce(days_to_deliver, 0) AS days_to_deliver, coalesce(is_late, false) AS is_late,
           coalesce(customer_city, '') AS customer_city, coalesce(customer_state, '') AS customer_state,
           coalesce(product_id, '') AS product_id, coalesce(seller_id, '') AS seller_id,
           coalesce(price, 0) AS price, coalesce(freight_value, 0) AS freight_value,
           coalesce(total_item_value, 0) AS total_item_value,
           coalesce(product_category_name_english, '') AS product_category_name_english,
           coalesce(seller_city, '') AS seller_city, coalesce(seller_state, '') AS seller_state,
           coalesce(payment_type, '') AS payment_type,
           coalesce(payment_installments, 0) AS payment_installments,
           coalesce(payment_value, 0) AS payment_value
    FROM lines_keep
)
"""

CLEAN_ORDERS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM orders_c"
CLEAN_CUSTOMERS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM customers_c"
CLEAN_ITEMS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM items_c"
CLEAN_PRODUCTS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM products_c"
CLEAN_SELLERS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM sellers_c"
ROLLUP_PAYMENTS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM payments_c"
ENRICH_ORDERS_KEEP_NULLS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM lines_keep"
ENRICH_ORDERS_SQL = f"WITH {SILVER_CTES_SQL} SELECT * FROM lines"

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_message, review_creation_date
FROM order_reviews
WHERE review_comment_message IS NOT NULL
  AND review_comment_message NOT IN ({MISSING_MARKERS_SQL_LIST})
"""

CLEAN_REVIEWS_TEXT_SQL = f"""
WITH kept AS ({CLEAN_REVIEWS_SQL}),
clock AS (
    SELECT coalesce(bool_or(strftime(review_creation_date, '%H:%M:%S.%f') <> '00:00:00.000000'), false)
           AS has_clock
    FROM kept
)
SELECT coalesce(review_id, '') AS review_id, coalesce(order_id, '') AS order_id,
       coalesce(CAST(review_score AS VARCHAR), '') AS review_score,
       coalesce(review_comment_message, '') AS review_comment_message,
       CASE WHEN review_creation_date IS NULL THEN 'NaT'
            WHEN (SELECT has_clock FROM clock) THEN strftime(review_creation_date, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(review_creation_date, '%Y-%m-%d') END AS review_creation_date
FROM kept
"""

INCREMENTAL_SILVER_UPSERT_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT order_id, customer_id, product_id, seller_id, year_month, total_item_value, payment_type,
       days_to_deliver, is_late
FROM lines
"""
