"""DuckDB SQL stating what the loading operators return."""

from tradewind.operators.silver_sql import MISSING_MARKERS_SQL_LIST

REVIEW_TEXT_COLUMNS = ("review_id", "order_id", "review_comment_title", "review_comment_message")


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({MISSING_MARKERS_SQL_LIST}) THEN NULL ELSE {col} END AS {col}"


NORMALIZE_NULLS_SQL = f"""
SELECT {_nulled("review_id")}, {_nulled("order_id")}, review_score,
       {_nulled("review_comment_title")}, {_nulled("review_comment_message")},
       review_creation_date, review_answer_timestamp
FROM order_reviews
"""

CSV_SCAN_SQL = """
SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
       nullif(review_comment_title, '') AS review_comment_title,
       nullif(review_comment_message, '') AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
"""

NORMALIZE_NAMES_SQL = "SELECT * FROM customers"

TABLE_ROUNDTRIP_SQL = "SELECT * FROM order_reviews"

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
    for t in ("order_headers", "order_items", "order_payments", "order_reviews", "customers",
              "products", "sellers", "category_translation")
)
