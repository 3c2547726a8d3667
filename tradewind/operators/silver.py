"""Silver layer: cleaned source tables and the enriched order-line table.

``enrich_orders`` is the table every mart is built from: one row per item line
of a delivered order (one row for an order without lines), carrying the
order's dates, the customer's and seller's locations, the English category
and the order's payment summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import MISSING_MARKERS, month_label, whole_days_between
from tradewind.operators.joins import left_join_many

ENRICHED_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "order_status", "purchase_date", "year_month",
    "days_to_deliver", "is_late", "customer_city", "customer_state", "product_id",
    "seller_id", "price", "freight_value", "total_item_value",
    "product_category_name_english", "seller_city", "seller_state", "payment_type",
    "payment_installments", "payment_value",
)

ENRICHED_SCHEMA = (
    "order_id string, customer_id string, order_status string, purchase_date date, year_month string, "
    "days_to_deliver bigint, is_late boolean, customer_city string, customer_state string, product_id string, "
    "seller_id string, price decimal(18,2), freight_value decimal(18,2), total_item_value decimal(19,2), "
    "product_category_name_english string, seller_city string, seller_state string, payment_type string, "
    "payment_installments bigint, payment_value decimal(38,2)"
)

# Filled with 0 (numbers) or '' (text) by coerce_and_fill; purchase_date stays NULL.
NUMBER_TYPES: dict[str, str] = {
    "days_to_deliver": "bigint", "price": "decimal(18,2)", "freight_value": "decimal(18,2)",
    "total_item_value": "decimal(19,2)", "payment_value": "decimal(38,2)", "payment_installments": "bigint",
}
FILL_ZERO_COLUMNS: tuple[str, ...] = tuple(NUMBER_TYPES)
FILL_TEXT_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "order_status", "year_month", "customer_city",
    "customer_state", "product_id", "seller_id", "product_category_name_english",
    "seller_city", "seller_state", "payment_type",
)

REVIEW_COLUMNS: tuple[str, ...] = (
    "review_id", "order_id", "review_score", "review_comment_message", "review_creation_date",
)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with purchase date, month, whole days to deliver and a late flag.

    The status must equal 'delivered' exactly; the filter reaches the Parquet
    scan. Repeated rows stay repeated.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    purchase_date = F.to_date(purchase)
    return (
        orders.where(F.col("order_status") == "delivered")
        .select(
            "order_id", "customer_id", "order_status",
            purchase_date.alias("purchase_date"),
            month_label(purchase_date).alias("year_month"),
            whole_days_between(purchase, delivered).alias("days_to_deliver"),
            F.coalesce(delivered > F.col("order_estimated_delivery_date"), F.lit(False))
            .alias("is_late"),
        )
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_city, customer_state); values compared exactly."""
    return customers.select("customer_id", "customer_city", "customer_state").distinct()


def clean_items(items: DataFrame) -> DataFrame:
    """Item lines with ``total_item_value = price + freight_value`` (exact decimals)."""
    return items.select(
        "order_id", "product_id", "seller_id", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with its English category; no match gives NULL, with no fallback."""
    names = translation.select("product_category_name", "product_category_name_english")
    return (
        products.select("product_id", "product_category_name")
        .join(names, "product_category_name", "left")
        .select("product_id", "product_category_name_english")
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Seller id, city and state for every listing; not deduplicated."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def rollup_payments(payments: DataFrame) -> DataFrame:
    """One payment summary per non-NULL order_id.

    payment_type is the type of the lowest ``payment_sequential`` among rows
    with a type (ties by type), so the answer never depends on file order.
    Installments are the maximum and values the sum, repeated rows included.
    The aggregate combines map-side before its shuffle on order_id.
    """
    ptype = F.col("payment_type")
    first_typed = F.min(F.when(ptype.isNotNull(),
                               F.struct(F.col("payment_sequential").alias("seq"),
                                        ptype.alias("type"))))
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            first_typed.getField("type").alias("payment_type"),
            F.max("payment_installments").alias("payment_installments"),
            F.sum("payment_value").cast("decimal(38,2)").alias("payment_value"),
        )
    )


def order_lines(items: DataFrame, products: DataFrame, translation: DataFrame,
                sellers: DataFrame) -> DataFrame:
    """Item lines joined to product categories and seller locations.

    Dimensions are joined to the lines before the lines meet the orders, so
    orders without lines never send NULL keys into these joins.
    """
    return (
        clean_items(items)
        .join(clean_products(products, translation), "product_id", "left")
        .join(clean_sellers(sellers), "seller_id", "left")
    )


def enrich_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  products: DataFrame, translation: DataFrame, sellers: DataFrame,
                  payments: DataFrame, missing: str = "fill") -> DataFrame:
    """The silver order-line table.

    Delivered orders are left-joined to distinct customer locations, item
    lines (changing the grain to one row per line), categories, seller
    listings and payment summaries. A key matching several rows multiplies
    rows; a NULL key matches nothing. ``missing="fill"`` applies
    :func:`coerce_and_fill`; ``missing="keep"`` leaves NULLs.

    Payments and customers join the orders before the lines do, so the lines
    are shuffled to the orders once, last, in a skew-safe join (see
    :func:`left_join_many`): an order with an enormous number of lines is
    split across tasks.
    """
    if missing not in ("fill", "keep"):
        raise ValueError("missing must be 'fill' or 'keep'")
    lines = order_lines(items, products, translation, sellers)
    orders_paid = clean_orders(orders).join(rollup_payments(payments), "order_id", "left")
    orders_located = orders_paid.join(clean_customers(customers), "customer_id", "left")
    enriched = left_join_many(orders_located, lines, "order_id").select(*ENRICHED_COLUMNS)
    return coerce_and_fill(enriched) if missing == "fill" else enriched


def enrich_orders_from(tables: dict[str, DataFrame], missing: str = "fill") -> DataFrame:
    """:func:`enrich_orders` over a mapping of source-table name to frame."""
    return enrich_orders(
        tables["order_headers"], tables["customers"], tables["order_items"],
        tables["products"], tables["category_translation"], tables["sellers"],
        tables["order_payments"], missing=missing,
    )


def coerce_and_fill(lines: DataFrame, true_text: str = "True") -> DataFrame:
    """Replace missing values in order lines: numbers 0, the late flag false, text ''.

    Any column may arrive as text, as untyped exports have them. Text that reads as the
    column's type is converted, whole numbers also from a form like ``3.0``, and dates
    from ``yyyy-MM-dd``; other text counts as missing. The late flag is true for exactly
    ``true_text``. Typed values already present are unchanged; a missing purchase_date
    stays NULL. One projection, so it fuses into the stage that made the lines.
    """
    out = []
    for name in lines.columns:
        c = F.col(name)
        dtype = lines.schema[name].dataType.simpleString()
        if name in FILL_ZERO_COLUMNS:
            if dtype == "string":
                dtype = NUMBER_TYPES[name]
                whole = F.regexp_replace(F.trim(c), r"\.0+$", "") if dtype == "bigint" else F.trim(c)
                c = whole.try_cast(dtype)
            c = F.coalesce(c, F.lit(0).cast(dtype))
        elif name == "is_late":
            c = F.coalesce(c == true_text if dtype == "string" else c.try_cast("boolean"), F.lit(False))
        elif name == "purchase_date" and dtype == "string":
            c = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c).try_cast("date")
        elif name in FILL_TEXT_COLUMNS:
            c = F.coalesce(c, F.lit(""))
        out.append(c.alias(name))
    return lines.select(*out)


def clean_reviews(reviews: DataFrame, as_text: bool = False) -> DataFrame:
    """Reviews that carry a comment, for orders of any status.

    A comment counts when it is neither NULL nor exactly a missing-value
    marker; a comment of blanks is kept, and text is passed byte for byte.
    ``as_text=True`` gives the all-text form (see :func:`reviews_as_text`).
    """
    message = F.col("review_comment_message")
    kept = reviews.where(message.isNotNull() & ~message.isin(*MISSING_MARKERS)).select(*REVIEW_COLUMNS)
    return reviews_as_text(kept) if as_text else kept


def reviews_as_text(reviews: DataFrame) -> DataFrame:
    """Commented reviews with every column as text.

    The score becomes its digits ('' when NULL). The creation time becomes
    'yyyy-MM-dd' when every selected time is a midnight and
    'yyyy-MM-dd HH:mm:ss' otherwise, 'NaT' when NULL, in no time zone; whether all are
    midnights is one distributed aggregate read back as a scalar subquery.
    """
    created = F.col("review_creation_date")
    written = created.cast("string")
    has_clock_time = reviews.select(
        F.coalesce(F.max(F.when(~written.endswith(" 00:00:00"), F.lit(1))), F.lit(0))
    ).scalar()
    day_text = F.substring_index(written, " ", 1)
    full_text = F.substring_index(written, ".", 1)
    created_text = F.when(created.isNull(), F.lit("NaT")).when(has_clock_time == 1, full_text).otherwise(day_text)
    return reviews.select(
        F.coalesce(F.col("review_id"), F.lit("")).alias("review_id"),
        F.coalesce(F.col("order_id"), F.lit("")).alias("order_id"),
        F.coalesce(F.col("review_score").cast("string"), F.lit("")).alias("review_score"),
        F.coalesce(F.col("review_comment_message"), F.lit("")).alias("review_comment_message"),
        created_text.alias("review_creation_date"),
    )
