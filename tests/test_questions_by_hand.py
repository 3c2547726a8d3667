"""Business questions on the five hand-built orders, with values worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.fixtures import five_orders, rows
from tradewind.operators import questions, silver


@pytest.fixture(scope="module")
def tables(spark):
    return five_orders(spark)


@pytest.fixture(scope="module")
def lines(tables):
    return silver.enrich_orders_from(tables, missing="keep").cache()


def test_monthly_revenue_trend(lines):
    got = rows(questions.monthly_revenue_trend(lines), "year_month", "revenue", "orders", "revenue_change")
    assert got == [("2018-01", D("275.00"), 1, None), ("2018-03", D("135.00"), 2, D("-140.00")),
                   ("2018-04", D("0.00"), 1, D("-135.00"))]


def test_orders_by_state(lines):
    assert rows(questions.orders_by_state(lines), "customer_state", "orders") == [("BA", 1), ("SP", 3)]


def test_seller_cancellation_rate(tables):
    got = rows(questions.seller_cancellation_rate(tables["order_headers"], tables["order_items"]),
               "seller_id", "orders", "lost_orders", "cancellation_rate")
    assert got == [("s1", 3, 1, 1 / 3), ("s2", 1, 0, 0.0), ("s3", 1, 0, 0.0)]


def test_installment_mix_by_state(lines):
    got = rows(questions.installment_mix_by_state(lines),
               "customer_state", "payment_installments", "orders", "order_share", "avg_order_value")
    assert got == [("BA", 2, 1, 1.0, 35.0), ("SP", None, 1, 1 / 3, None), ("SP", 1, 1, 1 / 3, 100.0),
                   ("SP", 3, 1, 1 / 3, 275.0)]


def test_order_payment_reconciliation_counts_copies_once(tables):
    got = rows(questions.order_payment_reconciliation(
        tables["order_headers"], tables["order_items"], tables["order_payments"]),
        "order_id", "order_status", "order_value", "paid_value", "difference")
    assert got == [("o1", "delivered", D("165.00"), D("275.00"), D("110.00")),
                   ("o4", "canceled", D("1000.00"), D("0.00"), D("-1000.00"))]


def test_text_numbers_and_flags_are_coerced_and_bad_text_is_filled(lines):
    # Made-up text cells, as an untyped export would hold them.
    text = lines.limit(1).withColumns({
        "price": F.lit("abc"), "freight_value": F.lit(" 7.5 "), "payment_installments": F.lit("3.0"),
        "is_late": F.lit("True")})
    row = silver.coerce_and_fill(text).first()
    assert (row.price, row.freight_value, row.payment_installments, row.is_late) == (D("0.00"), D("7.50"), 3, True)


def test_review_dates_do_not_depend_on_the_session_time_zone(spark, tables):
    zone = spark.conf.get("spark.sql.session.timeZone")
    midnight = tables["order_reviews"].limit(1).withColumn(
        "review_creation_date", F.lit("2018-11-04 00:00:00").cast("timestamp_ntz"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert silver.reviews_as_text(midnight).first().review_creation_date == "2018-11-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
