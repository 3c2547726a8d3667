"""Semantics on five hand-built orders: floored days, payment order, fills, fan-out, KPIs."""

from decimal import Decimal as D

import pytest

from tests.fixtures import five_orders, rows
from tradewind.operators import gold, kpis, silver


@pytest.fixture(scope="module")
def tables(spark):
    return five_orders(spark)


@pytest.fixture(scope="module")
def lines(tables):
    return silver.enrich_orders_from(tables, missing="fill").cache()


@pytest.fixture(scope="module")
def lines_keep(tables):
    return silver.enrich_orders_from(tables, missing="keep").cache()


def test_clean_orders_floors_days_and_compares_full_times(tables):
    got = rows(silver.clean_orders(tables["order_headers"]), "order_id", "days_to_deliver", "is_late")
    assert got == [("o1", 2, False), ("o2", 20, True), ("o3", None, False), ("o5", 4, False)]


def test_clean_orders_month_and_date(tables):
    got = rows(silver.clean_orders(tables["order_headers"]), "order_id", "year_month")
    assert got == [("o1", "2018-01"), ("o2", "2018-03"), ("o3", "2018-03"), ("o5", "2018-04")]


def test_rollup_payments_takes_lowest_sequence_with_a_type(tables):
    got = rows(silver.rollup_payments(tables["order_payments"]),
               "order_id", "payment_type", "payment_installments", "payment_value")
    assert got == [("o1", "credit_card", 3, D("275.00")), ("o2", "boleto", 1, D("100.00")),
                   ("o3", "credit_card", 2, D("35.00"))]


def test_enrich_orders_grain_and_revenue(lines):
    assert lines.count() == 6
    assert sorted(r.order_id for r in lines.collect()) == ["o1", "o1", "o1", "o2", "o3", "o5"]
    assert lines.agg({"total_item_value": "sum"}).first()[0] == D("410.00")


def test_enrich_orders_fills_order_without_lines(lines):
    o5 = lines.where("order_id = 'o5'").first()
    assert (o5.product_id, o5.seller_id, o5.total_item_value, o5.payment_type, o5.payment_value) == \
        ("", "", D("0.00"), "", D("0.00"))


def test_clean_reviews_keeps_commented_only(tables):
    got = silver.clean_reviews(tables["order_reviews"]).collect()
    assert sorted(r.review_id for r in got) == ["r1", "r2"]
    assert [r.review_comment_message for r in got if r.review_id == "r2"] == ['atrasou,\n"muito"']


def test_revenue_metrics(lines):
    got = rows(gold.revenue_metrics(lines), "year_month", "product_category_name_english", "customer_state",
               "payment_type", "total_orders", "total_revenue", "avg_order_value", "avg_delivery_days")
    assert got == [
        ("2018-01", "beauty", "SP", "credit_card", 1, D("220.00"), 110.0, 2.0),
        ("2018-01", "sports", "SP", "credit_card", 1, D("55.00"), 55.0, 2.0),
        ("2018-03", "", "BA", "credit_card", 1, D("35.00"), 35.0, 0.0),
        ("2018-03", "beauty", "SP", "boleto", 1, D("100.00"), 100.0, 20.0),
        ("2018-04", "", "SP", "", 1, D("0.00"), 0.0, 4.0),
    ]


def test_customer_metrics(lines):
    got = rows(gold.customer_metrics(lines), "customer_id", "total_orders", "total_spent", "avg_order_value")
    assert got == [("c1", 2, D("375.00"), 93.75), ("c2", 1, D("35.00"), 35.0), ("c3", 1, D("0.00"), 0.0)]


def test_seller_metrics(lines):
    got = rows(gold.seller_metrics(lines), "seller_id", "total_orders", "total_revenue", "avg_delivery_days")
    assert got == [("", 1, D("0.00"), 4.0), ("s1", 2, D("320.00"), 8.0), ("s2", 1, D("55.00"), 2.0),
                   ("s3", 1, D("35.00"), 0.0)]


def test_declining_categories_skip_gaps(lines):
    got = rows(kpis.declining_categories(gold.revenue_metrics(lines)), "product_category_name_english",
               "year_month", "monthly_revenue", "prev_month_revenue", "revenue_change")
    assert got == [("", "2018-04", D("0.00"), D("35.00"), D("-35.00")),
                   ("beauty", "2018-03", D("100.00"), D("220.00"), D("-120.00"))]


def test_repeat_customer_rate(lines):
    r = kpis.repeat_customer_rate(gold.customer_metrics(lines)).first()
    assert (r.repeat_count, r.total_count, r.repeat_customer_pct) == (1, 3, 33.33)


def test_customers_by_state(lines):
    got = [tuple(r) for r in kpis.customers_by_state(gold.customer_metrics(lines)).orderBy("customer_state").collect()]
    assert got == [("BA", 1, D("35.00"), 35.0), ("SP", 2, D("375.00"), 187.5)]


def test_slow_high_revenue_sellers(lines):
    got = [tuple(r) for r in kpis.slow_high_revenue_sellers(gold.seller_metrics(lines)).collect()]
    assert got == [("s1", "SP", D("320.00"), 8.0, 2)]


def test_category_revenue_share(lines):
    got = [tuple(r) for r in kpis.category_revenue_share(gold.revenue_metrics(lines)).collect()]
    assert got == [("beauty", D("320.00"), D("410.00"), 78.05), ("sports", D("55.00"), D("410.00"), 13.41),
                   ("", D("35.00"), D("410.00"), 8.54)]


def test_category_revenue_share_without_fills(lines_keep):
    got = [tuple(r) for r in kpis.category_revenue_share(gold.revenue_metrics(lines_keep)).collect()]
    assert got == [("beauty", D("320.00"), D("375.00"), 85.33), ("sports", D("55.00"), D("375.00"), 14.67)]


def test_seller_state_performance(lines):
    got = [tuple(r) for r in kpis.ordered(kpis.seller_state_performance(gold.seller_metrics(lines)),
                                          kpis.SLOW_STATES_ORDER).collect()]
    assert got == [("SP", 3, D("375.00"), 5.0), ("", 1, D("0.00"), 4.0), ("AM", 1, D("35.00"), 0.0)]


def test_keep_nulls_leaves_unknown_delivery_null(lines_keep):
    s3 = gold.seller_metrics(lines_keep).where("seller_id = 's3'").first()
    assert s3.avg_delivery_days is None
