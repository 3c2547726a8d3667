"""Small inputs for cases the real tables rarely show."""

import datetime as dt
from decimal import Decimal as D

from tests.fixtures import five_orders, frame, money, rows, ts
from tradewind.operators import gold, kpis, questions, silver


def _with(spark, **overrides):
    tables = five_orders(spark)
    for name, data in overrides.items():
        tables[name] = frame(spark, name, data)
    return tables


def test_empty_tables_give_null_percentages(spark):
    tables = _with(spark, order_headers=[])
    lines = silver.enrich_orders_from(tables)
    assert lines.count() == 0
    rate = kpis.repeat_customer_rate(gold.customer_metrics(lines)).first()
    assert (rate.repeat_count, rate.total_count, rate.repeat_customer_pct) == (0, 0, None)
    assert kpis.category_revenue_share(gold.revenue_metrics(lines)).count() == 0
    conc = questions.top_category_concentration(gold.revenue_metrics(lines)).first()
    assert conc.top_share_pct is None


def test_tie_at_rank_ten_is_settled_by_name(spark):
    # Twelve made-up categories with equal revenue: the top ten are the first ten names.
    cats = [f"cat{i:02d}" for i in range(12)]
    headers = [(f"o{i}", f"c{i}", "delivered", ts("2020-01-01 10:00:00"), ts("2020-01-02 10:00:00"),
                ts("2020-01-10 00:00:00")) for i in range(12)]
    items = [(f"o{i}", f"p{i}", "s1", money("10.00"), money("0.00")) for i in range(12)]
    tables = _with(spark, order_headers=headers, order_items=items,
                   products=[(f"p{i}", cats[i]) for i in range(12)],
                   category_translation=[(c, c) for c in cats], order_payments=[])
    share = kpis.category_revenue_share(gold.revenue_metrics(silver.enrich_orders_from(tables)))
    assert [r.product_category_name_english for r in share.collect()] == cats[:10]


def test_repeated_seller_key_doubles_lines_and_null_key_matches_nothing(spark):
    tables = _with(spark,
                   sellers=[("s1", "santos", "SP"), ("s1", "Santos ", "SP"), ("s2", "campinas", "SP"),
                            ("s3", "manaus", "AM"), (None, "nowhere", "XX")],
                   order_items=[("o1", "p1", "s1", money("100.00"), money("10.00")),
                                ("o2", None, "s3", money("5.00"), money("1.00"))])
    lines = silver.enrich_orders_from(tables, missing="keep")
    o1 = lines.where("order_id = 'o1'").collect()
    assert sorted(r.seller_city for r in o1) == ["Santos ", "santos"]
    o2 = lines.where("order_id = 'o2'").first()
    assert o2.product_category_name_english is None


def test_delivery_before_purchase_is_negative_and_missing_purchase_fills_month(spark):
    tables = _with(spark, order_headers=[
        ("o1", "c1", "delivered", ts("2020-01-02 10:00:00"), ts("2020-01-02 09:00:00"), ts("2020-01-10 00:00:00")),
        ("o2", "c1", "delivered", None, ts("2020-01-02 09:00:00"), ts("2020-01-10 00:00:00")),
    ])
    orders = rows(silver.clean_orders(tables["order_headers"]), "order_id", "days_to_deliver", "year_month",
                  "purchase_date")
    assert orders == [("o1", -1, "2020-01", orders[0][3]), ("o2", None, None, None)]
    filled = silver.enrich_orders_from(tables).where("order_id = 'o2'").first()
    assert (filled.year_month, filled.purchase_date, filled.days_to_deliver) == ("", None, 0)


def test_whole_days_ignore_session_time_zone(spark):
    tables = _with(spark, order_headers=[
        ("o1", "c1", "delivered", ts("2021-03-13 12:00:00"), ts("2021-03-14 12:00:00"), ts("2021-03-20 00:00:00")),
    ])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = silver.clean_orders(tables["order_headers"]).select("days_to_deliver", "year_month").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == (1, "2021-03")


def test_comment_marker_is_not_a_comment(spark):
    reviews = frame(spark, "order_reviews", [
        ("r1", "o1", 4, "NA", ts("2020-01-01 00:00:00")),
        ("r2", "o1", 4, "   ", ts("2020-01-01 00:00:00")),
        ("r3", "o1", 4, " NA", ts("2020-01-01 00:00:00")),
    ])
    kept = sorted(r.review_id for r in silver.clean_reviews(reviews).collect())
    assert kept == ["r2", "r3"]


def test_reviews_as_text_switches_layout_when_a_time_is_not_midnight(spark):
    reviews = frame(spark, "order_reviews", [
        ("r1", "o1", 4, "ok", ts("2020-01-01 00:00:00")),
        ("r2", "o1", None, "ok", ts("2020-01-02 13:30:00")),
    ])
    got = rows(silver.clean_reviews(reviews, as_text=True), "review_id", "review_score", "review_creation_date")
    assert got == [("r1", "4", "2020-01-01 00:00:00"), ("r2", "", "2020-01-02 13:30:00")]
    midnight_only = silver.clean_reviews(reviews.where("review_id = 'r1'"), as_text=True).first()
    assert midnight_only.review_creation_date == "2020-01-01"


def test_null_price_gives_zero_line_value_after_fill(spark):
    tables = _with(spark, order_items=[("o1", "p1", "s1", None, money("10.00"))])
    o1 = silver.enrich_orders_from(tables).where("order_id = 'o1'").first()
    assert (o1.price, o1.freight_value, o1.total_item_value) == (D("0.00"), D("10.00"), D("0.00"))


def test_text_lines_are_read_exactly(spark):
    # Made-up order lines as an untyped export writes them, some cells unreadable.
    names = ["order_id", "purchase_date", "days_to_deliver", "is_late", "price", "payment_value", "seller_city"]
    lines = spark.createDataFrame([
        ("a", "2020-02-29", "3.0", "True", "12.50", "nan", None),
        ("b", "2020-02-30", "3.5", "yes", "abc", "7", "x "),
        ("c", "2020-2-1", "-1", "true", "-0.10", None, ""),
        ("d", None, "nan", "1", "", "1e400", ""),
        ("e", "2020-01-01 10:00", "99999999999999999999", " True", "1,5", "Infinity", ""),
    ], names)
    got = {r.order_id: tuple(r)[1:] for r in silver.coerce_and_fill(lines).collect()}
    zero = D("0.00")
    assert got == {
        "a": (dt.date(2020, 2, 29), 3, True, D("12.50"), zero, ""), "b": (None, 0, False, zero, D("7.00"), "x "),
        "c": (None, -1, False, D("-0.10"), zero, ""), "d": (None, 0, False, zero, zero, ""),
        "e": (None, 0, False, zero, zero, "")}
