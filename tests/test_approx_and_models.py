"""Approximate answers within their bounds, and review-text models above their quality bars."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.fixtures import frame, ts
from tradewind.operators import approx, review_text, silver
from tradewind.sources import load_sources, read_source


@pytest.fixture(scope="module")
def sources01(spark, data_root):
    return load_sources(spark, f"{data_root}/sf0.01")


def test_approx_distinct_buyers_close_to_exact(sources01):
    delivered = silver.clean_orders(sources01["order_headers"])
    got = {r.year_month: r.approx_buyers for r in
           approx.approx_distinct_buyers_by_month(delivered, sources01["customers"]).collect()}
    exact = {r.year_month: r.n for r in
             delivered.where(F.col("year_month").isNotNull())
             .join(sources01["customers"], "customer_id")
             .groupBy("year_month").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        assert abs(got[month] - n) <= 0.02 * n


def test_approx_percentiles_within_rank_bound(spark, sources01):
    lines = silver.enrich_orders_from(sources01, missing="keep")
    got = {r.seller_state: r for r in approx.approx_delivery_percentiles(lines).collect()}
    values = {}
    for r in (lines.where(F.col("seller_state").isNotNull() & F.col("days_to_deliver").isNotNull())
              .select("order_id", "seller_state", "days_to_deliver").distinct().collect()):
        values.setdefault(r.seller_state, []).append(r.days_to_deliver)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[state].orders == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= slack for p in positions)


@pytest.fixture(scope="module")
def reviews01(spark, data_root):
    return silver.clean_reviews(read_source(spark, f"{data_root}/sf0.01", "order_reviews")).cache()


def test_negative_review_detection_auc(reviews01):
    scored = review_text.negative_review_detection(reviews01)
    labels = review_text.comment_examples(reviews01).select("review_id", "order_id", "review_score")
    held = scored.join(labels, ["review_id", "order_id"]).where("held_out").select(
        "p_negative", (F.col("review_score") <= 2).cast("double").alias("y"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_negative", labelCol="y").evaluate(held)
    assert auc >= 0.80
    assert scored.where((F.col("p_negative") < 0) | (F.col("p_negative") > 1)).count() == 0


def test_review_score_prediction_beats_median(reviews01):
    scored = review_text.review_score_prediction(reviews01)
    labels = review_text.comment_examples(reviews01).select("review_id", "order_id", "review_score")
    joined = scored.join(labels, ["review_id", "order_id"])
    median = joined.where("not held_out").select(F.percentile("review_score", 0.5)).first()[0]
    r = joined.where("held_out").agg(
        F.avg(F.abs(F.col("predicted_score") - F.col("review_score"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("review_score"))).alias("base")).first()
    assert r.mae <= 0.8 * r.base
    assert joined.count() == labels.count()


def test_holdout_is_label_blind_and_case_does_not_matter(spark):
    # Made-up reviews: the same text in different case and padding.
    reviews = frame(spark, "order_reviews", [
        ("r1", "o1", 1, "Muito Ruim", ts("2020-01-01 00:00:00")),
        ("r1", "o2", 1, "  muito ruim ", ts("2020-01-01 00:00:00")),
        ("r2", "o3", 5, "otimo", ts("2020-01-01 00:00:00")),
    ])
    ex = review_text.comment_examples(reviews).collect()
    assert {r.text for r in ex if r.review_id == "r1"} == {"muito ruim"}
    assert len({r.held_out for r in ex if r.review_id == "r1"}) == 1
