"""Each job equals its DuckDB statement over the same sf0.01 tables."""

import pytest

from tests.oracle import assert_matches_sql, duck_views
from tradewind.operators import gold_sql, quality_sql, questions_sql, silver_sql
from tradewind.plans import jobs, layers_sql
from tradewind.sources import sources_sql

CASES = {
    "clean_orders": (jobs.clean_orders, silver_sql.CLEAN_ORDERS_SQL),
    "clean_customers": (jobs.clean_customers, silver_sql.CLEAN_CUSTOMERS_SQL),
    "clean_items": (jobs.clean_items, silver_sql.CLEAN_ITEMS_SQL),
    "clean_products": (jobs.clean_products, silver_sql.CLEAN_PRODUCTS_SQL),
    "clean_sellers": (jobs.clean_sellers, silver_sql.CLEAN_SELLERS_SQL),
    "rollup_payments": (jobs.rollup_payments, silver_sql.ROLLUP_PAYMENTS_SQL),
    "enrich_orders": (jobs.enrich_orders, silver_sql.ENRICH_ORDERS_SQL),
    "enrich_orders_keep_nulls": (jobs.enrich_orders_keep_nulls, silver_sql.ENRICH_ORDERS_KEEP_NULLS_SQL),
    "coerce_and_fill": (jobs.coerce_and_fill, silver_sql.ENRICH_ORDERS_SQL),
    "clean_reviews": (jobs.clean_reviews, silver_sql.CLEAN_REVIEWS_SQL),
    "clean_reviews_text": (jobs.clean_reviews_text, silver_sql.CLEAN_REVIEWS_TEXT_SQL),
    "revenue_metrics": (jobs.revenue_metrics, gold_sql.REVENUE_METRICS_SQL),
    "customer_metrics": (jobs.customer_metrics, gold_sql.CUSTOMER_METRICS_SQL),
    "seller_metrics": (jobs.seller_metrics, gold_sql.SELLER_METRICS_SQL),
    "declining_categories": (jobs.declining_categories, gold_sql.DECLINING_CATEGORIES_SQL),
    "repeat_customer_rate": (jobs.repeat_customer_rate, gold_sql.REPEAT_CUSTOMER_RATE_SQL),
    "customers_by_state": (jobs.customers_by_state, gold_sql.CUSTOMERS_BY_STATE_SQL),
    "slow_high_revenue_sellers": (jobs.slow_high_revenue_sellers, gold_sql.SLOW_HIGH_REVENUE_SELLERS_SQL),
    "category_revenue_share": (jobs.category_revenue_share, gold_sql.CATEGORY_REVENUE_SHARE_SQL),
    "seller_state_performance": (jobs.seller_state_performance, gold_sql.SELLER_STATE_PERFORMANCE_SQL),
    "report_declining_categories": (jobs.report_declining_categories, gold_sql.REPORT_DECLINING_CATEGORIES_SQL),
    "report_customers_by_state": (jobs.report_customers_by_state, gold_sql.REPORT_CUSTOMERS_BY_STATE_SQL),
    "report_slow_sellers": (jobs.report_slow_sellers, gold_sql.REPORT_SLOW_SELLERS_SQL),
    "report_category_share": (jobs.report_category_share, gold_sql.REPORT_CATEGORY_SHARE_SQL),
    "report_slow_states": (jobs.report_slow_states, gold_sql.REPORT_SLOW_STATES_SQL),
    "top_customers": (jobs.top_customers, gold_sql.TOP_CUSTOMERS_SQL),
    "top_sellers": (jobs.top_sellers, gold_sql.TOP_SELLERS_SQL),
    "top_category_concentration": (jobs.top_category_concentration, gold_sql.TOP_CATEGORY_CONCENTRATION_SQL),
    "monthly_revenue_trend": (jobs.monthly_revenue_trend, questions_sql.MONTHLY_REVENUE_TREND_SQL),
    "orders_by_state": (jobs.orders_by_state, questions_sql.ORDERS_BY_STATE_SQL),
    "order_value_by_payment_type": (jobs.order_value_by_payment_type, questions_sql.ORDER_VALUE_BY_PAYMENT_TYPE_SQL),
    "average_delivery_time": (jobs.average_delivery_time, questions_sql.AVERAGE_DELIVERY_TIME_SQL),
    "seller_late_rate": (jobs.seller_late_rate, questions_sql.SELLER_LATE_RATE_SQL),
    "review_score_by_delivery_time": (jobs.review_score_by_delivery_time,
                                      questions_sql.REVIEW_SCORE_BY_DELIVERY_TIME_SQL),
    "payment_mix": (jobs.payment_mix, questions_sql.PAYMENT_MIX_SQL),
    "seller_review_scores": (jobs.seller_review_scores, questions_sql.SELLER_REVIEW_SCORES_SQL),
    "seller_scorecard": (jobs.seller_scorecard, questions_sql.SELLER_SCORECARD_SQL),
    "delivery_lane_matrix": (jobs.delivery_lane_matrix, questions_sql.DELIVERY_LANE_MATRIX_SQL),
    "repeat_buyer_rate_by_person": (jobs.repeat_buyer_rate_by_person, questions_sql.REPEAT_BUYER_RATE_BY_PERSON_SQL),
    "seller_state_late_rate": (jobs.seller_state_late_rate, questions_sql.SELLER_STATE_LATE_RATE_SQL),
    "customer_state_delivery": (jobs.customer_state_delivery, questions_sql.CUSTOMER_STATE_DELIVERY_SQL),
    "seller_revenue_concentration": (jobs.seller_revenue_concentration,
                                     questions_sql.SELLER_REVENUE_CONCENTRATION_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, questions_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "category_delivery_review_gap": (jobs.category_delivery_review_gap,
                                     questions_sql.CATEGORY_DELIVERY_REVIEW_GAP_SQL),
    "freight_share_by_lane": (jobs.freight_share_by_lane, questions_sql.FREIGHT_SHARE_BY_LANE_SQL),
    "normalize_nulls": (jobs.normalize_nulls, sources_sql.NORMALIZE_NULLS_SQL),
    "table_roundtrip": (jobs.table_roundtrip, sources_sql.TABLE_ROUNDTRIP_SQL),
    "row_counts": (jobs.row_counts, sources_sql.ROW_COUNTS_SQL),
    "bronze_ingest": (jobs.bronze_ingest, layers_sql.BRONZE_INGEST_SQL),
    "silver_build": (jobs.silver_build, layers_sql.SILVER_BUILD_SQL),
    "gold_build": (jobs.gold_build, layers_sql.GOLD_BUILD_SQL),
    "end_to_end_refresh": (jobs.end_to_end_refresh, layers_sql.END_TO_END_REFRESH_SQL),
    "source_quality_report": (jobs.source_quality_report, quality_sql.SOURCE_QUALITY_REPORT_SQL),
    "order_validation": (jobs.order_validation, quality_sql.ORDER_VALIDATION_SQL),
}


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(root):
    return duck_views(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, con, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, root), con, sql)


@pytest.mark.parametrize("name", ["revenue_metrics", "enrich_orders", "category_revenue_share",
                                  "source_quality_report", "seller_scorecard"])
def test_job_matches_sql_on_odd_tables(spark, data_root, name):
    """The copy with NULLs, repeated rows and repeated keys."""
    odd = _odd_root(data_root)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd), duck_views(odd), sql)


def _odd_root(data_root: str) -> str:
    return f"{data_root.rstrip('/')}/odd"
