"""One job per question the library answers.

Every job takes ``(spark, root)``, where ``root`` holds the eight source
tables as ``<name>.parquet``, and returns a lazy DataFrame. Results that have
a display order are returned sorted; marts are small next to the lines they
summarize, so their final sort is cheap compared with the build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import sources
from tradewind.operators import approx, cities, gold, kpis, lateness, narrative, quality, questions, review_text, silver
from tradewind.plans import layers, refresh
from tradewind.schemas import SOURCE_TABLES
from tradewind.session import new_work_dir
from tradewind.sources import load_sources, read_source, source_path


def enriched_lines(spark: SparkSession, root: str, missing: str = "fill") -> DataFrame:
    """The silver order lines built from the source tables under ``root``."""
    return silver.enrich_orders_from(load_sources(spark, root), missing=missing)


# Silver

def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_orders(read_source(spark, root, "order_headers"))


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_customers(read_source(spark, root, "customers"))


def clean_items(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_items(read_source(spark, root, "order_items"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_products(read_source(spark, root, "products"),
                                 read_source(spark, root, "category_translation"))


def clean_sellers(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_sellers(read_source(spark, root, "sellers"))


def rollup_payments(spark: SparkSession, root: str) -> DataFrame:
    return silver.rollup_payments(read_source(spark, root, "order_payments"))


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    return enriched_lines(spark, root, "fill")


def enrich_orders_keep_nulls(spark: SparkSession, root: str) -> DataFrame:
    return enriched_lines(spark, root, "keep")


def coerce_and_fill(spark: SparkSession, root: str) -> DataFrame:
    return silver.coerce_and_fill(enriched_lines(spark, root, "keep"))


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_reviews(read_source(spark, root, "order_reviews"))


def clean_reviews_text(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_reviews(read_source(spark, root, "order_reviews"), as_text=True)


# Gold

def revenue_metrics(spark: SparkSession, root: str) -> DataFrame:
    return gold.display_revenue_metrics(gold.revenue_metrics(enriched_lines(spark, root)))


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return gold.display_customer_metrics(gold.customer_metrics(enriched_lines(spark, root)))


def seller_metrics(spark: SparkSession, root: str) -> DataFrame:
    return gold.display_seller_metrics(gold.seller_metrics(enriched_lines(spark, root)))


# KPIs and reports

def revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    return gold.revenue_metrics(enriched_lines(spark, root))


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return gold.customer_metrics(enriched_lines(spark, root))


def _sellers(spark: SparkSession, root: str) -> DataFrame:
    return gold.seller_metrics(enriched_lines(spark, root))


def declining_categories(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.declining_categories(revenue_mart(spark, root)), kpis.DECLINE_ORDER)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.repeat_customer_rate(_customers(spark, root))


def customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.customers_by_state(_customers(spark, root)), kpis.STATE_CUSTOMERS_ORDER)


def slow_high_revenue_sellers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.slow_high_revenue_sellers(_sellers(spark, root)), kpis.SLOW_SELLERS_ORDER)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.category_revenue_share(revenue_mart(spark, root)), kpis.CATEGORY_SHARE_ORDER)


def seller_state_performance(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.seller_state_performance(_sellers(spark, root)), kpis.SLOW_STATES_ORDER)


def report_declining_categories(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.report_declining_categories(revenue_mart(spark, root)), kpis.DECLINE_ORDER)


def report_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.report_customers_by_state(_customers(spark, root)), kpis.STATE_CUSTOMERS_ORDER)


def report_slow_sellers(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.report_slow_sellers(_sellers(spark, root)), kpis.SLOW_SELLERS_ORDER)


def report_category_share(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.report_category_share(revenue_mart(spark, root)), kpis.CATEGORY_SHARE_ORDER)


def report_slow_states(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ordered(kpis.report_slow_states(_sellers(spark, root)), kpis.SLOW_STATES_ORDER)


# Business questions

def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "order_reviews")


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.monthly_revenue_trend(enriched_lines(spark, root, "keep")), ("year_month",))


def orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.orders_by_state(enriched_lines(spark, root, "keep")),
                             ("-orders", "customer_state"))


def order_value_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.order_value_by_payment_type(enriched_lines(spark, root, "keep")),
                             ("-orders", "payment_type"))


def average_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    return questions.average_delivery_time(enriched_lines(spark, root, "keep"))


def seller_late_rate(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.seller_late_rate(enriched_lines(spark, root, "keep")),
                             questions.SELLER_LATE_RATE_ORDER)


def review_score_by_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(
        questions.review_score_by_delivery_time(enriched_lines(spark, root, "keep"), _reviews(spark, root)),
        ("band_start",))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_customers(_customers(spark, root))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.payment_mix(enriched_lines(spark, root, "keep")), ("-orders", "payment_type"))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_sellers(_sellers(spark, root))


def seller_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(
        questions.seller_review_scores(enriched_lines(spark, root, "keep"), _reviews(spark, root)),
        questions.SELLER_REVIEW_ORDER)


def top_category_concentration(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_category_concentration(revenue_mart(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(
        questions.seller_scorecard(enriched_lines(spark, root, "keep"), _reviews(spark, root)),
        ("-revenue", "seller_id"))


def delivery_lane_matrix(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.delivery_lane_matrix(enriched_lines(spark, root, "keep")),
                             ("seller_state", "customer_state"))


def seller_state_late_rate(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.seller_state_late_rate(enriched_lines(spark, root, "keep")),
                             questions.SELLER_STATE_LATE_RATE_ORDER)


def customer_state_delivery(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.customer_state_delivery(enriched_lines(spark, root, "keep")),
                             questions.CUSTOMER_STATE_DELIVERY_ORDER)


def seller_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.seller_revenue_concentration(enriched_lines(spark, root, "keep")),
                             ("year_month",))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.customer_cohort_retention(
        silver.clean_orders(read_source(spark, root, "order_headers")), read_source(spark, root, "customers")),
        ("cohort_month", "months_since_first"))


def category_delivery_review_gap(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(
        questions.category_delivery_review_gap(enriched_lines(spark, root, "keep"), _reviews(spark, root)),
        ("-score_gap", "product_category_name_english"))


def freight_share_by_lane(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.freight_share_by_lane(enriched_lines(spark, root, "keep")),
                             ("-freight_share", "seller_state", "customer_state"))


def seller_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(questions.seller_cancellation_rate(
        read_source(spark, root, "order_headers"), read_source(spark, root, "order_items")),
        ("-cancellation_rate", "-orders", "seller_id"))


def installment_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    mix = questions.installment_mix_by_state(enriched_lines(spark, root, "keep"))
    return mix.orderBy(F.asc_nulls_last("customer_state"), F.asc_nulls_last("payment_installments"))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return questions.order_payment_reconciliation(*(
        read_source(spark, root, name) for name in ("order_headers", "order_items", "order_payments")))


def repeat_buyer_rate_by_person(spark: SparkSession, root: str) -> DataFrame:
    return questions.repeat_buyer_rate_by_person(
        silver.clean_orders(read_source(spark, root, "order_headers")),
        read_source(spark, root, "customers"))


# Loading and storage

def manifest_for(root: str) -> dict[str, str]:
    """Name-to-file manifest of the eight raw exports under ``root``."""
    return {name: source_path(root, name) for name in SOURCE_TABLES}


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    return sources.normalize_nulls(read_source(spark, root, "order_reviews"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    return sources.conform_types(read_source(spark, root, "order_items"), layer="bronze")


def table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the reviews under one table name twice, the second write replacing the first."""
    dest = new_work_dir(spark, "table-roundtrip")
    reviews = read_source(spark, root, "order_reviews")
    sources.write_table(reviews, dest, "bronze", "order_reviews")
    sources.write_table(reviews, dest, "bronze", "order_reviews")
    return sources.read_table(spark, dest, "bronze", "order_reviews")


def preview(spark: SparkSession, root: str) -> DataFrame:
    return sources.preview(read_source(spark, root, "order_headers"), 10)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return sources.row_counts(load_sources(spark, root))


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    return layers.bronze_ingest(spark, manifest_for(root), new_work_dir(spark, "bronze-ingest"))


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    dest = new_work_dir(spark, "silver-build")
    layers.write_bronze(spark, manifest_for(root), dest)
    return layers.silver_build(spark, dest, dest)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    dest = new_work_dir(spark, "gold-build")
    layers.write_bronze(spark, manifest_for(root), dest)
    layers.silver_build(spark, dest, dest)
    return layers.gold_build(spark, dest, dest)


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.end_to_end_refresh(spark, manifest_for(root), new_work_dir(spark, "refresh"))


# Source checks

def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_quality_report(load_sources(spark, root))


def order_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined order rows; report quarantined rows per order and reason."""
    dest = new_work_dir(spark, "order-validation")
    valid, quarantined, _summary = quality.order_validation(read_source(spark, root, "order_headers"))
    sources.write_table(valid, dest, "bronze", "order_headers_valid")
    sources.write_table(quarantined, dest, "bronze", "order_headers_quarantine")
    stored = sources.read_table(spark, dest, "bronze", "order_headers_quarantine")
    return stored.groupBy("order_id", "reason").agg(F.sum("copies").cast("bigint").alias("n_rows"))


def canonical_cities(spark: SparkSession, root: str) -> DataFrame:
    """Every city spelling of customers and sellers with the one to use instead."""
    return cities.canonical_cities(read_source(spark, root, "customers"), read_source(spark, root, "sellers"))


# Approximate answers

def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(approx.approx_distinct_buyers_by_month(
        silver.clean_orders(read_source(spark, root, "order_headers")),
        read_source(spark, root, "customers")), ("year_month",))


def approx_delivery_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(approx.approx_delivery_percentiles(enriched_lines(spark, root, "keep")),
                             ("seller_state",))


# Briefs

def kpi_digest(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(narrative.kpi_digest(enriched_lines(spark, root)), ("question", "rank"))


def kpi_digest_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    return questions.display(narrative.kpi_digest(enriched_lines(spark, root), ("customer_state",)),
                             ("customer_state", "question", "rank"))


def kpi_briefs(spark: SparkSession, root: str) -> DataFrame:
    return narrative.kpi_briefs(narrative.kpi_digest(enriched_lines(spark, root)))


# Learning from review text

def review_score_prediction(spark: SparkSession, root: str) -> DataFrame:
    return review_text.review_score_prediction(silver.clean_reviews(read_source(spark, root, "order_reviews")))


def negative_review_detection(spark: SparkSession, root: str) -> DataFrame:
    return review_text.negative_review_detection(silver.clean_reviews(read_source(spark, root, "order_reviews")))


# Learning from past deliveries

def late_delivery_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a late delivery for every order, learned from orders placed before March 2023."""
    features = sources.write_table(lateness.purchase_features(load_sources(spark, root)),
                                   new_work_dir(spark, "late-delivery"), "silver", "purchase_features")
    return lateness.late_delivery_chances(spark.read.parquet(features), "2023-03-01")
