"""Physical plans: filters reach the scan, no Python on the hot path, no unpartitioned window on lines."""

import contextlib
import io

import pytest

from tradewind.operators import gold, silver
from tradewind.plans import jobs
from tradewind.sources import load_sources, read_source


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_status_filter_and_columns_reach_the_scan(spark, root):
    plan = _plan(silver.clean_orders(read_source(spark, root, "order_headers")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("order_approved_at" not in line for line in read_schema)


@pytest.mark.parametrize("name", ["revenue_metrics", "category_revenue_share", "seller_state_performance",
                                  "declining_categories", "seller_scorecard", "kpi_digest_by_customer_state"])
def test_no_python_evaluation(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_mart_plans_have_no_unpartitioned_window(spark, root):
    lines = silver.enrich_orders_from(load_sources(spark, root))
    for df in (gold.revenue_metrics(lines), gold.customer_metrics(lines), gold.seller_metrics(lines)):
        assert "Window" not in _plan(df)
        assert "SinglePartition" not in _plan(df)


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_an_order_with_a_huge_number_of_lines_is_split_across_tasks(spark):
    from tests.fixtures import five_orders, frame, money

    tables = five_orders(spark)
    # Made-up hot order: o1 gets twenty thousand more lines.
    hot = [("o1", f"p{i % 3 + 1}", "s1", money("1.00"), money("0.10")) for i in range(20000)]
    tables["order_items"] = tables["order_items"].unionByName(frame(spark, "order_items", hot))
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        lines = silver.enrich_orders_from(tables, missing="keep")
        assert lines.count() == 20006
        lines.collect()
        plan = _plan(lines)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    blocks = plan.split("\n\n")
    skewed_inner = [b for b in blocks if "SortMergeJoin(skew=true)" in b and "Join type: Inner" in b]
    assert skewed_inner
