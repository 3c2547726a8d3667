"""Digest, briefs and generated insights."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tradewind.operators import gold, kpis, narrative, silver
from tradewind.sources import load_sources


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return silver.enrich_orders_from(load_sources(spark, f"{data_root}/sf0.001")).cache()


def test_digest_has_one_line_per_report_row(lines):
    digest = narrative.kpi_digest(lines)
    per_question = {r.question: r["count"] for r in digest.groupBy("question").count().collect()}
    marts = {"revenue": gold.revenue_metrics(lines), "customers": gold.customer_metrics(lines),
             "sellers": gold.seller_metrics(lines)}
    for key, _title, build, mart, _order, _cols in narrative.QUESTIONS:
        assert per_question.get(key, 0) == build(marts[mart]).count()
    assert digest.where(F.col("line").contains("\n")).count() == 0


def test_digest_by_state_equals_digest_of_that_state(lines):
    by_state = narrative.kpi_digest(lines, ("customer_state",))
    state = lines.groupBy("customer_state").count().orderBy(F.desc("count")).first().customer_state
    alone = narrative.kpi_digest(lines.where(F.col("customer_state") == state))
    got = sorted(tuple(r) for r in by_state.where(F.col("customer_state") == state)
                 .select("question", "rank", "line").collect())
    assert got == sorted(tuple(r) for r in alone.collect())


def test_briefs_are_stable_and_ordered(lines):
    digest = narrative.kpi_digest(lines)
    first = narrative.kpi_briefs(digest).first().prompt
    assert narrative.kpi_briefs(digest).first().prompt == first
    positions = [first.index(title) for _key, title, *_rest in narrative.QUESTIONS]
    assert positions == sorted(positions)
    assert first.startswith(narrative.ROLE_TEXT) and first.endswith(narrative.REQUEST_TEXT)


def test_empty_question_still_gets_a_block(spark, lines):
    digest = narrative.kpi_digest(lines).where(F.col("question") != "slow_sellers")
    prompt = narrative.kpi_briefs(digest).first().prompt
    assert "High-revenue sellers with slow delivery\n(no rows)" in prompt


def _answer(prompt: str, max_tokens: int) -> str:
    if "| customer_state=RV |" in prompt or "customer_state=RV |" in prompt:
        raise RuntimeError("generator unavailable")
    return f"{max_tokens}:{len(prompt)}"


def test_generate_insights_isolates_failures(spark, lines):
    briefs = narrative.kpi_briefs(narrative.kpi_digest(lines, ("customer_state",)), ("customer_state",))
    out = narrative.generate_insights(briefs, _answer, ("customer_state",), max_tokens=7).collect()
    failed = [r for r in out if r.error is not None]
    ok = [r for r in out if r.error is None]
    assert failed and ok
    assert all(r.insights is None and "generator unavailable" in r.error for r in failed)
    assert all(r.insights.startswith("7:") for r in ok)
    assert len(out) == lines.select("customer_state").distinct().count()


def test_generator_calls_are_spread_over_tasks(lines):
    briefs = narrative.kpi_briefs(narrative.kpi_digest(lines, ("customer_state",)), ("customer_state",))
    out = narrative.generate_insights(briefs, lambda *_: str(TaskContext.get().partitionId()), ("customer_state",))
    assert len({r.insights for r in out.collect()}) > 5


def test_report_limits_apply_per_segment(lines):
    revenue = gold.revenue_metrics(lines, ("customer_state",))
    per_state = kpis.report_category_share(revenue, ("customer_state",))
    assert per_state.groupBy("customer_state").count().agg(F.max("count")).first()[0] <= 10


def test_stored_insights_call_the_generator_once_per_brief(spark, lines, tmp_path):
    from tradewind.plans import report

    log = tmp_path / "calls.log"

    def counting(prompt: str, max_tokens: int) -> str:
        with open(log, "a") as f:
            f.write("call\n")
        return "ok"

    by = ("customer_state",)
    briefs = narrative.kpi_briefs(narrative.kpi_digest(lines, by), by)
    stored = report.store_insights(spark, briefs, counting, str(tmp_path / "store"), by)
    first = stored.count()
    assert stored.count() == first
    assert sorted(r.customer_state for r in stored.collect()) == sorted(
        r.customer_state for r in briefs.select("customer_state").collect())
    assert len(log.read_text().splitlines()) == first


def test_digest_from_stored_marts_equals_digest_from_lines(spark, lines, tmp_path):
    from tradewind.sources import read_table, write_table

    root = str(tmp_path)
    for name, mart in (("revenue_metrics", gold.revenue_metrics(lines)),
                       ("customer_metrics", gold.customer_metrics(lines)),
                       ("seller_metrics", gold.seller_metrics(lines))):
        write_table(mart, root, "gold", name)
    stored = narrative.digest_of_marts(read_table(spark, root, "gold", "revenue_metrics"),
                                       read_table(spark, root, "gold", "customer_metrics"),
                                       read_table(spark, root, "gold", "seller_metrics"))
    assert sorted(stored.collect()) == sorted(narrative.kpi_digest(lines).collect())
