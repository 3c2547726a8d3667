"""Briefs for a text generator, built from the five report queries.

``kpi_digest`` turns each report row into one ranked text line; with
``by=("customer_state",)`` every segment gets its own marts, KPIs and
ten-row limits in the same pass. ``kpi_briefs`` folds a segment's lines into
one prompt; every brief is bounded (five blocks of at most ten lines), so
gathering it in one group is safe. ``generate_insights`` sends each prompt
to a caller-supplied function on the executors, through Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators import gold, kpis

# Questions in brief order: key, title, report builder, mart it reads, display
# order, and the report's own columns as rendered into a line.
QUESTIONS = (
    ("declining_categories", "Categories whose monthly revenue fell",
     kpis.report_declining_categories, "revenue", kpis.DECLINE_ORDER,
     ("product_category_name_english", "year_month", "monthly_revenue", "prev_month_revenue",
      "revenue_change")),
    ("customers_by_state", "Customers and spend by customer state",
     kpis.report_customers_by_state, "customers", kpis.STATE_CUSTOMERS_ORDER,
     ("customer_state", "total_customers", "total_revenue", "avg_spent_per_customer")),
    ("slow_sellers", "High-revenue sellers with slow delivery",
     kpis.report_slow_sellers, "sellers", kpis.SLOW_SELLERS_ORDER,
     ("seller_id", "seller_state", "total_revenue", "avg_delivery_days", "total_orders")),
    ("category_share", "Revenue share of the top categories",
     kpis.report_category_share, "revenue", kpis.CATEGORY_SHARE_ORDER,
     ("product_category_name_english", "category_revenue", "revenue_pct")),
    ("slow_states", "Seller states with the slowest mean delivery",
     kpis.report_slow_states, "sellers", kpis.SLOW_STATES_ORDER,
     ("seller_state", "total_orders", "avg_delivery_days")),
)

ROLE_TEXT = (
    "You are an analyst preparing a briefing for the board of an online marketplace. "
    "The tables below summarize delivered orders."
)
REQUEST_TEXT = (
    "From these results, write five insights for the board. For each one give a short title, "
    "the finding the numbers support, and one recommended action. Number them 1 to 5."
)


def render_line(df: DataFrame, columns: Sequence[str]) -> Column:
    """All values of a row as ``name=value`` pairs on one line, NULL spelled out."""
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))) for c in columns]
    return F.regexp_replace(F.concat_ws(" | ", *parts), r"[\r\n]+", " ")


def kpi_digest(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five report results as ``(*by, question, rank, line)`` rows, from order lines."""
    return digest_of_marts(gold.revenue_metrics(lines, by), gold.customer_metrics(lines, by),
                           gold.seller_metrics(lines, by), by)


def digest_of_marts(revenue: DataFrame, customers: DataFrame, sellers: DataFrame,
                    by: Sequence[str] = ()) -> DataFrame:
    """The digest from the three marts, for example as stored by the gold build.

    Reading stored marts avoids rebuilding the order lines once per mart.
    """
    marts = {"revenue": revenue, "customers": customers, "sellers": sellers}
    parts = []
    for key, _title, build, mart, order, columns in QUESTIONS:
        report = build(marts[mart], by)
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*kpis.sort_columns(order)))
        parts.append(report.select(
            *by, F.lit(key).alias("question"), rank.cast("int").alias("rank"),
            render_line(report, columns).alias("line")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_briefs(digest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One prompt per segment: a role, five titled blocks in fixed order, a request.

    A question without rows still gets its block, saying so.
    """
    blocks = digest.groupBy(*by, "question").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "line"))), lambda r: r["line"]),
            "\n").alias("body"))
    segments = digest.select(*by).distinct() if by else digest.agg(F.count(F.lit(1)).alias("_n")).select()
    catalog = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(key).alias("question"), F.lit(title).alias("title"))
                        for i, (key, title, *_rest) in enumerate(QUESTIONS, start=1)])
    slots = segments.select(*by, F.inline(catalog))
    filled = slots.join(blocks, [*by, "question"], "left").select(
        *by, "pos",
        F.concat(F.lit("## "), F.col("pos").cast("string"), F.lit(". "), F.col("title"), F.lit("\n"),
                 F.coalesce(F.col("body"), F.lit("(no rows)"))).alias("block"))
    grouped = filled.groupBy(*by) if by else filled.groupBy()
    return grouped.agg(
        F.concat(
            F.lit(ROLE_TEXT + "\n\n"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "block"))),
                                     lambda b: b["block"]), "\n\n"),
            F.lit("\n\n" + REQUEST_TEXT)).alias("prompt"))


def generate_insights(briefs: DataFrame, complete: Callable[[str, int], str],
                      by: Sequence[str] = (), max_tokens: int = 1000, parallel_calls: int = 32) -> DataFrame:
    """Apply ``complete(prompt, max_tokens) -> str`` to every brief.

    Briefs are spread by segment over ``parallel_calls`` tasks, each of which makes one
    call at a time; a fixed number, which adaptive execution doesn't merge again.

    Returns ``(*by, prompt, insights, error)``: the reply, or the error message when
    the call raised, so one failing brief spares the others. The function
    runs on executors and must be importable or picklable there. A retried
    task calls it again, so store the result once (see the insight report)
    rather than acting on this frame twice.
    """
    fields = [f for f in briefs.schema.fields if f.name in by]
    schema = T.StructType(fields + [T.StructField("prompt", T.StringType()),
                                    T.StructField("insights", T.StringType()),
                                    T.StructField("error", T.StringType())])
    keys = list(by)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    replies.append(str(complete(prompt, max_tokens)))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[keys + ["prompt"]].copy()
            out["insights"] = replies
            out["error"] = errors
            yield out

    spread = briefs.repartition(parallel_calls, *keys) if keys else briefs
    return spread.mapInPandas(call, schema)
