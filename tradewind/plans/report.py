"""The insight report: five report queries, one brief per segment, one reply each.

Replies are written once to a table and read back, so the generator is
called once per brief per run, however many times the result is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import narrative
from tradewind.sources.storage import read_table, write_table

INSIGHTS_TABLE = "executive_insights"


def store_insights(spark: SparkSession, briefs: DataFrame, complete: Callable[[str, int], str], dest: str,
                   by: Sequence[str] = (), max_tokens: int = 1000) -> DataFrame:
    """Send every brief to ``complete`` once and store ``(*by, prompt, insights, error)``.

    Briefs of different segments are sent from different tasks, so calls run at the same
    time.
    """
    replies = narrative.generate_insights(briefs, complete, by, max_tokens)
    write_table(replies, dest, "gold", INSIGHTS_TABLE)
    return read_table(spark, dest, "gold", INSIGHTS_TABLE)


def insight_report(spark: SparkSession, lines: DataFrame, complete: Callable[[str, int], str], dest: str,
                   by: Sequence[str] = (), max_tokens: int = 1000) -> DataFrame:
    """Digest, briefs and stored replies for the order lines, one per segment of ``by``."""
    briefs = narrative.kpi_briefs(narrative.kpi_digest(lines, by), by)
    return store_insights(spark, briefs, complete, dest, by, max_tokens)
