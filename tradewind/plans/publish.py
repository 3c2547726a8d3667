"""Publish the gold marts only if the order lines behind them are complete.

The orders per month behind the published marts are stored in the same release as the
marts, so the next delivery is always compared with what readers see, and a stop at any
point leaves three whole marts of one delivery in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans import layers
from tradewind.sources.storage import path_exists, read_table, stored_path, write_tables

MONTHS_TABLE = "published_months"


def orders_by_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy("year_month").agg(F.count_distinct("order_id").alias("orders"))


def shrunken_months(published: DataFrame, delivered: DataFrame) -> DataFrame:
    """Months with fewer orders than published before: ``year_month``, ``published``, ``delivered``."""
    new = delivered.select("year_month", F.col("orders").alias("delivered"))
    return published.select("year_month", F.col("orders").alias("published")).join(new, "year_month", "left").fillna(
        0, ["delivered"]).where("delivered < published")


def publish_marts(spark: SparkSession, lines: DataFrame, dest: str) -> bool:
    """Build the marts of a delivery of silver order lines and publish them if it is complete.

    A delivery passes if no month has fewer distinct orders than in the one published
    last; the first always passes. Returns whether it was published; if not, the marts
    published before stay. Months are compared before any mart is built.
    """
    months = orders_by_month(lines)
    if path_exists(spark, stored_path(spark, dest, "gold", MONTHS_TABLE)):
        if not shrunken_months(read_table(spark, dest, "gold", MONTHS_TABLE), months).isEmpty():
            return False
    write_tables({**layers.gold_marts(lines), MONTHS_TABLE: months}, dest, "gold")
    return True
