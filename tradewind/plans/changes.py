"""Bring silver and gold up to date from a new full export of the orders.

The new export is compared with the one stored last. Only orders that were added,
changed or removed are enriched again and merged into silver, and only the groups of
the marts that those orders belong to are computed again.

The stored export is replaced last. A refresh that stops before that finds the same
changes again, and every step gives the same tables when it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import gold, silver
from tradewind.plans import layers, upsert
from tradewind.session import new_work_dir
from tradewind.sources.storage import read_table, write_table, write_tables

TOUCHED_KEYS = ("year_month", "customer_id", "seller_id")


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders whose rows differ between two exports of order_headers.

    Returns ``order_id``, ``change`` (``added``, ``removed`` or ``changed``), ``old_status``
    and ``new_status``. NULL equals NULL, and neither the order of rows nor repeats of a
    row count; if an export has several rows for an order, its set of rows is compared and
    the smallest status is given. A column that only one export has counts as NULL in the
    other.

    Equal rows of both exports meet first, which leaves a row of flags for each, so
    repeats of an order never gather in one task.
    """
    both = old.withColumns({"_old": F.lit(True), "_new": F.lit(False)}).unionByName(
        new.withColumns({"_old": F.lit(False), "_new": F.lit(True)}), allowMissingColumns=True)
    rows = both.groupBy(*[c for c in both.columns if c not in ("_old", "_new")]).agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    orders = rows.groupBy("order_id").agg(
        F.max("_old").alias("in_old"), F.max("_new").alias("in_new"), F.max(F.col("_old") != F.col("_new")).alias("differs"),
        F.min(F.when(F.col("_old"), F.col("order_status"))).alias("old_status"),
        F.min(F.when(F.col("_new"), F.col("order_status"))).alias("new_status"))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    return orders.where("differs").select("order_id", change.alias("change"), "old_status", "new_status")


def _of_orders(tables: dict[str, DataFrame], headers: DataFrame, ids: DataFrame) -> dict[str, DataFrame]:
    frames = {"order_headers": headers, **{name: tables[name] for name in ("order_items", "order_payments")}}
    return {name: df.join(ids, "order_id", "left_semi") for name, df in frames.items()}


def _refreshed_marts(marts: dict[str, DataFrame], lines: DataFrame, touched: DataFrame) -> dict[str, DataFrame]:
    """The marts with every group that holds a touched key built again from all its lines.

    Silver is stored by month, so the revenue mart reads the touched months only.
    """
    months = [row.year_month for row in touched.select("year_month").distinct().collect()]
    in_months = F.col("year_month").isin(months)
    customers, sellers = (touched.select(key).distinct() for key in ("customer_id", "seller_id"))
    return {
        "revenue_metrics": marts["revenue_metrics"].where(~in_months).unionByName(
            gold.revenue_metrics(lines.where(in_months))),
        "customer_metrics": marts["customer_metrics"].join(customers, "customer_id", "left_anti").unionByName(
            gold.customer_metrics(lines.join(customers, "customer_id", "left_semi"))),
        "seller_metrics": marts["seller_metrics"].join(sellers, "seller_id", "left_anti").unionByName(
            gold.seller_metrics(lines.join(sellers, "seller_id", "left_semi"))),
    }


def refresh_changed_orders(spark: SparkSession, root: str, export: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Update the stored orders, silver order lines and marts under ``root`` to a new export.

    ``root`` holds bronze ``order_headers`` as exported last, and silver and gold built
    from it. ``tables`` has the other source tables, which are the same for both exports.
    Returns the changes found, as :func:`compare_exports` does. Afterwards the stored tables
    hold the rows of a full rebuild; an export without changes leaves them untouched.
    """
    previous = read_table(spark, root, "bronze", "order_headers")
    work = new_work_dir(spark, "order-changes")
    compare_exports(previous, export).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    if changes.isEmpty():
        return changes

    ids = changes.select("order_id")
    batch = _of_orders(tables, export, ids)
    lines_of = lambda part: silver.enrich_orders_from({**tables, **part})
    touched = lines_of(_of_orders(tables, previous, ids)).unionByName(lines_of(batch))
    touched.select(*TOUCHED_KEYS).distinct().write.parquet(f"{work}/touched")
    touched = spark.read.parquet(f"{work}/touched")

    upsert.merge_orders(spark, root, batch, tables, removed=changes.where("change = 'removed'"))
    marts = {name: read_table(spark, root, "gold", name) for name in layers.GOLD_TABLES}
    write_tables(_refreshed_marts(marts, layers.read_orders_enriched(spark, root), touched), root, "gold")
    write_table(export, root, "bronze", "order_headers")
    return changes
