"""Keep silver order lines current by merging batches of new and changed orders.

Silver ``orders_enriched`` is partitioned by purchase month. Merging a batch
replaces every silver row of each order id in the batch with the rows the
enrichment gives for it now:

1. the months to rewrite are the purchase months of the batch's delivered
   orders plus those where the batch's order ids live today (found from a
   scan of just the order_id column, the month being the partition value);
2. only those partitions are read, the batch's ids are removed from them,
   the batch's enriched rows are added, and the result is staged once as a
   table in the shared folder, which cuts it loose from the files it
   replaces;
3. the partitions are replaced with a dynamic partition overwrite, and a
   month left with no rows is replaced by an empty partition.

Merging the same batch twice gives the same table, so a batch replayed
after a restart is harmless. Staged partitions stay beside the table until they
are published, so a merge stopped while replacing them is completed by the next.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import silver
from tradewind.plans.layers import read_orders_enriched
from tradewind.sources.storage import (
    list_names, path_exists, read_marker, remove_path, stored_path, table_path, write_marker,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keys of a batch that are sent to every task, so that whole tables are filtered where they lie.
MOST_SENT_KEYS = 5_000_000


def _stored_form(lines: DataFrame) -> DataFrame:
    return lines.select(*silver.ENRICHED_COLUMNS)


def _rows_of(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` has the hash of one in ``keys``, found without a shuffle of the table."""
    hashes = keys.select(F.xxhash64(key).alias("_hash"))
    return table.join(F.broadcast(hashes), F.xxhash64(table[key]) == F.col("_hash"), "left_semi")


def merge_orders(spark: SparkSession, silver_root: str, batch: dict[str, DataFrame],
                 dims: dict[str, DataFrame], removed: DataFrame | None = None) -> None:
    """Merge one batch (order_headers, order_items, order_payments) into silver by order_id.

    ``dims`` holds customers, products, sellers and category_translation; ``removed``
    gives the ``order_id`` of orders to take out.
    The months a batch can write are read from its own headers (new rows
    exist only for its delivered orders, in their purchase month), so the
    enrichment runs once, inside the staged rewrite of those partitions.
    Customers, products and the order ids of silver are cut to those of the batch
    before they are shuffled, so a merge moves about as much as its batch holds.
    """
    path = stored_path(spark, silver_root, "silver", "orders_enriched")
    _finish_stopped_merges(spark, silver_root)
    headers, items = batch["order_headers"], batch["order_items"]
    small = headers.count() + items.count() <= MOST_SENT_KEYS
    customers, products = dims["customers"], dims["products"]
    if small:
        customers, products = _rows_of(customers, headers, "customer_id"), _rows_of(products, items, "product_id")
    new_rows = _stored_form(silver.enrich_orders(
        headers, customers, items, products,
        dims["category_translation"], dims["sellers"], batch["order_payments"], missing="fill"))
    if not path_exists(spark, path):
        _write_partitions(new_rows, path)
        return
    ids = headers.select("order_id")
    if removed is not None:
        ids = ids.union(removed.select("order_id"))
    ids = ids.where(F.col("order_id").isNotNull()).distinct()
    current = read_orders_enriched(spark, silver_root)
    lines = current.select("order_id", "year_month")
    lines = _rows_of(lines, ids, "order_id") if small and removed is None else lines.join(ids, "order_id", "left_semi")
    months_now = lines.select("year_month")
    months_new = silver.clean_orders(headers).select(F.coalesce(F.col("year_month"), F.lit("")).alias("year_month"))
    months = [r["year_month"] for r in months_now.union(months_new).distinct().collect()]
    if not months:
        return
    staging = f"{_journal(silver_root)}/{uuid.uuid4().hex}"
    kept = current.where(F.col("year_month").isin(months)).join(ids, "order_id", "left_anti")
    replacement, written = _stage(spark, kept.unionByName(new_rows), f"{staging}/partitions")
    write_marker(spark, f"{staging}/staged", json.dumps(sorted(set(months) - written)))
    _publish(replacement, path, set(months) - written)
    remove_path(spark, staging)


def _journal(silver_root: str) -> str:
    return table_path(silver_root, "silver", "_merges")


def _publish(replacement: DataFrame, path: str, emptied: set[str]) -> None:
    """Replace the staged months, and those that the merge leaves without rows."""
    _write_partitions(replacement, path)
    for month in emptied:
        folder = f"{path}/year_month={month if month else NULL_PARTITION}"
        replacement.where(F.lit(False)).drop("year_month").write.mode("overwrite").parquet(folder)


def _finish_stopped_merges(spark: SparkSession, silver_root: str) -> None:
    """Publish what an earlier merge staged in full but was stopped from publishing."""
    for name in list_names(spark, _journal(silver_root)):
        staging = f"{_journal(silver_root)}/{name}"
        emptied = read_marker(spark, f"{staging}/staged")
        if emptied is None or path_exists(spark, f"{staging}/published"):
            continue
        staged = spark.read.schema(silver.ENRICHED_SCHEMA).parquet(f"{staging}/partitions")
        _publish(staged, stored_path(spark, silver_root, "silver", "orders_enriched"), set(json.loads(emptied)))
        write_marker(spark, f"{staging}/published", name)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, set[str]]:
    """Write ``df`` to ``path``; return the staged rows and the months they hold.

    The months are observed during the write, so no second pass is needed.
    """
    seen = Observation(f"staged-months-{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.collect_set("year_month").alias("months")).write.mode("overwrite").parquet(path)
    staged = spark.read.schema(silver.ENRICHED_SCHEMA).parquet(path)
    try:
        months = set(seen.get.get("months") or [])
    except Exception:
        # Nothing was observed (no task ran): read the months back instead.
        months = {r["year_month"] for r in staged.select("year_month").distinct().collect()}
    return staged, months


def _write_partitions(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(path))


def silver_snapshot(spark: SparkSession, silver_root: str) -> DataFrame:
    """The merged silver order lines, as stored."""
    return read_orders_enriched(spark, silver_root)
