"""Marts kept current while orders, lines and payments stream in.

The fact streams are merged into one stream of tagged rows, so a single
query with a single checkpoint drives the mart. For every micro-batch,
``foreachBatch``:

1. lands the batch's rows in bronze under ``batch=<id>``, each row filed
   under its order's purchase month (``_month``). A header carries its own
   month; a line or payment takes its order's month from the headers landed
   so far, or waits under ``_month=pending`` until its order arrives, when
   it is filed again, once, under that month. A replayed batch overwrites
   its own folder, so nothing is stored twice;
2. takes the months the batch wrote to as the mart partitions it can change,
   so a line arriving long before or after its order still lands in the
   right partition and no late row is ever dropped;
3. recomputes exactly those months from their landed partitions only and
   replaces them with a dynamic partition overwrite.

The result after any batch equals the batch computation over all rows
landed so far, and a batch reads the months it touches, not every row
landed before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions import month_label
from tradewind.operators import gold, silver
from tradewind.schemas import SOURCE_SCHEMAS
from tradewind.sources.storage import path_exists, table_path
from tradewind.streaming.ingest import source_stream

TAG = "_source"


def tagged_stream(spark: SparkSession, incoming: dict[str, str],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of ``(_source, <table structs>)``; each row fills its own table's struct."""
    names = list(incoming)
    streams = []
    for name in names:
        s = source_stream(spark, name, incoming[name], max_files_per_trigger)
        cols = [F.lit(name).alias(TAG)]
        for other in names:
            if other == name:
                cols.append(F.struct(*s.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(SOURCE_SCHEMAS[other]).alias(other))
        streams.append(s.select(*cols))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


UNKNOWN_MONTH = "unknown"
PENDING = "pending"
ORDER_KEYED = ("order_items", "order_payments")


def _header_month() -> Column:
    month = month_label(F.to_date("order_purchase_timestamp"))
    return F.coalesce(month, F.lit(UNKNOWN_MONTH))


def landed(spark: SparkSession, dest: str, name: str, months: list[str] | None = None,
           before_batch: int | None = None) -> DataFrame:
    """Rows landed for table ``name``, optionally only some months or earlier batches."""
    schema = SOURCE_SCHEMAS[name]
    path = table_path(dest, "bronze", name)
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()),
                                               T.StructField("_month", T.StringType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    if months is not None:
        rows = rows.where(F.col("_month").isin(months))
    if before_batch is not None:
        rows = rows.where(F.col("batch") < before_batch)
    return rows


def _order_ids(batch: DataFrame, names: list[str]) -> DataFrame:
    """The orders that a micro-batch's headers, lines and payments belong to."""
    keyed = [f"{name}.order_id" for name in names if name == "order_headers" or name in ORDER_KEYED]
    return batch.select(F.coalesce(*keyed).alias("order_id")).where("order_id is not null").distinct()


def land_batch(spark: SparkSession, batch: DataFrame, names: list[str], dest: str, batch_id: int) -> list[str]:
    """Store a micro-batch's rows per table and month; return the months written."""
    writers = writers_for(batch.count())
    headers = batch.where(F.col(TAG) == "order_headers").select("order_headers.*")
    headers = headers.withColumn("_month", _header_month())
    written = set(_write_batch(headers, dest, "order_headers", batch_id, writers))
    new_headers = headers.select("order_id", "_month").where(F.col("order_id").isNotNull())
    if path_exists(spark, table_path(dest, "bronze", "order_headers")):
        prior = landed(spark, dest, "order_headers", before_batch=batch_id).select("order_id", "_month")
        prior = prior.join(_order_ids(batch, names), "order_id", "left_semi")
    else:
        prior = new_headers.where(F.lit(False))
    # Found once: every table of the batch is filed by these.
    prior = prior.persist(StorageLevel.MEMORY_AND_DISK)
    months_of = prior.unionByName(new_headers).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written |= _land_order_rows(spark, batch, names, dest, batch_id, writers, months_of, prior, new_headers)
    finally:
        months_of.unpersist()
        prior.unpersist()
    return sorted(m for m in written if m != PENDING)


def _land_order_rows(spark: SparkSession, batch: DataFrame, names: list[str], dest: str, batch_id: int, writers: int,
                     months_of: DataFrame, prior: DataFrame, new_headers: DataFrame) -> set[str]:
    """File lines and payments, and those that waited for an order of this batch, under their order's month."""
    written: set[str] = set()
    first_seen = new_headers.select("order_id").distinct().join(prior.select("order_id"), "order_id", "left_anti")
    for name in names:
        if name not in ORDER_KEYED:
            continue
        rows = batch.where(F.col(TAG) == name).select(f"{name}.*")
        resolved = rows.join(months_of, "order_id", "left")
        resolved = resolved.withColumn("_month", F.coalesce(F.col("_month"), F.lit(PENDING)))
        if path_exists(spark, table_path(dest, "bronze", name)):
            waiting = (landed(spark, dest, name, months=[PENDING], before_batch=batch_id)
                       .drop("batch", "_month").join(first_seen, "order_id", "left_semi")
                       .join(months_of, "order_id", "inner"))
            resolved = resolved.unionByName(waiting)
        written |= set(_write_batch(resolved, dest, name, batch_id, writers))
    return written


# Rows of one month in one micro-batch are spread over about one writer per
# this many rows (hashing the order id), so a month holding most of a
# large batch is still written in parallel while a small batch writes one
# file per month instead of one per month in every task.
ROWS_PER_WRITER = 1_000_000


def writers_for(n_rows: int) -> int:
    """Writers per month for a micro-batch of ``n_rows`` rows."""
    return n_rows // ROWS_PER_WRITER + 1


def _write_batch(rows: DataFrame, dest: str, name: str, batch_id: int, writers: int = 1) -> list[str]:
    """Write one table's rows of a batch; return the months written, observed during the write."""
    cols = SOURCE_SCHEMAS[name].names
    spread = F.pmod(F.xxhash64("order_id"), F.lit(writers))
    seen = Observation(f"months-{name}-{batch_id}-{uuid.uuid4().hex[:8]}")
    path = f"{table_path(dest, 'bronze', name)}/batch={batch_id}"
    (rows.select(*cols, "_month").observe(seen, F.collect_set("_month").alias("months"))
     .repartition("_month", spread)
     .write.mode("overwrite").partitionBy("_month")
     .parquet(path))
    try:
        return list(seen.get.get("months") or [])
    except Exception:
        # Nothing was observed (no task ran for an empty batch): read the months back instead.
        spark = rows.sparkSession
        return [r["_month"] for r in
                landed(spark, dest, name).where(F.col("batch") == batch_id).select("_month").distinct().collect()]


def maintain(spark: SparkSession, incoming: dict[str, str], dest: str, checkpoint: str,
             partition_col: str, rebuild: Callable[[list[str]], DataFrame], mart: str,
             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the tagged stream with the land / find / recompute cycle described above.

    ``rebuild(months)`` computes the mart rows of the given landed months,
    with ``partition_col`` holding each row's partition value.
    """
    names = list(incoming)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = land_batch(spark, batch, names, dest, batch_id)
        finally:
            batch.unpersist()
        if not months:
            return
        (rebuild(months).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(table_path(dest, "gold", mart)))

    writer = (
        tagged_stream(spark, incoming, max_files_per_trigger)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint}/{mart}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Revenue mart: partitions are purchase months ('' for orders without a purchase time).

def maintain_revenue_metrics(spark: SparkSession, incoming: dict[str, str], dims: dict[str, DataFrame],
                             dest: str, checkpoint: str, **kw):
    """Keep ``gold/revenue_metrics`` current from streamed orders, lines and payments.

    ``incoming`` names the folders of order_headers, order_items and
    order_payments; ``dims`` holds customers, products, sellers and
    category_translation as tables.
    """
    def rebuild(months: list[str]) -> DataFrame:
        def part(name: str) -> DataFrame:
            return landed(spark, dest, name, months=months).drop("batch", "_month")
        lines = silver.enrich_orders(
            part("order_headers"), dims["customers"], part("order_items"), dims["products"],
            dims["category_translation"], dims["sellers"], part("order_payments"), missing="fill")
        return gold.revenue_metrics(lines)

    return maintain(spark, incoming, dest, checkpoint, "year_month", rebuild, "revenue_metrics", **kw)


def read_revenue_metrics(spark: SparkSession, dest: str) -> DataFrame:
    """The maintained revenue mart; the '' month is stored as the NULL partition."""
    stored = spark.read.parquet(table_path(dest, "gold", "revenue_metrics"))
    return stored.select(F.coalesce(F.col("year_month"), F.lit("")).alias("year_month"),
                         "product_category_name_english", "customer_state", "payment_type",
                         "total_orders", "total_revenue", "avg_order_value", "avg_delivery_days")


# Daily orders: one row per purchase day, stored in partitions by purchase
# month so a micro-batch rewrites a few month folders, not hundreds of days.

def daily_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase day: distinct delivered orders, their item lines and line revenue.

    Each delivered order row (copies included) multiplies its lines, as the
    silver join does; a line with a NULL price or freight adds no revenue.
    """
    delivered = (orders.where(F.col("order_status") == "delivered")
                 .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
                 .where(F.col("purchase_date").isNotNull()))
    per_day = delivered.groupBy("purchase_date").agg(F.count_distinct("order_id").alias("orders"))
    lines = delivered.join(items.select("order_id", (F.col("price") + F.col("freight_value")).alias("value")),
                           "order_id", "inner")
    per_day_lines = lines.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value").alias("revenue"))
    return per_day.join(per_day_lines, "purchase_date", "left").select(
        "purchase_date", "orders",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(T.DecimalType(38, 2)).alias("revenue"))


def maintain_daily_orders(spark: SparkSession, incoming: dict[str, str], dest: str, checkpoint: str, **kw):
    """Keep ``gold/daily_orders`` current from streamed orders and item lines."""
    def rebuild(months: list[str]) -> DataFrame:
        days = daily_orders(landed(spark, dest, "order_headers", months=months),
                            landed(spark, dest, "order_items", months=months))
        return days.withColumn("purchase_month", month_label(F.col("purchase_date")))

    return maintain(spark, incoming, dest, checkpoint, "purchase_month", rebuild, "daily_orders", **kw)


def read_daily_orders(spark: SparkSession, dest: str) -> DataFrame:
    stored = spark.read.parquet(table_path(dest, "gold", "daily_orders"))
    return stored.select("purchase_date", "orders", "lines", "revenue")
