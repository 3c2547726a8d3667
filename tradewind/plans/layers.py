"""Bronze, silver and gold builds.

Bronze holds each raw table as loaded: declared types, missing-value markers
turned into NULL and lower-case names. Silver holds the enriched order lines
and the commented reviews; gold holds the three marts. Each build replaces
its tables and reports what it stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import gold, silver
from tradewind.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from tradewind.sources.cleaning import infer_types, normalize_names, normalize_nulls
from tradewind.sources.csv import read_csv, read_csv_folder
from tradewind.sources.storage import read_table, stored_path, write_table, write_tables

SILVER_TABLES = ("orders_enriched", "reviews_clean")
# Exports whose text fields hold line breaks; the others can be split within a file.
MULTILINE_TABLES = ("order_reviews",)
GOLD_TABLES = ("revenue_metrics", "customer_metrics", "seller_metrics")


def load_raw(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one raw export with its declared schema (CSV or Parquet by extension)."""
    schema = SOURCE_SCHEMAS[name]
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path, schema, multiline=name in MULTILINE_TABLES)
    return spark.read.schema(schema).parquet(path)


def bronze_table(raw: DataFrame) -> DataFrame:
    """A raw table in bronze form: markers to NULL, then names to lower case."""
    return normalize_names(normalize_nulls(raw))


def write_bronze(spark: SparkSession, manifest: dict[str, str], dest: str,
                 names: tuple[str, ...] | None = None) -> None:
    """Load each raw file of ``manifest`` into ``dest/bronze``, replacing earlier tables."""
    for name in names or tuple(manifest):
        write_table(bronze_table(load_raw(spark, name, manifest[name])), dest, "bronze", name)


def load_csv_folder(spark: SparkSession, name: str, folder: str, dest: str) -> DataFrame:
    """Load a folder of CSV exports of one source table, each file with its own column order, into bronze.

    Replaces the earlier table and returns the stored one.
    """
    loaded = read_csv_folder(spark, folder, SOURCE_SCHEMAS[name], multiline=name in MULTILINE_TABLES)
    write_table(bronze_table(loaded), dest, "bronze", name)
    return read_table(spark, dest, "bronze", name)


def inferred_bronze_ingest(spark: SparkSession, manifest: dict[str, str], dest: str) -> DataFrame:
    """Load headed CSV exports without declared types into bronze, replacing earlier tables.

    Types come from the values (see :func:`infer_types`). Returns ``table_name``,
    ``column_name``, ``data_type``, ``n_rows`` and ``n_missing``. The tables are published
    together.
    """
    typed, report = {}, []
    for name, path in manifest.items():
        raw = normalize_names(read_csv(spark, path, multiline=name in MULTILINE_TABLES))
        found = infer_types(raw).collect()
        typed[name] = normalize_nulls(raw).select(*[F.col(f"`{c.column_name}`").cast(c.data_type) for c in found])
        report += [(name, *column) for column in found]
    write_tables(typed, dest, "bronze")
    return spark.createDataFrame(
        report, "table_name string, column_name string, data_type string, n_rows bigint, n_missing bigint")


def bronze_counts(spark: SparkSession, dest: str, names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` of the stored bronze tables."""
    frames = []
    for name in names:
        stored = read_table(spark, dest, "bronze", name)
        frames.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(stored.columns)).cast("bigint").alias("n_columns")))
    return _union(frames)


def bronze_ingest(spark: SparkSession, manifest: dict[str, str], dest: str) -> DataFrame:
    """Load the raw files into bronze tables and report rows and columns per table."""
    write_bronze(spark, manifest, dest)
    return bronze_counts(spark, dest, tuple(manifest))


def read_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Stored silver order lines in their column order.

    The table is partitioned by month; the empty month ('' for orders
    without a purchase time) is stored as the NULL partition and is restored
    to '' here.
    """
    path = stored_path(spark, root, "silver", "orders_enriched")
    stored = spark.read.schema(silver.ENRICHED_SCHEMA).parquet(path)
    cols = [F.coalesce(F.col("year_month"), F.lit("")).alias("year_month") if c == "year_month" else F.col(c)
            for c in silver.ENRICHED_COLUMNS]
    return stored.select(*cols)


def write_silver_table(spark: SparkSession, bronze_root: str, dest: str, name: str) -> None:
    """Build and store one silver table from bronze."""
    tables = {n: read_table(spark, bronze_root, "bronze", n) for n in SOURCE_TABLES}
    if name == "orders_enriched":
        lines = silver.enrich_orders_from(tables, missing="fill")
        write_table(lines, dest, "silver", name, partition_by=("year_month",))
    elif name == "reviews_clean":
        write_table(silver.clean_reviews(tables["order_reviews"]), dest, "silver", name)
    else:
        raise ValueError(f"unknown silver table {name}")


def silver_counts(spark: SparkSession, dest: str) -> DataFrame:
    """``(table_name, n_rows, revenue)`` of the stored silver tables."""
    lines = read_orders_enriched(spark, dest).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total_item_value").cast("decimal(38,2)").alias("revenue"),
    ).select(F.lit("orders_enriched").alias("table_name"), "n_rows", "revenue")
    reviews = read_table(spark, dest, "silver", "reviews_clean").agg(
        F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("reviews_clean").alias("table_name"), "n_rows", F.lit(None).cast("decimal(38,2)").alias("revenue"))
    return lines.unionByName(reviews)


def silver_build(spark: SparkSession, bronze_root: str, dest: str) -> DataFrame:
    """Build silver from bronze, replacing earlier silver tables; report what was stored."""
    for name in SILVER_TABLES:
        write_silver_table(spark, bronze_root, dest, name)
    return silver_counts(spark, dest)


def gold_marts(lines: DataFrame) -> dict[str, DataFrame]:
    """The three marts of silver order lines by name."""
    return {
        "revenue_metrics": gold.revenue_metrics(lines),
        "customer_metrics": gold.customer_metrics(lines),
        "seller_metrics": gold.seller_metrics(lines),
    }


def write_gold_table(spark: SparkSession, silver_root: str, dest: str, name: str) -> None:
    """Build and store one gold mart from the stored silver order lines."""
    write_table(gold_marts(read_orders_enriched(spark, silver_root))[name], dest, "gold", name)


def gold_counts(spark: SparkSession, dest: str) -> DataFrame:
    """``(mart, n_rows, revenue)`` of the stored marts."""
    frames = []
    for name in GOLD_TABLES:
        measure = "total_spent" if name == "customer_metrics" else "total_revenue"
        frames.append(read_table(spark, dest, "gold", name).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(measure).cast("decimal(38,2)").alias("revenue"),
        ).select(F.lit(name).alias("mart"), "n_rows", "revenue"))
    return _union(frames)


def gold_build(spark: SparkSession, silver_root: str, dest: str) -> DataFrame:
    """Build the three marts from silver, replacing earlier marts; report what was stored."""
    write_tables(gold_marts(read_orders_enriched(spark, silver_root)), dest, "gold")
    return gold_counts(spark, dest)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
