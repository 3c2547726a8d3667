"""Access to the eight marketplace source tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


def source_path(root: str, name: str) -> str:
    """Location of source table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema.

    The scan is lazy: Catalyst prunes it to the columns a query uses and
    pushes filters into the Parquet reader.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


def load_sources(spark: SparkSession, root: str,
                 names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Lazy scans of the named source tables, keyed by table name."""
    return {name: read_source(spark, root, name) for name in names}
