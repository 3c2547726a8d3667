"""Stream arriving raw files into bronze tables, exactly once.

Each source folder is read as a file stream with its declared schema; every
new file's rows get the bronze rules (missing markers to NULL, lower-case
names) and are appended to the table by Spark's file sink. The sink commits
each micro-batch in its metadata log and the checkpoint records which files
were read, so a query stopped at any point and restarted from the same
checkpoint neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.plans.layers import bronze_table
from tradewind.schemas import SOURCE_SCHEMAS
from tradewind.sources.storage import read_table, table_path


def source_stream(spark: SparkSession, name: str, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with the table's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_bronze_stream(spark: SparkSession, name: str, folder: str, dest: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the files of ``folder`` to bronze table ``name`` under ``dest``.

    ``available_now=True`` processes every file present and stops, which
    suits scheduled runs; otherwise the query keeps polling for new files.
    """
    writer = (
        bronze_table(source_stream(spark, name, folder, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .option("path", table_path(dest, "bronze", name))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, incoming: dict[str, str], dest: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived for each table, then return."""
    queries = [start_bronze_stream(spark, name, folder, dest, checkpoint, True, max_files_per_trigger)
               for name, folder in incoming.items()]
    for q in queries:
        q.awaitTermination()


def streamed_counts(spark: SparkSession, dest: str, names: tuple[str, ...]) -> DataFrame:
    """``(table_name, n_rows)`` of the bronze tables written by the streams."""
    frames = [read_table(spark, dest, "bronze", n).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
