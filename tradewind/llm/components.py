"""Connected components of a link table, by alternating star contractions.

Each contraction hangs every neighbourhood under its smallest id; repeated, the
links become one star per component. Links stay in Spark tables; each step is
written to the shared checkpoint folder, so a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hang(links: DataFrame, ascending: bool) -> DataFrame:
    """Link the larger (or the smaller and own) neighbours of each id to the smallest one."""
    if ascending:
        both = links.union(links.select("low", "high")).toDF("id", "other")
    else:
        both = links.select("high", "low").toDF("id", "other")
    least = both.groupBy("id").agg(F.min("other").alias("least"))
    least = least.select("id", F.least("id", "least").alias("least"))
    moved = both.join(least, "id")
    if ascending:
        moved = moved.where(F.col("other") > F.col("id")).select("other", "least")
    else:
        moved = moved.select("other", "least").union(least.select("id", "least"))
    return moved.toDF("high", "low").where("high > low").distinct()


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every id that has a link; ``component`` is the smallest id reachable.

    ``links`` holds two id columns; direction, repeats and self-links do not
    matter. Ids without links are absent. ``folder`` is a fresh folder of the caller.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    current = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current = current.where("high > low").distinct()
    before, step = None, 0
    while True:
        path = f"{folder}/links-{step}"
        current.write.parquet(path)
        current = spark.read.schema("high long, low long").parquet(path)
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return current.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                current.select("low", "low").distinct())
        before, step = now, step + 1
        current = _hang(_hang(current, ascending=True), ascending=False)
