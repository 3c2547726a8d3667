"""A left join that stays skew-safe on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_join_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key`` where ``right`` may hold many rows per key.

    Written as an inner join in which keys that ``right`` lacks have a row of NULLs.
    Adaptive execution can split a skewed key on either side of an inner join, but only
    on the left side of a left outer join; so a key holding a third of ``right``
    (one order with a huge number of lines) is still spread over many tasks.
    The lacking keys come from distinct keys alone, which collapse map-side however
    hot a key is, so neither side is computed or shuffled twice.
    """
    keys = lambda df: df.select(key).where(F.col(key).isNotNull()).distinct()
    nulls = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns if c != key]
    lacking = keys(left).join(keys(right), key, "left_anti").select(key, *nulls)
    matched = left.join(right.unionByName(lacking), key, "inner")
    return matched.unionByName(left.where(F.col(key).isNull()).select(*[F.col(c) for c in left.columns], *nulls))
