"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target number of documents over the number it
has. Each document is repeated a Poisson number of times with that mean, found by
inverting the distribution at a number hashed from the document's id, so a rerun
or a retried task gives the same copies whatever the partitioning. The copies are
then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_SOURCES = 10_000
LARGEST_MEAN = 64
SALTS = 16


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... for a Poisson mean up to LARGEST_MEAN, as far as doubles tell them from 1."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    counts = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(counts, start, step, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                     total: int | None = None) -> DataFrame:
    """``source, documents, rate``: how often each source's documents repeat on average.

    ``weights`` are target shares by source; sources they omit get none. Without
    them a source's share grows with its size to the power ``temperature``. The
    mix holds ``total`` documents on average, as many as now if omitted. Documents
    without a source count as one source.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("documents", F.lit(temperature)))
    else:
        pairs = [x for source, weight in weights.items() for x in (F.lit(source), F.lit(float(weight)))]
        known = F.element_at(F.create_map(*pairs), F.col("source")) if pairs else F.lit(0.0)
        sizes = sizes.withColumn("weight", F.coalesce(known, F.lit(0.0)))
    sums = sizes.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents")).first()
    wanted = float(total if total is not None else sums["documents"] or 0)
    rate = F.col("weight") * F.lit(wanted / (sums["weight"] or 1.0)) / F.col("documents")
    return sizes.select("source", "documents", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                total: int | None = None, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in a global random order.

    Returns the columns of ``docs`` (``doc_id``, ``source`` and ``text`` among them) and
    ``mix_rate``, the mean repetitions of the row's source, and ``mix_copy``, from
    1; these two replace columns of the same names, as an earlier mix leaves. A document whose count is 0 is absent. Rows that repeat a doc_id, and rows
    without one, share a draw only if their texts are equal too.
    """
    rates = repetition_rates(docs, weights, temperature, total)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1))
    rates = rates.select(F.col("source").alias("mix_source"), F.col("rate").alias("mix_rate"), parts.alias("mix_parts"),
                         _cumulative(F.col("rate") / parts).alias("mix_sums"))
    docs = docs.select(F.struct(*[c for c in docs.columns if c not in ("mix_rate", "mix_copy")]).alias("mix_row"))
    row = (F.col("mix_row.doc_id"), F.col("mix_row.text"))
    salt = F.lit(0)
    if rates.select("mix_source").limit(MOST_BROADCAST_SOURCES + 1).count() <= MOST_BROADCAST_SOURCES:
        rates = F.broadcast(rates.withColumn("mix_salt", F.lit(0)))
    else:
        rates = rates.withColumn("mix_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salt = F.pmod(F.hash(*row), F.lit(SALTS))
    joined = docs.join(rates, F.col("mix_row.source").eqNullSafe(F.col("mix_source")) & (F.col("mix_salt") == salt))

    def drawn(sum_so_far: Column, part: Column) -> Column:
        point = _uniform(seed, part, *row)
        return sum_so_far + F.size(F.filter("mix_sums", lambda below: below <= point))

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("mix_parts")), F.lit(0), drawn)
    repeated = joined.withColumn("mix_count", copies).where("mix_count > 0").withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_count"))))
    return (repeated.withColumn("mix_order", F.xxhash64(F.lit(seed + 1), "mix_copy", *row))
            .repartition("mix_order").sortWithinPartitions("mix_order")
            .select("mix_row.*", "mix_rate", "mix_copy"))
