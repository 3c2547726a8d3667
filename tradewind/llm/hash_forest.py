"""Nearest vectors by a forest of hash prefixes.

Each tree gives a vector a long hash string, one bit per random hyperplane, and
keeps the strings in a sorted array, where vectors that share a prefix lie side by
side. A query descends every tree to its longest matching prefix. Then all trees
ascend together, one bit at a time, until enough candidates share the prefix, and
the candidates are ranked by their exact inner product.

Longer vectors can have larger inner products, so vectors are hashed with one more
component that evens out their lengths. Rows are indexed where Spark reads them, a
bounded shard at a time; queries go to all shards in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 32, 24
SHARD = 16_384
BLOCK_VALUES = 2_000_000
CANDIDATE_SHARE = 0.7
FOUND = "query_id long, vec_id long, score double"


class HashForest:
    """Sorted hash strings of one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 11) -> None:
        self.ids, self.vectors, self.short = ids, vectors, vectors.astype(np.float32)
        self.planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1] + 1, BITS))
        even = np.sqrt(np.maximum(0.0, longest ** 2 - (vectors ** 2).sum(axis=1)))
        strings = self._strings(np.column_stack([vectors, even]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, points: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(points @ planes > 0) @ weights for planes in self.planes])

    def search(self, queries: np.ndarray, count: int, share: float = CANDIDATE_SHARE) -> Iterator[np.ndarray]:
        """Rows of each query's best candidates, ``count`` and all that may tie with them."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.empty((BITS + 1, TREES, len(queries)), dtype=np.int64)
        high = np.empty_like(low)
        for length in range(BITS + 1):
            prefix = strings >> (BITS - length) << (BITS - length)
            for tree in range(TREES):
                low[length, tree] = np.searchsorted(self.sorted[tree], prefix[tree])
                high[length, tree] = np.searchsorted(self.sorted[tree], prefix[tree] + (1 << (BITS - length)))
        wanted = min(len(self.ids), max(count, math.ceil(share * len(self.ids))))
        sizes = (high - low) / len(self.ids)
        reached = 1 - np.prod(1 - sizes, axis=1)
        for q in range(len(queries)):
            enough = np.flatnonzero(reached[:, q] * len(self.ids) >= wanted)
            length = int(enough[-1]) if len(enough) else 0
            while True:
                met = np.zeros(len(self.ids), dtype=bool)
                for tree in range(TREES):
                    met[self.order[tree, low[length, tree, q]:high[length, tree, q]]] = True
                rows = np.flatnonzero(met)
                if len(rows) >= max(0.9 * wanted, min(count, len(self.ids))) or length == 0:
                    break
                length -= 1
            near = self.short[rows] @ queries[q].astype(np.float32)
            if len(rows) > count:
                least = np.partition(near, len(near) - count)[len(near) - count]
                rows = rows[near >= least - 1e-4 * max(1.0, abs(float(least)))]
            yield rows


def _search_batches(query_ids: np.ndarray, queries: np.ndarray, count: int, longest: float):
    def search(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        out: list[tuple[np.ndarray, ...]] = []
        for query_id, query, rows in zip(query_ids, queries, HashForest(ids, vectors, longest).search(queries, count + 1)):
            rows = rows[ids[rows] != query_id]
            scores = (vectors[rows] * query).sum(axis=1)
            best = np.lexsort((ids[rows], -scores))[:count]
            out.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for first in range(0, len(batch), SHARD):
                held.append(_matrix(batch.slice(first, SHARD), queries.shape[1]))
                size += len(held[-1][0])
                if size >= SHARD:
                    yield search(*(np.concatenate(x) for x in zip(*held)))
                    held, size = [], 0
        if size:
            yield search(*(np.concatenate(x) for x in zip(*held)))

    return run


def _matrix(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, column = batch.column(0), batch.column(1)
    values = column.flatten() if isinstance(column, pa.Array) else column.combine_chunks().flatten()
    return ids.to_numpy(), values.to_numpy(zero_copy_only=False).reshape(-1, width)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in doubles, without NULL, zero or not wholly finite vectors."""
    finite = "x is not null and not isnan(x) and abs(x) < double('infinity')"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where(f"vec_id is not null and embedding is not null and forall(embedding, x -> {finite}) "
                      "and exists(embedding, x -> x != 0)")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest vectors found for each query, by inner product in doubles.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is no candidate
    for it. Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the
    smaller vec_id. Vectors that are NULL, zero or hold a NULL or non-finite
    component take no part, nor do those whose width differs from the queries'
    most common one. Rows that repeat a vec_id are searched as separate vectors.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries).dropDuplicates(["vec_id"])
    widths = asked.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    nothing = vectors.where("false").selectExpr("0L as query_id", "0 as rank", "0L as vec_id", "0D as score")
    if widths is None:
        return nothing
    width = widths["width"]
    rows, asked = (x.where(F.size("embedding") == width) for x in (rows, asked))
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = math.sqrt(rows.agg(F.max(norm)).first()[0] or 0.0)
    blocks = math.ceil(widths["count"] * width / BLOCK_VALUES)
    found = None
    for block in range(blocks):
        own = _matrix(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), width)
        if len(own[0]):
            part = rows.mapInArrow(_search_batches(*own, count, longest), FOUND)
            found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
