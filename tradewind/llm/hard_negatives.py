"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

A score is the inner product of two vectors in whole numbers, so it is exact. Most
scores need not be computed. Every row is stored with its norm and its angles to a few
reference directions. By the triangle inequality on the sphere, the angle between two
vectors lies between the difference and the sum of their angles to any direction; the
tightest of these intervals, as cosines, times both norms, bounds the score. A row is
scored only if its bounds, widened by what rounding can do, overlap the scores that are
still wanted.

Anchors go to all rows in blocks of bounded size. Each task keeps the best rows found so
far for each anchor of a block, which raises what a later row must reach, and returns
only those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.session import new_work_dir

REFERENCES = 8
SAMPLED_ROWS = 512
BLOCK_VALUES = 2_000_000
LARGEST_PART = 1 << 24

_NONE = np.zeros(0, np.int64)


class Rows:
    """Stored rows as arrays: ids, labels, whole-number vectors, norms and angles."""

    def __init__(self, batch: pa.RecordBatch | pa.Table) -> None:
        table = pa.table(batch).combine_chunks()
        matrix = lambda name: table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.parts, self.norms, self.angles = matrix("parts"), table["norm"].to_numpy(), matrix("angles")

    def bounds(self, rows: np.ndarray, anchors: Rows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that ``rows`` can have with anchor ``k``."""
        own, theirs = self.angles[rows], anchors.angles[k]
        total = own + theirs
        widest = np.minimum(total, 2 * math.pi - total).min(axis=1)
        narrowest = np.abs(own - theirs).max(axis=1)
        lengths = self.norms[rows] * anchors.norms[k]
        slack = 1e-6 * lengths + 1
        return np.cos(widest) * lengths - slack, np.cos(narrowest) * lengths + slack

    def scores(self, rows: np.ndarray, anchors: Rows, k: int) -> np.ndarray:
        return self.parts[rows] @ anchors.parts[k]


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Up to ``REFERENCES`` directions from a sample of vectors, each far from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0][:, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = np.abs(units @ units[0])
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, np.abs(units @ units[chosen[-1]]))
    return units[chosen]


def _whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``: the usable vectors in whole numbers, one row per id."""
    part = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    usable = lambda x: F.coalesce(F.abs(F.lit(float(scale)) * x.cast("double")) <= LARGEST_PART, F.lit(False))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(
        F.forall("embedding", usable))
    first = F.min(F.struct("label", F.transform("embedding", part).cast("array<long>").alias("parts")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first.alias("row")).select("vec_id", "row.*")


def store_angles(spark: SparkSession, vectors: DataFrame, scale: int = 256) -> DataFrame | None:
    """Store every usable vector with its norm and angles to reference directions; read them back.

    Directions come from ``SAMPLED_ROWS`` rows, drawn by a hash of their ids. They decide
    how many scores are skipped, never a result. None if no vector is usable.
    """
    folder = new_work_dir(spark, "hard-negatives")
    _whole_vectors(vectors, scale).write.parquet(f"{folder}/vectors")
    whole = spark.read.parquet(f"{folder}/vectors")
    widths = whole.groupBy(F.size("parts").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return None
    whole = whole.where(F.size("parts") == widths["width"])
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ROWS).select("parts").collect()
    references = reference_directions(np.array([row.parts for row in sample], dtype=float))

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("parts").flatten().to_numpy().reshape(len(batch), -1).astype(float)
            norms = np.linalg.norm(points, axis=1)
            cosines = points @ references.T / np.maximum(norms, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(references)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.ListArray.from_arrays(offsets, angles.ravel())],
                [*batch.schema.names, "norm", "angles"])

    label = whole.schema["label"].dataType.simpleString()
    whole.mapInArrow(
        with_angles, f"vec_id long, label {label}, parts array<long>, norm double, angles array<double>",
    ).write.parquet(f"{folder}/angles")
    return spark.read.parquet(f"{folder}/angles")


def _merged(held: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, count: int):
    """The ``count`` best of held and new rows: scores and ids, best first, ties by id."""
    scores, ids = np.append(held[0], scores), np.append(held[1], ids)
    best = np.lexsort((ids, -scores))[:count]
    return scores[best], ids[best]


def _least_wanted(held: tuple[np.ndarray, np.ndarray], count: int, least: float) -> float:
    return max(least, float(held[0][-1])) if len(held[0]) == count else least


def _positive_search(anchors: Rows, count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(_NONE, _NONE)] * len(anchors.ids)
        for rows in map(Rows, batches):
            alike = {label: np.flatnonzero(rows.labels == label) for label in set(anchors.labels.tolist())}
            for k, label in enumerate(anchors.labels.tolist()):
                near = alike[label][rows.ids[alike[label]] != anchors.ids[k]]
                _, high = rows.bounds(near, anchors, k)
                near = near[high >= _least_wanted(held[k], count, -math.inf)]
                held[k] = _merged(held[k], rows.scores(near, anchors, k), rows.ids[near], count)
        sizes = [len(ids) for _, ids in held]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(anchors.ids, sizes)), *(pa.array(np.concatenate([_NONE, *c])) for c in list(zip(*held))[::-1])],
            ["anchor_id", "positive_id", "positive_score"])

    return search


def _negative_search(anchors: Rows, positives: dict[int, list[tuple[int, int]]], count: int, window: tuple[int, int]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [(k, positive, score) for k, anchor in enumerate(anchors.ids.tolist())
                  for positive, score in positives.get(anchor, []) if score >= 0]
        of_anchor: dict[int, list[int]] = {}
        for place, (k, _, _) in enumerate(wanted):
            of_anchor.setdefault(k, []).append(place)
        held = [(_NONE, _NONE)] * len(wanted)
        for rows in map(Rows, batches):
            unlike = {label: np.flatnonzero(rows.labels != label) for label in set(anchors.labels.tolist())}
            for k, places in of_anchor.items():
                far = unlike[anchors.labels[k]]
                low, high = rows.bounds(far, anchors, k)
                least = min(_least_wanted(held[p], count, wanted[p][2] * window[0] / 100) for p in places)
                far = far[(high >= least) & (low <= max(wanted[p][2] for p in places) * window[1] / 100)]
                scores = rows.scores(far, anchors, k)
                for p in places:
                    fits = (100 * scores >= window[0] * wanted[p][2]) & (100 * scores <= window[1] * wanted[p][2])
                    held[p] = _merged(held[p], scores[fits], rows.ids[far[fits]], count)
        sizes = [len(ids) for _, ids in held]
        repeated = lambda values: pa.array(np.repeat(np.array(values, np.int64), sizes))
        yield pa.RecordBatch.from_arrays(
            [repeated([anchors.ids[k] for k, _, _ in wanted]), repeated([x for _, x, _ in wanted]),
             repeated([x for _, _, x in wanted]),
             *(pa.array(np.concatenate([_NONE, *(h[side] for h in held)])) for side in (1, 0))],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _first(found: DataFrame, keys: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), vec_id))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The best rows of other labels that score within ``window`` percent of a positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a condition on
    ``vec_id`` or ``label``. Components become ``floor(scale * x)``. An anchor's positives
    are its ``positives`` best rows of the same label. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``: per anchor and positive the
    ``negatives`` best rows in the window, ranks from 1, ties to the smaller id. A positive
    with a score below zero has no window.

    Rows without an id, label or vector take no part, nor do those with an empty vector, a
    NULL or non-finite component or one beyond ``LARGEST_PART`` after scaling, and those
    whose width differs from the most common one. Of rows that repeat an id, the one with
    the smallest label, then vector, counts. Other columns are ignored.
    """
    rows = store_angles(spark, vectors, scale)
    nothing = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                        "positive_score long, negative_score long")
    if rows is None:
        return nothing
    asked = rows.where(anchors)
    values = asked.agg(F.sum(F.size("parts"))).first()[0] or 0
    blocks = math.ceil(values / BLOCK_VALUES)
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(own):
            continue
        own = Rows(own)
        near = rows.mapInArrow(_positive_search(own, positives), "anchor_id long, positive_id long, positive_score long")
        best: dict[int, list[tuple[int, int]]] = {}
        for row in _first(near, ["anchor_id"], "positive_score", "positive_id", positives).collect():
            best.setdefault(row.anchor_id, []).append((row.positive_id, row.positive_score))
        part = rows.mapInArrow(
            _negative_search(own, best, negatives, window),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
        found = part if found is None else found.union(part)
    if found is None:
        return nothing
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(nothing.columns)
