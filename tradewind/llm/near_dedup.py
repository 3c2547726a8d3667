"""Near-duplicate documents by fast similarity sketching.

Each text's set of distinct five-word shingles gets a sketch of ``SKETCH``
coordinates. In round ``r`` every shingle is hashed to a coordinate and offers
the value ``r + hash``; a coordinate keeps its least offer. After ``SKETCH``
such rounds, each shingle is offered to every coordinate in turn, so all fill.
Coordinates of two sketches agree with the probability of the sets' Jaccard
similarity, as concentrated as with independent hash functions, at the cost of
one pass over a long set and a few over a short one.

Documents with equal sets are joined first and go on as one representative.
Bands of coordinates then bucket the representatives. One bit of each coordinate
tells nearly all bucketed pairs apart that are not similar, such as texts with a
common passage, so only likely pairs are compared on their full sets. A bucket's
members are first compared with the most central of them, and the links found make
components.

Members left in different components are told apart by how they differ from that central
text. Copies that drift from one text in different ways keep their distance from each
other, however many there are: two of them can only be similar if they share a shingle
that the central text lacks, or if they mostly lack the same ones. So members meet again
by the shingles they added, first with the most central of those that share one, then in
pairs. The few pairs that could be similar without a shared addition meet in their bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.shingles import mix, shingle_sets
from tradewind.session import new_work_dir

SKETCH = 256
WIDTH = 5
MISSED = 1e-6
SALTS = 16
MOST_BROADCAST_IDS = 1 << 22
SKETCHED = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, bits array<long>"


def band_rows(similarity: float, sketch: int = SKETCH, missed: float = MISSED) -> int:
    """Most coordinates per band that still miss a pair at ``similarity`` with probability ``missed`` at most."""
    rows = 1
    while (1 - similarity ** (rows + 1)) ** (sketch // (rows + 1)) <= missed:
        rows += 1
    return rows


def least_equal_bits(similarity: float, sketch: int = SKETCH, missed: float = MISSED) -> int:
    """Most equal bits to ask for that a pair at ``similarity`` falls short of with probability ``missed`` at most."""
    equal, below, bits = (1 + similarity) / 2, 0.0, 0
    while below <= missed:
        below += math.comb(sketch, bits) * equal ** bits * (1 - equal) ** (sketch - bits)
        bits += 1
    return bits - 1


def similarity_sketches(sets: list[np.ndarray], size: int = SKETCH) -> np.ndarray:
    """Sketch of each non-empty set of 64-bit hashes: a matrix of one row per set."""
    out = np.full(len(sets) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    open_sets = np.arange(len(sets))
    for turn in range(2 * size):
        if not len(open_sets):
            break
        values = np.concatenate([sets[i] for i in open_sets])
        rows = np.repeat(open_sets, [len(sets[i]) for i in open_sets])
        hashed = mix(values + np.uint64((turn * 0xD1342543DE82EF95 + 1) % (1 << 64)))
        coordinate = (hashed >> np.uint64(40)) % np.uint64(size) if turn < size else np.uint64(turn - size)
        offer = (np.uint64(turn) << np.uint64(40)) | (hashed & np.uint64((1 << 40) - 1))
        np.minimum.at(out, rows * size + coordinate.astype(np.int64), offer)
        filled = (out.reshape(-1, size)[open_sets] != np.iinfo(np.uint64).max).all(axis=1)
        open_sets = open_sets[~filled]
    return out.reshape(-1, size)


def _sketch_batches(rows: int):
    bands = SKETCH // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            ids, first = batch.column(0), 0
            sets: list[np.ndarray] = []
            for own in shingle_sets(batch.column(1), WIDTH):
                sets.append(own)
                if len(sets) == 512 or first + len(sets) == len(ids):
                    yield _sketched(ids.slice(first, len(sets)), sets, rows, bands, weight)
                    first, sets = first + len(sets), []

    return run


def _sketched(ids: pa.Array, sets: list[np.ndarray], rows: int, bands: int, weight: np.ndarray) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    bits = np.zeros((len(sets), SKETCH // 64), dtype=np.int64)
    if len(filled):
        sketches = similarity_sketches([sets[i] for i in filled])
        bits[filled] = np.packbits((sketches & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
        parts = sketches[:, :rows * bands].reshape(len(filled), bands, rows)
        keys[filled] = mix((parts * weight).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
    prints = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
              for k in (1, 2)]
    offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
    bands_column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].reshape(-1).view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes, pa.int64()), pa.array(prints[0]), pa.array(prints[1]), bands_column,
         pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bits.shape[1], pa.int32()), pa.array(bits.reshape(-1)))],
        [c.split()[0] for c in SKETCHED.split(", ")])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, own in enumerate(shingle_sets(batch.column(1), WIDTH)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, 1),
                 pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), pa.array(own.view(np.int64)))],
                ["id", "shingles"])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SALTS))


def _all_salts() -> Column:
    return F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity. A set asked for by many pairs is dealt over salts."""
    pairs = pairs.withColumn("salt", _salt("other"))
    hub_sets = pairs.select("hub", "salt").distinct().join(
        sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
    joined = pairs.join(sets.select(F.col("id").alias("other"), "shingles"), "other").join(hub_sets, ["hub", "salt"])
    shared = F.size(F.array_intersect("shingles", "hub_set"))
    total = F.size("shingles") + F.size("hub_set") - shared
    return joined.where(100 * shared.cast("long") >= percent * total.cast("long")).select("hub", "other")


def _hubs(rows: DataFrame) -> DataFrame:
    """The member of each bucket that meets most others in all its buckets: the text the group varies least from."""
    drawn = F.min(F.struct(-F.col("met"), F.xxhash64("id"), "id", "n", "bits")).alias("hub")
    return rows.groupBy("bucket").agg(drawn).select(
        "bucket", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.bits").alias("hub_bits"))


def _hub_pairs(rows: DataFrame, likely: Column) -> DataFrame:
    """Each bucket's members with its hub."""
    hubs = _hubs(rows)
    return rows.join(hubs, (rows["bucket"] == hubs["bucket"]) & (F.col("id") != F.col("hub")) & likely)


def _with_met(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``id, bucket`` of buckets with several members, with what is known of the member and how many it meets."""
    members = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = rows.join(members, "bucket")
    met = shared.groupBy("id").agg(F.sum("members").alias("met")).join(known, "id")
    return shared.select("id", "bucket").join(met, "id")


def _open_members(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the one that has most members there."""
    rows = rows.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mains = rows.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("members")).groupBy("bucket").agg(
        F.max_by("component", "members").alias("main"), F.count(F.lit(1)).alias("components"))
    return rows.join(mains.where("components > 1").drop("components"), "bucket")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles of each set that no other set has."""
    holders = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("holders"))
    return holders.where("holders = 1").groupBy("id").agg(F.count(F.lit(1)).alias("own"))


def _open_pairs(rows: DataFrame, likely: Column, percent: int, condition: str = "true") -> DataFrame:
    """Likely pairs of a bucket's members in different components: those outside its main one with the rest.

    Shingles that one member alone has bound its similarity to any other. ``condition``
    may compare any column of a member with the same one of the other, named ``hub_...``.
    """
    rows = rows.where(f"100 * (n - own) >= {percent} * n")
    left = rows.where("component != main").select(
        F.col("id").alias("hub"), *[F.col(name).alias(f"hub_{name}") for name in rows.columns if name not in ("id", "main", "met")])
    other = F.expr("bucket = hub_bucket and component != hub_component and (component = main or id > hub) and "
                   f"100 * least(n - own, hub_n - hub_own) >= {percent} * greatest(n + hub_own, hub_n + own) and {condition}")
    return rows.join(left, other & likely)


def _differences(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """How members differ from their bucket's hub: ``bucket, id, center, center_n, added, lost``.

    ``added`` holds the shingles that the hub lacks, ``lost`` counts those of the hub that
    the member lacks.
    """
    placed = rows.select("bucket", "id").join(_hubs(rows).select("bucket", F.col("hub").alias("center")), "bucket").where("id != center")
    pairs = placed.select("center", "id").distinct().withColumn("salt", _salt("id"))
    centers = pairs.select("center", "salt").distinct().join(
        sets.select(F.col("id").alias("center"), F.col("shingles").alias("center_set")), "center")
    added = F.array_except("shingles", "center_set")
    found = pairs.join(sets, "id").join(centers, ["center", "salt"]).select(
        "center", "id", F.size("center_set").alias("center_n"), added.alias("added"),
        (F.size("center_set") - F.size("shingles") + F.size(added)).alias("lost"))
    return placed.join(found, ["center", "id"])


def _wanted_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, shingles`` of the documents named. Up to MOST_BROADCAST_IDS ids go to the texts, else texts to them."""
    wanted = ids.toDF("doc_id").distinct()
    if wanted.count() <= MOST_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return (docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text")
            .mapInArrow(_set_batches, "id long, shingles array<long>"))


def _links(spark: SparkSession, docs: DataFrame, reps: DataFrame, similarity: float, folder: str) -> DataFrame:
    """``(id, component)`` of the representatives that link to another one."""
    percent = _percent(similarity)
    equal = " + ".join(f"bit_count(bits[{k}] ^ hub_bits[{k}])" for k in range(SKETCH // 64))
    likely = F.expr(f"100 * least(n, hub_n) >= {percent} * greatest(n, hub_n) "
                    f"and {equal} <= {SKETCH - least_equal_bits(percent / 100)}")
    known = reps.select("id", "n", "bits")

    def candidates(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.select(F.least("id", "hub").alias("hub"), F.greatest("id", "hub").alias("other"))
        return _stored(pairs.distinct(), f"{folder}/pairs-{name}")

    rows = _stored(_with_met(reps.select("id", F.explode("bands").alias("bucket")), known), f"{folder}/members")
    pairs = candidates(_hub_pairs(rows, likely), "first")
    sets = _stored(_wanted_sets(docs, pairs.select(F.explode(F.array("hub", "other")))), f"{folder}/sets-first")
    found = _stored(_verified(pairs, sets, percent), f"{folder}/links-first")
    labels = connected_components(spark, found, f"{folder}/components-first")
    rows = _stored(_open_members(rows, labels), f"{folder}/open")
    sets = _stored(_wanted_sets(docs, rows.select("id")), f"{folder}/sets-open")

    apart = _stored(_differences(rows, sets), f"{folder}/differences")
    added = apart.select("center", "id", F.explode("added").alias("shingle")).distinct()
    again = _stored(_with_met(added.select("id", F.xxhash64("center", "shingle").alias("bucket")), known), f"{folder}/added")
    found = _stored(_verified(candidates(_hub_pairs(again, likely), "added"), sets, percent), f"{folder}/links-added")
    labels = _joined(spark, labels, found, f"{folder}/components-added")

    own = sets.select("id").join(_own_shingles(sets), "id", "left").select("id", F.coalesce("own", F.lit(0).cast("long")).alias("own"))
    sharing = _open_pairs(_open_members(again, labels).join(own, "id"), likely, percent)
    lacking = _open_members(rows.drop("component", "main"), labels).join(own, "id").join(
        apart.select("bucket", "id", "center_n", "lost", F.size("added").alias("more")), ["bucket", "id"])
    lacking = _open_pairs(lacking, likely, percent, f"100 * (center_n - greatest(lost, hub_lost)) >= "
                                                    f"{percent} * (center_n - least(lost, hub_lost) + more + hub_more)")
    pairs = candidates(sharing.select("id", "hub").union(lacking.select("id", "hub")), "rest")
    found = _stored(_verified(pairs, sets, percent), f"{folder}/links-rest")
    return _joined(spark, labels, found, f"{folder}/components-rest")


def _joined(spark: SparkSession, labels: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Components after further links: each id is linked to its component so far."""
    if links.isEmpty():
        return labels
    return connected_components(spark, labels.toDF("hub", "other").union(links), folder)


def _percent(similarity: float) -> int:
    return math.ceil(similarity * 100 - 1e-9)


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` on five-word shingles.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (columns ``doc_id`` and ``text``; others are ignored). ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that has it.
    A NULL, empty or blank text has no shingles and no links. Rows that repeat a
    doc_id repeat in the result; a row without one gets its group's id and is kept. ``similarity`` counts in whole percent.
    """
    folder = new_work_dir(spark, "near-duplicates")
    rows = band_rows(similarity)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = _stored(docs.mapInArrow(_sketch_batches(rows), SKETCHED), f"{folder}/sketches")
    same = ["n_shingles", "print_a", "print_b"]
    groups = _stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min(F.struct("doc_id", "bands", "bits")).alias("first"), F.count(F.lit(1)).alias("copies")), f"{folder}/groups")
    reps = groups.select(F.col("first.doc_id").alias("id"), F.col("n_shingles").alias("n"), "first.bands", "first.bits")
    labels = _links(spark, docs, reps, similarity, folder)
    named = groups.select(*same, F.col("first.doc_id").alias("id"), "copies").join(labels, "id", "left").where(
        "copies > 1 or component is not null").select(*same, F.coalesce("component", "id").alias("component"))
    named = named.withColumn("salt", _all_salts())
    component = F.coalesce("component", "doc_id")
    return (sketches.drop("bands", "bits").withColumn("salt", _salt("doc_id"))
            .join(named, [*same, "salt"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without the near duplicates of an earlier document.

    Of rows that repeat a doc_id one stays; rows with a NULL doc_id stay.
    """
    groups = near_duplicates(spark, docs, similarity)
    dropped = groups.where("not kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return known.join(dropped, "doc_id", "left_anti").select(docs.columns).unionByName(
        docs.where("doc_id is null"))
