"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by the size of their shingle set. In each partition the
containment threshold and the largest size fix how many of an item's shingles
can be missing, so a MinHash sketch of one more, the item's smallest hashes, is
sure to meet every document that contains the item. Documents keep all their
shingles, since a sketch of a long text would lose a short passage. Every
document that meets a sketch is checked for the item's exact containment. An item
of fewer than five words is one shingle of its own width, and is found where all its
words follow one another.

Items are searched for in blocks of bounded size, each sent to the tasks that
read the documents, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.shingles import shingle_hashes, shingle_sets, text_slices, word_hashes

WIDTH = 5
CONTAINMENT = 0.8
BLOCK_SHINGLES = 2_000_000
FOUND = "array<struct<item_id:bigint,shared:bigint,item_shingles:bigint>>"


def sketch_size(n_shingles: int, containment: float) -> int:
    """Hashes to keep of an item of this size: enough for the largest item of its size partition."""
    largest = (1 << n_shingles.bit_length()) - 1
    return min(n_shingles, largest - math.ceil(containment * largest - 1e-9) + 1)


class ItemIndex:
    """Sketches and full shingle sets of one block of items."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], containment: float) -> None:
        self.short = {}
        for width in {width for _, width, _ in items if width < WIDTH}:
            own = sorted((int(hashes[0]), item_id) for item_id, wide, hashes in items if wide == width)
            self.short[width] = np.array([h for h, _ in own], np.uint64), [item_id for _, item_id in own]
        items = [item for item in items if item[1] == WIDTH]
        self.ids = [item_id for item_id, _, _ in items]
        self.sets = [own for _, _, own in items]
        self.needed = [math.ceil(containment * len(own) - 1e-9) for own in self.sets]
        sketches = [own[:sketch_size(len(own), containment)] for own in self.sets]
        probes = np.concatenate([np.zeros(0, np.uint64), *sketches])
        owners = np.repeat(np.arange(len(sketches)), np.array([len(s) for s in sketches], np.int64))
        order = np.argsort(probes, kind="stable")
        self.probes, self.owners = probes[order], owners[order]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[(probes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> list[dict]:
        """Items contained in a text, given all its shingle hashes and that some may match."""
        own = np.unique(hashes)
        left, right = (np.searchsorted(self.probes, own, side=side) for side in ("left", "right"))
        met = {int(self.owners[k]) for a, b in zip(left, right) if b > a for k in range(a, b)}
        found = []
        for item in sorted(met, key=lambda k: self.ids[k]):
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if shared >= self.needed[item]:
                found.append({"item_id": self.ids[item], "shared": shared, "item_shingles": len(wanted)})
        return found

    def find_short(self, words: np.ndarray, bounds: np.ndarray, rows: list[list[dict]]) -> None:
        """Add the items of fewer than five words to the rows of the texts that hold them."""
        for width, (wanted, ids) in self.short.items():
            hashes, limits = shingle_hashes(words, bounds, width)
            places = np.flatnonzero(np.isin(hashes, wanted))
            met = np.stack([(np.searchsorted(limits, places, side="right") - 1).astype(np.uint64), hashes[places]], axis=1)
            for row, own in np.unique(met, axis=0):
                for k in range(np.searchsorted(wanted, own), np.searchsorted(wanted, own, side="right")):
                    rows[int(row)].append({"item_id": ids[k], "shared": 1, "item_shingles": 1})

    def search(self, texts: pa.Array) -> pa.Array:
        """The contained items of each text."""
        found: list[list[dict]] = []
        for first, end, data, offsets in text_slices(texts):
            words, bounds = word_hashes(data, offsets)
            hashes, limits = shingle_hashes(words, bounds, WIDTH)
            maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
            rows: list[list[dict]] = [[] for _ in range(end - first)]
            for row in np.unique(np.searchsorted(limits, maybe, side="right") - 1).tolist():
                rows[row] = self.find(hashes[limits[row]:limits[row + 1]])
            self.find_short(words, bounds, rows)
            found += rows
        kind = pa.struct([("item_id", pa.int64()), ("shared", pa.int64()), ("item_shingles", pa.int64())])
        return pa.array(found, pa.list_(kind))


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in batch.column(1).unique().to_pylist():
            own = batch.filter(pc.equal(batch.column(1), width))
            sets = [hashes.view(np.int64) for hashes in shingle_sets(own.column(2), width)]
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(sets, pa.list_(pa.int64()))],
                                             ["item_id", "width", "shingles"])


def contained_items(items: DataFrame, containment: float = CONTAINMENT) -> Iterator:
    """One function per block of items, from a text column to an array of the items it contains.

    Items without an id or without words are left out. A very short item is found in
    many texts by chance; leave it out of ``items`` if that is no leak.
    """
    plain = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    width = F.least(F.size(F.split(plain, " ")), F.lit(WIDTH))
    sets = (items.where((plain != "") & F.col("item_id").isNotNull())
            .select(F.col("item_id").cast("long"), width.alias("width"), "text").distinct()
            .mapInArrow(_item_sets, "item_id long, width int, shingles array<long>"))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_SHINGLES)
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            index = ItemIndex([(r[0], r[1], np.array(r[2], np.int64).view(np.uint64)) for r in rows], containment)
            yield _search_function(index)


def _search_function(index: ItemIndex):
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield index.search(part)

    return F.arrow_udf(search, FOUND)


def contaminations(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Every document and test item of which it contains at least ``containment`` of the five-word shingles.

    Returns ``doc_id, item_id, shared, item_shingles, containment``, one row per
    pair. ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. NULL and empty texts contain nothing.
    """
    out = None
    for search in contained_items(items, containment):
        found = docs.select("doc_id", F.explode(search(F.col("text"))).alias("found")).select(
            "doc_id", "found.*", (F.col("found.shared") / F.col("found.item_shingles")).alias("containment"))
        out = found if out is None else out.union(found)
    if out is None:
        out = docs.where("false").selectExpr("doc_id", "0L as item_id", "0L as shared", "0L as item_shingles",
                                             "0D as containment")
    return out.distinct()


def without_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text contains no test item."""
    for search in contained_items(items, containment):
        docs = docs.where(F.size(search(F.col("text"))) == 0)
    return docs
