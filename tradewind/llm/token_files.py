"""Token ids in Arrow stream files of equal-length sequences.

Documents are encoded in ascending id order, or another that is asked for, and their ids packed, end to end,
into sequences of fixed length. A file is an Arrow stream whose batches hold two
fixed-size-list columns: ``ids`` (unsigned, of 16 bits where the vocabulary fits, else
32) and ``mask`` (false where the last sequence is padded). Memory-mapped, any sequence or run of ids is a view of
the file. An index table tells where each document lies.

Each task writes its own files under names never used before and reports them in
the index, so files of a retried task are simply not referred to.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE = 2048
BATCH_SEQUENCES = 256
FILE_SEQUENCES = 8192
CACHED_WORDS = 800_000
# How byte-level vocabularies write a space.
SPACE = "Ġ"
# Byte-level BPE never joins a space before a word with what stands before it.
WORD_STARTS = re.compile(r" (?=\S)")
# Byte-level BPE parts these from the letters before them.
STOPS = ".,"
NOT_BEFORE_WORD = re.compile(r" (?!\S)")
INDEX = "doc_id long, part int, file_no int, file string, first long, n_tokens long"


class WordEncoder:
    """A byte-level BPE tokenizer that remembers the ids of words it has met after a space."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = "H" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "I"
        self.kind = np.dtype(self.code)
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_word[[number for piece, number in vocabulary.items() if piece.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.stops = dict(zip(STOPS, self._ids(list(STOPS))))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, coded.ids).tobytes()
                for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _unknown(self, words: set[str]) -> list[str]:
        """The words not met before; looked up one by one, since a difference of sets would pass over all known words."""
        return [word for word in words if word not in self.known]

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those without a space as one text, which the ids that start with a space divide again.

        A word that ends in a letter and a stop has the ids of the word without the stop, then the stop's.
        """
        stopped = [word for word in words if word[-1:] in self.stops and word[-2:-1].isalpha() and " " not in word]
        if stopped:
            words = self._unknown({word[:-1] for word in stopped}.union(words).difference(stopped))
        spaced = [word for word in words if " " in word]
        self.known.update(zip(spaced, self._ids([" " + word for word in spaced])))
        plain = [word for word in words if " " not in word]
        joined = self._ids(["".join([" " + word for word in plain])])[0]
        size = self.kind.itemsize
        cuts = (np.flatnonzero(self.starts_word[np.frombuffer(joined, self.kind)]) * size).tolist() + [len(joined)]
        self.known.update(zip(plain, [joined[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        self.known.update(zip(stopped, [self.known[word[:-1]] + self.stops[word[-1]] for word in stopped]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned integers of this encoder's ``kind``."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        first, others = [], []
        for text in texts:
            words = [text]
            if not any(s in text for s in self.special):
                words = WORD_STARTS.split(text) if NOT_BEFORE_WORD.search(text) else text.split(" ")
            first.append(words[0])
            others.append(words[1:])
        self._learn(self._unknown(set().union(*others)))
        ids = self.known.__getitem__
        return [start + b"".join(map(ids, words)) for start, words in zip(self._ids(first), others)]


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


class SequenceWriter:
    """Packs ids into sequences and writes them to one stream file."""

    def __init__(self, fs: pa.fs.FileSystem, path: str, length: int, kind: np.dtype) -> None:
        self.length, self.kind, self.rest, self.written = length, kind, b"", 0
        kinds = [("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        self.schema = pa.schema(kinds)
        self.sink = fs.open_output_stream(path)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.rest += ids
        size = self.kind.itemsize * self.length * BATCH_SEQUENCES
        if len(self.rest) >= size:
            whole = len(self.rest) // size * size
            for at in range(0, whole, size):
                ids = np.frombuffer(self.rest, self.kind, self.length * BATCH_SEQUENCES, at)
                self._batch(ids, len(ids))
            self.rest = self.rest[whole:]

    def _batch(self, ids: np.ndarray, filled: int) -> None:
        mask = np.arange(len(ids)) < filled
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.written += len(ids) // self.length

    def close(self) -> None:
        if self.rest:
            ids = np.frombuffer(self.rest, self.kind)
            padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
            padded[:len(ids)] = ids
            self._batch(padded, len(ids))
        self.stream.close()
        self.sink.close()


def _write_batches(tokenizer_json: str, folder: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        fs, base = _open(folder)
        writer, name, file_no, at = None, "", -1, 0
        for batch in batches:
            for first in range(0, len(batch), 256):
                piece = batch.slice(first, 256)
                rows = []
                for doc_id, ids in zip(piece.column(0).to_pylist(),
                                       encoder.encode([t or "" for t in piece.column(1).to_pylist()])):
                    if writer is None or writer.written >= FILE_SEQUENCES:
                        if writer:
                            writer.close()
                        file_no, at = file_no + 1, 0
                        name = f"part-{part:05d}-{file_no:04d}-{uuid.uuid4().hex}.arrows"
                        writer = SequenceWriter(fs, f"{base}/{name}", length, encoder.kind)
                    writer.add(ids + bytes(encoder.kind.itemsize))
                    rows.append((doc_id, part, file_no, name, at, len(ids) // encoder.kind.itemsize + 1))
                    at += rows[-1][-1]
                yield _index_batch(rows)
        if writer:
            writer.close()

    return run


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "part": pa.int32(), "file_no": pa.int32(), "file": pa.string(),
             "first": pa.int64(), "n_tokens": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, folder: str,
                      length: int = SEQUENCE, order: Column | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``; returns their index.

    Documents follow each other by ascending ``order``, a column of ``docs`` or made of
    them that a rerun computes alike, then by doc_id, NULL first and repeated ids
    by a hash of their text, each ended by id 0. Without ``order`` doc_id comes first. A NULL text is empty. The tokenizer file is read
    once here and sent to the tasks. The index, stored as ``index`` in the folder,
    has per document its file, the position of its first id there and its ids.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    fs, base = _open(folder)
    fs.create_dir(base, recursive=True)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    keys = ["doc_id", F.xxhash64("text")]
    if order is not None:
        columns, keys = [*columns, order.alias("place")], ["place", *keys]
    ordered = docs.select(columns).repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(_write_batches(tokenizer_json, folder, length), INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


class TokenFile:
    """Random access to one token file; a local file is mapped, not read."""

    def __init__(self, folder: str, name: str) -> None:
        fs, base = _open(folder)
        path = f"{base}/{name}"
        source = pa.memory_map(path) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(path)
        self.batches = [(b.column("ids"), b.column("mask")) for b in pa.ipc.open_stream(source)]
        self.length = self.batches[0][0].type.list_size
        self.starts = np.cumsum([0] + [len(ids) * self.length for ids, _ in self.batches])

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence, counted from 0."""
        batch = int(np.searchsorted(self.starts, number * self.length, side="right")) - 1
        ids, mask = self.batches[batch]
        row = number - int(self.starts[batch]) // self.length
        return (ids.slice(row, 1).flatten().to_numpy(),
                mask.slice(row, 1).flatten().to_numpy(zero_copy_only=False))

    def run(self, first: int, count: int) -> list[np.ndarray]:
        """Views that together hold ``count`` ids from position ``first``."""
        views = []
        while count > 0:
            batch = int(np.searchsorted(self.starts, first, side="right")) - 1
            values = self.batches[batch][0].flatten().to_numpy()
            at = first - int(self.starts[batch])
            views.append(values[at:at + count])
            first, count = first + len(views[-1]), count - len(views[-1])
        return views


def _read_batches(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, tokens = None, None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, tokens = file, TokenFile(folder, file)
                crc = 0
                for view in tokens.run(first, count):
                    crc = zlib.crc32(view.astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())],
                                             [*batch.schema.names, "ids_crc32"])

    return run


def token_file_digest(index: DataFrame, folder: str) -> DataFrame:
    """Read the token files back: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken over
    its ids as 32-bit integers, the end id included.
    """
    files = index.groupBy("part", "file_no").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "file_no", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    read = index.mapInArrow(_read_batches(folder), f"{INDEX}, ids_crc32 long")
    return read.join(files, ["part", "file_no"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
