"""Passages that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are equal, at least three
periods and ``SHORTEST`` words long, with the smallest such period, that neither
neighbouring word extends.

Runs lie on diagonals of the table that compares a text with itself: the diagonal of
lag ``q`` holds the words equal to the one ``q`` places earlier. The table is sparse and
only its occupied cells are visited. Each word is linked to an earlier occurrence, the
lag between both continues the diagonal that was active at the word before or starts a
new one, and a diagonal that ends with sufficient length is a run, known at once.

A frequent word has far too many earlier occurrences. So occurrences are told apart by
the words that follow: the nearest earlier place of the same 16 words finds all runs with
periods up to 16, that of the same 32 words those up to 32, and so on. A run is at least
three periods long, so it holds such a window twice, and a window of a period or more
can't recur at a shorter lag within it. Windows of doubled width are numbered by pairs of
narrower ones, without hashing, and only places that still recur are kept. Work is
O(n log² n) for any text, and next to nothing beyond 16 words where nothing repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 24
NARROWEST = 16
SLICE_BYTES = 1 << 22

RUNS = "array<struct<start: long, length: long, period: long>>"


def text_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: runs of characters other than ASCII white space. NULL has none."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    split = pc.ascii_split_whitespace(trimmed)
    counts = np.where(pc.equal(pc.binary_length(trimmed), 0), 0, pc.list_value_length(split))
    words = split.flatten()
    if len(words) != counts.sum():
        words = words.filter(pc.not_equal(words, ""))
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), words)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike, and say which occur more than once."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return number, count[number] > 1


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows ``(text, first word, length, period)``, by first word, then period.

    ``words`` numbers the words of all texts, one text after another, and ``text`` their
    texts from 0; both count words from the start of the array.
    """
    number, recurs = _numbered(text * (int(words.max(initial=0)) + 1) + words)
    places, number = np.flatnonzero(recurs), number[recurs]
    width, found = 1, []
    while len(places):
        if width >= NARROWEST:
            found.append(_diagonals(places, number, width))
        at = np.full(len(words) + width, -1)
        at[places] = number
        follows = at[places + width]
        whole = follows >= 0
        places = places[whole]
        number, recurs = _numbered(number[whole] * (int(number.max(initial=0)) + 1) + follows[whole])
        places, number, width = places[recurs], number[recurs], 2 * width
    if not found:
        return np.zeros((0, 4), np.int64)
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return np.column_stack([text[start], start, length, period])[order]


def _diagonals(places: np.ndarray, number: np.ndarray, width: int) -> np.ndarray:
    """Runs whose period suits windows of ``width`` words: start, length and period."""
    order = np.argsort(number, kind="stable")
    same = number[order][1:] == number[order][:-1]
    lag = np.zeros(len(places), np.int64)
    lag[order[1:][same]] = np.diff(places[order])[same]
    begins = np.append(True, (np.diff(places) != 1) | (np.diff(lag) != 0))
    first = np.flatnonzero(begins)
    matched = np.diff(np.append(first, len(places))) + width - 1
    start, period = places[first] - lag[first], lag[first]
    suits = (period > (width // 2 if width > NARROWEST else 0)) & (period <= width)
    keep = suits & (matched + period >= np.maximum(SHORTEST, 3 * period))
    return np.stack([start, matched + period, period])[:, keep]


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = text_words(batch.column("text"))
    bounds, flat = texts.offsets.to_numpy().astype(np.int64), texts.values
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), text)
    of_text, start, length, period = runs.T
    drops = np.zeros(len(flat) + 1, np.int64)
    np.add.at(drops, start + period, 1)
    np.add.at(drops, start + length, -1)
    stays = np.cumsum(drops[:-1]) == 0
    left = np.append(0, np.cumsum(stays))[bounds].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, flat.filter(pa.array(stays))), " ")
    rows = pa.StructArray.from_arrays(
        [pa.array(column) for column in (start - bounds[of_text], length, period)], ["start", "length", "period"])
    ends = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(ends, rows),
         collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        bounds = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(batch)]
        for first, end in zip(bounds[:-1], bounds[1:]):
            yield _describe(batch.slice(first, end - first))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run collapsed to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out, so their names
    cannot clash. Returns one row per input row, repeated ones too: ``doc_id``,
    ``n_words``, ``runs`` (``start``, counted in words from 0, ``length`` and ``period``,
    by start, then period) and ``collapsed``: the words outside runs or in a run's first
    period, joined by single spaces; a word goes if any run drops it. A NULL or empty text has no
    runs and collapses to ''. Texts are searched whole, several short ones at a time.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _describe_batches, f"doc_id {doc_id}, n_words long, runs {RUNS}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """The runs of :func:`periodic_runs` in figures, to compare corpora or versions of one.

    Returns ``doc_id``, ``n_runs``, the run that repeats most often (``start``, ``length``,
    ``period`` and ``exponent_milli``, a thousand times length by period rounded down; ties
    to the smallest start, then period; NULL without runs), ``runs_sha256``, a checksum of
    the lines ``start,length,period``, and ``collapsed_sha256``, that of the collapsed text.
    """
    strongest = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("exponent"), (-run.start).alias("early"), (-run.period).alias("short"),
        run.start.alias("start"), run.length.alias("length"), run.period.alias("period"))))
    line = lambda run: F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period")))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.withColumn("_run", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_run.start", "_run.length", "_run.period",
        F.expr("1000 * _run.length div _run.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
