"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, every ASCII character that is no letter becomes a blank,
and all runs of three and of four UTF-8 bytes are hashed to ``BUCKETS`` features.
Tasks count features per language; the sums become one matrix of log
probabilities, whose size depends on the languages and buckets alone. It is sent
to the scoring tasks, which look up only the features that a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.shingles import text_slices

BUCKETS = 1 << 16
SMOOTHING = 0.5
UNDETERMINED = "und"

_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the feature of every n-gram, and where each text's begin and end."""
    codes = _LETTER[data]
    gram = np.zeros(0, np.uint32)
    for length in (3, 4):
        if len(codes) < length:
            continue
        gram = codes[:len(codes) - length + 1].copy()
        for k in range(1, length):
            gram |= codes[k:len(codes) - length + 1 + k] << np.uint32(8 * k)
        inside = np.ones(len(gram), dtype=bool)
        for k in range(1, length):
            cut = offsets[1:-1] - k
            inside[cut[(cut >= 0) & (cut < len(gram))]] = False
        places = np.flatnonzero(inside)
        hashed = ((gram[places] ^ (gram[places] >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        yield hashed.astype(np.int64), np.searchsorted(places, offsets)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for first, end, data, offsets in text_slices(pc.utf8_lower(batch.column(0))):
            own, codes = np.unique(np.array(langs[first:end]), return_inverse=True)
            counts = np.zeros(len(own) * BUCKETS, dtype=np.int64)
            for features, bounds in _features(data, offsets):
                counts += np.bincount(features + np.repeat(codes, np.diff(bounds)) * BUCKETS, minlength=len(counts))
            for at, lang in enumerate(own.tolist()):
                totals[lang] = totals.get(lang, 0) + counts[at * BUCKETS:(at + 1) * BUCKETS]
                documents[lang] = documents.get(lang, 0) + int((codes == at).sum())
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1).astype(np.int32)),
             pa.array(np.append(counts[used], documents[lang]))], ["lang", "feature", "n"])


class LanguageModel:
    """Languages, their log prior and a log probability for each feature."""

    def __init__(self, langs: list[str], documents: np.ndarray, counts: np.ndarray) -> None:
        self.langs = langs
        self.prior = np.log(documents / documents.sum())
        smooth = counts + SMOOTHING
        self.weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text of a column."""
        out = []
        for first, end, data, offsets in text_slices(pc.utf8_lower(texts)):
            sums = np.repeat(self.prior[None, :], end - first, axis=0)
            for features, bounds in _features(data, offsets):
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    for k, weights in enumerate(self.weights):
                        sums[filled, k] += np.add.reduceat(weights[features], bounds[filled], dtype=np.float64)
            sums = np.exp(sums - sums.max(axis=1, keepdims=True))
            out.append(sums / sums.sum(axis=1, keepdims=True))
        return np.concatenate(out) if out else np.zeros((0, len(self.langs)))


def fit_languages(docs: DataFrame) -> LanguageModel | None:
    """Learn from every row with a text and a language (``text``, ``lang``); None without any."""
    rows = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counts = rows.mapInArrow(_count_batches, "lang string, feature int, n long").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    langs = sorted(counts["lang"].unique())
    at = {lang: k for k, lang in enumerate(langs)}
    matrix = np.zeros((len(langs), BUCKETS + 1))
    matrix[counts["lang"].map(at), counts["feature"]] = counts["n"]
    return LanguageModel(langs, matrix[:, -1], matrix[:, :-1])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, to every row by its whole ``text``.

    Columns of these two names are replaced; all others stay.

    A text that is NULL or has no letter gets ``und`` with score 0, as does every
    text when nothing was learned. Of equally likely languages the first in
    alphabetical order is taken.
    """
    kind = "struct<lang_pred:string,score:double>"

    def predict(texts: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if model is None:
            known = np.zeros(len(texts), dtype=bool)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        else:
            likely = model.posteriors(texts)
            best, score = likely.argmax(axis=1), likely.max(axis=1)
        names = np.array((model.langs if model else []) + [UNDETERMINED], dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(np.where(known, score, 0.0))],
            ["lang_pred", "score"])

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield predict(part)

    found = F.arrow_udf(run, kind)(F.col("text"))
    return docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")], F.inline(F.array(found)))
