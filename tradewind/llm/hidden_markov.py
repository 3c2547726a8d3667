"""Language-model scores from a hidden Markov model of words.

The model's states emit words. Baum-Welch learns them from all training texts:
tasks compute expected counts over their texts, and Spark adds them up. The
scaled forward recursion then gives each text's exact probability.

States have own probabilities for the ``SYMBOLS`` most frequent words and for
classes of all other words, told by their last two bytes. Within a class a word's
probability comes from its count in the corpus and does not depend on the state,
so any number of distinct words can be scored: the counts of the ``NEAR_WORDS``
most frequent words go to the tasks, the others are joined. Words are identified
by 64-bit hashes.

Texts are read twice, to count words and to store each text as the numbers of what
the states emit, two bytes a token. Every training step and the scores read those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.shingles import text_slices, word_hashes
from tradewind.session import new_work_dir

STATES = 8
SYMBOLS = 1 << 15
NEAR_WORDS = 1 << 18
CLASSES = 1 << 10
ITERATIONS = 4
SEGMENT = 256
COUNTED_BYTES, TAUGHT_BYTES, SCORED_BYTES = 4 << 20, 1 << 20, 8 << 20
END = np.uint64(0x5BD1E995C0FFEE11)
ENCODED = ("row long, doc_id long, held_out boolean, n_tokens long, near_known long, near_log double, "
           "class_log double, emitted binary, rest array<long>")


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, the end token of each text included, and where texts begin and end."""
    hashes, bounds = word_hashes(data, offsets)
    classes = ((hashes * np.uint64(0)) if not len(hashes) else _endings(data, offsets)).astype(np.int32)
    hashes = np.insert(hashes, bounds[1:], END)
    classes = np.insert(classes, bounds[1:], 0)
    return hashes, classes, bounds + np.arange(len(bounds))


def _endings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of each word by its last two bytes, A-Z as a-z."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    last = ~space
    last[:-1] &= space[1:]
    edges = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    last[edges] = ~space[edges]
    at = np.flatnonzero(last)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    return (lower[at] * 31 + lower[np.maximum(at - 1, 0)] * 7) % CLASSES


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0

    def merged() -> tuple[np.ndarray, ...]:
        words, counts, classes = (np.concatenate(x) for x in zip(*parts))
        distinct, first, at = np.unique(words, return_index=True, return_inverse=True)
        return distinct, np.bincount(at, counts).astype(np.int64), classes[first]

    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), COUNTED_BYTES):
            hashes, classes, _ = _tokens(data, offsets)
            distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            parts.append((distinct, counts, classes[first]))
            size += len(distinct)
            if size > 4_000_000:
                parts = [merged()]
                size = len(parts[0][0])
                if size > 2_000_000:
                    yield _counted(*parts.pop())
                    size = 0
    if parts:
        yield _counted(*merged())


def _counted(words: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts), pa.array(classes)],
                                      ["word", "n", "class"])


class Vocabulary:
    """Counts of the most frequent words, found by hash, and totals of all words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, n_tokens: int, n_words: int,
                 class_tokens: np.ndarray, class_words: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.n_tokens, self.n_words = n_tokens, n_words
        frequent = np.sort(np.lexsort((self.words, -self.counts))[:SYMBOLS])
        self.symbol = np.full(len(words), -1, dtype=np.int32)
        self.symbol[frequent] = np.arange(len(frequent))
        self.n_frequent = len(frequent)
        self.class_log = np.log10(class_tokens + class_words + 1.0)
        self.unigram = np.concatenate([self.counts[frequent], class_tokens + 0.5]).astype(float)
        self.unigram /= self.unigram.sum()
        self.bits = len(words).bit_length() + 1
        firsts = np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
        self.starts = np.append(np.searchsorted(self.words, firsts), len(words))
        self.longest = int(np.diff(self.starts).max()) if len(words) else 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the most frequent ones, or -1."""
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        first, found = self.starts[slot], np.full(len(hashes), -1, dtype=np.int64)
        padded = np.append(self.words, np.zeros(self.longest + 1, np.uint64))
        for k in range(self.longest):
            hit = (padded[first + k] == hashes) & (first + k < len(self.words))
            found[hit] = first[hit] + k
        return found

    def symbols(self, found: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """What a state emits for each token: a frequent word or a class."""
        own = np.where(found >= 0, self.symbol[found] if len(self.words) else -1, -1)
        return np.where(own >= 0, own, self.n_frequent + classes)


class HiddenMarkov:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def drawn(cls, unigram: np.ndarray, seed: int = 3) -> HiddenMarkov:
        """States that tend to stay and whose emissions vary by chance around the word frequencies."""
        noise = np.exp(np.random.default_rng(seed).standard_normal((len(unigram), STATES)))
        emits = unigram[:, None] * noise
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))

    def log10(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log probability of each text's symbols by the scaled forward recursion; no text is empty."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, left = bounds[:-1][order], np.sort(lengths)
        total = np.zeros(len(order))
        state = np.repeat(self.start[None, :], len(order), axis=0)
        for t in range(int(lengths.max(initial=0))):
            n = len(left) - int(np.searchsorted(left, t, side="right"))
            state = (state[:n] if t == 0 else state[:n] @ self.moves) * self.emits[symbols[begins[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected counts: a row of emissions per symbol, then transitions by state, then starts."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, left = bounds[:-1][order], np.sort(lengths)
        n_symbols = len(self.emits)
        out = np.zeros((n_symbols + STATES + 1, STATES))
        steps, state = [], np.repeat(self.start[None, :], len(order), axis=0)
        for t in range(int(lengths.max(initial=0))):
            n = len(left) - int(np.searchsorted(left, t, side="right"))
            own = symbols[begins[:n] + t]
            state = (state[:n] if t == 0 else state[:n] @ self.moves) * self.emits[own]
            scale = 1 / state.sum(axis=1, keepdims=True)
            state = state * scale
            steps.append((own, state, scale))
        later, weights = np.ones((0, STATES)), []
        for t in range(len(steps) - 1, -1, -1):
            own, state, scale = steps[t]
            after = np.ones_like(state)
            if len(later):
                after[:len(later)] = later @ self.moves.T
                out[n_symbols:-1] += self.moves * (state[:len(later)].T @ later)
            weights.append(state * after)
            later = self.emits[own] * after * scale
        if steps:
            out[-1] = weights[-1].sum(axis=0)
            seen, weight = np.concatenate([s[0] for s in reversed(steps)]), np.concatenate(weights)
            for k in range(STATES):
                out[:n_symbols, k] = np.bincount(seen, weight[:, k], minlength=n_symbols)
        return out

    def updated(self, counts: np.ndarray, unigram: np.ndarray) -> HiddenMarkov:
        """The model that the expected counts of all texts make likeliest, slightly smoothed."""
        emits = counts[:len(unigram)] + unigram[:, None] * 10
        moves, start = counts[len(unigram):-1] + 0.1, counts[-1] + 0.1
        return HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _encode_batches(shared: Broadcast[Vocabulary]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        near_log = np.append(np.log10(vocabulary.counts + 1.0), 0.0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2), COUNTED_BYTES):
                hashes, classes, bounds = _tokens(data, offsets)
                found = vocabulary.find(hashes)
                symbols = vocabulary.symbols(found, classes)
                token_log = near_log[found]
                class_log = np.where(symbols >= vocabulary.n_frequent, token_log - vocabulary.class_log[classes], 0.0)
                sums = lambda values: np.add.reduceat(values, bounds[:-1])
                far = np.flatnonzero(found < 0)
                rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(far, bounds), pa.int32()),
                                                pa.array(hashes[far].view(np.int64)))
                emitted = pa.Array.from_buffers(pa.large_binary(), end - first, [
                    None, pa.py_buffer(bounds * 2), pa.py_buffer(symbols.astype("<u2"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + end - first)), batch.column(0).slice(first, end - first),
                     batch.column(1).slice(first, end - first), pa.array(np.diff(bounds)),
                     pa.array(sums((found >= 0).astype(np.int64))), pa.array(sums(token_log)),
                     pa.array(sums(class_log)), emitted, rest],
                    [c.split()[0] for c in ENCODED.split(", ")])
                row += end - first

    return run


def _expect_batches(model: HiddenMarkov):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.emits) + STATES + 1, STATES))
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), TAUGHT_BYTES):
                bounds = (offsets // 2).tolist()
                cuts = [np.arange(a, b, SEGMENT) for a, b in zip(bounds, bounds[1:])]
                total += model.expected(data.view("<u2"), np.append(np.concatenate(cuts), bounds[-1]))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(total[used, k]) for k in range(STATES)],
                                         ["place"] + [f"s{k}" for k in range(STATES)])

    return run


def _model_log(model: HiddenMarkov):
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            logs = [model.log10(data.view("<u2"), offsets // 2) for _, _, data, offsets in text_slices(part, SCORED_BYTES)]
            yield pa.array(np.concatenate(logs) if logs else np.zeros(0))

    return F.arrow_udf(run, "double")


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of all words, and the most frequent ones as far as NEAR_WORDS go."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = {r[0]: r[1] for r in counts.groupBy(level.alias("level")).count().collect()}
    least, kept = 1 << 20, 0
    for at in sorted(levels, reverse=True):
        if kept + levels[at] > NEAR_WORDS:
            break
        least, kept = at, kept + levels[at]
    near = counts.where(level >= least).select("word", "n", "class").toPandas()
    words, n = near["word"].to_numpy(np.int64).view(np.uint64), near["n"].to_numpy(np.int64)
    sums = np.zeros((CLASSES, 2))
    for r in counts.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sums[r[0]] = r[1], r[2]
    order = np.lexsort((words, -n))[:SYMBOLS]
    totals = sums.sum(axis=0)
    np.subtract.at(sums, near["class"].to_numpy(np.int64)[order], np.stack([n[order], np.ones(len(order))], axis=1))
    return Vocabulary(words, n, int(totals[0]), int(totals[1]), sums[:, 0], sums[:, 1])


def score_texts(spark: SparkSession, docs: DataFrame, held_out: str) -> DataFrame:
    """Log10 probability of each whole text under a hidden Markov model of the texts not held out.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a SQL condition on its
    columns, and rows where it is not true teach the model. Returns per row ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    words and one end per text, so a NULL or empty text has one. ``n_known`` counts
    tokens met in training, ``train_tokens`` all tokens there, and ``base_score`` is
    the log10 probability by single word counts with one added to each.
    """
    folder = new_work_dir(spark, "hidden-markov")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    taught = docs.where("not held_out").select("text")
    taught.mapInArrow(_count_batches, "word long, n long, class int").groupBy("word").agg(
        F.sum("n").alias("n"), F.min("class").alias("class")).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word long, n long, class int").parquet(f"{folder}/counts")
    vocabulary = _vocabulary(counts)
    docs.mapInArrow(_encode_batches(spark.sparkContext.broadcast(vocabulary)), ENCODED).write.parquet(f"{folder}/encoded")
    encoded = spark.read.schema(ENCODED).parquet(f"{folder}/encoded")
    model = HiddenMarkov.drawn(vocabulary.unigram)
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(ITERATIONS if vocabulary.n_tokens else 0):
        expected = encoded.where("not held_out").select("emitted").mapInArrow(
            _expect_batches(model), "place long, " + ", ".join(f"{c} double" for c in columns))
        expected = expected.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        total = np.zeros((len(model.emits) + STATES + 1, STATES))
        total[expected["place"]] = expected[columns]
        model = model.updated(total, vocabulary.unigram)
    rest = encoded.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("far_known"), F.sum(F.log10(F.col("n") + 1)).alias("far_log"))
    base = math.log10(vocabulary.n_tokens + vocabulary.n_words + 1)
    far_log, far_known = F.coalesce("far_log", F.lit(0.0)), F.coalesce("far_known", F.lit(0))
    scored = encoded.withColumn("model_log", _model_log(model)("emitted") + F.col("class_log")).drop("rest", "emitted")
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("near_known") + far_known).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("near_log") + far_log - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model_log") + far_log).alias("score"))
