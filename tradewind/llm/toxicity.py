"""Toxicity scores from a bidirectional gated recurrent network.

A word's input joins an embedding of the word with the mean embedding of its
character n-grams, so inflected and unseen forms are read too. A text is read in
overlapping windows of ``WINDOW`` words, every ``STRIDE`` words, to its end. Two
gated recurrent units read each window in both directions, attention pools their
states, and the highest window decides the text's score.

The network is trained with numpy on at most ``TRAIN_DOCUMENTS`` labelled texts
of each class, drawn by hash. Its weights have a fixed bound and go to the tasks
that score, where texts pass in slices and windows in blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.shingles import mix, text_slices, word_hashes

WINDOW, STRIDE = 32, 24
TRAIN_DOCUMENTS = 1000
ROUNDS, STEPS, BATCH = 6, 30, 256
INPUTS, STATES = 12, 8
WORDS, GRAMS = 1 << 15, 1 << 15

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Words:
    """The words of a slice of texts: runs of letters, each distinct one described once."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        letters = _LETTERS[data]
        hashes, self.bounds = word_hashes(letters, offsets)
        inside = letters != 32
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = inside[offsets[:-1][offsets[:-1] < len(data)]]
        start = np.flatnonzero(begins)
        distinct, first, self.at = np.unique(hashes, return_index=True, return_inverse=True)
        self.hashes = distinct
        stops = np.append(np.flatnonzero(~inside), len(data))
        end = np.minimum(stops[np.searchsorted(stops, start[first])], offsets[np.searchsorted(offsets, start[first], side="right")]) if len(first) else start
        lengths = (end - start[first] if len(first) else np.zeros(0, np.int64)) + 1
        self.gram_bounds = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(self.gram_bounds[-1]) - np.repeat(self.gram_bounds[:-1], lengths)
        base = np.repeat(start[first], lengths) if len(first) else place
        limit = np.repeat(lengths, lengths) - 1
        padded = np.append(letters, np.zeros(4, np.uint8)).astype(np.uint64)
        code = np.where(place == 0, 1, 0).astype(np.uint64)
        for k in range(4):
            code = code * np.uint64(257) + np.where(place + k < limit, padded[np.minimum(base + place + k, len(letters))], 0)
        self.gram = (mix(code) >> np.uint64(49)).astype(np.int64)

    def subset(self, chosen: np.ndarray) -> Words:
        """The description of some distinct words only, without texts."""
        part = object.__new__(Words)
        counts = np.diff(self.gram_bounds)[chosen]
        part.hashes, part.gram_bounds = self.hashes[chosen], np.concatenate([[0], np.cumsum(counts)])
        shift = np.repeat(self.gram_bounds[chosen] - part.gram_bounds[:-1], counts)
        part.gram = self.gram[np.arange(len(shift)) + shift]
        return part

    def gram_mean(self, table: np.ndarray) -> np.ndarray:
        """Mean of a table's rows over the n-grams of each distinct word."""
        if not len(self.hashes):
            return np.zeros((0, table.shape[1]), table.dtype)
        return np.add.reduceat(table[self.gram], self.gram_bounds[:-1]) / np.diff(self.gram_bounds)[:, None]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word numbers of all windows, -1 past a text's end, and the text of each window."""
        counts = np.diff(self.bounds)
        n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(counts)), n)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        place = (self.bounds[text] + turn * STRIDE)[:, None] + np.arange(WINDOW)
        inside = place < self.bounds[text + 1][:, None]
        found = np.append(self.at, -1)
        return np.where(inside, found[np.minimum(place, len(self.at))], -1), text


class RecurrentScorer:
    """The network: embeddings, a gated recurrent unit each way, attention and an output."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3 / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)
        self.vocabulary = np.zeros(0, np.uint64)
        self.p = {"word": np.zeros((1, INPUTS), np.float32), "gram": np.zeros((GRAMS, INPUTS), np.float32),
                  "in": draw(2 * INPUTS, 6 * STATES) * 3, "in_bias": np.zeros(6 * STATES, np.float32),
                  "state": np.stack([draw(STATES, 3 * STATES), draw(STATES, 3 * STATES)]) * 3,
                  "attend": draw(2 * STATES), "out": draw(2 * STATES), "out_bias": np.zeros(1, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the word table for each word; words not learned share the last one."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def inputs(self, words: Words) -> np.ndarray:
        """Word and character inputs of each distinct word, and a last row of zeros."""
        x = np.concatenate([self.p["word"][self.known(words.hashes)], words.gram_mean(self.p["gram"])], axis=1)
        return np.vstack([x, np.zeros((1, 2 * INPUTS), np.float32)]).astype(np.float32)

    def forward(self, gates: np.ndarray, at: np.ndarray, keep: bool = False):
        """Window scores before the logistic function; with ``keep``, what the gradient needs too.

        Arrays hold one row per state and one column per window.
        """
        h, n = STATES, len(at)
        mask = np.ascontiguousarray((at >= 0).T, dtype=np.float32)
        states = np.zeros((WINDOW, 2 * h, n), np.float32)
        trace = []
        for way in (0, 1):
            own = np.ascontiguousarray(gates[:, way * 3 * h:(way + 1) * 3 * h])
            u = np.ascontiguousarray(self.p["state"][way].T)
            state = np.zeros((h, n), np.float32)
            for t in (range(WINDOW) if way == 0 else range(WINDOW - 1, -1, -1)):
                x, s = np.ascontiguousarray(own[at[:, t]].T), u @ state
                rz = 0.5 + 0.5 * np.tanh(0.5 * (x[:2 * h] + s[:2 * h]))
                r, z = rz[:h], rz[h:]
                new = np.tanh(x[2 * h:] + r * s[2 * h:])
                before, state = state, (new + z * (state - new)) * mask[t]
                states[t, way * h:(way + 1) * h] = state
                if keep:
                    trace.append((way, t, before, r, z, new, s[2 * h:]))
        attention = np.where(mask > 0, np.einsum("h,thn->tn", self.p["attend"], states), -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,thn->hn", attention, states)
        scores = self.p["out"] @ pooled + self.p["out_bias"]
        return (scores, states, attention, pooled, trace, mask) if keep else scores

    def window_scores(self, words: Words, at: np.ndarray) -> np.ndarray:
        """Scores of many windows, a block at a time."""
        gates = self.inputs(words) @ self.p["in"] + self.p["in_bias"]
        return np.concatenate([self.forward(gates, at[k:k + 2048]) for k in range(0, len(at), 2048)])

    def gradient(self, words: Words, at: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted logistic loss over windows."""
        h, p, n = STATES, self.p, len(at)
        x = self.inputs(words)
        scores, states, attention, pooled, trace, mask = self.forward(x @ p["in"] + p["in_bias"], at, keep=True)
        error = ((_sigmoid(scores) - labels) * weights).astype(np.float32)
        g = {"out": pooled @ error, "out_bias": error.sum(keepdims=True), "state": np.zeros_like(p["state"])}
        to_pooled = p["out"][:, None] * error
        to_attention = np.einsum("thn,hn->tn", states, to_pooled)
        to_attention = attention * (to_attention - (attention * to_attention).sum(axis=0))
        g["attend"] = np.einsum("tn,thn->h", to_attention, states)
        to_states = attention[:, None] * to_pooled + to_attention[:, None] * p["attend"][:, None]
        to_words = np.zeros((WINDOW, n, 6 * h), np.float32)
        later = {0: 0.0, 1: 0.0}
        for way, t, before, r, z, new, s in reversed(trace):
            back = (to_states[t, way * h:(way + 1) * h] + later[way]) * mask[t]
            to_new = back * (1 - z) * (1 - new * new)
            to_z = back * (before - new) * z * (1 - z)
            to_r = to_new * s * r * (1 - r)
            to_s = np.concatenate([to_r, to_z, to_new * r])
            later[way] = back * z + p["state"][way] @ to_s
            g["state"][way] += before @ to_s.T
            to_words[t, :, way * 3 * h:(way + 1) * 3 * h] = np.concatenate([to_r, to_z, to_new]).T
        to_gates = _summed(at.T.reshape(-1) % len(x), to_words.reshape(-1, 6 * h), len(x))
        to_gates[-1] = 0
        g["in"], g["in_bias"] = x.T @ to_gates, to_gates.sum(axis=0)
        to_x = to_gates[:-1] @ p["in"].T
        g["word"] = _summed(self.known(words.hashes), to_x[:, :INPUTS], len(p["word"]))
        g["word"][-1] = 0
        counts = np.diff(words.gram_bounds)
        g["gram"] = _summed(words.gram, np.repeat(to_x[:, INPUTS:] / counts[:, None], counts, axis=0), GRAMS)
        return g

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic: that of its highest window."""
        out = []
        for first, end, data, offsets in text_slices(texts):
            words = Words(data, offsets)
            at, text = words.windows()
            scores = self.window_scores(words, at)
            best = np.full(end - first, -np.inf)
            np.maximum.at(best, text, scores)
            out.append(_sigmoid(best * self.scale + self.shift))
        return np.concatenate(out) if out else np.zeros(0)


def _summed(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum rows by the place that each belongs to."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    order = np.argsort(places, kind="stable")
    own = places[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
    if len(first):
        out[own[first]] = np.add.reduceat(rows[order], first)
    return out


def _lean(items: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """How much more often each item occurs in toxic texts: smoothed log odds."""
    toxic, clean = (np.bincount(items[labels == k], minlength=size) for k in (1, 0))
    odds = np.log((toxic + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / (clean.sum() + 1))
    return np.where(toxic + clean > 1, odds, 0).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, class_sizes: tuple[int, int] | None = None,
          seed: int = 5) -> RecurrentScorer:
    """Fit the network to texts and their 0 or 1 labels.

    Labels are per text, so a toxic text teaches with its most suspicious window,
    as the network sees it at the time, and a clean one with its worst and others.
    Every fourth text is kept back to turn scores into probabilities, weighted by
    ``class_sizes``, the clean and toxic texts that the sample stands for.
    """
    net = RecurrentScorer(seed)
    if not len(toxic) or toxic.min() == toxic.max():
        net.scale, net.shift = 0.0, 4.0 if toxic.any() else -4.0
        return net
    rng = np.random.default_rng(seed)
    coded = [t.encode() for t in texts]
    words = Words(np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0] + [len(t) for t in coded]))
    kept_back = np.arange(len(texts)) % 4 == 3
    _start_from_odds(net, words, toxic, ~kept_back)
    at, text = words.windows()
    x = net.inputs(words)
    scores = np.where(at >= 0, (x[:, 0] + x[:, INPUTS])[at], -9).max(axis=1)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    for turn in range(ROUNDS):
        order = np.lexsort((-scores, text))
        order = order[~kept_back[text[order]]]
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        bad, worst = order[(rank == 0) & (toxic[text[order]] == 1)], order[(rank == 0) & (toxic[text[order]] == 0)]
        clean = order[toxic[text[order]] == 0]
        for step in range(turn * STEPS + 1, (turn + 1) * STEPS + 1):
            batch = np.concatenate([rng.choice(bad, BATCH // 2), rng.choice(worst, BATCH // 4), rng.choice(clean, BATCH // 4)])
            used, places = np.unique(at[batch], return_inverse=True)
            places = places.reshape(len(batch), WINDOW) - int(used[0] < 0)
            labels = toxic[text[batch]].astype(np.float32)
            grads = net.gradient(words.subset(used[used >= 0]), places, labels, np.full(len(batch), 1 / len(batch)))
            for k, g in grads.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                rate = 0.002 if k in ("word", "gram") else 0.01
                net.p[k] -= (rate * first / (1 - 0.9 ** step)
                             / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        scores = net.window_scores(words, at)
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, text, scores)
    shares = np.array(class_sizes or np.bincount(toxic), dtype=float) / np.bincount(toxic)
    if len(set(toxic[kept_back])) < 2:
        kept_back[:] = True
    net.scale, net.shift = _calibrated(best[kept_back], toxic[kept_back], shares[toxic[kept_back]])
    return net


def _start_from_odds(net: RecurrentScorer, words: Words, toxic: np.ndarray, taught: np.ndarray) -> None:
    """Set the first input of words and n-grams to how much they lean to toxic texts."""
    text = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
    pairs = np.unique(text[taught[text]] * len(words.hashes) + words.at[taught[text]])
    label, word = toxic[pairs // len(words.hashes)], pairs % len(words.hashes)
    common = np.flatnonzero(np.bincount(word, minlength=len(words.hashes)) > 1)
    lean = _lean(word, label, len(words.hashes))
    common = np.sort(common[np.argsort(-np.abs(lean[common]), kind="stable")[:WORDS]])
    net.vocabulary = words.hashes[common]
    net.p["word"] = np.zeros((len(common) + 1, INPUTS), np.float32)
    net.p["word"][:-1, 0] = lean[common] / 3
    every = words.subset(word)
    net.p["gram"][:, 0] = _lean(every.gram, np.repeat(label, np.diff(every.gram_bounds)), GRAMS) / 3


def _calibrated(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make text scores probabilities: a penalised, weighted logistic fit."""
    center, spread = scores.mean(), scores.std() + 1e-6
    x = np.stack([(scores - center) / spread, np.ones(len(scores))])
    w, weights = np.array([1.0, 0.0]), weights * len(weights) / weights.sum()
    for _ in range(50):
        p = _sigmoid(w @ x)
        hessian = (x * (weights * p * (1 - p))) @ x.T + 0.02 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x @ (weights * (p - labels)) + 0.02 * w), -2, 2)
    scale = max(w[0], 1e-3) / spread
    return float(scale), float(w[1] - scale * center)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> RecurrentScorer:
    """Train on labelled documents: at most TRAIN_DOCUMENTS of each class, drawn by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or
    1). The draw is made from ids alone, so only drawn texts leave their tasks. Training is
    one task on an executor, and the driver receives nothing but the trained network.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not sizes:
        return train([], np.zeros(0, np.int64))
    texts = docs.where("text is not null").select("doc_id", "text")
    draws = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
             for kind in sorted(sizes)]
    drawn = [texts.join(F.broadcast(draw), "doc_id").dropDuplicates(["doc_id"]) for draw in draws]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["toxic"], row["doc_id"], row["text"]) for batch in batches for row in batch.to_pylist())
        net = train([text for _, _, text in rows], np.array([kind for kind, _, _ in rows], dtype=np.int64),
                    (sizes.get(0, 0), sizes.get(1, 0)))
        yield pa.RecordBatch.from_pydict({"net": [pickle.dumps(net)]})

    made = reduce(DataFrame.union, drawn).repartition(1).mapInArrow(fit, "net binary").first()
    return pickle.loads(made.net) if made else train([], np.zeros(0, np.int64))


def score_toxicity(docs: DataFrame, net: RecurrentScorer) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) by the whole ``text`` of each row.

    NULL and empty texts are read as one empty window, and so all score alike.
    """
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array(net.score(part))

    score = F.arrow_udf(run, "double")(F.col("text"))
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
