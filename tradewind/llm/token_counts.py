"""Token counts under a unigram tokenizer, by dynamic programming over a trie.

A text's tokens are those of its words, each with its word-start mark. The distinct
words of many texts go into one trie of byte prefixes. The likeliest segmentation of
a prefix extends those of shorter prefixes by one piece, so it is found once per trie
node, whatever the number of words below it; a word's last node holds its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tradewind.llm.shingles import mix, text_slices

SLICE = 8 << 20
MARK = 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def unigram_pieces(model_file: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model with a log probability each.

    Models with merge ranks in place of probabilities are read by Zipf's law, the
    piece of rank r having a share of 1 / r. Single bytes stand in where no piece
    fits, at a share below that of every piece.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    ranked = all(score == round(score) for _, score in pieces)
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    scores = {}
    for rank, (piece, score) in enumerate(pieces, 1):
        scores[piece.replace("▁", chr(MARK)).encode()] = -math.log(rank) - total if ranked else score
    least = min(scores.values()) - 10
    return {bytes([b]): least for b in range(256)} | scores


class PieceTrie:
    """Counts tokens of words under the likeliest segmentation into pieces."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.longest = max(map(len, scores))
        powers = [pow(_BASE, k, 1 << 64) for k in range(self.longest)]
        hashes = np.array([sum((b + 1) * p for b, p in zip(piece, powers)) % (1 << 64) for piece in scores], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(scores.values()))[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[(mix(hashes) >> np.uint64(42)).astype(np.int64)] = True

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each word; words are non-empty runs of ``data`` between ``bounds``."""
        n = len(data)
        powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64)
                           for b in (_BASE, _INVERSE))
        sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], dtype=np.uint64))
        depth = np.arange(n) - np.repeat(bounds[:-1], np.diff(bounds)) + 1
        place = np.arange(n)
        prefix = (sums[1:] - sums[place - depth + 1]) * inverse[place - depth + 1]
        _, first, node = np.unique(mix(prefix) + depth.astype(np.uint64), return_index=True, return_inverse=True)
        ends, sources, gains = [], [], []
        for length in range(1, self.longest + 1):
            own = np.flatnonzero(depth[first] >= length)
            at = first[own]
            hashes = (sums[at + 1] - sums[at + 1 - length]) * inverse[at + 1 - length]
            maybe = np.flatnonzero(self.seen[(mix(hashes) >> np.uint64(42)).astype(np.int64)])
            piece = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            hit = self.hashes[piece] == hashes[maybe]
            own, at = own[maybe[hit]], at[maybe[hit]]
            ends.append(own)
            sources.append(np.where(depth[first[own]] == length, len(first), node[at - length]))
            gains.append(self.scores[piece[hit]])
        end, source, gain = map(np.concatenate, (ends, sources, gains))
        order = np.lexsort((end, depth[first[end]]))
        end, source, gain = end[order], source[order], gain[order]
        levels = np.searchsorted(depth[first[end]], np.arange(1, depth.max(initial=0) + 2))
        best, tokens = np.zeros(len(first) + 1), np.zeros(len(first) + 1, dtype=np.int64)
        for a, b in zip(levels[:-1], levels[1:]):
            own, scores = end[a:b], best[source[a:b]] + gain[a:b]
            start = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            top = np.maximum.reduceat(scores, start)
            count = np.where(scores == np.repeat(top, np.diff(np.append(start, b - a))), tokens[source[a:b]] + 1, n + 1)
            best[own[start]], tokens[own[start]] = top, np.minimum.reduceat(count, start)
        return tokens[node[bounds[1:] - 1]]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and where each text's words begin and end."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def count_text_tokens(trie: PieceTrie, texts: pa.Array) -> np.ndarray:
    """Tokens of each whole text of a column."""
    out = [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_slices(texts, SLICE):
        start, end, bounds = _words(data, offsets)
        if not len(start):
            out.append(np.zeros(len(offsets) - 1, np.int64))
            continue
        powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(data), b, np.uint64)), dtype=np.uint64)
                           for b in (_BASE, _INVERSE))
        sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64))
        hashes = mix((sums[end] - sums[start]) * inverse[start])
        _, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        lengths = end[first] - start[first] + 1
        limits = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(limits[-1]) - np.repeat(limits[:-1], lengths)
        marked = np.where(place == 0, MARK, data[np.repeat(start[first], lengths) + np.maximum(place - 1, 0)])
        counts = trie.count(marked.astype(np.uint8), limits)[at]
        sums_so_far = np.append(0, np.cumsum(counts))
        out.append(np.diff(sums_so_far[bounds]))
    return np.concatenate(out)


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the tokens of each row's whole ``text``; 0 for NULL, empty and blank texts."""
    scores = unigram_pieces(model_file)

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PieceTrie(scores)
        for part in parts:
            yield pa.array(count_text_tokens(trie, part))

    return docs.select(*[c for c in docs.columns if c != "n_tokens"],
                       F.arrow_udf(run, "long")(F.col("text")).alias("n_tokens"))
