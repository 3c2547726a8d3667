"""Words and word shingles of whole texts, hashed with numpy.

A word is a run of bytes other than ASCII white space, compared with A-Z
lower-cased. A text's shingles are its runs of ``width`` words; a text with
fewer words has one shingle, its whole word sequence, and a text without words
has none. Words and shingles are identified by 64-bit hashes.

Texts are scanned in slices of about a megabyte, so memory stays bounded
however many rows an Arrow batch holds; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into slices ``(first row, end row, bytes, text offsets)``; NULL is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits (the splitmix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if n <= len(_powers[base]):
        return _powers[base][:n]
    steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
    steps[0] = 1
    made = np.cumprod(steps, dtype=np.uint64)
    if len(made) == SLICE_BYTES:
        _powers[base] = made
    return made[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and where each text's words begin and end."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data))[start])
    return hashes, np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, repeated ones too, and where each text's shingles begin and end."""
    n_words = np.diff(bounds)
    n_shingles = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    limits = np.concatenate([[0], np.cumsum(n_shingles)])
    text = np.repeat(np.arange(len(n_words)), n_shingles)
    at = np.arange(limits[-1]) - limits[text] + bounds[text]
    total = np.zeros(len(at), dtype=np.uint64)
    end, padded = bounds[text + 1], np.append(words, np.zeros(width, np.uint64))
    short = bool((n_words < width).any())
    for k in range(width):
        part = padded[at + k] * np.uint64((_BASE * (2 * k + 3)) % (1 << 64) | 1)
        total += np.where(at + k < end, part, np.uint64(k + 1)) if short else part
    return mix(total), limits


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column, in row order."""
    for _, _, data, offsets in text_slices(column):
        hashes, limits = shingle_hashes(*word_hashes(data, offsets), width)
        for first, end in zip(limits[:-1].tolist(), limits[1:].tolist()):
            own = np.sort(hashes[first:end])
            if len(own) > 1:
                own = own[np.append(True, own[1:] != own[:-1])]
            yield own
