"""Vectorised words, word hashes and shingle sets of Arrow text columns.

Texts are handled as one flat byte array per slice, so the cost per byte is a
few array operations and nothing runs per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
BLOCK_BYTES = 1_000_000
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_RANDOM = np.random.default_rng(20240229)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_ORDER = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so each slice holds about ``max_bytes`` of ``column``
    (a longer text is a slice of its own) and at most 60,000 rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        filled, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = filled[start - 1] if start else 0
            stop = int(np.searchsorted(filled, before + max_bytes, "right"))
            stop = min(max(stop, start + 1), start + 60_000)
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and each text's bounds;
    a null text has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the bounds of each text in that list."""
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = ~apart[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    begin, end = bounds[:-1][filled], bounds[1:][filled] - 1
    first[begin], last[end] = inside[begin], inside[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of each span of bytes; with ``lower``, A-Z count as a-z.
    ``starts`` and ``ends`` must ascend."""
    out = np.empty(len(starts), np.uint64)
    codes = _LOWER_CODES if lower else _CODES
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + BLOCK_BYTES, BLOCK_BYTES)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        at, to = starts[i], ends[j - 1]
        up, down = _powers(to - at)
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(codes[data[at:to]] * up[: to - at], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - at] - sums[starts[i:j] - at]) * down[starts[i:j] - at]
    return mixed(out)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and its text's index.
    A text with fewer words gives its whole sequence as one shingle, a text
    without words none."""
    counts = np.diff(bounds)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), kept)
    at = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(kept) - kept, kept)
    left = counts[text]
    total = np.zeros(len(text), np.uint64)
    for k in range(size):
        present = left > k
        total += np.where(present, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)) * _ORDER[k] if len(words) else 0
    return mixed(total + np.minimum(left, size).astype(np.uint64)), text


def distinct_by_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit hashes of each text, and their text's index."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys & np.uint64(2**48 - 1), (keys >> np.uint64(48)).astype(np.int64)


def shingle_sets(column: pa.Array, size: int, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of word shingles as 48-bit hashes: elements ordered by
    text, and the bounds of each text in them."""
    data, bounds = flat_bytes(column)
    starts, ends, word_bounds = word_spans(data, bounds, separators)
    hashes, text = shingle_hashes(span_hashes(data, starts, ends), word_bounds, size)
    elements, text = distinct_by_text(hashes, text)
    return elements, np.searchsorted(text, np.arange(len(column) + 1))
