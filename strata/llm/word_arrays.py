"""Words of Arrow text columns as codes into a dictionary of distinct words.

What depends on a word alone is then computed once per distinct word, and runs
of words are handled as integer arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strata.llm.words import flat_bytes, word_spans

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class WordCodes:
    """``codes`` of all words in text order, the texts they belong to, and the
    dictionary (binary) they point into."""

    codes: np.ndarray
    texts: np.ndarray
    dictionary: pa.Array


def byte_ranges(*ranges: tuple[int, int]) -> bytes:
    """All byte values within the given ranges, both ends included."""
    return bytes(b for low, high in ranges for b in range(low, high + 1))


def lower_case_words(column: pa.Array, separators: bytes) -> WordCodes:
    """Words between ``separators`` once A-Z are a-z; a null text has none."""
    data, bounds = flat_bytes(column)
    data = _LOWER[data]
    starts, ends, word_bounds = word_spans(data, bounds, separators)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    letters = data[~apart[data]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    texts = np.repeat(np.arange(len(column)), np.diff(word_bounds))
    return WordCodes(encoded.indices.to_numpy(), texts, encoded.dictionary)
