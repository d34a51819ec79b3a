"""Benchmark items inside training documents, found by containment search.

A short item inside a long document hardly changes the document's MinHash, so
items are partitioned by size and documents are sketched in windows of about
an item's size: blocks of half the partition's largest size, three at a time,
so every place an item can lie in is inside a window.  Windows sharing a
minimum with an item make the document a candidate, and the containment of
the item's shingles in the whole document is then counted exactly.

Items too short for a shingle have no sketch.  Their whole word sequence is
looked up among all sequences of its length in a document.

Items are searched for in blocks of a stated size.  Each block is sent to the
tasks, and given up before the next one; documents are only scanned, never
shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.words import WHITE_SPACE, distinct_by_text, flat_bytes, mixed, shingle_hashes, span_hashes, text_slices, word_spans

#: Hash functions of a sketch.  An item of which 80 % lie in a window agrees
#: with it in each with a chance of 0.34 or more, so one in a million is missed.
FUNCTIONS = 32
#: Items searched for in one pass over the documents, and their text's bytes.
ITEMS_PER_PASS = 20_000
BYTES_PER_PASS = 32_000_000
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_FACTORS = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_FOUND = "doc_id bigint, item_id bigint, item_shingles bigint, found_shingles bigint"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and each text's bounds in them."""
    data, bounds = flat_bytes(pc.utf8_lower(column))
    starts, ends, words = word_spans(data, bounds, _SEPARATORS)
    return span_hashes(data, starts, ends), words


def _shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order and their text; shorter texts have none."""
    hashes, text = shingle_hashes(words, bounds, size)
    long_enough = np.diff(bounds)[text] >= size
    return hashes[long_enough], text[long_enough]


def _matches(values: np.ndarray, texts: np.ndarray, keys: np.ndarray, items: np.ndarray) -> np.ndarray:
    """(text, item) wherever a text's value equals an item's key; keys are sorted."""
    lo = np.searchsorted(keys, values)
    hit = np.flatnonzero(keys[np.minimum(lo, len(keys) - 1)] == values)
    count = np.searchsorted(keys, values[hit], "right") - lo[hit]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.stack([np.repeat(texts[hit], count), items[np.repeat(lo[hit], count) + nth]], axis=1)


class Items:
    """Shingle sets of one pass's items, with their minima by size partition."""

    def __init__(self, ids: pa.Array, texts: pa.Array, size: int):
        words, bounds = _words(texts)
        hashes, text = _shingles(words, bounds, size)
        self.elements, owner = distinct_by_text(hashes, text)
        self.ids, self.bounds = ids.to_numpy(), np.searchsorted(owner, np.arange(len(ids) + 1))
        sizes = np.diff(self.bounds)
        grades = np.ceil(2 * np.log2(np.maximum(sizes, 1))).astype(int)
        #: Per partition: block length, and per function the sorted minima and their items.
        self.partitions = []
        for grade in np.unique(grades[sizes > 0]):
            members = np.flatnonzero((grades == grade) & (sizes > 0))
            least = np.stack([(np.multiply.outer(_FACTORS, self.elements[a:b])).min(axis=1) for a, b in zip(self.bounds[members], self.bounds[members + 1])], axis=1)
            order = np.argsort(least, axis=1)
            tables = [(row[by], members[by]) for row, by in zip(least, order)]
            self.partitions.append((max(1, int(np.ceil(2 ** (grade / 2) / 2))), tables))
        #: Per number of words below ``size``: the sorted hashes of whole items, and the items.
        self.short = []
        lengths, (whole, item) = np.diff(bounds), shingle_hashes(words, bounds, size)
        for length in np.unique(lengths[(lengths > 0) & (lengths < size)]):
            members = lengths[item] == length
            order = np.argsort(whole[members])
            self.short.append((int(length), whole[members][order], item[members][order]))

    def candidates(self, elements: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs in which a window shares a minimum."""
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        place = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
        cuts = [np.flatnonzero(place % block == 0) for block, _ in self.partitions]
        found = []
        for k, factor in enumerate(_FACTORS):
            values = elements * factor
            for at, (_, tables) in zip(cuts, self.partitions):
                least, owner = np.minimum.reduceat(values, at), text[at]
                window = least.copy()
                for step in (1, 2):
                    same = owner[step:] == owner[:-step]
                    window[:-step][same] = np.minimum(window[:-step], least[step:])[same]
                found.append(_matches(window, owner, *tables[k]))
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)

    def short_found(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs of short items that a text holds."""
        found = [_matches(*_shingles(words, bounds, length), hashes, items) for length, hashes, items in self.short]
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)


def _found(batches: Iterable[pa.RecordBatch], items: Items, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words, word_bounds = _words(batch.column("text"))
        hashes, text = _shingles(words, word_bounds, size)
        ids = batch.column("doc_id")
        rows = [(ids[int(doc)].as_py(), int(items.ids[item]), 1, 1) for doc, item in items.short_found(words, word_bounds)]
        if len(hashes) and items.partitions:
            pairs = items.candidates(hashes >> np.uint64(16), text)
            elements, owner = distinct_by_text(hashes, text)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            for doc, item in pairs:
                own, wanted = elements[bounds[doc] : bounds[doc + 1]], items.elements[items.bounds[item] : items.bounds[item + 1]]
                shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
                if 100 * shared >= percent * len(wanted):
                    rows.append((ids[int(doc)].as_py(), int(items.ids[item]), len(wanted), shared))
        columns = list(zip(*rows)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "item_shingles", "found_shingles"]
        )


def contained_items(documents: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Documents holding at least ``percent`` of an item's word shingles.

    Words are lower-cased runs without white space and ASCII punctuation.  An
    item with fewer than ``shingle_words`` words counts as one shingle, found
    where all its words follow one another.  Null texts and texts without words
    match nothing; items without an id are left out, repeated item rows count
    once.  Reads doc_id and text of ``documents``, item_id and text of
    ``items``; other columns may have any name.  Returns a row per document and
    item: doc_id, item_id, item_shingles and found_shingles.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    found = documents.sparkSession.createDataFrame([], _FOUND)
    for block in _passes(items):
        prepared = documents.sparkSession.sparkContext.broadcast(Items(block.column("item_id"), block.column("text"), shingle_words))
        matches = documents.mapInArrow(lambda batches, b=prepared: _found(batches, b.value, shingle_words, percent), _FOUND)
        found = found.unionByName(staged(matches, "decontamination"))
        prepared.destroy()
    return found


def _passes(items: DataFrame) -> Iterator[pa.RecordBatch]:
    """The items in blocks of bounded size, fetched a block at a time."""
    ids, texts, held = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text)
        if len(ids) >= ITEMS_PER_PASS or held >= BYTES_PER_PASS:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], names=["item_id", "text"])
            ids, texts, held = [], [], 0
    if ids:
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], names=["item_id", "text"])
