"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document's set of word shingles is sketched into ``COORDINATES`` bins.  Each
round throws every shingle into one hashed bin with a hashed value, rounds
keep their order in the value, and from round ``COORDINATES`` on whole rounds
go to one bin after the other, so every bin is filled however small the set.
Two sketches agree in a coordinate with the sets' Jaccard similarity.

Sketches are cut into bands; documents sharing a band are candidates, and
candidates of candidates make a cluster.  Equal sets are one candidate, however
often they occur.  A cluster's documents are compared in blocks of bounded size:
pairs whose sketches leave a link possible are checked on their full sets, and
pairs that other links have joined already need no check.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.key_filter import key_filter, may_contain
from strata.llm.staging import staged
from strata.llm.words import mixed, shingle_sets, text_slices

COORDINATES, BAND_ROWS = 128, 4
BANDS = COORDINATES // BAND_ROWS
#: Documents of a cluster in one block; a task compares two blocks.
BLOCK_DOCUMENTS = 2048

_SKETCHED = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
_SETS = "doc_id bigint, sketch binary, shingles binary"


def similarity_sketch(elements: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values per set; an empty set's row is all ones.

    Rounds run over all sets at once and only for those with unfilled bins.
    """
    sizes = np.diff(bounds)
    empty = np.uint64(2**64 - 1)
    bins = np.full((len(sizes), coordinates), empty)
    flat = bins.reshape(-1)
    left = np.flatnonzero(sizes)
    for turn in range(2 * coordinates):
        if not len(left):
            break
        n = sizes[left]
        owner = np.repeat(left, n)
        at = np.arange(n.sum()) + np.repeat(bounds[left] - (np.cumsum(n) - n), n)
        hashed = mixed(elements[at] + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        value = np.uint64(turn << 54) | (hashed >> np.uint64(10))
        slot = turn - coordinates if turn >= coordinates else (hashed & np.uint64(1023)).astype(np.int64) % coordinates
        np.minimum.at(flat, owner * coordinates + slot, value)
        left = left[(bins[left] == empty).any(axis=1)]
    return bins


def _sketches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        elements, bounds = shingle_sets(batch.column("text"), size)
        counts = np.diff(bounds)
        sketch = similarity_sketch(elements, bounds)
        weights = np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        bands = mixed((mixed(sketch) * weights).reshape(len(counts), BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64))
        sums = [np.append(np.uint64(0), np.cumsum(mixed(elements + np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
        keys = np.stack([counts.astype(np.uint64), *(s[bounds[1:]] - s[bounds[:-1]] for s in sums)], axis=1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(counts, pa.int64()),
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterable[pa.RecordBatch], size: int, candidates: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sketch and shingle set, six bytes an element, of every candidate."""
    for batch in batches:
        chosen = batch.filter(pa.array(may_contain(candidates, batch.column("doc_id").to_numpy())))
        for part in text_slices([chosen], "text"):
            elements, bounds = shingle_sets(part.column("text"), size)
            sketches = mixed(similarity_sketch(elements, bounds)).astype(np.uint16)
            packed = np.ascontiguousarray(elements.view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()
            sets = [packed[6 * a : 6 * b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s.tobytes() for s in sketches], pa.binary()), pa.array(sets, pa.binary())],
                names=["doc_id", "sketch", "shingles"],
            )


def _unpacked(shingles: bytes) -> np.ndarray:
    out = np.zeros((len(shingles) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(shingles, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).reshape(-1)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _links(table: pa.Table, percent: int, least: float) -> pa.Table:
    """Links that join a block's documents into groups, no more than needed.

    Each document is compared with the ones before it, the likeliest first; a
    group it has joined is not looked at again.
    """
    table = table.sort_by("doc_id")
    ids, packed = table.column("doc_id").to_numpy(), table.column("shingles").to_pylist()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(ids), -1)
    group, links = np.arange(len(ids)), []
    for i in range(1, len(ids)):
        alike = (sketches[:i] == sketches[i]).mean(axis=1)
        near = np.flatnonzero(alike >= least)
        near, own = near[np.argsort(-alike[near], kind="stable")], _unpacked(packed[i])
        while len(near):
            j = near[0]
            if _similar(own, _unpacked(packed[j]), percent):
                links.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
                near = near[group[near] != group[j]]
            else:
                near = near[1:]
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, following links through any number of documents.

    Words are runs of anything but white space, with A-Z lower-cased.  A text
    with fewer than ``shingle_words`` words is one shingle; a null text or one
    without words has none and is linked with nothing.  Of ``documents`` only
    ``doc_id`` (unique, not null) and ``text`` are read, other columns may have
    any name.  Returns doc_id, n_shingles, component_id (the smallest doc_id of
    the group) and kept (true for that one).

    A similar pair is missed only if all bands differ: at a similarity of 0.8,
    with a chance of 5 in 10^8.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = staged(documents.mapInArrow(lambda b: _sketches(b, shingle_words), _SKETCHED), "near-dedup")

    filled = sketched.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = filled.select("set_key", "doc_id").join(classes.where("copies > 1"), "set_key").where("doc_id != first_id")
    copies = staged(copies.select(F.col("doc_id").alias("u"), F.col("first_id").alias("v")), "near-dedup")
    distinct = filled.join(copies.select(F.col("u").alias("doc_id")), "doc_id", "left_anti")

    banded = distinct.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("band", "bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("members"))
    shared = staged(banded.join(buckets.where("members > 1"), ["band", "bucket"]), "near-dedup")

    clusters = staged(
        connected_components(shared.select(F.col("doc_id").alias("u"), F.col("pivot").alias("v")).distinct()), "near-dedup"
    )
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = members.unionByName(clusters.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct())
    links = _cluster_links(documents, members, shingle_words, percent)

    edges = staged(links, "near-dedup").unionByName(copies)
    groups = connected_components(edges)
    component = F.coalesce("component", "doc_id")
    return sketched.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _cluster_links(documents: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (u, v) that make the groups within each cluster.

    Only candidates' sets are sent, and each goes to as many tasks as its
    cluster has blocks.
    """
    candidates = key_filter(members, F.col("doc_id"))
    sets = documents.mapInArrow(lambda b: _sets(b, shingle_words, candidates.value), _SETS)
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(own, k).alias("a"), F.greatest(own, k).alias("b")))
    placed = staged(members.join(sizes, "cluster").select("doc_id", "cluster", F.inline(pairs)), "near-dedup")
    p = percent / 100
    least = p - 5 * math.sqrt(p * (1 - p) / COORDINATES)
    compared = placed.join(sets, "doc_id").groupBy("cluster", "a", "b")
    return compared.applyInArrow(lambda table: _links(table, percent, least), "u bigint, v bigint")
