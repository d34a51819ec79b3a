"""Removal of byte strings that an earlier document already has.

Suffixes are sampled, named, and compared with their neighbours in sorted
order, as in a suffix array built from a difference cover.  The cover is taken
from the text instead of from positions: a place is sampled if the hash of its
first ``SEED`` bytes is the least within some string of ``length`` bytes.  Two
equal strings of that length then have a sampled suffix at the same place,
and about one suffix in seventeen is sampled.

1. Sampled suffixes are sorted by seed, then by all the bytes that a string
   of ``length`` around the seed can reach.  Where these are equal, all but
   the first document's are repeats.
2. Seeds followed or preceded by different bytes may be the edges of repeats.
   A string of ``length`` bytes reaches at least half of what it has beside the
   seed on one side, so two documents can share one only if they share the seed
   with that many bytes before it or after it.  Only for those the bytes
   themselves are sorted, one string after another.

Seeds and strings are compared by hashes of 40 to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.key_filter import key_filter, may_contain
from strata.llm.staging import staged
from strata.llm.words import _CODES, _powers, flat_bytes, mixed, text_slices

SEED = 16
#: Text bytes whose samples make one shard, and samples a task sorts before it sends them on, without and with their bytes.
SHARD_BYTES, COMBINED_SAMPLES, COMBINED_EDGES = 6_000_000, 400_000, 100_000
#: Text bytes sampled at a time, and samples whose bytes are compared at a time.
SLICE_BYTES, COMPARED_SAMPLES = 500_000, 10_000
_HIGH = np.uint64(2**64 - 2**24)
#: Hashes of the bytes before and after a seed have 24 bits each, as they are compared among equal seeds.
_BEFORE, _AFTER = np.uint64((2**24 - 1) << 40), np.uint64((2**24 - 1) << 16)

_SHARDED = "shard int, seeds binary, reach binary, sides binary, owners binary, owner_at binary, places binary, bytes binary"
_SHARDED_ARROW = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("seeds", "reach", "sides", "owners", "owner_at", "places", "bytes"))])
_SPANS = "doc_id bigint, start bigint, stop bigint, edge bigint"
_SPANS_ARROW = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "stop", "edge")])


def _planes(values: np.ndarray) -> bytes:
    """First all first bytes, then all second ones; zeros then compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplaned(planes: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(dtype).reshape(-1)


def _sliding(values: np.ndarray, width: int, least_or_most) -> np.ndarray:
    """The extreme of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = least_or_most(values[:-size], values[size:]), size * 2
    return least_or_most(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


class Samples:
    """Sampled suffixes of a slice of texts."""

    def __init__(self, column: pa.Array, length: int):
        self.data, self.bounds = flat_bytes(column)
        self.length = length
        blocks = [self._block(first) for first in range(0, max(len(self.data), 1), SLICE_BYTES)]
        self.seeds, self.reach, self.sides, self.at, self.text, self.start, self.stop = (np.concatenate(c) for c in zip(*blocks))
        self.origin = self.bounds[self.text]

    def _block(self, first: int) -> tuple[np.ndarray, ...]:
        """Samples of one block of bytes, so a long text needs no more memory
        than a short one.  Whether a place is sampled depends on fewer than
        ``length`` bytes on either side, which are read along."""
        length, width = self.length, self.length - SEED + 1
        low, high = max(first - 2 * length, 0), min(first + SLICE_BYTES + 2 * length, len(self.data))
        data, bounds, n = self.data[low:high], np.clip(self.bounds, low, high) - low, high - low
        if n < length:
            return *(np.empty(0, np.uint64),) * 3, *(np.empty(0, np.int64),) * 4
        up, down = _powers(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:n], out=sums[1:])
        seeds = mixed((sums[SEED:] - sums[:-SEED]) * down[: n - SEED + 1]) | np.uint64(1)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        least = np.where(text[: n - length + 1] == text[length - 1 :], _sliding(seeds, width, np.minimum), 0)
        edge = np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(seeds == _sliding(np.concatenate([edge, least, edge]), width, np.maximum))
        at = at[(at >= first - low) & (at < first - low + SLICE_BYTES)]
        text = text[at]
        start, stop = np.maximum(at - (length - SEED), bounds[text]), np.minimum(at + length, bounds[text + 1])
        reach = mixed(mixed((sums[stop] - sums[start]) * down[start]) + (at - start).astype(np.uint64))
        side = (length - SEED + 1) // 2
        ahead, behind = np.minimum(at + SEED, stop), np.maximum(at - side, start)
        before = np.where(at - side >= start, mixed((sums[at] - sums[behind]) * down[behind]) & _BEFORE | np.uint64(1 << 40), 0)
        after = np.where(ahead + side <= stop, mixed((sums[np.minimum(ahead + side, stop)] - sums[ahead]) * down[ahead]) >> np.uint64(24) & _AFTER | np.uint64(1 << 16), 0)
        # Sampled hashes are small ones; mixed again, they fill all shards alike.
        return mixed(seeds[at]), reach, before | after, at + low, text, start + low, stop + low

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """The bytes within reach of the chosen samples, zero beyond their text."""
        at = self.at[chosen, None] + np.arange(SEED - self.length, self.length)
        inside = (at >= self.start[chosen, None]) & (at < self.stop[chosen, None])
        return np.where(inside, self.data[np.clip(at, 0, len(self.data) - 1)], 0).astype(np.uint8)


def _edge_keys(documents: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mixed(mixed(documents.astype(np.uint64)) + places.astype(np.uint64))


def _sharded(bits: int, seeds, reach, documents, places, sides=None, strings=None) -> Iterator[pa.RecordBatch]:
    """Samples in order of their seeds, a row for each shard."""
    edges = np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    cuts = np.append(np.searchsorted(seeds, edges), len(seeds))
    for shard in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[shard], cuts[shard + 1])
        owners, owner_at = np.unique(documents[own], return_inverse=True)
        columns = [seeds[own] & _HIGH, reach[own] & _HIGH, owners, owner_at.astype(np.uint32), places[own].astype(np.uint32)]
        row = [[int(shard)], *([_planes(c)] for c in columns), [None if strings is None else strings[own].tobytes()]]
        row.insert(3, [None if sides is None else _planes(sides[own])])
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _SHARDED_ARROW)], schema=_SHARDED_ARROW)


def _firsts(seeds: np.ndarray, reach: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by seed and reach; in that order, which samples belong to the
    first document with these bytes, and where new bytes begin."""
    order = np.lexsort((reach, seeds))
    s, r, d = seeds[order], reach[order], documents[order]
    new = np.append(True, (s[1:] != s[:-1]) | (r[1:] != r[:-1]))
    at = np.flatnonzero(new)
    return order, d == np.repeat(np.minimum.reduceat(d, at), np.diff(np.append(at, len(d)))), new


def _beside(seeds: np.ndarray, sides: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Which samples share the seed and the bytes on one side of it with another document."""
    shared = np.zeros(len(seeds), bool)
    for side in (_BEFORE, _AFTER):
        known = np.flatnonzero(sides & side)
        if len(known):
            keys = mixed(seeds[known] ^ mixed(sides[known] & side))
            order = np.argsort(keys)
            keys, known = keys[order], known[order]
            at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            owner = documents[known]
            several = np.minimum.reduceat(owner, at) != np.maximum.reduceat(owner, at)
            shared[known] |= np.repeat(several, np.diff(np.append(at, len(owner))))
    return shared


def _sampled(batches: Iterable[pa.RecordBatch], length: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Samples combined over many texts: those that a smaller document of the
    same task has already are sent on only as repeats (a row without reach)."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        seeds, reach, sides, documents, places = (np.concatenate(c) for c in zip(*held))
        held.clear()
        if not len(seeds):
            return
        order, first, _ = _firsts(seeds & _HIGH, reach & _HIGH, documents)
        kept, repeats = order[first], order[~first]
        yield from _sharded(bits, seeds[kept], reach[kept], documents[kept], places[kept], sides[kept])
        if len(repeats):
            row = [[int(seeds[0]) % 2**bits], [None], [None], [None], [_planes(documents[repeats])], [None], [_planes(places[repeats].astype(np.uint32))], [None]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _SHARDED_ARROW)], schema=_SHARDED_ARROW)

    for batch in text_slices(batches, "text", SLICE_BYTES):
        samples = Samples(batch.column("text"), length)
        if len(samples.at):
            held.append((samples.seeds, samples.reach, samples.sides, batch.column("doc_id").to_numpy()[samples.text], samples.at - samples.origin))
        if sum(len(h[0]) for h in held) >= COMBINED_SAMPLES:
            yield from flush()
    if held:
        yield from flush()


def _spans(documents: np.ndarray, start: np.ndarray, stop: np.ndarray, edge: np.ndarray | None = None) -> pa.RecordBatch:
    edges = pa.nulls(len(start), pa.int64()) if edge is None else pa.array(edge.view(np.int64))
    return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int64)) for x in (documents, start, stop)), edges], schema=_SPANS_ARROW)


def _by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """The rows of one shard after the other."""
    shard, rows = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["shard"] != shard:
                yield rows
                rows = {}
            shard = row.pop("shard")
            for name, value in row.items():
                rows.setdefault(name, []).append(value)
    if rows:
        yield rows


def _joined(rows: dict[str, list[bytes]]) -> tuple[np.ndarray, ...]:
    seeds, reach = (np.concatenate([_unplaned(x, np.uint64) for x in rows[name]]) for name in ("seeds", "reach"))
    documents = np.concatenate([_unplaned(o, np.int64)[_unplaned(at, np.uint32)] for o, at in zip(rows["owners"], rows["owner_at"])])
    return seeds, reach, documents, np.concatenate([_unplaned(x, np.uint32) for x in rows["places"]]).astype(np.int64)


def _compared(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats with the bytes they reach; samples at an edge as their keys."""
    for rows in _by_shard(batches):
        known = [i for i, reach in enumerate(rows["reach"]) if reach is None]
        for i in known:
            places = _unplaned(rows["places"][i], np.uint32).astype(np.int64)
            yield _spans(_unplaned(rows["owners"][i], np.int64), places - (length - SEED), places + length)
        rows = {name: [v for i, v in enumerate(values) if i not in set(known)] for name, values in rows.items()}
        if not rows["seeds"]:
            continue
        seeds, reach, documents, places = _joined(rows)
        sides = np.concatenate([_unplaned(x, np.uint64) for x in rows["sides"]])
        order, first, new = _firsts(seeds, reach, documents)
        seeds, documents, places = seeds[order], documents[order], places[order]
        group = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        several = np.repeat(np.add.reduceat(new.astype(np.int64), group) > 1, np.diff(np.append(group, len(seeds))))
        yield _spans(documents[~first], places[~first] - (length - SEED), places[~first] + length)
        edge = np.flatnonzero(first & several)
        edge = edge[_beside(seeds[edge], sides[order][edge], documents[edge])]
        yield _spans(documents[edge], places[edge], places[edge], _edge_keys(documents[edge], places[edge]))


def _edges(batches: Iterable[pa.RecordBatch], length: int, bits: int, filled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Samples at an edge with the bytes within their reach, combined over many
    texts, as each shard gets a row of every lot that is sent on."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        seeds, before, documents, places, strings = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order = np.argsort(seeds, kind="stable")
        yield from _sharded(bits, seeds[order], before[order], documents[order], places[order], strings=strings[order])

    for batch in text_slices(batches, "text", SLICE_BYTES):
        samples = Samples(batch.column("text"), length)
        if not len(samples.at):
            continue
        documents, places = batch.column("doc_id").to_numpy()[samples.text], samples.at - samples.origin
        chosen = np.flatnonzero(may_contain(filled, _edge_keys(documents, places)))
        before = (samples.at - samples.start)[chosen].astype(np.uint64) << np.uint64(40) | (samples.stop - samples.at)[chosen].astype(np.uint64) << np.uint64(24)
        held.append((samples.seeds[chosen], before, documents[chosen], places[chosen], samples.strings(chosen)))
        if sum(len(h[0]) for h in held) >= COMBINED_EDGES:
            yield from flush()
    if held:
        yield from flush()


def _edge_repeats(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Strings of ``length`` around each seed that a smaller document has."""
    for rows in _by_shard(batches):
        seeds, reach, documents, places = _joined(rows)
        strings = np.frombuffer(b"".join(rows.pop("bytes")), np.uint8).reshape(len(places), -1)
        order = np.argsort(seeds, kind="stable")
        groups = np.flatnonzero(np.append(True, seeds[order][1:] != seeds[order][:-1]))
        cuts = np.unique(groups[np.searchsorted(groups, np.arange(0, len(order), COMPARED_SAMPLES), "right") - 1])
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            own = order[a:b]
            yield _repeated_near(documents[own], places[own], reach[own], strings[own], length)


def _repeated_near(documents, places, reach, strings, length: int) -> pa.RecordBatch:
    """Of samples with all others of their seeds, the strings that a smaller
    document has.  ``reach`` holds how far the text goes before and after."""
    up, down = _powers(2 * length)
    before, after = (reach >> np.uint64(40)).astype(np.int64), ((reach >> np.uint64(24)) & np.uint64(0xFFFF)).astype(np.int64)
    sums = np.zeros((len(places), strings.shape[1] + 1), np.uint64)
    np.cumsum(_CODES[strings] * up[: strings.shape[1]], axis=1, out=sums[:, 1:])
    lead = length - SEED
    offsets = np.arange(lead + 1)
    hashes = mixed((sums[:, length:] - sums[:, : lead + 1]) * down[: lead + 1])
    inside = (offsets >= lead - before[:, None]) & (offsets + length <= lead + after[:, None])
    row, offset = np.nonzero(inside)
    keys = hashes[row, offset]
    order = np.argsort(keys)
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    owner = documents[row[order]]
    repeated = owner > np.repeat(np.minimum.reduceat(owner, new), np.diff(np.append(new, len(owner))))
    hit = np.zeros(inside.shape, bool)
    hit[row[order][repeated], offset[order][repeated]] = True
    found = np.flatnonzero(hit.any(axis=1))
    start = places[found] - lead + hit[found].argmax(axis=1)
    return _spans(documents[found], start, places[found] - hit[found, ::-1].argmax(axis=1) + length)


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Spans (doc_id, start, stop: bytes) that strings of ``length`` bytes of a
    document with a smaller doc_id cover.  Spans may overlap and reach beyond
    their text, which has no bytes there."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, int(size // SHARD_BYTES).bit_length())
    # A given number of partitions isn't merged into larger ones, which would reach the workers whole.
    sharded = lambda rows: rows.repartition(max(2**bits // 2, 1), "shard").sortWithinPartitions("shard")
    sampled = sharded(documents.mapInArrow(lambda b: _sampled(b, length, bits), _SHARDED))
    compared = staged(sampled.mapInArrow(lambda b: _compared(b, length), _SPANS), "substring-dedup")
    filled = key_filter(compared.where("edge IS NOT NULL"), F.col("edge"))
    edges = sharded(documents.mapInArrow(lambda b: _edges(b, length, bits, filled.value), _SHARDED))
    return compared.where("edge IS NULL").unionByName(edges.mapInArrow(lambda b: _edge_repeats(b, length), _SPANS)).drop("edge")


_REMOVED = "doc_id bigint, n_bytes bigint, starts array<bigint>, stops array<bigint>, kept binary"


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows = []
        for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("spans")):
            data = (text or "").encode()
            starts = stops = np.empty(0, np.int64)
            if spans.is_valid:
                edges = np.sort(np.clip([spans.values.field(0).to_numpy(), spans.values.field(1).to_numpy()], 0, len(data)), axis=1)
                apart = np.append(True, edges[0, 1:] > edges[1, :-1])
                starts, stops = edges[0, apart], edges[1, np.append(np.flatnonzero(apart)[1:] - 1, len(apart) - 1)]
            kept = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)]))
            rows.append((doc, len(data), starts.tolist(), stops.tolist(), kept))
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_bytes", "starts", "stops", "kept"])


def remove_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes
    which also starts in a document with a smaller doc_id.

    Texts are taken as UTF-8 bytes, a null text as empty, and matches don't
    cross documents.  Reads doc_id (unique, not null) and text; other columns
    may have any name.  Returns doc_id, n_bytes, the removed runs (starts,
    stops) and the remaining bytes (kept), which may end within a character.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = staged(repeated_spans(documents, length), "substring-dedup")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return documents.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_removed, _REMOVED)
