"""Exact k-nearest neighbours in many dimensions, pruned by boxes.

A grid over two coordinates hardly separates points that differ in many.  Here
pivots, which are rows of the table itself, divide it into regions of nearby rows.
The rows of a region are packed into blocks of bounded size, and each block is
halved again and again into small cells, along the directions in which the pivots
spread most.  Blocks are compared in pairs:

1. Each block of queries is compared with the members of its own region, which
   gives an upper bound of each query's k-th distance.
2. It then meets the blocks of the closest regions, which brings that bound near
   the true distance, as most rows have neighbours across a border.
3. At last it meets the blocks of all other regions.

Only cells whose box lies within the bound of a query are compared with it.  As
tables grow, cells shrink and neighbours come closer, so a query meets an ever
smaller share of the rows.

A matrix product tells to within rounding which pairs may be among the nearest,
and only those get an exact distance.  What moves between tasks is blocks, not a
row for every query and cell, and the number of pivots is bounded, so all tasks
can hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.knn import thin_identical
from strata.session import reliable_checkpoint

MAX_PIVOTS = 2048
_BLOCK_PAIRS = 2_000_000
#: Members whose distances give a query its first bound.
_FIRST_ROWS = 4096
#: Regions that count as the closest of one, itself included.
_CLOSEST = 12
#: Above the relative rounding error of a squared distance from 32-bit products.
_ROUNDING = 1e-5


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, within rounding."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0)


def _regions(pivots: np.ndarray, count: int) -> np.ndarray:
    """The region of each pivot: halves of halves along the widest dimension."""
    region, waiting, done = np.zeros(len(pivots), np.int32), [(np.arange(len(pivots)), count)], 0
    while waiting:
        some, parts = waiting.pop()
        if parts <= 1 or len(some) <= 1:
            region[some], done = done, done + 1
            continue
        some = some[np.argsort(pivots[some, pivots[some].std(axis=0).argmax()], kind="stable")]
        cut = max(1, len(some) * (parts // 2) // parts)
        waiting += [(some[:cut], parts // 2), (some[cut:], parts - parts // 2)]
    return region


def _placed(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, region: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows with the region of their nearest pivot."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            at = part.column("vec").flatten().to_numpy().reshape(len(part), -1)
            columns = [*part.columns, pa.array(region[_squared(at, pivots).argmin(axis=1)], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "region"])


def _axes(pivots: np.ndarray) -> np.ndarray:
    """Right-angled directions along which the pivots spread, as columns."""
    apart = pivots - pivots.mean(axis=0)
    return np.linalg.eigh(apart.T @ apart)[1]


def _cells(at: np.ndarray, cell_rows: int) -> np.ndarray:
    """Numbers of cells of at most ``cell_rows`` rows: halves of halves along the
    widest dimension."""
    cell, waiting, done = np.empty(len(at), np.int32), [np.arange(len(at))], 0
    while waiting:
        some = waiting.pop()
        if len(some) <= cell_rows:
            cell[some], done = done, done + 1
            continue
        values = at[some]
        order, half = np.argpartition(values[:, values.std(axis=0).argmax()], len(some) // 2), len(some) // 2
        waiting += [some[order[half:]], some[order[:half]]]
    return cell


def _packed(group: pa.Table) -> pa.Table:
    """A block's rows, ordered by cell, as one row."""
    group = group.take(pa.array(np.argsort(group.column("cell").to_numpy(), kind="stable"))).combine_chunks()
    column = lambda name: group.column(name).combine_chunks()
    raw = lambda values: pa.array([values.to_numpy(zero_copy_only=False).tobytes()], pa.binary())
    listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    packed = {"region": pa.array([group.column("region")[0].as_py()], pa.int32()), "ids": raw(column("id")), "vecs": raw(column("vec").flatten())}
    packed |= {"cells": raw(column("cell")), "bounds": raw(column("bound")), "groups": listed(column("grp")), "payloads": listed(column("payload"))}
    return pa.table(packed)


def _packer(pivots: np.ndarray, cell_rows: int) -> Callable[[pa.Table], pa.Table]:
    """Divides a block into cells and packs it."""
    axes = _axes(pivots)

    def run(group: pa.Table) -> pa.Table:
        at = group.column("vec").combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        return _packed(group.append_column("cell", pa.array(_cells(at @ axes, cell_rows))))

    return run


class _Block:
    """The rows of a block; ``side`` is the prefix of its columns."""

    def __init__(self, batch: pa.RecordBatch, row: int, side: str):
        column = lambda name: batch.column(f"{side}_{name}")[row]
        read = lambda name, kind: np.frombuffer(column(name).as_py(), kind)
        self.ids, self.cells, self.bounds = read("ids", np.int64), read("cells", np.int32), read("bounds", float).copy()
        self.at = read("vecs", float).reshape(len(self.ids), -1)
        self.groups, self.payloads = column("groups").values, column("payloads").values
        starts = np.flatnonzero(np.append(True, self.cells[1:] != self.cells[:-1]))
        self.parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(self.ids)])]
        self._boxes: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def boxes(self, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows' places along ``axes``, and the least and greatest of each cell."""
        if self._boxes is None:
            along, starts = self.at @ axes, [part.start for part in self.parts]
            self._boxes = along, np.minimum.reduceat(along, starts), np.maximum.reduceat(along, starts)
        return self._boxes


def _codes(queries: _Block, members: _Block) -> tuple[np.ndarray, np.ndarray]:
    """The groups of both blocks as numbers."""
    both = pc.dictionary_encode(pa.chunked_array([queries.groups, members.groups]).combine_chunks(), null_encoding="encode")
    codes = both.indices.to_numpy(zero_copy_only=False)
    return codes[: len(queries.ids)], codes[len(queries.ids) :]


def _gaps(low: np.ndarray, high: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
    """Squared distances of boxes, or of points, to other boxes."""
    middle, half = (least + greatest) / 2, (greatest - least) / 2
    at, wide = (low + high) / 2, (high - low) / 2
    total, gap = np.zeros((len(at), len(middle)), at.dtype), np.empty((len(at), len(middle)), at.dtype)
    for i in range(at.shape[1]):
        np.subtract(at[:, i, None], middle[:, i], out=gap)
        np.abs(gap, out=gap)
        gap -= half[:, i]
        if low is not high:
            gap -= wide[:, i, None]
        np.maximum(gap, 0, out=gap)
        gap *= gap
        total += gap
    return total


def _visits(queries: _Block, members: _Block, pivots: np.ndarray) -> np.ndarray:
    """Which cells of ``members`` may hold one within each query's bound."""
    axes = _axes(pivots)
    greatest = max(np.abs(queries.at).max(), np.abs(members.at).max())
    # Half the digits take half the time; the slack is above their rounding.
    kind, rounding = (np.float32, 1e-5) if greatest < 1e15 else (float, 1e-12)
    (along, *own), boxes = (v.astype(kind) for v in queries.boxes(axes)), [v.astype(kind) for v in members.boxes(axes)[1:]]
    reach = ((queries.bounds * (1 + rounding) + rounding * (1 + greatest)) ** 2).astype(kind)
    visits = np.zeros((len(members.parts), len(queries.ids)), bool)
    for part, gaps in zip(queries.parts, _gaps(*own, *boxes)):
        near = np.flatnonzero(gaps <= reach[part].max())
        if len(near):
            visits[near, part] = (_gaps(points := along[part], points, *(side[near] for side in boxes)) <= reach[part, None]).T
    return visits.T


def _nearest(queries: _Block, members: _Block, k: int, exclude: bool, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest members within its bound, as numbers of
    queries and members with their squared distances."""
    of_query, of_member = _codes(queries, members) if exclude else (None, None)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(query: np.ndarray, member: np.ndarray) -> None:
        if exclude:
            other = of_query[query] != of_member[member]
            query, member = query[other], member[other]
        exact = ((members.at[member] - queries.at[query]) ** 2).sum(axis=1)
        within = exact <= queries.bounds[query] ** 2 * (1 + 1e-9)
        found.append((query[within], member[within], exact[within]))

    def bound(rows: np.ndarray, some: np.ndarray | slice) -> np.ndarray:
        """Bring the rows' bounds down to their k-th distance among ``some``."""
        at, near_to = queries.at[rows], members.at[some]
        near = _squared(at, near_to)
        if exclude:
            near[of_query[rows][:, None] == of_member[some]] = np.inf
        if near.shape[1] >= k:
            slack = 1e-9 * (1 + (at * at).sum(axis=1) + (near_to * near_to).sum(axis=1).max())
            queries.bounds[rows] = np.minimum(queries.bounds[rows], np.sqrt(np.partition(near, k - 1, axis=1)[:, k - 1] + slack))
        return near

    if np.isinf(queries.bounds).any():
        axes, sizes = _axes(pivots), np.array([part.stop - part.start for part in members.parts])
        for part, gaps in zip(queries.parts, _gaps(*queries.boxes(axes)[1:], *members.boxes(axes)[1:])):
            rows, order = part.start + np.flatnonzero(np.isinf(queries.bounds[part])), np.argsort(gaps, kind="stable")
            order = order[: np.searchsorted(np.cumsum(sizes[order]), _FIRST_ROWS) + 1]
            some = np.concatenate([np.arange(members.parts[i].start, members.parts[i].stop) for i in order])
            step = max(1, _BLOCK_PAIRS // len(some))
            for first in range(0, len(rows), step):
                bound(rows[first : first + step], some)
        rows, step = np.flatnonzero(np.isinf(queries.bounds)), max(1, _BLOCK_PAIRS // len(members.ids))
        for first in range(0, len(rows), step):
            some = rows[first : first + step]
            near = bound(some, slice(0, len(members.ids)))
            few = np.isinf(queries.bounds[some])
            query, member = np.nonzero(np.isfinite(near[few]))
            keep(some[few][query], member)

    # Products of these are squared distances less the squared bounds, rounded down.
    middle, one = queries.at.mean(axis=0), lambda rows: np.ones((len(rows), 1))
    at, to = queries.at - middle, members.at - middle
    size = lambda rows: (rows * rows).sum(axis=1)[:, None] * (1 - _ROUNDING)
    kind = np.float32 if max(np.abs(at).max(), np.abs(to).max()) < 1e15 else float
    limit = np.where(np.isinf(queries.bounds), -1.0, queries.bounds**2 * (1 + _ROUNDING))[:, None]
    left = np.hstack([-2 * at, one(at), size(at) - limit]).astype(kind)
    right = np.hstack([to, size(to), one(to)]).astype(kind)
    visits = _visits(queries, members, pivots) & np.isfinite(queries.bounds)[:, None]
    for part, visited in zip(members.parts, visits.T):
        rows, step = np.flatnonzero(visited), max(1, _BLOCK_PAIRS // 4 // (part.stop - part.start))
        for first in range(0, len(rows), step):
            some = rows[first : first + step]
            hit = np.flatnonzero(left[some] @ right[part].T <= 0)
            if len(hit):
                query, member = np.divmod(hit, part.stop - part.start)
                keep(some[query], member + part.start)

    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query, member, exact = (np.concatenate(v) for v in zip(*found))
    first = _first(query, exact, members.ids[member], k)
    return query[first], member[first], exact[first]


def _first(query: np.ndarray, exact: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which rows are the ``k`` nearest of their query, in order."""
    order = np.lexsort((ids, exact, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def _scorer(k: int, exclude: bool, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` nearest members for each query, of all blocks that its block meets
    in a task."""

    def merged(held: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(held)
        return found.take(pa.array(_first(*(found.column(name).to_numpy() for name in ("query", "dist2", "id")), k))).combine_chunks()

    def told(queries: _Block, held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = merged(held)
        query = found.column("query").to_numpy()
        starts = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.empty(0, np.int64)
        structs = pa.StructArray.from_arrays([found.column(name).combine_chunks() for name in ("dist2", "id", "payload")], ["dist2", "id", "payload"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(query)), pa.int32()), structs)
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query[starts]]), lists], names=["query", "neighbours"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, queries, held = None, None, []
        for batch in batches:
            for row in range(batch.num_rows):
                if asked != (ids := batch.column("q_ids")[row].as_py()):
                    if held:
                        yield from told(queries, held)
                    asked, queries, held = ids, _Block(batch, row, "q"), []
                members = _Block(batch, row, "m")
                query, member, exact = _nearest(queries, members, k, exclude, pivots)
                held.append(pa.table({"query": query, "dist2": exact, "id": members.ids[member], "payload": members.payloads.take(pa.array(member))}))
                if sum(map(len, held)) > 2 * k * len(queries.ids):
                    held = [merged(held)]
        if held:
            yield from told(queries, held)

    return run


def pivot_knn(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dims: list[str],
    id_col: str,
    payload: str,
    exclude_equal: str | None = None,
    cell_rows: int = 256,
    block_rows: int = 131_072,
) -> DataFrame:
    """For every query row the ``k`` nearest candidates by Euclidean distance
    over ``dims``, equal distances going to the smaller id.

    Both frames carry ``id_col`` (a whole number, unique among the queries) and
    ``dims`` (not null).  A candidate equal to the query in ``exclude_equal``
    is no neighbour.  Returns ``id_col`` and ``neighbours``: an array of structs
    (dist2, id, payload) in order, shorter if there are fewer candidates, and
    missing for queries without any.
    """
    vector = F.array(*[F.col(d).cast("double") for d in dims]).alias("vec")
    group = (F.col(exclude_equal) if exclude_equal else F.lit(0)).cast("string").alias("grp")
    point = ["vec", "grp"] if exclude_equal else ["vec"]
    rows = candidates.select(F.col(id_col).cast("bigint").alias("id"), vector, group, F.col(payload).alias("payload"))
    rows = reliable_checkpoint(thin_identical(rows, point, "id", k))
    count = rows.count()
    n_pivots = int(min(max(count // cell_rows, 1), MAX_PIVOTS))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("vec").collect()
    payload_type = rows.schema["payload"].dataType.simpleString()
    if not chosen:
        empty = f"{id_col} bigint, neighbours array<struct<dist2: double, id: bigint, payload: {payload_type}>>"
        return queries.sparkSession.createDataFrame([], empty)
    pivots = np.array([r.vec for r in chosen])
    # Blocks of half the allowed size leave room for uneven regions; smaller tables get enough blocks to keep a cluster busy.
    region = _regions(pivots, max(-(-2 * count // block_rows), min(count // 8000, 64)))
    centres = np.array([pivots[region == r].mean(axis=0) for r in range(region.max() + 1)])
    closest = [np.argsort(row, kind="stable")[:_CLOSEST].tolist() for row in _squared(centres, centres) - np.eye(len(centres))]

    def blocks(frame: DataFrame, side: str, together: int = 1) -> DataFrame:
        """The rows of each region in blocks of about ``block_rows`` rows at most,
        about ``together`` regions a partition."""
        point = f"id bigint, vec array<double>, grp string, payload {payload_type}, bound double, region int"
        placed = reliable_checkpoint(frame.select("id", "vec", "grp", "payload", "bound").mapInArrow(lambda b: _placed(b, pivots, region), point))
        sizes = {r.region: r["count"] for r in placed.groupBy("region").count().collect()}
        parts = F.array(*[F.lit(-(-sizes.get(r, 1) // block_rows)) for r in range(region.max() + 1)])
        dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts, F.col("region"))))
        schema = f"region int, ids binary, vecs binary, cells binary, bounds binary, groups array<string>, payloads array<{payload_type}>"
        packed = dealt.repartition(-(-len(sizes) // together) or 1, "region", "part").groupBy("region", "part").applyInArrow(_packer(pivots, cell_rows), schema)
        return reliable_checkpoint(packed.select(*[F.col(c).alias(f"{side}_{c}") for c in packed.columns]))

    found = f"query bigint, neighbours array<struct<dist2: double, id: bigint, payload: {payload_type}>>"

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(_scorer(k, bool(exclude_equal), pivots), found)

    unbounded = F.lit(float("inf"))
    asked = queries.select(F.col(id_col).cast("bigint").alias("id"), vector, group, F.lit(None).cast(payload_type).alias("payload"))
    members = blocks(rows.withColumn("bound", unbounded), "m", together=8)
    near = reliable_checkpoint(compared(blocks(asked.withColumn("bound", unbounded), "q").join(members, F.col("q_region") == F.col("m_region"))))
    near = _k_nearest(near, k)
    is_close = F.array_contains(F.get(F.array(*[F.array(*map(F.lit, some)) for some in closest]), F.col("q_region")), F.col("m_region"))
    for wanted in (is_close & (F.col("q_region") != F.col("m_region")), ~is_close):
        kth = near.where(F.size("neighbours") == k)
        kth = kth.select(F.col("query").alias("id"), F.sqrt(F.element_at("neighbours", -1).getField("dist2")).alias("bound"))
        known = asked.join(kth, "id", "left").withColumn("bound", F.coalesce("bound", unbounded))
        others = blocks(known, "q").join(members.hint("shuffle_replicate_nl"), wanted)
        near = reliable_checkpoint(_k_nearest(near.unionByName(compared(others)), k))
    return near.withColumnRenamed("query", id_col)


def _k_nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest per query, of those that each task found."""
    together = F.array_sort(F.flatten(F.collect_list("neighbours")))
    return found.groupBy("query").agg(F.slice(together, 1, k).alias("neighbours"))
