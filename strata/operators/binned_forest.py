"""Out-of-fold predictions of random forests of shallow trees.

The forests of all folds grow together, one level of all their trees at a time.
Features are cut into bins once.  At each level every task sums its rows' weights
and targets by tree, node and bin, these sums are added up per tree, and the best
split of each node follows from them.  So rows are read once per level, not once
per fold and level, and what is shuffled depends on the trees, not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.forest import _draws
from strata.session import reliable_checkpoint

BINS = 32

#: Per level the feature and last left bin of each node's split, by tree and node.
Splits = list[tuple[np.ndarray, np.ndarray]]


def _binner(cuts: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the rows of a batch, with bins in place of features, as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                bins = np.column_stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]).astype(np.uint8)
                values = [bins, *(batch.column(name).to_numpy() for name in ("y", "id", "fold"))]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], names=["x", "y", "id", "fold"])

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    kinds = {"x": np.uint8, "y": float, "id": np.int64, "fold": np.int32}
    for batch in batches:
        for row in range(batch.num_rows):
            yield tuple(np.frombuffer(batch.column(name)[row].as_py(), kind) for name, kind in kinds.items())


def _reached(x: np.ndarray, starts: np.ndarray, splits: Splits, tree: int) -> np.ndarray:
    """The node of the next level that each row falls into; a row's bins begin at
    its place in ``starts``."""
    node = np.zeros(len(starts), np.int64)
    for feature, last in splits:
        node = 2 * node + (x.take(starts + feature[tree].take(node)) > last[tree].take(node))
    return node


def _summer(splits: Splits, tried: np.ndarray, folds: list[int], width: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's sums of weights and weighted targets by tree, node, tried feature
    and bin.  Each tree has its own bootstrap sample of the rows outside its fold."""
    trees, nodes, tries = tried.shape
    per_fold = trees // len(folds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((trees, 2, nodes * tries * BINS))
        for x, y, ids, fold in _rows(batches):
            for draw in range(per_fold):
                weight = _draws(ids, draw, seed)
                drawn = np.flatnonzero(weight)
                of_fold = fold[drawn]
                for place, left_out in enumerate(folds):
                    tree, rows = place * per_fold + draw, drawn[of_fold != left_out]
                    starts, w = rows * width, weight[rows].astype(float)
                    wy, node = w * y[rows], _reached(x, starts, splits, tree)
                    for i in range(tries):
                        at = (node * tries + i) * BINS + x.take(starts + tried[tree, :, i].take(node))
                        sums[tree, 0] += np.bincount(at, w, sums.shape[2])
                        sums[tree, 1] += np.bincount(at, wy, sums.shape[2])
        for tree in range(trees):
            yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([sums[tree].tobytes()], pa.binary())], names=["tree", "sums"])

    return run


def best_splits(sums: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the tried feature and the last left bin that leave the least
    squared error, and the means on both sides.  ``sums`` holds weights and weighted
    targets by node, feature and bin.  A node that can't be split keeps all rows left."""
    w, s = np.cumsum(sums, axis=3)
    all_w, all_s = w[:, :1, -1:], s[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        kept = s**2 / w + (all_s - s) ** 2 / (all_w - w)
        kept[(w < min_leaf) | (all_w - w < min_leaf)] = -np.inf
        best = kept.reshape(len(kept), -1).argmax(axis=1)
        node, (tried, last) = np.arange(len(kept)), np.divmod(best, kept.shape[2])
        split = np.isfinite(kept[node, tried, last])
        last = np.where(split, last, kept.shape[2] - 1)
        w, s, all_w, all_s = w[node, tried, last], s[node, tried, last], all_w[:, 0, 0], all_s[:, 0, 0]
        means = np.column_stack([s / w, np.where(split, (all_s - s) / (all_w - w), s / w)])
    return tried, last, np.nan_to_num(means)


def _splitter(shape: tuple[int, int], min_leaf: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(v, float) for v in group.column("sums").to_pylist())
        tried, last, means = best_splits(sums.reshape(2, *shape, BINS), min_leaf)
        listed = [pa.array([v.tolist()]) for v in (tried, last, means.ravel())]
        return pa.table([group.column("tree").combine_chunks()[:1], *listed], names=["tree", "tried", "last", "means"])

    return run


def _predictor(splits: Splits, means: np.ndarray, folds: list[int], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The mean prediction for each row of the trees grown without its fold."""
    per_fold = len(means) // len(folds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, ids, fold in _rows(batches):
            total = np.zeros(len(y))
            for place, left_out in enumerate(folds):
                rows = np.flatnonzero(fold == left_out)
                for tree in range(place * per_fold, (place + 1) * per_fold):
                    total[rows] += means[tree].take(_reached(x, rows * width, splits, tree))
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids, fold, y, total / per_fold)], names=["id", "fold", "y", "prediction"])

    return run


def out_of_fold_predictions(
    rows: DataFrame, features: list[str], target: str, id_col: str, fold: str, trees: int, depth: int, min_leaf: int, tries: int, seed: int
) -> DataFrame:
    """Every row's ``id``, ``fold``, target ``y`` and ``prediction`` by a forest fitted
    on the rows of the other folds.

    A forest has ``trees`` trees of at most ``depth`` levels of splits, each fitted on a
    bootstrap sample, drawn by ``id_col`` (a whole number).  A split takes the best of
    ``tries`` random features and leaves rows of weight ``min_leaf`` on each side.
    """
    shares = [i / BINS for i in range(1, BINS)]
    cuts = [np.unique(c) for c in rows.approxQuantile(features, shares, 0.002)]
    folds = sorted(r[0] for r in rows.select(F.col(fold).cast("int")).distinct().collect())
    x = F.array(*[F.col(f).cast("double") for f in features]).alias("x")
    wanted = rows.select(x, F.col(target).cast("double").alias("y"), F.col(id_col).cast("bigint").alias("id"), F.col(fold).cast("int").alias("fold"))
    # Each task sends sums of all trees, so there are as many tasks as keep the cluster busy.
    dealt = wanted.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, "id")
    packed = reliable_checkpoint(dealt.mapInArrow(_binner(cuts), "x binary, y binary, id binary, fold binary"))

    rng, splits, count = np.random.default_rng(seed), [], trees * len(folds)
    means = np.zeros((count, 1))
    for level in range(depth):
        tried = rng.random((count, 2**level, len(features))).argsort(axis=2)[:, :, :tries]
        sums = packed.mapInArrow(_summer(splits, tried, folds, len(features), seed), "tree int, sums binary")
        best = sums.groupBy("tree").applyInArrow(_splitter(tried.shape[1:], min_leaf), "tree int, tried array<bigint>, last array<bigint>, means array<double>")
        found = sorted(best.collect())
        of_tried, last, means = (np.array([r[i] for r in found]) for i in (1, 2, 3))
        splits.append((np.take_along_axis(tried, of_tried[:, :, None], axis=2)[:, :, 0], last))
    return packed.mapInArrow(_predictor(splits, means, folds, len(features)), "id bigint, fold int, y double, prediction double")
