"""Interpolated modified Kneser-Ney bigram model over a corpus.

Spark counts words and word pairs in shards of the hash space.  Each shard is
stored as sorted arrays below the shared folder, and scoring tasks map these
files into memory, so a model may be larger than a task's memory.  The shared
folder must therefore be mounted on all machines.

Words are 64-bit hashes where their counts are asked for.  In pairs each word
has 32 bits, so among ten million distinct words one in 430 shares its pairs
with another.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import flat_bytes, mixed, span_hashes, text_slices, word_spans
from strata.session import new_run_dir

#: Text bytes whose counts make one shard, and pairs a task combines before it sends them on.
SHARD_BYTES, COMBINED_PAIRS = 16_000_000, 4_000_000
_END, _START = mixed(np.array([1, 2], np.uint64))
_HALF = np.uint64(32)
_COUNTS = "kind string, shard int, keys binary, counts binary"
_SUMMARY = "kind string, shard int, keys binary, counts binary, distinct bigint, total bigint, once array<bigint>"


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text, each followed by the end, and text bounds."""
    data, bounds = flat_bytes(column)
    starts, ends, words = word_spans(data, bounds)
    hashes, texts = span_hashes(data, starts, ends), np.arange(len(column))
    tokens = np.full(len(hashes) + len(column), _END)
    tokens[np.arange(len(hashes)) + np.repeat(texts, np.diff(words))] = hashes
    return tokens, words + np.arange(len(words))


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each token as the low half of a key, the token before it as the high half."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _START
    return (before >> _HALF << _HALF) | (tokens >> _HALF)


def _combined(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts (one each)."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    order = None if counts is None else np.argsort(keys, kind="stable")
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sums = np.diff(np.append(first, len(keys))) if order is None else np.add.reduceat(counts[order], first)
    return keys[first], sums


def _by_shard(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[tuple]:
    edges = np.searchsorted(keys, np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.array([0])
    for shard, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(keys)))):
        if a < b:
            yield kind, shard, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()


def _rows(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_COUNTS_ARROW = pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_SUMMARY_ARROW = pa.schema([*_COUNTS_ARROW, ("distinct", pa.int64()), ("total", pa.int64()), ("once", pa.list_(pa.int64()))])


def _counted(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, combined over many texts, a row per shard."""
    held: dict[str, list[np.ndarray]] = {"words": [], "pairs": []}

    def flush() -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if parts:
                for row in _by_shard(kind, *_combined(np.concatenate(parts)), bits):
                    yield _rows([row], _COUNTS_ARROW)
                parts.clear()

    for batch in text_slices(batches, "text"):
        tokens, bounds = _tokens(batch.column("text"))
        held["words"].append(tokens)
        held["pairs"].append(_pairs(tokens, bounds))
        if sum(map(len, held["pairs"])) >= COMBINED_PAIRS:
            yield from flush()
    yield from flush()


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays so that a repeated task leaves the same complete files."""
    for part, array in arrays.items():
        unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(unfinished, "wb") as out:
            np.save(out, array)
        os.replace(unfinished, os.path.join(folder, f"{name}-{part}.npy"))


def _small(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in one byte each, those of 255 and more in a list of their own."""
    large = np.flatnonzero(counts >= 255)
    return {"counts": np.minimum(counts, 255).astype(np.uint8), "large_at": large, "large": counts[large]}


def _stored(batches: Iterable[pa.RecordBatch], folder: str, bits: int) -> Iterator[pa.RecordBatch]:
    """Merge each shard, store it and report its counts of counts; pairs also
    send on in how many of them each word comes second."""
    group, keys, counts = None, [], []

    def finish() -> Iterator[pa.RecordBatch]:
        kind, shard = group
        merged, sums = _combined(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
        summary = (len(merged), int(sums.sum()), [int((sums == k).sum()) for k in (1, 2, 3, 4)])
        _save(folder, f"{kind}-{shard}", keys=merged, **_small(sums))
        yield _rows([(kind, shard, None, None, *summary)], _SUMMARY_ARROW)
        if kind == "pairs":
            history = merged >> _HALF
            first = np.flatnonzero(np.append(True, history[1:] != history[:-1]))
            follow = lambda hit: np.add.reduceat(hit.astype(np.uint32), first)
            _save(
                folder, f"history-{shard}", keys=history[first].astype(np.uint32), total=np.add.reduceat(sums, first),
                followed=np.stack([follow(sums == 1), follow(sums == 2), follow(sums > 2)], axis=1),
            )
            for row in _by_shard("second", *_combined(merged << _HALF), bits):
                yield _rows([(*row, 0, 0, [0] * 4)], _SUMMARY_ARROW)

    for batch in batches:
        for kind, shard, key, count in zip(*(c.to_pylist() for c in batch.columns[:4])):
            if group and group != (kind, shard):
                yield from finish()
                keys.clear()
                counts.clear()
            group = (kind, shard)
            keys.append(np.frombuffer(key, np.uint64))
            counts.append(np.frombuffer(count, np.uint32))
    if group:
        yield from finish()


@dataclass
class Discounts:
    """Discounts of modified Kneser-Ney for counts of one, two and more."""

    steps: np.ndarray

    @classmethod
    def of(cls, once: list[int]) -> Discounts:
        n = np.maximum(np.array(once, float), 1)
        y = n[0] / (n[0] + 2 * n[1])
        return cls(np.clip([k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)], [0.1, 0.1, 0.1], [0.95, 1.9, 2.85]))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.append(0, self.steps)[np.minimum(counts, 3)]


@dataclass
class BigramModel:
    """A stored model: its folder, the shards' bits, which shards of each kind
    have counts, and corpus totals."""

    folder: str
    bits: int
    filled: dict[str, np.ndarray]
    tokens: int
    vocabulary: int
    pairs: int
    discounts: Discounts
    second_discounts: Discounts
    second_spare: float

    def _find(self, kind: str, wanted: np.ndarray, parts: tuple[str, ...]) -> list[np.ndarray]:
        """Values stored for sorted keys, zero where a key isn't stored."""
        out = None
        edges = np.arange(2**self.bits, dtype=np.uint64) << np.uint64(64 - self.bits) if self.bits else np.zeros(1, np.uint64)
        cuts = np.append(np.searchsorted(wanted, edges), len(wanted))
        for shard in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[shard], cuts[shard + 1]
            if not self.filled[kind][shard]:
                continue
            keys, *values = _shard(self.folder, f"{kind}-{shard}", ("keys", *parts))
            own = (wanted[a:b] >> _HALF).astype(np.uint32) if keys.dtype == np.uint32 else wanted[a:b]
            at = np.searchsorted(keys, own)
            found = keys[np.minimum(at, len(keys) - 1)] == own
            if out is None:
                out = [np.zeros((len(wanted), *v.shape[1:]), np.int64) for v in values[: 1 if "large" in parts else None]]
            if "large" in parts:
                counts, large_at, large = values
                count = counts[at[found]].astype(np.int64)
                above = np.flatnonzero(count == 255)
                count[above] = large[np.searchsorted(large_at, at[found][above])]
                values = [None]
                out[0][a:b][found] = count
            else:
                for o, v in zip(out, values):
                    o[a:b][found] = v[at[found]]
        return out or [np.zeros((len(wanted), 3) if p == "followed" else len(wanted), np.int64) for p in parts if p not in ("large_at", "large")]

    def _counts(self, kind: str, keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys, return_inverse=True)
        return self._find(kind, distinct, ("counts", "large_at", "large"))[0][back]

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        return self._counts("words", tokens)

    def log_probabilities(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 P(token | token before it)."""
        pairs = _pairs(tokens, bounds)
        seconds = self._counts("second", pairs << _HALF)
        single = (seconds - self.second_discounts(seconds)) / max(self.pairs, 1) + self.second_spare / (self.vocabulary + 1)
        counts = self._counts("pairs", pairs)
        history, back = np.unique(pairs >> _HALF << _HALF, return_inverse=True)
        total, followed = self._find("history", history, ("total", "followed"))
        spare = np.where(total > 0, followed @ self.discounts.steps / np.maximum(total, 1), 1.0)
        return np.log10((counts - self.discounts(counts)) / np.maximum(total, 1)[back] + spare[back] * single)


@lru_cache(maxsize=4096)
def _shard(folder: str, name: str, parts: tuple[str, ...]) -> list[np.ndarray]:
    """A shard's arrays, mapped into memory; an error if a file is missing."""
    load = lambda path: np.load(path, mmap_mode="r" if os.path.getsize(path) > 4096 else None)
    return [load(os.path.join(folder, f"{name}-{part}.npy")) for part in parts]


def _mounted(folder: str) -> str:
    path = folder.removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"the model's files are memory-mapped, which needs a mounted folder, not {folder}")
    os.makedirs(path, exist_ok=True)
    return path


def fit_bigram_model(documents: DataFrame) -> BigramModel:
    """Count the words and pairs of all texts (null: empty) and store them."""
    documents = documents.select(F.col("text").cast("string").alias("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(16, int(size // SHARD_BYTES).bit_length())
    folder = _mounted(new_run_dir(documents.sparkSession, "ngram-model"))
    stored = lambda rows: rows.repartition("kind", "shard").sortWithinPartitions("kind", "shard").mapInArrow(
        lambda batches: _stored(batches, folder, bits), _SUMMARY
    )
    first = stored(documents.mapInArrow(lambda batches: _counted(batches, bits), _COUNTS))
    path = new_run_dir(documents.sparkSession, "ngram-model")
    first.write.partitionBy("kind").parquet(path)
    first = documents.sparkSession.read.schema(_SUMMARY).parquet(path)
    second = stored(first.where("kind = 'second'").select("kind", "shard", "keys", "counts"))
    totals = [F.sum("distinct").alias("distinct"), F.sum("total").alias("total"), F.collect_set("shard").alias("shards")]
    totals += (F.sum(F.col("once")[k]).alias(f"n{k}") for k in range(4))
    found = {r.kind: r for r in first.where("kind != 'second'").groupBy("kind").agg(*totals).collect()}
    found |= {r.kind: r for r in second.groupBy("kind").agg(*totals).collect()}
    filled = {kind: np.zeros(2**bits, bool) for kind in ("words", "pairs", "second")}
    for kind, row in found.items():
        filled[kind][row.shards] = True
    filled["history"] = filled["pairs"]
    if not found:
        return BigramModel(folder, bits, filled, 0, 0, 0, Discounts.of([0] * 4), Discounts.of([0] * 4), 1.0)
    once = {kind: [row[f"n{k}"] for k in range(4)] for kind, row in found.items()}
    seconds, discounts = found["second"], Discounts.of(once["second"])
    more = seconds.distinct - once["second"][0] - once["second"][1]
    spare = float(np.dot(discounts.steps, [*once["second"][:2], more])) / seconds.total
    return BigramModel(
        folder, bits, filled, found["words"].total, found["words"].distinct, found["pairs"].distinct, Discounts.of(once["pairs"]), discounts, spare
    )


_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def _scored(batches: Iterable[pa.RecordBatch], model: BigramModel) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        tokens, bounds = _tokens(batch.column("text"))
        counts = model.word_counts(tokens)
        base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        total = lambda values: np.add.reduceat(values, bounds[:-1])
        columns = [np.diff(bounds), total((counts > 0).astype(np.int64)), np.full(batch.num_rows, model.tokens)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *(pa.array(c, pa.int64()) for c in columns),
                pa.array(total(base)),
                pa.array(total(model.log_probabilities(tokens, bounds))),
            ],
            names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )


def score_texts(documents: DataFrame, model: BigramModel) -> DataFrame:
    """log10 probability of every whole text under the model, and under the
    smoothed word frequencies of its corpus (base_score).

    Tokens are words (runs of anything but white space, A-Z lower-cased) and
    one end per text; a null text is only an end.  n_known counts tokens seen
    in the model's corpus of train_tokens tokens.  A text's perplexity is
    ``10 ** (-score / n_tokens)``.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return documents.mapInArrow(lambda batches: _scored(batches, model), _SCORES)
