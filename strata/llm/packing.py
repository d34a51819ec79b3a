"""Packing of tokenized documents into training sequences in target proportions.

Every source is a queue of documents.  Windows are filled by deficit round
robin: a window owes each source its share of tokens, and what a source could
not be given as whole tokens is carried to the next window.  The tokens that
source ``s`` has been given after ``k`` windows are then
``floor(k * window * share)``, until its queue is empty, which places every
token without looking at any other document: tasks need only the tokens that
precede them in each queue.  Windows follow one another without a gap and are
cut into sequences, so only the last sequence can need padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.tokens import Tokenizer
from strata.llm.words import text_slices

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 64
END_ID = 1

_TOKENIZED = "doc_id bigint, source string, part int, before bigint, ids binary"
_PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, source string, window bigint"
)


def _tokenized(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Ids of each document with its end, and the tokens before it in its
    source's queue within this task."""
    tokenizer, part = Tokenizer(folder), TaskContext.get().partitionId()
    queued: dict[str | None, int] = defaultdict(int)
    end = np.array([END_ID], np.uint16).tobytes()
    for batch in text_slices(batches, "text"):
        sources, before, ids = batch.column("source").to_pylist(), [], []
        for source, text in zip(sources, batch.column("text").to_pylist()):
            ids.append(tokenizer.ids(text or "") + end)
            before.append(queued[source])
            queued[source] += len(ids[-1]) // 2
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sources, pa.string()),
                pa.array([part] * len(ids), pa.int32()),
                pa.array(before, pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            names=["doc_id", "source", "part", "before", "ids"],
        )


class Schedule:
    """Where each token of each source's queue goes."""

    def __init__(self, totals: dict, shares: dict, window: int):
        self.sources = {source: i for i, source in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
        self.totals = [totals[s] for s in self.sources]
        self.shares = [Fraction(shares[s]) for s in self.sources]
        self.window = window
        emptied = [self.window_of(s, total - 1) + 1 for s, total in enumerate(self.totals)]
        #: For each source the window from which all other queues are empty.
        self.alone_from = [max([0, *emptied[:s], *emptied[s + 1 :]]) for s in range(len(emptied))]

    def given(self, source: int, windows: int) -> int:
        """Tokens of a queue handed out in the first ``windows`` windows."""
        share = self.shares[source]
        return min(self.totals[source], windows * self.window * share.numerator // share.denominator)

    def window_of(self, source: int, token: int) -> int:
        """The first window after which more than ``token`` tokens are given."""
        share = self.shares[source]
        return -(-(token + 1) * share.denominator // (share.numerator * self.window)) - 1

    def end_of_run(self, source: int, window: int) -> int:
        """Where the tokens that follow one another from this window on end:
        with the window, or with the queue once it is the only one left."""
        return self.totals[source] if window >= self.alone_from[source] else self.given(source, window + 1)

    def layout(self, window: int) -> list[int]:
        """First position of each source's tokens in the window, among all
        tokens packed."""
        before = [self.given(s, window) for s in range(len(self.totals))]
        sizes = [self.given(s, window + 1) - x for s, x in enumerate(before)]
        return (sum(before) + np.cumsum([0, *sizes[:-1]])).tolist()


def _packed(batches: Iterable[pa.RecordBatch], schedule: Schedule, length: int) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _PIECES.split(", ") for field in [field.strip()]]
    layouts: dict[int, list[int]] = {}
    for batch in batches:
        rows = []
        for doc, source, queue_at, packed in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "source", "queue_at", "ids"))):
            ids, s, start = np.frombuffer(packed, np.uint16).astype("<u4"), schedule.sources[source], 0
            while start < len(ids):
                token = queue_at + start
                window = schedule.window_of(s, token)
                if window not in layouts:
                    layouts = {} if len(layouts) > 10_000 else layouts
                    layouts[window] = schedule.layout(window)
                place = layouts[window][s] + token - schedule.given(s, window)
                size = min(len(ids) - start, schedule.end_of_run(s, window) - token, length - place % length)
                crc = zlib.crc32(ids[start : start + size])
                rows.append((doc, start, size, crc, len(ids), place // length, place % length, source, window))
                start += size
        columns = list(zip(*rows)) if rows else [[]] * len(names)
        types = [pa.string() if name == "source" else pa.int64() for name in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str,
    shares: dict[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``sequence_tokens``.

    ``shares`` gives the target proportion of each source's tokens in every
    window of ``window_sequences`` sequences, by default the source's part of
    all tokens; sources missing in it share one more part like the smallest
    one given.  A source keeps its proportion until its queue is empty.  The
    sources are few enough to be named in a mixture, and only their totals
    reach the driver.

    Reads doc_id, text (null: empty) and source (null: a source of its own);
    other columns may have any name.  Each document is followed by ``END_ID``.
    Returns one row per piece of a document: doc_id, start (its tokens before
    the piece), length, ids_crc32 (of unsigned little-endian 32-bit ids),
    doc_tokens, sequence_id, offset, source and window.
    """
    documents = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.col("source").cast("string").alias("source"),
    )
    tokenized = staged(documents.mapInArrow(lambda b: _tokenized(b, tokenizer_dir), _TOKENIZED), "packing")

    size = (F.octet_length("ids") / 2).cast("bigint")
    parts = tokenized.groupBy("source", "part").agg(F.sum(size).alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(parts.withColumn("earlier", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "packing")
    totals = {row.source: row.tokens for row in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}

    if shares is None:
        whole = sum(totals.values())
        shares = {source: Fraction(tokens, whole) for source, tokens in totals.items()}
    else:
        least = min(shares.values())
        wanted = {source: Fraction(shares.get(source, least)) for source in totals}
        shares = {source: share / sum(wanted.values()) for source, share in wanted.items()}
    schedule = Schedule(totals, shares, sequence_tokens * window_sequences)

    same_queue = tokenized.source.eqNullSafe(parts.source) & (tokenized.part == parts.part)
    placed = tokenized.join(parts, same_queue).select(
        tokenized.doc_id, tokenized.source, (tokenized.before + parts.earlier).alias("queue_at"), "ids"
    )
    return placed.mapInArrow(lambda b: _packed(b, schedule, sequence_tokens), _PIECES)
