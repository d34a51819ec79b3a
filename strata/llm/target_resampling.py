"""Drawing documents so that the sample resembles target texts.

A document's features are its runs of one to three words, counted in 10,000
hash buckets.  Each bucket has a gain: the log ratio of the target's and the
corpus's share of features there, in whole thousandths.  A document's weight is
the sum of gains over its features, and adding Gumbel noise to the weights and
taking the highest draws without replacement in proportion to the ratios.

Counts are kept bit-sliced: plane ``j`` of a document has a bit for every
bucket whose count has bit ``j``.  Summed per position over all documents, the
planes give the corpus's counts.  Gains are sliced alike, with the top plane
negative, so a weight is exact integer work on whole planes::

    weight = sum over j, k of 2^j * 2^k * popcount(counts_j AND gains_k)
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.word_arrays import byte_ranges, lower_case_words
from strata.llm.words import text_slices
from strata.operators.ranking import summed_before

BUCKETS = 10_000
RUN_WORDS = 3
#: All but digits, lower-case letters and whatever lies beyond ASCII.
SEPARATORS = byte_ranges((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_PLANE_WORDS = -(-BUCKETS // 64)
_PLANE_BITS = 64 * _PLANE_WORDS
#: Documents whose counts are held unpacked at a time, and planes summed in single bytes.
_DOCUMENTS, _SUMMED = 256, 255

_SLICED = "doc_id bigint, n_words bigint, n_features bigint, planes binary"


def _zero_byte_steps() -> np.ndarray:
    """Tables ``[k, j, b]``: what 2^k zero bytes after a text make of byte
    ``j`` of its CRC-32 when that byte is ``b``."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    steps = [crc[values & 255] ^ (values >> 8)]
    for _ in range(31):
        steps.append(_through(steps[-1], steps[-1]))
    return np.array(steps)


def _through(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


_STEPS = _zero_byte_steps()
_SPACE = np.uint32(zlib.crc32(b" "))


def _joined_crc(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together, ``sizes`` being the second ones' bytes."""
    for k in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(sizes >> k & 1)
        first[longer] = _through(_STEPS[k], first[longer])
    return first ^ second


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and the number of words of each text.

    A feature's bucket is the CRC-32 of its UTF-8 bytes, words joined by a
    space, modulo ``BUCKETS``.
    """
    words = lower_case_words(column, SEPARATORS)
    known = words.dictionary.to_pylist()
    crc = np.array([zlib.crc32(w) for w in known], np.uint32)[words.codes]
    sizes = np.array([len(w) for w in known], np.int64)[words.codes]
    buckets, texts, run = [crc % BUCKETS], [words.texts], crc
    for size in range(1, RUN_WORDS):
        begins = np.flatnonzero(words.texts[size:] == words.texts[:-size]) if len(crc) > size else np.empty(0, np.int64)
        run = run[: len(crc)].copy()
        ends = begins + size
        run[begins] = _joined_crc(_through(_STEPS[0], run[begins]) ^ _SPACE, crc[ends], sizes[ends])
        buckets.append(run[begins] % BUCKETS)
        texts.append(words.texts[begins])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(texts), np.bincount(words.texts, minlength=len(column))


def _sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's counts as planes, as many as its largest count needs."""
    for piece in text_slices(batches, "text"):
        for first in range(0, piece.num_rows, _DOCUMENTS):
            batch = piece.slice(first, _DOCUMENTS)
            buckets, texts, n_words = feature_buckets(batch.column("text"))
            counts = np.bincount(texts * _PLANE_BITS + buckets, minlength=batch.num_rows * _PLANE_BITS).reshape(-1, _PLANE_BITS)
            most = [int(m).bit_length() for m in counts.max(axis=1)]
            planes = [np.packbits((counts >> j & 1).astype(bool), axis=1) for j in range(max(most))]
            kept = [b"".join(planes[j][i] for j in range(n)) for i, n in enumerate(most)]
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(counts.sum(axis=1), pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "planes"])


def sliced_counts(documents: DataFrame) -> DataFrame:
    """n_words, n_features and planes (the bucket counts, lowest bits first)
    of every document."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_sliced, _SLICED)


def _stacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All planes of a column under one another, the bit each stands for, and
    the bounds of each document's planes."""
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    stacked = data[bounds[0] : bounds[-1]].view(np.uint64).reshape(-1, _PLANE_WORDS)
    bounds = (bounds - bounds[0]) // (8 * _PLANE_WORDS)
    return stacked, np.arange(len(stacked)) - np.repeat(bounds[:-1], np.diff(bounds)), bounds


def _positional_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_PLANE_BITS, np.int64)
    for batch in batches:
        planes, bits, _ = _stacked(batch.column("planes"))
        for j in np.unique(bits):
            own = planes[bits == j].view(np.uint8)
            for first in range(0, len(own), _SUMMED):
                ones = np.unpackbits(own[first : first + _SUMMED], axis=1)
                total += np.add.reduce(ones, axis=0, dtype=np.uint8).astype(np.int64) << j
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int64)), pa.array(total[:BUCKETS])], names=["bucket", "n"])


def bucket_totals(sliced: DataFrame) -> np.ndarray:
    """Features of all documents in each bucket; only these totals, one a
    bucket, reach the driver."""
    sums = sliced.select("planes").mapInArrow(_positional_sums, "bucket bigint, n bigint")
    total = np.zeros(BUCKETS, np.int64)
    for row in sums.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural log of each bucket's share in the target
    over its share in the corpus, one feature added to every bucket."""
    wanted, given = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    ratio = lambda t, s: float((t + 1) * given) / float((s + 1) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(int(t), int(s)))) for t, s in zip(target, corpus)], np.int64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bit planes of signed gains, and what a bit of each plane is worth."""
    width = max(int(max(gains.max(), -gains.min())).bit_length(), 1)
    padded = np.concatenate([gains, np.zeros(_PLANE_BITS - BUCKETS, np.int64)])
    planes = np.array([np.packbits((padded >> k & 1).astype(bool)).view(np.uint64) for k in range(width + 1)])
    return planes, [*(2**k for k in range(width)), -(2**width)]


def _weighed(batches: Iterable[pa.RecordBatch], gains: np.ndarray, worth: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        planes, bits, bounds = _stacked(batch.column("planes"))
        values = np.zeros(len(planes), np.int64)
        for gain, each in zip(gains, worth):
            values += np.bitwise_count(planes & gain).sum(axis=1, dtype=np.int64) * each
        upto = np.concatenate([[0], np.cumsum(values << bits)])
        weight = pa.array(upto[bounds[1:]] - upto[bounds[:-1]])
        columns = [*(batch.column(n) for n in ("doc_id", "n_words", "n_features")), weight]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])


def resample_towards(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words so that
    they resemble the texts of ``target``.

    Reads doc_id (unique) and text of ``documents`` and text of ``target``;
    other columns may have any name.  A null or empty text has no features and
    weight 0.  Noise comes from a hash of ``seed`` and doc_id, so a rerun draws
    the same documents.  Returns every document once per row: doc_id, n_words,
    n_features, weight, score (weight and noise) and rank, from 1 for the
    highest score, ties to the smaller doc_id; null for documents not drawn.
    """
    sliced = staged(sliced_counts(documents), "target-resampling")
    wanted = bucket_totals(sliced_counts(target.select(F.lit(0).alias("doc_id"), "text")))
    planes, worth = gain_planes(bucket_gains(bucket_totals(sliced), wanted))
    weighed = sliced.mapInArrow(lambda b: _weighed(b, planes, worth), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")

    noise_hash = F.sha2(F.concat_ws(":", F.lit(str(seed)), "doc_id"), 256)
    uniform = (F.conv(F.substring(noise_hash, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    eligible = F.col("n_words") >= min_words
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).withColumn("eligible", eligible)
    drawn = sliced.where(eligible).count() * percent // 100
    placed = summed_before(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "before")
    rank = F.when(F.col("eligible") & (F.col("before") < drawn), F.col("before") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
