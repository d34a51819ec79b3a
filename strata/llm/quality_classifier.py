"""Text quality scores learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: a linear model minimises the non-negative
unbiased risk ``prior * P(+) + max(0, U(-) - prior * P(-))``, with losses over
trusted good documents (P) and over web text of unknown quality (U).  No
document is used as an example of bad text; labelled rows only give the class
prior and, at the end, the scale on which scores are probabilities.

Inputs of a score are shares of byte values, word repetition, word length and
line repetition, computed over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.words import distinct_by_text, flat_bytes, span_hashes, text_slices, word_spans

#: Documents of each kind (trusted, unlabelled, for the scale) in the fit.
FIT_DOCUMENTS = 6000
STEPS, RATE, WEIGHT_DECAY = 600, 0.02, 1e-3
_BYTES_KEPT = [*range(0x20, 0x7F), 0x0A]


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text; a text without bytes gives zeros."""
    data, bounds = flat_bytes(column)
    n, sizes = len(column), np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    counts = np.bincount(owner * 256 + data, minlength=256 * n).reshape(n, 256)
    share = lambda x, of: x / np.maximum(of, 1)
    starts, ends, words = word_spans(data, bounds)
    lines, line_ends, line_bounds = word_spans(data, bounds, b"\n")
    features = [np.sqrt(share(counts[:, _BYTES_KEPT], sizes[:, None])), share(counts[:, 128:].sum(axis=1), sizes)[:, None]]
    features.append(np.sqrt(share(counts[:, 65:91].sum(axis=1), sizes))[:, None])
    for at, to, of in ((starts, ends, words), (lines, line_ends, line_bounds)):
        number = np.diff(of)
        _, text = distinct_by_text(span_hashes(data, at, to), np.repeat(np.arange(n), number))
        distinct = np.bincount(text, minlength=n)
        features.append(np.stack([np.log1p(number), share(distinct, number), np.log1p(number) - np.log1p(distinct)], axis=1))
    letters = np.append(0, np.cumsum(ends - starts))
    features.append(share(letters[words[1:]] - letters[words[:-1]], np.diff(words))[:, None])
    return np.concatenate(features, axis=1)


@dataclass
class QualityModel:
    """Linear scores on standardised features, as probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8) @ self.weights + self.offset

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.raw(features) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_positive_unlabelled(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with the logistic loss by Adam steps.

    Where the estimated risk of the negative class falls below zero, the step
    goes the other way for that part, as the non-negative estimator asks.
    """
    both = np.concatenate([trusted, unlabelled])
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (np.column_stack([np.clip((x - mean) / spread, -8, 8), np.ones(len(x))]) for x in (trusted, unlabelled))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        fp, fu = p @ w, u @ w
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        gradient_negative = u.T @ _sigmoid(fu) / len(u) - prior * (p.T @ _sigmoid(fp)) / len(p)
        gradient = prior * (p.T @ -_sigmoid(-fp)) / len(p) + gradient_negative if negative >= 0 else -gradient_negative
        gradient = gradient + WEIGHT_DECAY * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, w[:-1], float(w[-1]))


def _scaled(model: QualityModel, features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit slope and shift of the logistic scale (Newton steps, smoothed targets)."""
    x = np.column_stack([model.raw(features), np.ones(len(features))])
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        y = _sigmoid(x @ w)
        hessian = (x * (y * (1 - y))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (y - target) + 1e-3 * (w - [1.0, 0.0])), -1, 1)
    model.slope, model.shift = max(float(w[0]), 1e-3), float(w[1])
    return model


def fit_quality_model(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> QualityModel | None:
    """Fit on at most ``fit_documents`` documents of each kind, chosen by hash.

    ``labels`` holds doc_id and quality (1 good, 0 bad; null rows are left
    out), only the rows to learn from; ``documents`` doc_id and text.  Without
    a labelled document of both kinds there is nothing to learn: None.
    """
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    labels = labels.where("quality IN (0, 1)").dropDuplicates(["doc_id"])
    chosen = lambda rows, salt: rows.orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(fit_documents)
    kinds = [
        chosen(labels.where("quality = 1").select("doc_id"), 1).withColumn("kind", F.lit("trusted")),
        chosen(documents.select("doc_id"), 2).withColumn("kind", F.lit("unlabelled")),
        chosen(labels.select("doc_id", "quality"), 3).select("doc_id", F.concat(F.lit("scale"), "quality").alias("kind")),
    ]
    picked = staged(kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).coalesce(1), "quality-classifier")
    rows = documents.join(picked, "doc_id").select("kind", "text").mapInArrow(_with_features, "kind string, features binary").toArrow()
    kind = np.array(rows.column("kind").to_pylist(), dtype=object)
    features = np.array([np.frombuffer(x, np.float64) for x in rows.column("features").to_pylist()])
    good, bad = int((kind == "scale1").sum()), int((kind == "scale0").sum())
    if not good or not bad or not (kind == "trusted").any():
        return None
    order = np.lexsort(features.T[:8])  # the same fit whatever order the rows came in
    kind, features = kind[order], features[order]
    model = fit_positive_unlabelled(features[kind == "trusted"], features[kind == "unlabelled"], good / (good + bad))
    scale = (kind == "scale1") | (kind == "scale0")
    return _scaled(model, features[scale], kind[scale] == "scale1")


def _with_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows = [row.tobytes() for row in text_features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(rows, pa.binary())], names=["kind", "features"])


def _scores(batches: Iterable[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        score = model.probability(text_features(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], names=["doc_id", "score"])


def quality_scores(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Probability that each document is of good quality: doc_id, score.

    Every whole text is scored; a null text counts as empty.  Only doc_id and
    text of ``documents`` are read.  Without labels of both kinds every score
    is 0.5.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = fit_quality_model(documents, labels, fit_documents)
    return documents.mapInArrow(lambda batches: _scores(batches, model), "doc_id bigint, score double")


def _good_rows(batches: Iterable[pa.RecordBatch], model: QualityModel | None, least: float) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        good = model.probability(text_features(batch.column("text"))) >= least if model else np.ones(batch.num_rows, bool)
        yield batch.filter(pa.array(good))


def keep_good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``documents``, all columns, whose score is ``least`` or more.

    ``text`` must be a string column.  Nothing is shuffled.
    """
    model = fit_quality_model(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), labels)
    return documents.mapInArrow(lambda batches: _good_rows(batches, model, least), documents.schema)
