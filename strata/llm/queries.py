"""The operators applied to the tables of a corpus folder.

Each function takes (spark, base) and returns one result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination,
    html_extraction,
    line_dedup,
    near_dedup,
    ngram_model,
    packing,
    quality_classifier,
    quality_rules,
    source_divergence,
    substring_dedup,
    target_resampling,
)
from strata.session import read_table


def id_fold(folds: int = 5) -> Column:
    """A fold of ``doc_id`` that any system can compute: CRC-32 of its digits."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality_rules.quality_verdicts(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; one fold of labels is held out."""
    labels = read_table(spark, base, "labels").where(id_fold() != 0)
    scores = quality_classifier.quality_scores(read_table(spark, base, "documents"), labels)
    return scores.select("doc_id", (id_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, base, "documents"), shingle_words=4, percent=80)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents holding a benchmark item."""
    return decontamination.contained_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def recurring_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Every document without template lines that recur across documents."""
    cleaned = line_dedup.drop_recurring_lines(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def repeated_string_removal(spark: SparkSession, base: str) -> DataFrame:
    """What removing repeated 50-byte strings leaves of every document."""
    cleaned = substring_dedup.remove_repeated_strings(read_table(spark, base, "documents"), length=50)
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.cast("bigint").alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Article text of every page."""
    return html_extraction.main_texts(read_table(spark, base, "pages"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document; one fold is not learnt from."""
    documents = read_table(spark, base, "documents")
    model = ngram_model.fit_bigram_model(documents.where(id_fold() != 1))
    scores = ngram_model.score_texts(documents, model)
    return scores.select("doc_id", (id_fold() == 1).alias("held_out"), *scores.columns[1:])


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """Five percent of the documents, drawn to resemble the benchmark's texts."""
    sampled = target_resampling.resample_towards(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergence_audit(spark: SparkSession, base: str) -> DataFrame:
    """Differences between the sources of each language, and their own terms."""
    return source_divergence.audit_sources(read_table(spark, base, "documents"))
