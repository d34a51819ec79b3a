"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, base), works on all rows of ``docs`` and returns
the next stage's documents; the last returns the packed pieces.  ``run``
applies them to the documents of a folder, writing each stage's result to the
cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import contained_items
from strata.llm.line_dedup import drop_recurring_lines
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import keep_good_documents
from strata.llm.staging import staged
from strata.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Reject documents that the quality classifier scores below 0.3."""
    return keep_good_documents(docs, read_table(spark, base, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take template lines that recur across documents out of the texts.

    A document that had nothing else is dropped; n_chars follows the text.
    """
    cleaned = drop_recurring_lines(docs).where("n_dropped = 0 OR length(trim(text)) > 0")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = staged(near_duplicates(docs).where("NOT kept").select("doc_id"), "pipeline")
    return docs.join(dropped, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents holding an item of the benchmark.

    Items of fewer than five words are phrases that clean documents use too, so
    they drop nothing.
    """
    items = read_table(spark, base, "benchmark").where(F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+")) >= 5)
    leaks = staged(contained_items(docs, items).select("doc_id").distinct(), "pipeline")
    return docs.join(leaks, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the documents into training sequences in the sources' proportions."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base), "pipeline")
    return STAGES[-1][1](spark, docs, base)
