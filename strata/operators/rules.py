"""Constraint checks as queries that return the violating keys or counts.

Each check is a distributed aggregate or anti-join:
* duplicate keys: ``groupBy(key).count()`` (partial aggregation first, so a
  hot key reaches the shuffle as one row per partition);
* orphans: the child is reduced to (value, rows) per key before the
  ``left_anti`` join with the parent's keys, so the join sees each value once;
* check, not-null and width rules: one ``count_if`` per rule, all rules of a
  table in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.declared import Check

VIOLATION_COLUMNS = ["rule", "kind", "key_value", "n_rows"]


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per key value held by more than one row (exact repeats
    included), plus one row for null keys; ``n_rows`` counts the rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))
    return bad.select(
        F.lit(f"{table}.{key}").alias("rule"),
        F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("kind"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def repeated_values(df: DataFrame, table: str, col: str) -> DataFrame:
    """One row per non-null value of a UNIQUE column held by more than one
    row; nulls never violate.  Counting is a partial aggregate before the
    shuffle, so a value repeated in a third of all rows costs one row per
    map task."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1).select(
        F.lit(f"{table}.{col}").alias("rule"),
        F.lit("duplicate").alias("kind"),
        F.col(col).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def orphan_keys(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row per non-null child key value with no parent row."""
    values = child.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull())
    missing = values.join(parents, col, "left_anti")
    return missing.select(
        F.lit(f"{table}.{col}").alias("rule"),
        F.lit("orphan").alias("kind"),
        F.col(col).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def rule_counts(df: DataFrame, named_violations: list[tuple[str, Column]]) -> DataFrame:
    """Count the rows flagged by each named boolean column, in one pass.

    Returns one row per rule (``rule``, ``violations``), zero included.
    """
    if not named_violations:
        return df.sparkSession.createDataFrame([], "rule string, violations bigint")
    agg = df.agg(*[F.count_if(v).alias(f"__v{i}") for i, (_, v) in enumerate(named_violations)])
    entries = [
        F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"__v{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, (name, _) in enumerate(named_violations)
    ]
    return agg.select(F.inline(F.array(*entries)))


def check_violations(checks: list[Check]) -> list[tuple[str, Column]]:
    return [(c.name, c.violated()) for c in checks]


def not_null_violations(table: str, columns: list[str]) -> list[tuple[str, Column]]:
    return [(f"notnull_{table}_{c}", F.col(c).isNull()) for c in columns]


def too_long(col: str, width: int) -> Column:
    """A non-null text longer than ``width`` characters (spaces count)."""
    return F.coalesce(F.char_length(F.col(col)) > width, F.lit(False))


def too_many_digits(col: str, digits: int) -> Column:
    """A non-null integer that needs more than ``digits`` digits."""
    return F.coalesce(F.abs(F.col(col)) >= F.lit(10**digits), F.lit(False))
