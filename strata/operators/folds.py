"""Stratified k-fold assignment without shuffling.

The rule is that of a classifier's default cross-validation: classes are
taken in order of their first row, the sorted sequence of class codes is
dealt round-robin into ``n_splits`` folds to decide how many rows of each
class every fold receives, and each class then fills fold 0, fold 1, ... with
consecutive rows in row order.  Row order is given by a unique key column.

A row's fold depends on its position within its class.  Ranking a whole
class in one window would put up to all rows of a two-class table into one
task, so positions are computed in key-range buckets instead: bucket bounds
are approximate quantiles of the key (a bounded list), each (class, bucket)
is numbered by a window of bounded size, and a bucket's offset is the sum of
the counts of the earlier buckets of its class, taken from the small table
of (class, bucket) counts.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def _fold_ends(before: Column, n: Column, n_splits: int) -> Column:
    """Where each fold but the last ends within a class of ``n`` rows that has
    ``before`` rows of other classes ahead of it in the dealt sequence."""
    dealt = lambda rows, fold: F.floor((rows + (n_splits - 1 - fold)) / n_splits)
    ends, end = [], F.lit(0).cast("bigint")
    for fold in range(n_splits - 1):
        end = end + dealt(before + n, fold) - dealt(before, fold)
        ends.append(end)
    return F.array(*ends).cast("array<bigint>")


def stratified_folds(df: DataFrame, label: str, key: str, n_splits: int = 5, fold_col: str = "fold") -> DataFrame:
    """``df`` with ``fold_col`` (0..n_splits-1) assigned per class in ``key``
    order.  ``key`` must be unique per row; a null label is a class of its own.
    Classes are put in order as one row each."""
    ahead = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first"))
    classes = classes.withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    classes = classes.select(F.col(label).alias("__clabel"), _fold_ends(F.col("before"), F.col("n"), n_splits).alias("__ends"))

    buckets = max(1, df.count() // ROWS_PER_BUCKET)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(key, probs, min(0.001, 0.1 / buckets)))) if probs else []
    splits = [float("-inf")] + [float(c) for c in cuts if c is not None] + [float("inf")]
    if len(splits) < 3:
        keyed = df.withColumn("__bucket", F.lit(0.0))
    else:
        keyed = df.withColumn("__key_d", F.col(key).cast("double"))
        keyed = Bucketizer(splits=splits, inputCol="__key_d", outputCol="__bucket").transform(keyed).drop("__key_d")

    within = F.row_number().over(Window.partitionBy(label, "__bucket").orderBy(key)) - 1
    numbered = keyed.withColumn("__local", within)
    counts = keyed.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(label).alias("__olabel"), F.col("__bucket").alias("__obucket"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
    )
    offsets = offsets.join(classes, F.col("__olabel").eqNullSafe(F.col("__clabel")))
    on = F.col(label).eqNullSafe(F.col("__olabel")) & (F.col("__bucket") == F.col("__obucket"))
    position = F.col("__offset") + F.col("__local")
    fold = F.size(F.filter("__ends", lambda end: end <= position))
    return numbered.join(offsets, on).withColumn(fold_col, fold).drop(
        "__bucket", "__local", "__olabel", "__obucket", "__offset", "__clabel", "__ends"
    )
