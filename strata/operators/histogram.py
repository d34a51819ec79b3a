"""Histogram datasets: every bin present, optionally stacked by series.

Counting is one grouped aggregate on (bin[, series]); the full grid of bins
(and series) comes from a generated sequence exploded from one row, then the
counts are left-joined so empty bins read 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.bins import fixed_bin


def _edges(lo: float, hi: float, bins: int):
    w = (hi - lo) / bins
    return (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)), (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w))


def fixed_histogram(df: DataFrame, value: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Rows per bin 0..bins-1: bin, bin_lo, bin_hi, n (0 when empty)."""
    counts = (
        df.select(fixed_bin(F.col(value), lo, hi, bins).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b_lo, b_hi = _edges(lo, hi, bins)
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), b_lo.alias("bin_lo"), b_hi.alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def stacked_histogram(df: DataFrame, value: str, series: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Rows per (bin, series) for the non-null series values in ascending
    order: n, and ``cumulative`` = n summed over this and earlier series of
    the bin.  Rows with a null series are dropped."""
    rows = df.filter(F.col(series).isNotNull()).select(
        fixed_bin(F.col(value), lo, hi, bins).alias("bin"), F.col(series)
    )
    counts = rows.filter(F.col("bin").isNotNull()).groupBy("bin", series).agg(F.count(F.lit(1)).alias("n"))
    names = df.filter(F.col(series).isNotNull()).select(series).distinct()
    grid = (
        names.agg(F.array_sort(F.collect_list(series)).alias("__s"))
        .select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "__s")
        .select("bin", F.explode("__s").alias(series))
    )
    joined = grid.join(counts, ["bin", series], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    cum = F.sum("n").over(
        Window.partitionBy("bin").orderBy(F.col(series).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(F.col("bin").cast("int").alias("bin"), series, "n", cum.cast("bigint").alias("cumulative"))
