"""Ranks and shares with the tie and grouping rules of statistics tools.

``average_rank`` and ``share_within`` run on already-aggregated rows (one per
group), so a window without a partition key sorts one row per group, not the
raw data.  ``summed_before`` and ``tied_ranks`` rank any number of rows without
sorting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import spread_join
from strata.session import reliable_checkpoint


def average_rank(value: str, descending: bool = True) -> Column:
    """R's ``rank()``: tied values share the mean of their positions.

    ``rank = 1 + (#larger) + (#equal - 1) / 2`` for descending order, so
    counts 9, 7, 7, 7, 3, 1 rank 1, 3, 3, 3, 5, 6.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    first = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(value))
    return (first + (ties - 1) / 2.0).cast("double")


def share_within(df: DataFrame, value: str, group: list[str], name: str = "share") -> DataFrame:
    """Add ``value`` divided by its total within ``group`` (a fill chart)."""
    total = F.sum(value).over(Window.partitionBy(*group)) if group else F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.col(value) / total)


def summed_before(
    df: DataFrame, order: list[Column], name: str, groups: list[str] | None = None, amount: str | None = None
) -> DataFrame:
    """Add the sum of ``amount`` (by default 1 a row) over all rows before each
    one in ``order``, within its group if ``groups`` are given.

    Rows are dealt to tasks in ranges of groups and order, and each range adds
    what the ranges before it hold, so no task sorts a whole group.  ``order``
    should have few equal rows: equal ones come into one task, and in any order.
    A null group is a group of its own, and a null amount counts as 0.
    """
    groups = groups or []
    value = F.coalesce(F.col(amount), F.lit(0)) if amount else F.lit(1).cast("bigint")
    ranges = df.withColumn("__amount", value).repartitionByRange(*[F.asc(g) for g in groups], *order)
    ranges = reliable_checkpoint(ranges.withColumn("__range", F.spark_partition_id()))
    keys = [F.struct(*groups).alias("__group")] if groups else [F.lit(0).alias("__group")]
    earlier = Window.partitionBy("__group").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "__range").agg(F.sum("__amount").alias("__total"))
    totals = totals.select("__group", "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__earlier"))
    within = Window.partitionBy("__range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.select("*", *keys, F.coalesce(F.sum("__amount").over(within), F.lit(0)).alias("__within"))
    same = (F.col("r.__group") == F.col("t.__group")) & (F.col("r.__range") == F.col("t.__range"))
    before = (F.col("r.__within") + F.col("t.__earlier")).alias(name)
    return summed.alias("r").join(totals.alias("t"), same).select(*[F.col(f"r.`{c}`") for c in df.columns], before)


def tied_ranks(df: DataFrame, value: str, groups: list[str], name: str = "rank") -> DataFrame:
    """Add the rank of ``value``, smallest first, within its group; tied values
    share the mean of their positions, and a null has no rank.

    Positions are summed over distinct values, and a value that many rows share
    is joined back in portions.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    placed = summed_before(counts, [F.asc(value)], "__before", groups, "__n")
    ranks = placed.select(*groups, value, (F.col("__before") + (F.col("__n") + 1) / 2.0).alias(name))
    return spread_join(df, ranks, [*groups, value])
