"""Joins with the matching rules of data-frame tools, and fact folding.

``null_safe_join`` matches a null key to a null key (dplyr's default), keeps
one copy of each key column, coalesces keys on right and full joins, and
suffixes other shared column names instead of leaving ambiguous columns.
Spark plans ``a <=> b`` as an ordinary equi-join on ``(coalesce(a, d),
isnull(a))``, so the join still hashes or sorts on the key.

``spread_join`` is the same join for tables where one key, null included, holds
a large part of the rows: those rows are dealt over many tasks, and what they
match is repeated for each.

``fold`` chains such joins over a spine table and ``fold_growth`` reports how
each step multiplies the rows without materialising the fold: every step's
right side is first reduced to a match count per key, so the report costs
one aggregate per table plus joins of one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import reliable_checkpoint

#: Portions of a task's share of rows that a hot key is cut into, so that tasks
#: which get several of them still do about the same work.
_PORTIONS = 8

KeySpec = list[str | tuple[str, str]]


def _pairs(on: KeySpec) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else tuple(k) for k in on]


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: KeySpec,
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
    na_matches: str = "na",
) -> DataFrame:
    """Join like dplyr's ``*_join``: keys null-safe (unless ``na_matches`` is
    'never'), left key names kept, shared non-key names suffixed.  A right
    column named like a left key is suffixed too, so no name occurs twice."""
    pairs = _pairs(on)
    lkeys = [a for a, _ in pairs]
    rkeys = [b for _, b in pairs]
    l = left.alias("__l")
    r = right.alias("__r")
    cond = reduce(
        lambda x, y: x & y,
        [
            (F.col(f"__l.`{a}`").eqNullSafe(F.col(f"__r.`{b}`")) if na_matches == "na"
             else F.col(f"__l.`{a}`") == F.col(f"__r.`{b}`"))
            for a, b in pairs
        ],
    )
    joined = l.join(r, cond, how)
    shared = (set(left.columns) & set(right.columns)) - set(lkeys) - set(rkeys)
    out = []
    for c in left.columns:
        if c in lkeys:
            b = rkeys[lkeys.index(c)]
            if how in ("right", "right_outer", "full", "outer", "full_outer"):
                out.append(F.coalesce(F.col(f"__l.`{c}`"), F.col(f"__r.`{b}`")).alias(c))
            else:
                out.append(F.col(f"__l.`{c}`").alias(c))
        elif c in shared:
            out.append(F.col(f"__l.`{c}`").alias(c + suffixes[0]))
        else:
            out.append(F.col(f"__l.`{c}`").alias(c))
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined.select(*out)
    for c in right.columns:
        if c in rkeys:
            continue
        name = c + suffixes[1] if c in shared or c in left.columns else c
        out.append(F.col(f"__r.`{c}`").alias(name))
    return joined.select(*out)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: KeySpec,
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
    na_matches: str = "na",
) -> DataFrame:
    """``null_safe_join`` (inner, left, semi or anti) without a hot key in one task.

    A key is hot if it has more rows of ``left`` than a task's share of them, so
    there are fewer hot keys than shuffle partitions, and they are broadcast.
    Their rows are dealt by a hash of the whole row; copies of one row stay
    together.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("spread_join repeats the right side, so it supports inner, left, left_semi and left_anti joins")
    spark = left.sparkSession
    pairs = _pairs(on)
    lkeys, rkeys = [a for a, _ in pairs], [b for _, b in pairs]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = left.groupBy(*lkeys).agg(F.count(F.lit(1)).alias("__n"))
    counts = reliable_checkpoint(counts)
    share = (counts.agg(F.sum("__n")).first()[0] or 0) / tasks
    hot = counts.where(F.col("__n") > share).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(lkeys)],
        F.ceil(F.col("__n") * _PORTIONS / F.lit(share or 1.0)).cast("int").alias("__portions"),
    )

    def with_portions(side: DataFrame, keys: list[str]) -> DataFrame:
        same = reduce(lambda x, y: x & y, [side[k].eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
        known = side.join(F.broadcast(hot), same, "left").select(*[side[c] for c in side.columns], "__portions")
        return known.withColumn("__portions", F.coalesce("__portions", F.lit(1)))

    dealt = with_portions(left, lkeys).withColumn("__portion", F.pmod(F.xxhash64(*[left[c] for c in left.columns]), "__portions").cast("int"))
    repeated = with_portions(right, rkeys).withColumn("__portion", F.explode(F.sequence(F.lit(0), F.col("__portions") - 1)))
    joined = null_safe_join(dealt.drop("__portions"), repeated.drop("__portions"), [*on, "__portion"], how, suffixes, na_matches)
    return joined.drop("__portion")


@dataclass
class FoldStep:
    """One join of a fold: ``table`` joined on ``on`` with ``how``."""

    name: str
    table: DataFrame
    on: KeySpec
    how: str = "left"


def fold(spine: DataFrame, steps: list[FoldStep], na_matches: str = "na") -> DataFrame:
    """Fold ``steps`` into ``spine`` in order, as one lazy plan."""
    out = spine
    for s in steps:
        out = null_safe_join(out, s.table, s.on, s.how, suffixes=("", f"_{s.name}"), na_matches=na_matches)
    return out


def fold_growth(spine: DataFrame, steps: list[FoldStep]) -> DataFrame:
    """Rows after each left-join step of a null-safe fold, and the null keys
    that meet at each step.

    Step 1 is the spine alone.  Step i+1 reports ``rows_out`` after joining
    ``steps[i]``, ``null_key_rows_left`` (rows entering the step with a null
    key part) and ``null_key_rows_right`` (rows of the joined table with a
    null key part).  Only left joins whose keys are spine columns are
    supported: each row entering a step leaves it max(1, matches) times, so
    the counts are derived from per-key match counts and the fold itself is
    never built.
    """
    for s in steps:
        if s.how not in ("left", "left_outer", "leftouter"):
            raise ValueError("fold_growth supports left joins only")
    needed = [a for s in steps for a, _ in _pairs(s.on)]
    missing = sorted(set(needed) - set(spine.columns))
    if missing:
        raise ValueError(f"fold_growth needs every join key on the spine; missing {missing}")
    cur = spine.select(*dict.fromkeys(needed)).withColumn("__w", F.lit(1).cast("bigint"))
    aggs = [F.count(F.lit(1)).alias("rows_1")]
    right_nulls = []
    for i, s in enumerate(steps, start=2):
        pairs = _pairs(s.on)
        lkeys = [a for a, _ in pairs]
        rkeys = [b for _, b in pairs]
        counts = s.table.groupBy(*rkeys).agg(F.count(F.lit(1)).alias(f"__m{i}"))
        right_nulls.append(
            s.table.agg(
                F.count_if(reduce(lambda x, y: x | y, [F.col(b).isNull() for b in rkeys])).alias("n")
            ).select(F.lit(i).alias("step"), F.col("n").alias("null_key_rows_right"))
        )
        null_left = reduce(lambda x, y: x | y, [F.col(a).isNull() for a in lkeys])
        cur = cur.withColumn(f"__nl{i}", null_left)
        cur = null_safe_join(cur, counts, list(zip(lkeys, rkeys)), "left")
        cur = cur.withColumn(f"__w{i}", F.col("__w")).withColumn(
            "__w", F.col("__w") * F.coalesce(F.col(f"__m{i}"), F.lit(1))
        )
        aggs.append(F.sum("__w").alias(f"rows_{i}"))
        aggs.append(F.sum(F.when(F.col(f"__nl{i}"), F.col(f"__w{i}")).otherwise(0)).alias(f"nl_{i}"))
    totals = cur.agg(*aggs)
    n = len(steps) + 1
    entries = [
        F.struct(
            F.lit(1).alias("step"),
            F.col("rows_1").cast("bigint").alias("rows_out"),
            F.lit(0).cast("bigint").alias("null_key_rows_left"),
        )
    ] + [
        F.struct(
            F.lit(i).alias("step"),
            F.coalesce(F.col(f"rows_{i}"), F.lit(0)).cast("bigint").alias("rows_out"),
            F.coalesce(F.col(f"nl_{i}"), F.lit(0)).cast("bigint").alias("null_key_rows_left"),
        )
        for i in range(2, n + 1)
    ]
    per_step = totals.select(F.inline(F.array(*entries)))
    rights = reduce(lambda a, b: a.unionByName(b), right_nulls) if right_nulls else None
    out = per_step.join(rights, "step", "left") if rights is not None else per_step
    return out.select(
        F.col("step").cast("int").alias("step"),
        "rows_out",
        "null_key_rows_left",
        F.coalesce(F.col("null_key_rows_right"), F.lit(0)).cast("bigint").alias("null_key_rows_right"),
    )
