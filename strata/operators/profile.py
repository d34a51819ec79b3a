"""Column profiles that can be merged without reading the rows again.

A profile holds exact counts and, for what can't be added up, sketches: one of
the distinct values of a column, one of its quantiles.  Profiles of parts merge
into the profile of the whole, so each part of a growing table is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits of the distinct sketch's registers (16,384: about 1 % standard error), and
#: accuracy of the quantile sketch (ranks within about 0.4 %).
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000


def column_profiles(df: DataFrame, part: Column, columns: list[str]) -> DataFrame:
    """One row per value of ``part`` and column: part, column_name, row_count,
    nulls, distinct_sketch and, for numbers, quantile_sketch."""
    profiles = []
    for name in columns:
        value, number = F.col(name), isinstance(df.schema[name].dataType, T.NumericType)
        quantiles = F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SIZE) if number else F.lit(None).cast("binary")
        text = value.cast("string")
        profiles.append((name, [F.count(F.lit(1)), F.count_if(value.isNull()), F.hll_sketch_agg(text, DISTINCT_BITS), quantiles]))
    fields = ["row_count", "nulls", "distinct_sketch", "quantile_sketch"]
    wide = df.groupBy(part.alias("part")).agg(*[c.alias(f"{i}_{f}") for i, (_, cs) in enumerate(profiles) for f, c in zip(fields, cs)])
    entries = [F.struct(F.lit(name).alias("column_name"), *[F.col(f"`{i}_{f}`").alias(f) for f in fields]) for i, (name, _) in enumerate(profiles)]
    return wide.select("part", F.inline(F.array(*entries)))


def merged_profiles(profiles: DataFrame, period: Column) -> DataFrame:
    """Profiles merged by ``period``, an expression of ``part``, with
    distinct_values and the quartiles q25, median and q75 (null for columns that
    aren't numbers, and without values)."""
    merged = profiles.groupBy(period.alias("period"), "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("quantile_sketch", QUANTILE_SIZE).alias("sketch"),
    )
    known = F.coalesce(F.kll_sketch_get_n_double("sketch"), F.lit(0)) > 0
    quartile = lambda share: F.when(known, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
    return merged.select(
        "period", "column_name", "row_count", "nulls", "distinct_values",
        quartile(0.25).alias("q25"), quartile(0.5).alias("median"), quartile(0.75).alias("q75"),
    )
