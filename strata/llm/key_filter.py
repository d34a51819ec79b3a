"""A set of integer keys as bits, small enough to send to every task.

The filter has one size for any number of keys.  It never misses a key; others
pass it by chance, more of them the fuller it is, so what passes must be checked
or be harmless.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2**28


def key_filter(rows: DataFrame, key: Column) -> Broadcast:
    """Set a bit for every ``key`` (bigint, not null) of ``rows``; the driver
    gets at most FILTER_BITS / 64 rows."""
    keys = rows.select(key.alias("key"))
    words = keys.groupBy(F.shiftright(F.pmod("key", F.lit(FILTER_BITS)), 6).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(pmod(key, 64L) AS int)))").alias("bits")
    )
    found, filled = words.toArrow(), np.zeros(FILTER_BITS // 64, np.uint64)
    filled[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(filled)


def may_contain(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys pass the filter."""
    bit = keys.view(np.uint64) % np.uint64(FILTER_BITS)
    return (filled[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
