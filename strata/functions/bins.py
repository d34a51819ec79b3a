"""Fixed-width bins with NumPy's edge rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """0-based bin of ``v`` among ``bins`` equal bins over ``[lo, hi]``.

    Bin i holds ``lo + i*w <= v < lo + (i+1)*w`` compared against those edge
    values themselves, so a value that ``floor((v - lo) / w)`` would put one
    bin off by floating-point error moves back to the bin its edges say; the
    last bin also holds ``v = hi``.  Null for null values and values outside
    ``[lo, hi]``.
    """
    w = (hi - lo) / bins
    guess = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    low_edge = F.lit(lo) + guess.cast("double") * F.lit(w)
    high_edge = F.lit(lo) + (guess + 1).cast("double") * F.lit(w)
    fixed = F.when(v < low_edge, guess - 1).when(v >= high_edge, guess + 1).otherwise(guess)
    clamped = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    return F.when(v.isNull() | (v < F.lit(lo)) | (v > F.lit(hi)), F.lit(None).cast("int")).when(
        v == F.lit(hi), F.lit(bins - 1)
    ).otherwise(clamped)
