"""Numeric expressions with exact rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean_rounded(total_units: Column, n: Column, scale: int, precision: int) -> Column:
    """Mean of values stored as integer units of 10**-scale, rounded once.

    ``total_units`` is the exact integer sum of the values times 10**scale
    and ``n`` their count.  The mean is rounded to ``scale`` places, half away
    from zero, in integer arithmetic: Spark's ``avg`` on ``decimal(3,1)``
    yields ``decimal(7,5)`` and rounding that again could round twice.
    Null when ``n`` is 0 or null.
    """
    num = F.abs(total_units) * 2 + n
    den = n * 2
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)")
    q = (whole / den.cast("decimal(38,0)")).cast("decimal(38,0)")
    signed = F.when(total_units < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})"))
