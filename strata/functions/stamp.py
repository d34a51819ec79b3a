"""Run stamp columns for reports.

A report printed from a database session usually carries the time it was
run and the account that ran it.  ``with_run_stamp`` adds both as the last
two columns; the time is fixed once per query (Spark evaluates
``current_timestamp`` once per query, so every row of a run shows the same
instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_run_stamp(df: DataFrame, time_col: str = "run_at", user_col: str = "run_by") -> DataFrame:
    """``df`` with the run time (``timestamp_ntz``, session time zone) and the
    submitting user appended."""
    return df.select(
        "*",
        F.current_timestamp().cast("timestamp_ntz").alias(time_col),
        F.current_user().alias(user_col),
    )
