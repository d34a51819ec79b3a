"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage, survives lost executors and lets Spark plan the next
    join from the size it finds on disk.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
