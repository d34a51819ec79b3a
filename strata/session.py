"""Table access and shared storage for jobs.

Jobs read their inputs as Parquet tables named ``<base>/<name>.parquet``.
Jobs that write (ingest, incremental loads, stream checkpoints, scored
batches) write below the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting, so every executor and a restarted
driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).work_log`` reads ``work_log``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when it was set with
    ``setCheckpointDir``.  When neither is set, a session with a local master
    (a single machine, as in tests) gets a fresh folder of its own, recorded
    in ``spark.checkpoint.dir``; on a cluster the call raises, because writing
    jobs need storage that survives the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; writing jobs need a shared folder")
        value = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the shared folder.

    Iterative MLlib jobs and ``DataFrame.checkpoint`` write to the context's
    checkpoint folder; when none is set it is pointed below ``shared_dir``.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = f"{shared_dir(spark)}/rdd"
    spark.sparkContext.setCheckpointDir(target)
    return target


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage, so
    later stages and a lost executor recompute from files, not from scans."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
