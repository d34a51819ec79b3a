"""Incremental, idempotent appends to a stored table.

A batch is appended without any row that is already stored or repeated
earlier in the batch, rows being equal when every column is equal (nulls
equal to nulls).  Loading the same batch again therefore appends nothing,
which makes a rerun after a stop safe.  The batch's exact repeats collapse
in a distributed ``dropDuplicates`` (partial aggregation first, so a row
repeated many times never lands whole in one task).

The stored table grows without bound, so it is partitioned by month and only
the batch's months are read, and these are never shuffled whole: each row is reduced to a 64-bit hash of all its columns and only the distinct
stored hashes are shuffled.  A batch row whose hash is not stored is new.
Only the rows whose hash is stored (reruns and the rare collision) are
compared column by column, null-safe, with the stored rows of those hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _row_hash(df: DataFrame) -> Column:
    """64-bit hash of all columns; ``x + 0.0`` makes -0.0 and 0.0, which
    compare equal, hash alike."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        parts.append(c + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c)
    return F.xxhash64(*parts)


def new_rows(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Distinct rows of ``batch`` not present in ``stored``."""
    distinct = batch.dropDuplicates()
    if stored is None:
        return distinct
    cols = batch.columns
    keyed = distinct.withColumn("__h", _row_hash(distinct))
    stored = stored.select(*cols)
    stored_hashes = stored.select(_row_hash(stored).alias("__h")).distinct().withColumn("__seen", F.lit(True))
    flagged = keyed.join(stored_hashes, "__h", "left")
    unseen = flagged.filter(F.col("__seen").isNull()).drop("__seen")
    seen = flagged.filter(F.col("__seen")).drop("__seen")
    same_hash = stored.withColumn("__h", _row_hash(stored)).join(seen.select("__h"), "__h", "left_semi")
    s = same_hash.select(*[F.col(c).alias(f"__s_{c}") for c in cols], F.col("__h").alias("__s_h"))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in cols], F.col("__h") == F.col("__s_h"))
    truly_new = seen.join(s, cond, "left_anti")
    return unseen.unionByName(truly_new).drop("__h")


def _month(date_col: str) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def stored_months(batch: DataFrame, table_path: str, date_col: str) -> DataFrame:
    """Stored rows of the months that ``batch`` has rows of, null dates being a
    month of their own.  Equal rows have equal dates, so no other can repeat."""
    months = [row[0] for row in batch.select(_month(date_col)).distinct().collect()]
    part = F.col(f"{date_col}_month")
    wanted = part.isin([m for m in months if m is not None])
    if None in months:
        wanted = wanted | part.isNull()
    schema = T.StructType([*batch.schema.fields, T.StructField(f"{date_col}_month", T.IntegerType())])
    return batch.sparkSession.read.schema(schema).parquet(table_path).where(wanted).select(*batch.columns)


def append_new_rows(batch: DataFrame, table_path: str, date_col: str) -> None:
    """Append the rows of ``batch`` that ``table_path`` does not hold yet.

    The table is partitioned by the month of ``date_col`` (column
    ``<date_col>_month``), and only the batch's months are read."""
    stored = stored_months(batch, table_path, date_col) if _exists(batch.sparkSession, table_path) else None
    month = f"{date_col}_month"
    rows = new_rows(batch, stored).withColumn(month, _month(date_col))
    rows.hint("rebalance", month).write.mode("append").partitionBy(month).parquet(table_path)
