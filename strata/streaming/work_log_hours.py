"""Running hours per employee over the work log read as a stream.

The work log arrives as Parquet files in a landing folder.  A Structured
Streaming query keeps, per employee code, the number of entries and the sum
of hours in its state store; every micro-batch rewrites the complete result
table (``foreachBatch`` with overwrite, so replaying a batch is harmless).
The state and the source offsets live in the checkpoint folder, so a
restart after a stop resumes where it left off without counting any file
twice.  No watermark drops late rows: a row's log date plays no part in the
totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.declared import SCHEMAS


def hours_per_employee_stream(source: DataFrame) -> DataFrame:
    return source.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours_worked").alias("total_hours")
    )


def run_hours_stream(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str, files_per_batch: int = 1
) -> None:
    """Process every file now in ``landing_dir`` (in micro-batches of
    ``files_per_batch`` files) and stop; the totals so far are in
    ``result_dir``."""
    source = (
        spark.readStream.schema(SCHEMAS["work_log"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    query = (
        hours_per_employee_stream(source)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hours(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).select(
        "emp_id", "entries", F.col("total_hours").cast("decimal(13,1)").alias("total_hours")
    )
