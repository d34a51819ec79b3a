"""Stored monthly digests of the work log: profiles of its columns, and hours by
client and task type.  Each load reads its own rows only and rewrites only the
months it has rows for; longer periods and totals come from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import column_profiles, merged_profiles
from strata.session import Tables, new_run_dir

PROFILED = ["emp_id", "task_id", "hours_worked", "work_details"]
_PROFILES = "column_name string, row_count bigint, nulls bigint, distinct_sketch binary, quantile_sketch binary, part string"
_HOURS = "cust_dba_name string, task_type string, hours decimal(23,1), entries bigint, month string, load int"


def _month(column: str) -> F.Column:
    return F.date_format(column, "yyyy-MM")


def _replace_parts(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Write ``rows``, replacing only the parts of the table that they belong to."""
    rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def store_month_profiles(work_log: DataFrame, path: str) -> None:
    """Profile every month of ``work_log`` and store the profiles, one part of
    the table at ``path`` per month; other months stay as they are."""
    _replace_parts(column_profiles(work_log, _month("log_date"), PROFILED), path, ["part"])


def period_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles of every month, every year and the whole log from the stored
    months alone: period ('YYYY-MM', 'YYYY', 'all'), column_name, row_count,
    nulls, distinct_values, q25, median, q75.  Counts are exact, distinct values
    within about 3 %, quartiles within half a percent of the ranks."""
    stored = spark.read.schema(_PROFILES).parquet(path)
    periods = F.explode(F.array(F.col("part"), F.substring("part", 1, 4), F.lit("all")))
    return merged_profiles(stored.withColumn("period", periods), F.col("period"))


def work_log_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Store the profiles of the work log's months and profile all periods."""
    path = f"{new_run_dir(spark, 'work-log-profiles')}/profiles"
    store_month_profiles(Tables(spark, base).work_log, path)
    return period_profiles(spark, path)


def store_month_hours(spark: SparkSession, base: str, work_log: DataFrame, load: int, path: str) -> None:
    """Add a load of work-log rows to the stored hours by month, client name and
    task type.

    Each load has its own part within a month, so repeating a load after a stop
    replaces what it wrote before and counts nothing twice.  A month whose rows
    match no client keeps a row without hours, which records the load.
    """
    t = Tables(spark, base)
    logs = work_log.groupBy("task_id", _month("log_date").alias("month")).agg(
        F.sum("hours_worked").alias("hours"), F.count(F.lit(1)).alias("entries")
    )
    clients = t.ri_customer.select("cust_id", "cust_dba_name").join(t.riplan.select("cust_id", "plan_id"), "cust_id")
    tasks = clients.join(t.task.select("plan_id", "task_id", "task_type"), "plan_id")
    joined = logs.join(tasks, "task_id").groupBy("cust_dba_name", "task_type", "month")
    totals = joined.agg(F.sum("hours").cast("decimal(23,1)").alias("hours"), F.sum("entries").alias("entries"))
    arrived = logs.select("month").distinct().select(
        F.lit(None).cast("string").alias("cust_dba_name"), F.lit(None).cast("string").alias("task_type"), "month",
        F.lit(None).cast("decimal(23,1)").alias("hours"), F.lit(0).cast("bigint").alias("entries"),
    )
    _replace_parts(totals.unionByName(arrived).withColumn("load", F.lit(load)), path, ["month", "load"])


def monthly_hours_cube(spark: SparkSession, path: str) -> DataFrame:
    """The hours cube of each month from the stored totals: month,
    cust_dba_name, task_type, level (0 both, 1 name only, 2 type only, 3 the
    month), hours, entries (joined rows) and last_load (the latest load with
    rows of the month)."""
    stored = spark.read.schema(_HOURS).parquet(path)
    loads = stored.groupBy("month").agg(F.max("load").alias("last_load"))
    names = ["cust_dba_name", "task_type"]
    pairs = stored.where("entries > 0").groupBy("month", *names).agg(F.sum("hours").alias("hours"), F.sum("entries").alias("entries"))
    sets = [["month", *names], ["month", names[0]], ["month", names[1]], ["month"]]
    cube = pairs.groupingSets(sets, "month", *names).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("hours").cast("decimal(13,1)").alias("hours"), F.sum("entries").alias("entries")
    )
    return cube.join(loads, "month").select("month", *names, "level", "hours", "entries", "last_load")
