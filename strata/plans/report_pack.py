"""The firm's standing reports of a week, written as one pack.

Every report is written with the time and user of the run.  Its rows are counted
while it is written, and a log keeps one row per report and run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import named_day
from strata.plans import business
from strata.session import new_run_dir

LOG = "report string, rows_written bigint, run_at timestamp, run_by string"


def write_report(report: DataFrame, path: str, run_at: F.Column, run_by: F.Column) -> int:
    """Write ``report`` with the run stamp and return its number of rows."""
    written = Observation()
    stamped = report.select("*", run_at.alias("run_at"), run_by.alias("run_by"))
    stamped.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return written.get["rows"]


def run_report_pack(spark: SparkSession, base: str, folder: str, start_day: str, from_day: str, to_day: str) -> DataFrame:
    """Write the eight reports below ``folder`` and add the run to its log.

    Days are texts like ``3-APR-2023``, and all are read before anything is
    written.  Each run has a folder of its own, named by its number of
    microseconds; the log, ``folder/log``, grows by one row per report.
    Returns the run's log rows: report, rows_written, run_at, run_by.
    """
    start, first, last = (str(named_day(day)) for day in (start_day, from_day, to_day))
    reports = {
        "open_plans_with_manager": business.open_plans_with_manager,
        "open_plans_with_client": business.open_plans_with_client,
        "started_task_work": business.started_task_work,
        "client_contracts_on_date": partial(business.client_contracts_on_date, start_day=start),
        "completed_doc_effort": business.completed_doc_effort,
        "doc_effort_all": business.doc_effort_all,
        "weekly_work_report": partial(business.weekly_work_report, from_day=first, to_day=last),
        "news_client_tasks": business.news_client_tasks,
    }
    micros, user = spark.range(1).select(F.unix_micros(F.current_timestamp()), F.current_user()).first()
    run_at, run_by = F.timestamp_micros(F.lit(micros)), F.lit(user)
    counts = [(name, write_report(report(spark, base), f"{folder}/{micros}/{name}", run_at, run_by)) for name, report in reports.items()]
    log = spark.createDataFrame(counts, "report string, rows_written bigint").select("*", run_at.alias("run_at"), run_by.alias("run_by"))
    log.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return spark.read.schema(LOG).parquet(f"{folder}/log").where(F.col("run_at") == run_at)


def report_pack_run(
    spark: SparkSession, base: str, start_day: str = "02-APR-2023", from_day: str = "3-APR-2023", to_day: str = "7-APR-2023"
) -> DataFrame:
    """Run the pack into a new folder of the shared storage."""
    return run_report_pack(spark, base, new_run_dir(spark, "report-pack"), start_day, from_day, to_day)
