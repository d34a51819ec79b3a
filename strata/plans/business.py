"""Reports over the risk-advisory business tables.

Tables: ``ri_customer`` (customers, coded 1 contact, 2 lead, 3 client,
4 closed), ``employee``, ``riplan`` (one plan per engagement, managed by an
employee), ``task`` (tasks of a plan), ``work_log`` (hours an employee logged
on a task), ``cli_doc`` (client documents produced by a task) and
``ri_client`` (contract details of client-coded customers).

Rules shared by every report here: inputs are used as stored.  Repeated rows
and repeated keys fan out through joins and are counted as often as they
occur; text is matched exactly (case- and space-sensitive) unless a report
says otherwise.  Aggregating reports pre-aggregate the largest table
(``work_log``) per task before joining, so a task with many logs and many
documents never materialises its log x document pairs, and a hot employee or
task only meets the shuffle as one partial-aggregate row per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import exact_mean_rounded
from strata.functions.text import concat_null_as_empty, months_between_abs, title_case
from strata.session import Tables

BUSINESS_TABLES = ["ri_customer", "employee", "riplan", "task", "cli_doc", "work_log", "ri_client"]


def _midnight(day: str | dt.date) -> F.Column:
    return F.lit(dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time())).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Hours per employee
# ---------------------------------------------------------------------------

def _hours_per_employee(work_log: DataFrame) -> DataFrame:
    return work_log.groupBy("emp_id").agg(F.sum("hours_worked").alias("total_hours"))


def hours_by_employee(spark: SparkSession, base: str) -> DataFrame:
    """Total hours per employee code as stored (a null code is its own group);
    null when every hours value of the code is null."""
    return _hours_per_employee(Tables(spark, base).work_log)



def hours_for_employee(spark: SparkSession, base: str, emp: str = "OSYN") -> DataFrame:
    """Total hours of one employee code; no row when the code logged nothing.

    The filter sits below the aggregate, so it reaches the Parquet scan.
    """
    wl = Tables(spark, base).work_log.filter(F.col("emp_id") == F.lit(emp))
    return _hours_per_employee(wl)



def low_hours_employees(spark: SparkSession, base: str, threshold: float = 15) -> DataFrame:
    """Employee codes whose total logged hours are strictly below ``threshold``.

    Codes whose hours are all null have a null total and are left out.
    """
    totals = _hours_per_employee(Tables(spark, base).work_log)
    return totals.filter(F.col("total_hours") < F.lit(threshold))



# ---------------------------------------------------------------------------
# Work per client
# ---------------------------------------------------------------------------

def completed_work_by_client(spark: SparkSession, base: str, min_docs: int = 1) -> DataFrame:
    """Per client name: rows, hours and documents of its completed tasks.

    The report is defined over ``customer JOIN riplan LEFT JOIN task LEFT JOIN
    work_log LEFT JOIN cli_doc`` filtered to ``upper(task_status) = 'CMP'``,
    where each task yields one row per (log, document) pair.  Instead of
    building those pairs, logs and documents are counted per task first and
    the pair counts derived: a task with L logs and D document rows (a missing
    side counting as one null row) gives L*D rows, its log hours D times and
    its non-null documents L times.  Clients with ``docs > min_docs`` are
    kept.
    """
    t = Tables(spark, base)
    logs = t.work_log.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_logs"), F.sum("hours_worked").alias("log_hours")
    )
    docs = t.cli_doc.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_doc_rows"), F.count("doc_id").alias("n_docs")
    )
    tasks = (
        t.task.filter(F.upper("task_status") == "CMP")
        .select("task_id", "plan_id")
        .join(logs, "task_id", "left")
        .join(docs, "task_id", "left")
    )
    log_rows = F.coalesce("n_logs", F.lit(1))
    doc_rows = F.coalesce("n_doc_rows", F.lit(1))
    per_task = tasks.select(
        "plan_id",
        (log_rows * doc_rows).alias("rows"),
        (F.col("log_hours") * doc_rows).alias("hours"),
        (F.coalesce("n_docs", F.lit(0)) * log_rows).alias("docs"),
    )
    joined = (
        t.ri_customer.select("cust_id", "cust_dba_name")
        .join(t.riplan.select("cust_id", "plan_id"), "cust_id")
        .join(per_task, "plan_id")
    )
    out = joined.groupBy("cust_dba_name").agg(
        F.sum("rows").alias("tasks"),
        F.sum("hours").cast("decimal(13,1)").alias("hours"),
        F.sum("docs").alias("docs"),
    )
    return out.filter(F.col("docs") > F.lit(min_docs))



def _client_type_hours(t: Tables) -> DataFrame:
    """Hours per (task of a client) row of ``customer JOIN riplan JOIN task
    JOIN work_log``, with ``work_log`` summed per task before the joins."""
    logs = t.work_log.groupBy("task_id").agg(F.sum("hours_worked").alias("hours"))
    return (
        t.ri_customer.select("cust_id", "cust_dba_name")
        .join(t.riplan.select("cust_id", "plan_id"), "cust_id")
        .join(t.task.select("plan_id", "task_id", "task_type"), "plan_id")
        .join(logs, "task_id")
    )


def _pair_hours(rows: DataFrame) -> DataFrame:
    """Hours summed per (client name, task type) before a rollup or cube, so
    the grouping-set expansion (2x or 4x rows) runs on the distinct pairs, not
    on every task row, and the shuffle carries one partial sum per pair."""
    return rows.groupBy("cust_dba_name", "task_type").agg(F.sum("hours").alias("hours"))


def hours_rollup_client_type(spark: SparkSession, base: str) -> DataFrame:
    """Hours per (client name, task type) plus a subtotal row per client name
    (``GROUP BY name, ROLLUP(type)``); ``is_subtotal`` tells a subtotal from a
    stored null task type."""
    rows = _pair_hours(_client_type_hours(Tables(spark, base)))
    out = rows.groupingSets(
        [["cust_dba_name", "task_type"], ["cust_dba_name"]], "cust_dba_name", "task_type"
    ).agg(
        (F.grouping("task_type") == 1).alias("is_subtotal"),
        F.sum("hours").cast("decimal(13,1)").alias("hours"),
    )
    return out.select("cust_dba_name", "task_type", "is_subtotal", "hours")



def hours_cube_client_type(spark: SparkSession, base: str) -> DataFrame:
    """Hours by client name and task type with totals on each side and a grand
    total (``CUBE``).  ``level`` is the grouping id: 0 both keys, 1 name only,
    2 type only, 3 grand total."""
    rows = _pair_hours(_client_type_hours(Tables(spark, base)))
    out = rows.cube("cust_dba_name", "task_type").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("hours").cast("decimal(13,1)").alias("hours"),
    )
    return out.select("cust_dba_name", "task_type", "level", "hours")



def avg_hours_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Mean hours per work entry for each client name, rounded once to a
    tenth half away from zero.

    Over ``customer JOIN riplan LEFT JOIN task LEFT JOIN work_log``: logs are
    reduced per task to an exact integer sum of tenths and a count, so the
    mean is exact however large the group; names whose plans have no task or
    log still get a row with a null mean.
    """
    t = Tables(spark, base)
    logs = t.work_log.groupBy("task_id").agg(
        F.sum((F.col("hours_worked") * 10).cast("bigint")).alias("tenths"),
        F.count("hours_worked").alias("n"),
    )
    tasks = t.task.select("plan_id", "task_id").join(logs, "task_id", "left")
    rows = (
        t.ri_customer.select("cust_id", "cust_dba_name")
        .join(t.riplan.select("cust_id", "plan_id"), "cust_id")
        .join(tasks, "plan_id", "left")
    )
    out = rows.groupBy("cust_dba_name").agg(
        F.sum("tenths").alias("tenths"), F.sum("n").alias("n")
    )
    return out.select(
        "cust_dba_name", exact_mean_rounded(F.col("tenths"), F.col("n"), 1, 8).alias("avg_hours")
    )



# ---------------------------------------------------------------------------
# Join reports
# ---------------------------------------------------------------------------

def open_plans_with_manager(spark: SparkSession, base: str) -> DataFrame:
    """Open plans (no close date) with their project manager's name."""
    t = Tables(spark, base)
    plans = t.riplan.filter(F.col("plan_close_date").isNull())
    emp = t.employee.select(F.col("emp_id").alias("projmgr_id"), F.col("emp_name").alias("proj_mgr"))
    return plans.join(emp, "projmgr_id").select(
        "plan_id", "cust_id", "proj_mgr", "plan_create_date", "plan_close_date",
        "plan_status", "other_plan_details",
    )



def open_plans_with_client(spark: SparkSession, base: str) -> DataFrame:
    """Open plans with the business name of their client."""
    t = Tables(spark, base)
    plans = t.riplan.filter(F.col("plan_close_date").isNull())
    cust = t.ri_customer.select("cust_id", F.col("cust_dba_name").alias("client"))
    return plans.join(cust, "cust_id").select(
        "plan_id", "client", "plan_create_date", "plan_close_date", "plan_status",
        "other_plan_details",
    )



def started_task_work(spark: SparkSession, base: str) -> DataFrame:
    """Work logged on tasks whose status is exactly 'INP' or 'CMP'."""
    t = Tables(spark, base)
    tasks = t.task.filter(F.col("task_status").isin("INP", "CMP")).select(
        "plan_id", "task_id", "task_type", "task_desc"
    )
    logs = t.work_log.select("task_id", "log_date", "work_details")
    return tasks.join(logs, "task_id").select(
        "plan_id", "task_id", "task_type", "task_desc", "log_date", "work_details"
    )



def client_contracts_on_date(spark: SparkSession, base: str, start_day: str = "2023-04-02") -> DataFrame:
    """Clients whose contract starts at midnight of ``start_day``: name,
    contact, contract dates and project manager."""
    t = Tables(spark, base)
    cust = t.ri_customer.filter(F.col("cust_code") == 3).select(
        "cust_id", "cust_code", "cust_dba_name", "cust_poc_name"
    )
    client = t.ri_client.filter(F.col("contract_start_date") == _midnight(start_day)).select(
        "cust_id", "cust_code", "contract_start_date", "contract_end_date"
    )
    plans = t.riplan.select("cust_id", "projmgr_id")
    emp = t.employee.select(F.col("emp_id").alias("projmgr_id"), "emp_name")
    return (
        cust.join(client, ["cust_id", "cust_code"])
        .join(plans, "cust_id")
        .join(emp, "projmgr_id")
        .select("cust_dba_name", "cust_poc_name", "contract_start_date", "contract_end_date", "emp_name")
    )



def completed_doc_effort(spark: SparkSession, base: str) -> DataFrame:
    """Completed documents with link, completion date, each hours entry
    logged on their task and the employee who logged it."""
    t = Tables(spark, base)
    docs = t.cli_doc.filter(F.col("doc_compl_date").isNotNull()).select(
        "task_id", "doc_name", "doc_file_link", "doc_compl_date"
    )
    tasks = t.task.select("task_id")
    logs = t.work_log.select("task_id", "emp_id", "hours_worked")
    emp = t.employee.select("emp_id", "emp_name")
    return (
        docs.join(tasks, "task_id")
        .join(logs, "task_id")
        .join(emp, "emp_id")
        .select("doc_name", "doc_file_link", "doc_compl_date", "hours_worked", "emp_name")
    )



def doc_effort_all(spark: SparkSession, base: str) -> DataFrame:
    """Every document with link, dates and each hours entry on its task."""
    t = Tables(spark, base)
    docs = t.cli_doc.select("task_id", "doc_name", "doc_file_link", "doc_create_date", "doc_compl_date")
    return (
        docs.join(t.task.select("task_id"), "task_id")
        .join(t.work_log.select("task_id", "hours_worked"), "task_id")
        .select("doc_name", "doc_file_link", "doc_create_date", "doc_compl_date", "hours_worked")
    )



def weekly_work_report(
    spark: SparkSession, base: str, from_day: str = "2023-04-03", to_day: str = "2023-04-07"
) -> DataFrame:
    """Work logged between two midnights (both included): employee, date,
    details and the customer the work supported.

    The date range filter is pushed to the ``work_log`` scan.
    """
    t = Tables(spark, base)
    logs = t.work_log.filter(
        F.col("log_date").between(_midnight(from_day), _midnight(to_day))
    ).select("emp_id", "task_id", "log_date", "work_details")
    return (
        logs.join(t.employee.select("emp_id", "emp_name"), "emp_id")
        .join(t.task.select("task_id", "plan_id"), "task_id")
        .join(t.riplan.select("plan_id", "cust_id"), "plan_id")
        .join(t.ri_customer.select("cust_id", "cust_dba_name"), "cust_id")
        .select("emp_name", "log_date", "work_details", "cust_dba_name")
    )



def news_client_tasks(spark: SparkSession, base: str, word: str = "News") -> DataFrame:
    """Client-coded customers whose name contains ``word`` (case-sensitive):
    plan notes and every task with type, status and dates."""
    t = Tables(spark, base)
    cust = t.ri_customer.filter(
        (F.col("cust_code") == 3) & F.col("cust_dba_name").contains(F.lit(word))
    ).select("cust_id", "cust_dba_name")
    return (
        cust.join(t.riplan.select("cust_id", "plan_id", "other_plan_details"), "cust_id")
        .join(t.task, "plan_id")
        .select(
            "cust_dba_name", "other_plan_details", "task_desc", "task_type", "task_status",
            "task_start_date", "task_due_date", "task_compl_date",
        )
    )



def customer_status_report(
    spark: SparkSession, base: str, from_day: str = "2023-04-01", to_day: str = "2023-04-07"
) -> DataFrame:
    """Status of customers created between two midnights (both included):
    name, contact, code, creation date, contract start (clients), closed date
    and lead notes, ordered by code with nulls last.

    The last three come from the client, closed and lead tables, matched on id
    and code, and are null where a customer has no such row.
    """
    t = Tables(spark, base)
    out = t.ri_customer.filter(
        F.col("date_created").between(_midnight(from_day), _midnight(to_day))
    ).select("cust_id", "cust_code", "cust_dba_name", "cust_poc_name", "date_created")
    for details, column in ((t.ri_client, "contract_start_date"), (t.closed, "closed_date"), (t.ri_lead, "engage_log")):
        out = out.join(details.select("cust_id", "cust_code", column), ["cust_id", "cust_code"], "left")
    return out.select(
        "cust_dba_name", "cust_poc_name", "cust_code", "date_created", "contract_start_date",
        "closed_date", "engage_log",
    ).orderBy(F.col("cust_code").asc_nulls_last(), F.col("cust_dba_name").asc_nulls_last())


def contract_length_report(spark: SparkSession, base: str) -> DataFrame:
    """Every client contract: entity, manager and e-mail in one field (a null
    part read as empty), start date and absolute contract length in months
    (Oracle ``MONTHS_BETWEEN``, unrounded)."""
    t = Tables(spark, base)
    out = (
        t.ri_customer.select("cust_id", "cust_code", "cust_dba_name")
        .join(
            t.ri_client.select("cust_id", "cust_code", "contract_start_date", "contract_end_date"),
            ["cust_id", "cust_code"],
        )
        .join(t.riplan.select("cust_id", "projmgr_id"), "cust_id")
        .join(t.employee.select(F.col("emp_id").alias("projmgr_id"), "emp_name", "emp_email"), "projmgr_id")
    )
    return out.select(
        "cust_dba_name",
        concat_null_as_empty(F.col("emp_name"), F.lit("//"), F.col("emp_email")).alias("pm"),
        F.col("contract_start_date").alias("start_date"),
        months_between_abs(F.col("contract_end_date"), F.col("contract_start_date")).alias("contract_length"),
    )



def entity_status_decode(spark: SparkSession, base: str) -> DataFrame:
    """Status word of every customer (1 CONTACT, 2 LEAD, 3 CLIENT, anything
    else CLOSED) with creation date and, for a matching client row, the
    contract start."""
    t = Tables(spark, base)
    out = t.ri_customer.select("cust_id", "cust_code", "cust_dba_name", "date_created").join(
        t.ri_client.select("cust_id", "cust_code", "contract_start_date"), ["cust_id", "cust_code"], "left"
    )
    status = (
        F.when(F.col("cust_code") == 1, "CONTACT")
        .when(F.col("cust_code") == 2, "LEAD")
        .when(F.col("cust_code") == 3, "CLIENT")
        .otherwise("CLOSED")
    )
    return out.select("cust_dba_name", status.alias("status"), "date_created", "contract_start_date")



def client_doc_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each client's name in Oracle title case with each of its document
    titles upper-cased."""
    t = Tables(spark, base)
    out = (
        t.ri_customer.select("cust_id", "cust_dba_name")
        .join(t.riplan.select("cust_id", "plan_id"), "cust_id")
        .join(t.task.select("plan_id", "task_id"), "plan_id")
        .join(t.cli_doc.select("task_id", "doc_name"), "task_id")
    )
    return out.select(title_case(F.col("cust_dba_name")).alias("company"), F.upper("doc_name").alias("title"))



# ---------------------------------------------------------------------------
# Previews and profiles
# ---------------------------------------------------------------------------

def head_tail(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest and the ``n`` with the largest ``key``,
    tagged ``end`` = 'head' / 'tail'.  Each side plans as a top-k
    (``TakeOrderedAndProject``), never a full sort."""
    head = df.orderBy(F.col(key).asc_nulls_last()).limit(n).withColumn("end", F.lit("head"))
    tail = df.orderBy(F.col(key).desc_nulls_last()).limit(n).withColumn("end", F.lit("tail"))
    cols = ["end"] + df.columns
    return head.select(cols).unionByName(tail.select(cols))


def ordered_head_tail(spark: SparkSession, base: str, n: int = 6) -> DataFrame:
    """First and last ``n`` plans by ``plan_id``."""
    return head_tail(Tables(spark, base).riplan, "plan_id", n)



def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position, Spark type name, row count and
    non-null count, from a single aggregate pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("rows"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


def ri_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the seven business tables."""
    t = Tables(spark, base)
    out = None
    for name in BUSINESS_TABLES:
        one = table_profile(name, getattr(t, name))
        out = one if out is None else out.unionByName(one)
    return out
