import datetime as dt
from decimal import Decimal

import pytest

from strata.session import new_run_dir
from strata.sources.typed_load import RECORD, create_typed_table, load_records, load_report

# Made-up work-log records.
ALL = ["log_id", "emp_id", "task_id", "log_date", "hours_worked", "work_details"]
NO_HOURS = [c for c in ALL if c != "hours_worked"]
DAY = "2024-01-02 03:04:05"
GOOD = [
    (ALL, ["1", "ABCD", "t-1", DAY, "2.5", None]),
    (ALL, ["1", "ABCD", "t-1", DAY, "2.5", None]),
    (NO_HOURS, ["2", "ABCD", "t-1", DAY, "no hours given"]),
    (["task_id", "log_id", "emp_id", "log_date"], ["t-2", "3", "ABC ", DAY]),
]
BAD = [
    (ALL, ["4", "ABCDE", "t-1", DAY, "1.0", None], "emp_id is longer than 4"),
    (ALL, ["5", "ABC  ", "t-1", DAY, "1.0", None], "emp_id is longer than 4"),
    (ALL, ["6", "ABCD", "t-1", DAY, None, "explicit null"], "hours_worked is null"),
    (ALL, ["x", "ABCD", "t-1", DAY, "1.0", None], "log_id is no bigint"),
    (ALL, ["7", "ABCD"], "values don't match the column list"),
    (["log_id", "emp_id", "task_id"], ["8", "ABCD", "t-1"], "log_date is missing"),
    (["log_id", "salary"], ["9", "1"], "unknown column list"),
    (None, ["10"], "unknown column list"),
]


def test_values_go_by_position_and_refused_records_apart(spark):
    folder = new_run_dir(spark, "test")
    create_typed_table(spark, "work_log", "typed_work_log", f"{folder}/t")
    records = spark.createDataFrame([*GOOD, *[b[:2] for b in BAD]], RECORD)
    load_records(records, "work_log", "typed_work_log", f"{folder}/refused")
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert sorted(map(tuple, spark.table("typed_work_log").collect()), key=str) == [
        (1, "ABCD", "t-1", at, Decimal("2.5"), None), (1, "ABCD", "t-1", at, Decimal("2.5"), None),
        (2, "ABCD", "t-1", at, Decimal("0.0"), "no hours given"), (3, "ABC ", "t-2", at, Decimal("0.0"), None),
    ]
    refused = spark.read.parquet(f"{folder}/refused").collect()
    assert sorted((str(r["columns"]), r.record, r.reason) for r in refused if r.record) == sorted((str(c), v, why) for c, v, why in BAD)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO typed_work_log (emp_id) VALUES ('too long')")


def test_an_explicit_null_stays_null_where_allowed(spark):
    columns = ["task_id", "plan_id", "task_type", "task_start_date", "task_due_date", "task_status", "task_desc"]
    values = ["1-1", "1", "ENG", DAY, DAY, "INP", "made up"]
    rows = [(columns, values), ([*columns, "total_hours"], [*values, None]), ([*columns, "total_hours"], [*values, "7.5"])]
    report = load_report({"task": spark.createDataFrame(rows, RECORD), "ri_customer": spark.createDataFrame([], RECORD)})
    assert [tuple(r) for r in report.collect()] == [("task", 3, 3, 0, 1, 1, Decimal("7.5")), ("ri_customer", 0, 0, 0, None, None, None)]
