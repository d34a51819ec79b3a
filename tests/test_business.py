import datetime as dt
from decimal import Decimal

import pytest
from compare import duck

from strata.plans import business as b

# Made-up business records for the test: a repeated log row, nulls, two plans of
# one client, a task without logs and codes in other cases.
TABLES = {
    "ri_customer": (
        "cust_id bigint, date_created timestamp_ntz, cust_dba_name string, cust_poc_name string, cust_code int",
        [(1, dt.datetime(2023, 4, 1), "acme News", "Ann", 3), (2, dt.datetime(2023, 4, 7), "beta", "Bo", 2),
         (3, dt.datetime(2023, 4, 7, 1), "late", "Cy", 4), (4, dt.datetime(2023, 4, 2), "old news", "Di", 4)],
    ),
    "employee": ("emp_id string, emp_name string, emp_email string", [("AAAA", "Eve", "e@x"), ("BBBB", "Fay", None)]),
    "riplan": (
        "plan_id bigint, cust_id bigint, projmgr_id string, plan_create_date timestamp_ntz, plan_close_date timestamp_ntz,"
        " plan_status string, other_plan_details string",
        [(10, 1, "AAAA", dt.datetime(2023, 4, 1), None, "ACT", None), (11, 1, "BBBB", None, dt.datetime(2023, 5, 1), "CLS", "x"),
         (12, 2, "AAAA", None, None, "ACT", None), (13, 9, "AAAA", None, None, "ACT", None)],
    ),
    "task": (
        "task_id string, plan_id bigint, task_type string, task_status string, task_desc string, task_start_date timestamp_ntz,"
        " task_due_date timestamp_ntz, task_compl_date timestamp_ntz",
        [("t1", 10, "ENG", "CMP", "a", None, None, None), ("t2", 11, "RnD", "cmp", "b", None, None, None),
         ("t3", 12, "ENG", "NST", "c", None, None, None)],
    ),
    "work_log": (
        "log_id bigint, emp_id string, task_id string, log_date timestamp_ntz, hours_worked decimal(3,1), work_details string",
        [(1, "AAAA", "t1", dt.datetime(2023, 4, 3), Decimal("2.5"), "d"), (1, "AAAA", "t1", dt.datetime(2023, 4, 3), Decimal("2.5"), "d"),
         (2, "BBBB", "t2", dt.datetime(2023, 4, 7), None, "n"), (3, "AAAA", "t2", dt.datetime(2023, 4, 7, 1), Decimal("12.0"), None)],
    ),
    "cli_doc": (
        "doc_id string, task_id string, doc_name string, doc_file_link string, doc_create_date timestamp_ntz, doc_compl_date timestamp_ntz",
        [("d1", "t1", "plan (final)", "u1", None, dt.datetime(2023, 4, 9)), ("d2", "t1", "memo", "u2", None, None)],
    ),
    "ri_client": (
        "cust_id bigint, cust_code int, contract_start_date timestamp_ntz, contract_end_date timestamp_ntz",
        [(1, 3, dt.datetime(2023, 4, 2), dt.datetime(2024, 4, 2)), (2, 3, dt.datetime(2023, 4, 2), dt.datetime(2023, 5, 2))],
    ),
    "closed": ("cust_id bigint, cust_code int, closed_date timestamp_ntz", [(4, 4, dt.datetime(2024, 1, 1))]),
    "ri_lead": ("cust_id bigint, cust_code int, engage_log string", [(2, 2, "call back"), (1, 2, "other code")]),
}


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("records")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_hours_count_repeated_rows_and_skip_nulls(spark, records):
    assert _rows(b.hours_by_employee(spark, records)) == [("AAAA", Decimal("17.0")), ("BBBB", None)]
    assert _rows(b.low_hours_employees(spark, records, threshold=17)) == []
    assert _rows(b.low_hours_employees(spark, records, threshold=17.1)) == [("AAAA", Decimal("17.0"))]
    assert _rows(b.hours_for_employee(spark, records, "aaaa")) == []


def test_rollup_and_cube_totals(spark, records):
    rollup = {(r[0], r[1], r[2]): r[3] for r in b.hours_rollup_client_type(spark, records).collect()}
    assert rollup == {
        ("acme News", "ENG", False): Decimal("5.0"), ("acme News", "RnD", False): Decimal("12.0"), ("acme News", None, True): Decimal("17.0"),
    }
    cube = {(r.level, r.task_type): r.hours for r in b.hours_cube_client_type(spark, records).collect()}
    assert cube[(3, None)] == Decimal("17.0") and cube[(2, "ENG")] == Decimal("5.0") and len(cube) == 6


def test_completed_work_counts_log_and_document_pairs(spark, records):
    row = b.completed_work_by_client(spark, records).first().asDict()
    # t1: two logs x two documents; t2: two logs, no document
    assert row["cust_dba_name"] == "acme News" and Decimal("22.0") in row.values() and 4 in row.values() and 6 in row.values()


def test_average_is_rounded_once_and_null_without_logs(spark, records):
    assert {r[0]: r[1] for r in b.avg_hours_by_client(spark, records).collect()} == {"acme News": Decimal("5.7"), "beta": None}


def test_plan_reports_leave_out_unmatched_keys(spark, records):
    assert [(r.plan_id, r.proj_mgr) for r in b.open_plans_with_manager(spark, records).orderBy("plan_id").collect()] == [
        (10, "Eve"), (12, "Eve"), (13, "Eve")]
    assert [(r.plan_id, r.client) for r in b.open_plans_with_client(spark, records).orderBy("plan_id").collect()] == [(10, "acme News"), (12, "beta")]


def test_task_and_document_reports(spark, records):
    assert [r.task_id for r in b.started_task_work(spark, records).collect()] == ["t1", "t1"]
    assert _rows(b.completed_doc_effort(spark, records).select("doc_name", "hours_worked", "emp_name")) == [("plan (final)", Decimal("2.5"), "Eve")] * 2
    assert b.doc_effort_all(spark, records).count() == 4
    assert _rows(b.client_doc_titles(spark, records)) == [("Acme News", "MEMO"), ("Acme News", "PLAN (FINAL)")]


def test_date_ranges_hold_both_midnights(spark, records):
    week = b.weekly_work_report(spark, records)
    assert _rows(week.select("emp_name", "work_details")) == [("Eve", "d"), ("Eve", "d"), ("Fay", "n")]
    status = b.customer_status_report(spark, records).collect()
    assert [(r.cust_dba_name, r.engage_log, r.contract_start_date, r.closed_date) for r in status] == [
        ("beta", "call back", None, None), ("acme News", None, dt.datetime(2023, 4, 2), None), ("old news", None, None, dt.datetime(2024, 1, 1))]


def test_client_reports_match_code_and_case(spark, records):
    assert {(r[0], r[4]) for r in b.client_contracts_on_date(spark, records).collect()} == {("acme News", "Eve"), ("acme News", "Fay")}
    assert {r.task_desc for r in b.news_client_tasks(spark, records).collect()} == {"a", "b"}
    assert {(r.pm, float(r.contract_length)) for r in b.contract_length_report(spark, records).collect()} == {("Eve//e@x", 12.0), ("Fay//", 12.0)}
    assert {r.cust_dba_name: (r.status, r.contract_start_date) for r in b.entity_status_decode(spark, records).collect()} == {
        "acme News": ("CLIENT", dt.datetime(2023, 4, 2)), "beta": ("LEAD", None), "late": ("CLOSED", None), "old news": ("CLOSED", None)}


def test_head_and_tail(spark, records):
    assert [(r.end, r.plan_id) for r in b.ordered_head_tail(spark, records, n=1).collect()] == [("head", 10), ("tail", 13)]


def test_hours_for_employee_hot_code(spark, sf001):
    hot = duck(sf001, "SELECT emp_id FROM work_log GROUP BY emp_id ORDER BY count(*) DESC LIMIT 1").iloc[0, 0]
    got = b.hours_for_employee(spark, sf001, emp=hot).collect()
    want = duck(sf001, f"SELECT sum(hours_worked) FROM work_log WHERE emp_id = '{hot}'").iloc[0, 0]
    assert len(got) == 1 and float(got[0]["total_hours"]) == pytest.approx(float(want))


def test_title_case_rules(spark):
    from pyspark.sql import functions as F

    from strata.functions.text import title_case

    rows = [("mother-in-laws, inc",), ("o'brannigan-wade INC",), ("  café  lumière",), (None,), ("a1b c&d",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(title_case(F.col("s"))).collect()]
    assert got == ["Mother-In-Laws, Inc", "O'Brannigan-Wade Inc", "  Café  Lumière", None, "A1b C&D"]


def test_exact_mean_rounding(spark):
    from pyspark.sql import functions as F

    from strata.functions.numeric import exact_mean_rounded

    # 0.25 average rounds away from zero to 0.3; 1/3 to 0.3; -0.25 to -0.3
    rows = [(5, 2), (10, 3), (-5, 2), (None, 0), (2 * 10**12 + 1, 2 * 10**12)]
    df = spark.createDataFrame(rows, "t bigint, n bigint")
    got = [r[0] for r in df.select(exact_mean_rounded(F.col("t"), F.col("n"), 1, 8)).collect()]
    assert [None if g is None else float(g) for g in got] == [0.3, 0.3, -0.3, None, 0.1]


def test_profile_matches_counts(spark, any_dir):
    prof = b.ri_table_profile(spark, any_dir).toPandas()
    assert len(prof) == 7 + 5 + 7 + 9 + 9 + 6 + 6
    for (table, col), grp in prof.groupby(["table_name", "column_name"]):
        want = duck(any_dir, f"SELECT count(*), count({col}) FROM {table}").iloc[0]
        assert int(grp["rows"].iloc[0]) == int(want.iloc[0])
        assert int(grp["non_null"].iloc[0]) == int(want.iloc[1])
    wl = prof[prof.table_name == "work_log"].sort_values("position")
    assert list(wl.data_type) == ["bigint", "string", "string", "timestamp_ntz", "decimal(3,1)", "string"]


def test_run_stamp_is_one_instant_per_run(spark, sf001):
    from strata.functions.stamp import with_run_stamp

    report = with_run_stamp(b.hours_by_employee(spark, sf001))
    assert report.columns[-2:] == ["run_at", "run_by"]
    rows = report.select("run_at", "run_by").distinct().collect()
    assert len(rows) == 1 and rows[0]["run_by"]
