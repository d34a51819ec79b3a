"""Declared schemas and rules of the source tables.

The business tables were designed in a database that enforces primary keys,
foreign keys, NOT NULL, CHECK and column widths on write.  Parquet tables do
not enforce constraints, so the rules are declared here once and checked by
``strata.operators.rules`` (violation reports) and ``strata.sources.ri_ingest``
(load with quarantine).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "ri_customer": _schema(
        ("cust_id", LONG), ("date_created", TS), ("cust_dba_name", STR), ("cust_poc_name", STR),
        ("cust_poc_email", STR), ("cust_poc_phone", STR), ("cust_code", INT),
    ),
    "employee": _schema(
        ("emp_id", STR), ("emp_name", STR), ("emp_email", STR), ("emp_status", INT), ("emp_details", STR),
    ),
    "riplan": _schema(
        ("plan_id", LONG), ("cust_id", LONG), ("projmgr_id", STR), ("plan_create_date", TS),
        ("plan_close_date", TS), ("plan_status", STR), ("other_plan_details", STR),
    ),
    "task": _schema(
        ("task_id", STR), ("plan_id", LONG), ("task_type", STR), ("task_start_date", TS),
        ("task_due_date", TS), ("task_compl_date", TS), ("task_status", STR), ("task_desc", STR),
        ("total_hours", T.DecimalType(6, 1)),
    ),
    "cli_doc": _schema(
        ("doc_id", STR), ("task_id", STR), ("doc_create_date", TS), ("doc_compl_date", TS),
        ("doc_name", STR), ("doc_type", STR), ("doc_status", STR), ("doc_desc", STR),
        ("doc_file_link", STR),
    ),
    "work_log": _schema(
        ("log_id", LONG), ("emp_id", STR), ("task_id", STR), ("log_date", TS),
        ("hours_worked", T.DecimalType(3, 1)), ("work_details", STR),
    ),
    "ri_client": _schema(
        ("cust_id", LONG), ("cust_code", INT), ("contract_start_date", TS), ("contract_end_date", TS),
        ("ein", STR), ("client_billing_details", STR),
    ),
    "agency": _schema(
        ("agency_id", LONG), ("data_year", INT), ("agency_name", STR), ("county_name", STR),
        ("county_fips", STR),
    ),
    "incident": _schema(
        ("data_year", INT), ("agency_id", LONG), ("incident_id", LONG), ("incident_date", TS),
        ("incident_hour", INT), ("cleared_flag", STR),
    ),
    "offense": _schema(
        ("data_year", INT), ("offense_id", LONG), ("incident_id", LONG), ("offense_type_id", INT),
        ("location_id", INT), ("weapon_id", INT),
    ),
}

# Columns the business schema allows to be null; every other column is NOT NULL.
NULLABLE = {
    "cust_poc_email", "cust_poc_phone", "emp_details", "plan_close_date", "other_plan_details",
    "task_compl_date", "total_hours", "doc_compl_date", "work_details", "client_billing_details",
}

# Declared text widths in characters (VARCHAR2/CHAR sizes of the business schema).
TEXT_WIDTHS = {
    "cust_dba_name": 40, "cust_poc_name": 30, "cust_poc_email": 35, "cust_poc_phone": 10,
    "emp_id": 4, "emp_name": 30, "emp_email": 35, "emp_details": 1000, "projmgr_id": 4,
    "plan_status": 3, "other_plan_details": 1000, "task_id": 50, "task_type": 5, "task_status": 3,
    "task_desc": 1000, "doc_id": 50, "doc_name": 50, "doc_type": 4, "doc_status": 3,
    "doc_desc": 1000, "doc_file_link": 100, "work_details": 1000, "ein": 10,
    "client_billing_details": 500,
}

# Declared digits of integer identifiers (NUMBER(p) sizes).
ID_DIGITS = {"cust_id": 5, "plan_id": 5, "log_id": 9}


@dataclass
class Check:
    """A CHECK rule: violated only where ``predicate`` is false (null passes)."""

    name: str
    predicate: Callable[[], Column]

    def violated(self) -> Column:
        return ~F.coalesce(self.predicate(), F.lit(True))


@dataclass
class TableRules:
    name: str
    key: str
    checks: list[Check] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return SCHEMAS[self.name].fieldNames()

    @property
    def not_null(self) -> list[str]:
        return [c for c in self.columns if c not in NULLABLE]

    @property
    def widths(self) -> dict[str, int]:
        return {c: TEXT_WIDTHS[c] for c in self.columns if c in TEXT_WIDTHS}

    @property
    def digits(self) -> dict[str, int]:
        return {c: ID_DIGITS[c] for c in self.columns if c in ID_DIGITS}


def _c(name: str) -> Column:
    return F.col(name)


BUSINESS_RULES: dict[str, TableRules] = {
    "ri_customer": TableRules("ri_customer", "cust_id", [
        Check("customer_code_range", lambda: _c("cust_code").between(1, 4)),
    ]),
    "employee": TableRules("employee", "emp_id", [
        Check("employee_status_domain", lambda: _c("emp_status").isin(0, 1)),
    ]),
    "riplan": TableRules("riplan", "plan_id", [
        Check("plan_status_domain", lambda: _c("plan_status").isin("ACT", "CLS")),
        Check("plan_close_after_create", lambda: _c("plan_close_date") >= _c("plan_create_date")),
    ]),
    "task": TableRules("task", "task_id", [
        Check("task_type_domain", lambda: _c("task_type").isin("RQMT", "ENG", "RnD", "AnP")),
        Check("task_status_domain", lambda: _c("task_status").isin("NST", "INP", "CMP")),
        Check("task_due_after_start", lambda: _c("task_due_date") >= _c("task_start_date")),
        Check("task_compl_after_start", lambda: _c("task_compl_date") >= _c("task_start_date")),
    ]),
    "cli_doc": TableRules("cli_doc", "doc_id"),
    "work_log": TableRules("work_log", "log_id"),
    "ri_client": TableRules("ri_client", "cust_id", [
        Check("contract_end_after_start", lambda: _c("contract_end_date") >= _c("contract_start_date")),
        Check("client_code_is_3", lambda: _c("cust_code") == 3),
    ]),
}

# (child table, child column, parent table, parent column); a null child key passes.
FOREIGN_KEYS = [
    ("riplan", "cust_id", "ri_customer", "cust_id"),
    ("riplan", "projmgr_id", "employee", "emp_id"),
    ("task", "plan_id", "riplan", "plan_id"),
    ("cli_doc", "task_id", "task", "task_id"),
    ("work_log", "emp_id", "employee", "emp_id"),
    ("work_log", "task_id", "task", "task_id"),
    ("ri_client", "cust_id", "ri_customer", "cust_id"),
]

# Declared column defaults (DEFAULT 0.0 on task hours and logged hours).  A
# default applies only where an input omits the column altogether, as an
# insert that leaves the column out; an explicit null stays null.
COLUMN_DEFAULTS: dict[str, dict[str, Decimal]] = {
    "task": {"total_hours": Decimal("0.0")},
    "work_log": {"hours_worked": Decimal("0.0")},
}

# UNIQUE rules on nullable columns, (table, column): a null passes and only
# repeated non-null values break the rule.  The first version of the business
# schema declared the client's employer id unique; the later version dropped
# the rule (placeholder values repeat), so it is reported, never enforced.
UNIQUE_COLUMNS = [("ri_client", "ein")]

# Load order: parents before children.
LOAD_ORDER = ["ri_customer", "employee", "riplan", "task", "cli_doc", "work_log", "ri_client"]


def read_declared(spark, path: str, name: str):
    """Read table ``name`` from ``path`` with its declared schema.

    Columns the files carry are read with their declared types; a declared
    column the files do not carry is filled with its declared default, or
    null when it has none.  Only file footers are read to learn the columns.
    """
    declared = SCHEMAS[name]
    present = set(spark.read.parquet(path).columns)
    have = T.StructType([f for f in declared.fields if f.name in present])
    df = spark.read.schema(have).parquet(path)
    defaults = COLUMN_DEFAULTS.get(name, {})
    cols = []
    for f in declared.fields:
        if f.name in present:
            cols.append(F.col(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
