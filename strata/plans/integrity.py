"""Integrity reports over the business tables: keys, checks, widths, subtypes.

The rules are those declared in ``strata.sources.declared``.  A CHECK is
violated only where its predicate is false (a null operand passes), as in the
database the rules come from; comparisons are exact and case-sensitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.rules import (
    check_violations,
    duplicate_keys,
    not_null_violations,
    orphan_keys,
    repeated_values,
    rule_counts,
    too_long,
    too_many_digits,
)
from strata.sources.declared import BUSINESS_RULES, FOREIGN_KEYS, LOAD_ORDER, UNIQUE_COLUMNS
from strata.session import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def ri_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Primary-key duplicates and nulls of the seven business tables and
    orphan foreign-key values, one row per (rule, kind, key value)."""
    t = Tables(spark, base)
    frames = [duplicate_keys(getattr(t, name), name, BUSINESS_RULES[name].key) for name in LOAD_ORDER]
    frames += [
        orphan_keys(getattr(t, child), child, col, getattr(t, parent), pcol)
        for child, col, parent, pcol in FOREIGN_KEYS
    ]
    return _union(frames)


def _key_violation_sql() -> str:
    parts = []
    for name in LOAD_ORDER:
        k = BUSINESS_RULES[name].key
        parts.append(
            f"SELECT '{name}.{k}' AS rule, CASE WHEN {k} IS NULL THEN 'null' ELSE 'duplicate' END AS kind, "
            f"CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows FROM {name} GROUP BY {k} "
            f"HAVING {k} IS NULL OR count(*) > 1"
        )
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}.{col}', 'orphan', CAST({col} AS VARCHAR), count(*) FROM {child} c "
            f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) "
            f"GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


RI_KEY_VIOLATIONS_SQL = _key_violation_sql()


def ri_unique_violations(spark: SparkSession, base: str) -> DataFrame:
    """Repeated non-null values of the UNIQUE columns of the business tables
    (the client's employer id), one row per repeated value with its row
    count; nulls pass."""
    t = Tables(spark, base)
    return _union([repeated_values(getattr(t, table), table, col) for table, col in UNIQUE_COLUMNS])


RI_UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}.{col}' AS rule, 'duplicate' AS kind, CAST({col} AS VARCHAR) AS key_value, "
    f"count(*) AS n_rows FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for table, col in UNIQUE_COLUMNS
)


def ri_check_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each declared CHECK and NOT NULL rule, one row per rule,
    zero counts included; each table is scanned once for all its rules."""
    t = Tables(spark, base)
    frames = []
    for name in LOAD_ORDER:
        rules = BUSINESS_RULES[name]
        named = check_violations(rules.checks) + not_null_violations(name, rules.not_null)
        frames.append(rule_counts(getattr(t, name), named))
    return _union(frames)


# Check predicates of the business schema, in SQL.
_CHECK_SQL = {
    "ri_customer": {"customer_code_range": "cust_code BETWEEN 1 AND 4"},
    "employee": {"employee_status_domain": "emp_status IN (0, 1)"},
    "riplan": {
        "plan_status_domain": "plan_status IN ('ACT', 'CLS')",
        "plan_close_after_create": "plan_close_date >= plan_create_date",
    },
    "task": {
        "task_type_domain": "task_type IN ('RQMT', 'ENG', 'RnD', 'AnP')",
        "task_status_domain": "task_status IN ('NST', 'INP', 'CMP')",
        "task_due_after_start": "task_due_date >= task_start_date",
        "task_compl_after_start": "task_compl_date >= task_start_date",
    },
    "cli_doc": {},
    "work_log": {},
    "ri_client": {
        "contract_end_after_start": "contract_end_date >= contract_start_date",
        "client_code_is_3": "cust_code = 3",
    },
}


def _check_violation_sql() -> str:
    parts = []
    for name in LOAD_ORDER:
        for rule, pred in _CHECK_SQL[name].items():
            parts.append(f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE NOT coalesce({pred}, true)) AS violations FROM {name}")
        for c in BUSINESS_RULES[name].not_null:
            parts.append(f"SELECT 'notnull_{name}_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {name}")
    return "\nUNION ALL\n".join(parts)


RI_CHECK_VIOLATIONS_SQL = _check_violation_sql()


def ri_length_violations(spark: SparkSession, base: str) -> DataFrame:
    """Values longer than their declared width (characters, spaces counted)
    or integer ids with more digits than declared, per (table, column).

    A width declared for a column name applies to every business table that
    carries that column.
    """
    t = Tables(spark, base)
    frames = []
    for name in LOAD_ORDER:
        rules = BUSINESS_RULES[name]
        named = [(c, too_long(c, w)) for c, w in rules.widths.items()]
        named += [(c, too_many_digits(c, d)) for c, d in rules.digits.items()]
        counts = rule_counts(getattr(t, name), named)
        frames.append(
            counts.select(F.lit(name).alias("table_name"), F.col("rule").alias("column_name"), "violations")
        )
    return _union(frames)


def _length_violation_sql() -> str:
    parts = []
    for name in LOAD_ORDER:
        rules = BUSINESS_RULES[name]
        for c, w in rules.widths.items():
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {w}) AS violations FROM {name}")
        for c, d in rules.digits.items():
            parts.append(f"SELECT '{name}', '{c}', count(*) FILTER (WHERE abs({c}) >= {10**d}) FROM {name}")
    return "\nUNION ALL\n".join(parts)


RI_LENGTH_VIOLATIONS_SQL = _length_violation_sql()


def ri_subtype_membership(spark: SparkSession, base: str) -> DataFrame:
    """Client-coded customers without a client row ('missing_client') and
    client rows without a client-coded customer ('not_a_client'), matched on
    id and code together; one row per (kind, cust_id), null ids left out."""
    t = Tables(spark, base)
    clients = t.ri_customer.filter((F.col("cust_code") == 3) & F.col("cust_id").isNotNull()).select(
        "cust_id", "cust_code"
    )
    client_rows = t.ri_client.filter(F.col("cust_id").isNotNull()).select("cust_id", "cust_code")
    missing = (
        clients.join(client_rows, ["cust_id", "cust_code"], "left_anti")
        .select(F.lit("missing_client").alias("kind"), "cust_id")
        .distinct()
    )
    not_client = (
        client_rows.join(clients, ["cust_id", "cust_code"], "left_anti")
        .select(F.lit("not_a_client").alias("kind"), "cust_id")
        .distinct()
    )
    return missing.unionByName(not_client)


RI_SUBTYPE_MEMBERSHIP_SQL = """
SELECT DISTINCT 'missing_client' AS kind, c.cust_id FROM ri_customer c
WHERE c.cust_code = 3 AND c.cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ri_client k WHERE k.cust_id = c.cust_id AND k.cust_code = c.cust_code)
UNION ALL
SELECT DISTINCT 'not_a_client', k.cust_id FROM ri_client k
WHERE k.cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ri_customer c WHERE c.cust_id = k.cust_id AND c.cust_code = 3 AND k.cust_code = 3)
"""
