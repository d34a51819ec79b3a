import pytest
from compare import assert_same, duck

from strata.plans import integrity as g

CASES = [
    (g.ri_key_violations, g.RI_KEY_VIOLATIONS_SQL),
    (g.ri_check_violations, g.RI_CHECK_VIOLATIONS_SQL),
    (g.ri_length_violations, g.RI_LENGTH_VIOLATIONS_SQL),
    (g.ri_subtype_membership, g.RI_SUBTYPE_MEMBERSHIP_SQL),
    (g.ri_unique_violations, g.RI_UNIQUE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_integrity_matches_sql(spark, any_dir, job, sql):
    assert_same(job(spark, any_dir), duck(any_dir, sql))


def test_check_rule_null_passes_and_case_sensitive(spark):
    from strata.operators.rules import check_violations, rule_counts
    from strata.sources.declared import BUSINESS_RULES

    rows = [("RQMT", "CMP"), ("eng", "cmp"), (None, None), ("ENG ", "INP")]
    df = spark.createDataFrame(rows, "task_type string, task_status string")
    checks = [c for c in BUSINESS_RULES["task"].checks if c.name in ("task_type_domain", "task_status_domain")]
    got = {r["rule"]: r["violations"] for r in rule_counts(df, check_violations(checks)).collect()}
    assert got == {"task_type_domain": 2, "task_status_domain": 1}


def test_every_check_rule_present(spark, sf001):
    rules = {r["rule"] for r in g.ri_check_violations(spark, sf001).collect()}
    for name in ["customer_code_range", "employee_status_domain", "plan_status_domain",
                 "plan_close_after_create", "task_type_domain", "task_status_domain",
                 "task_due_after_start", "task_compl_after_start", "contract_end_after_start",
                 "client_code_is_3", "notnull_work_log_hours_worked", "notnull_ri_client_ein"]:
        assert name in rules
    assert "notnull_task_total_hours" not in rules


def test_unique_rule_lets_nulls_pass(spark):
    from strata.operators.rules import repeated_values

    rows = [("12-3456789",), ("TBD",), ("TBD",), (None,), (None,), ("98-7654321",)]
    df = spark.createDataFrame(rows, "ein string")
    got = [tuple(r) for r in repeated_values(df, "ri_client", "ein").collect()]
    assert got == [("ri_client.ein", "duplicate", "TBD", 2)]
