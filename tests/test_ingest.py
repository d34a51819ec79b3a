import tempfile

from compare import duck

from strata.sources.declared import BUSINESS_RULES, FOREIGN_KEYS, LOAD_ORDER
from strata.sources.ri_ingest import ingest_business_tables


def test_ri_ingest_accepts_only_clean_rows(spark, any_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = {r["table_name"]: r for r in ingest_business_tables(spark, any_dir, out).collect()}
    assert set(summary) == set(LOAD_ORDER)
    for name in LOAD_ORDER:
        r = summary[name]
        want = duck(any_dir, f"SELECT count(*) FROM {name}").iloc[0, 0]
        assert r["rows_read"] == want
        assert r["rows_loaded"] + r["rows_quarantined"] == r["rows_read"]
    # accepted tables satisfy every rule
    con_dir = out + "/accepted"
    import duckdb

    con = duckdb.connect()
    for name in LOAD_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{con_dir}/{name}/*.parquet')")
        rules = BUSINESS_RULES[name]
        n = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert n == summary[name]["rows_loaded"]
        k = rules.key
        assert con.execute(f"SELECT count(*) - count(DISTINCT {k}) FROM {name}").fetchone()[0] == 0
        for c in rules.not_null:
            assert con.execute(f"SELECT count(*) FROM {name} WHERE {c} IS NULL").fetchone()[0] == 0
        for c, w in rules.widths.items():
            assert con.execute(f"SELECT count(*) FROM {name} WHERE length({c}) > {w}").fetchone()[0] == 0
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = con.execute(
            f"SELECT count(*) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        ).fetchone()[0]
        assert orphans == 0, (child, col)
    assert con.execute("SELECT count(*) FROM task WHERE task_status NOT IN ('NST','INP','CMP')").fetchone()[0] == 0
    # quarantine accounts for every rejected row
    q = con.execute(
        f"SELECT table_name, sum(n_rows) FROM read_parquet('{out}/quarantine/*/*.parquet', hive_partitioning=1) GROUP BY 1"
    ).fetchall()
    for table, n in q:
        assert n == summary[table]["rows_quarantined"]


def test_declared_default_only_for_an_omitted_column(spark):
    from decimal import Decimal

    from strata.session import new_run_dir
    from strata.sources.declared import read_declared

    folder = new_run_dir(spark, "declared-default-test")
    # made-up task rows: the first file has no total_hours column at all,
    # the second carries it with an explicit null
    omitted = spark.createDataFrame([("1-1-1", 1)], "task_id string, plan_id bigint")
    omitted.write.parquet(f"{folder}/omitted")
    explicit = spark.createDataFrame([("2-1-1", 2, None)], "task_id string, plan_id bigint, total_hours decimal(6,1)")
    explicit.write.parquet(f"{folder}/explicit")
    a = read_declared(spark, f"{folder}/omitted", "task").collect()[0]
    b = read_declared(spark, f"{folder}/explicit", "task").collect()[0]
    assert a["total_hours"] == Decimal("0.0") and a["task_type"] is None
    assert b["total_hours"] is None
    assert read_declared(spark, f"{folder}/omitted", "task").columns == BUSINESS_RULES["task"].columns


def test_strict_drop_and_rename(spark):
    import pytest

    from strata.operators.columns import drop_known, rename_known

    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert drop_known(df, "v").columns == ["k"]
    assert rename_known(df, {"v": "value"}).columns == ["k", "value"]
    with pytest.raises(KeyError):
        drop_known(df, "w")
    with pytest.raises(KeyError):
        rename_known(df, {"w": "x"})


def test_new_rows_skips_stored_and_repeated_rows(spark):
    from strata.sources.incremental import new_rows

    schema = "id bigint, note string, x double"
    stored = spark.createDataFrame([(1, "a", 0.0), (2, None, 1.5), (3, "c", None)], schema)
    batch = spark.createDataFrame(
        [(1, "a", -0.0), (2, None, 1.5), (2, None, 1.5), (3, "c", 2.0), (4, None, None), (4, None, None)],
        schema,
    )
    got = sorted(tuple(r) for r in new_rows(batch, stored).collect())
    assert got == [(3, "c", 2.0), (4, None, None)]
    assert new_rows(stored, stored).count() == 0
    assert sorted(tuple(r) for r in new_rows(batch, None).collect()) == sorted(set(batch.collect()))


def test_append_reads_only_the_batch_months(spark):
    import datetime as dt

    from strata.session import new_run_dir
    from strata.sources.incremental import append_new_rows, stored_months

    table = new_run_dir(spark, "append-test")
    day = lambda month: dt.datetime(2023, month, 5)
    schema = "id bigint, at timestamp_ntz"
    first = spark.createDataFrame([(1, day(1)), (2, day(2)), (3, None)], schema)
    second = spark.createDataFrame([(2, day(2)), (4, day(2)), (3, None), (5, None), (5, None)], schema)
    for batch in (first, second, second):
        append_new_rows(batch, table, "at")
    rows = [(r.id, r.at) for r in spark.read.parquet(table).collect()]
    assert sorted(rows, key=lambda r: r[0]) == [(1, day(1)), (2, day(2)), (3, None), (4, day(2)), (5, None)]
    read = stored_months(second, table, "at")
    assert sorted(r.id for r in read.collect()) == [2, 3, 4, 5]
    assert "PartitionFilters: [(at_month" in read._jdf.queryExecution().toString().replace("[((", "[(")
