import bisect
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans import business, work_log_history
from strata.session import new_run_dir, read_table


def test_periods_merge_from_stored_months(spark, any_dir):
    rows = read_table(spark, any_dir, "work_log").toPandas()
    rows["all"], rows["year"], rows["month"] = "all", rows.log_date.dt.strftime("%Y"), rows.log_date.dt.strftime("%Y-%m")
    got = {(r.period, r.column_name): r for r in work_log_history.work_log_profile_history(spark, any_dir).collect()}
    seen = 0
    for period in ("all", "year", "month"):
        for value, part in rows.groupby(period):
            for name in work_log_history.PROFILED:
                r, seen = got[value, name], seen + 1
                assert (r.row_count, r.nulls) == (len(part), part[name].isna().sum())
                distinct = part[name].nunique()
                assert abs(r.distinct_values - distinct) <= max(2, 0.05 * distinct)
                values = sorted(map(float, part[name].dropna())) if name == "hours_worked" else []
                for share, quartile in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
                    if not values:
                        assert quartile is None
                        continue
                    assert bisect.bisect_right(values, quartile) / len(values) >= share - 0.01
                    assert bisect.bisect_left(values, quartile) / len(values) <= share + 0.01
    assert seen == len(got)


def _files(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_new_month_leaves_the_others_alone(spark, sf001):
    logs, path = read_table(spark, sf001, "work_log"), f"{new_run_dir(spark, 'test')}/profiles"
    work_log_history.store_month_profiles(logs.where("log_date < '2025-12-01'"), path)
    before = _files(path)
    work_log_history.store_month_profiles(logs.where("log_date >= '2025-12-01'"), path)
    after = _files(path)
    assert before.items() < after.items() and {p for p in after if p not in before} == {p for p in after if "part=2025-12" in p}


def test_loads_add_up_to_the_whole_cube(spark, any_dir):
    """Two loads with a shared month, the second one sent twice."""
    logs, path = read_table(spark, any_dir, "work_log"), f"{new_run_dir(spark, 'test')}/hours"
    back_dated = (F.date_format("log_date", "yyyy-MM") == "2022-03") & (F.col("log_id") % 2 == 1)
    second = back_dated | (F.col("log_date") >= F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz"))
    store = lambda rows, load: work_log_history.store_month_hours(spark, any_dir, rows, load, path)
    store(logs.where(~second), 1)
    before = _files(path)
    store(logs.where(second), 2)
    assert before.items() < _files(path).items()
    store(logs.where(second), 2)
    cube = work_log_history.monthly_hours_cube(spark, path).toPandas()
    whole = business.hours_cube_client_type(spark, any_dir).toPandas()
    summed = cube.groupby(["cust_dba_name", "task_type", "level"], dropna=False).hours.sum(min_count=1)
    key = lambda row: tuple(None if x != x else x for x in row)
    assert {key(k): v for k, v in summed.items()} == {key(r[:3]): r[3] for r in whole.itertuples(index=False, name=None)}
    loads = logs.groupBy(F.date_format("log_date", "yyyy-MM")).agg(F.max(F.when(second, 2).otherwise(1))).collect()
    assert all(dict(map(tuple, loads))[m] == n for m, n in zip(cube.month, cube.last_load))


@pytest.mark.parametrize("table", ["profiles", "hours"])
def test_empty_loads_store_nothing_new(spark, sf001, table):
    logs, path = read_table(spark, sf001, "work_log"), f"{new_run_dir(spark, 'test')}/{table}"
    store = {
        "profiles": lambda rows: work_log_history.store_month_profiles(rows, path),
        "hours": lambda rows: work_log_history.store_month_hours(spark, sf001, rows, 1, path),
    }[table]
    store(logs.where("log_id < 500"))
    before = _files(path)
    store(logs.limit(0))
    assert _files(path) == before
