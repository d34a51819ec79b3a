import datetime as dt
from pathlib import Path

import pytest

from strata.functions.dates import named_day
from strata.plans import business
from strata.plans.report_pack import run_report_pack
from strata.session import new_run_dir


def test_named_days():
    assert named_day("3-APR-2023") == named_day("03-apr-2023") == dt.date(2023, 4, 3) and named_day("29-Feb-2024").day == 29
    for text in ("2023-04-03", "31-APR-2023", "003-APR-2023", "3-APRIL-2023", "3-XYZ-2023", "3-APR-23", " 3-APR-2023", "3-APR-2023\n", "٣-APR-2023"):
        with pytest.raises(ValueError):
            named_day(text)


def test_pack_writes_stamped_reports_and_keeps_its_log(spark, sf001):
    folder = new_run_dir(spark, "test")
    with pytest.raises(ValueError):
        run_report_pack(spark, sf001, folder, "2-APR-2023", "3-APR-2023", "31-APR-2023")
    assert not Path(folder).exists()
    first = run_report_pack(spark, sf001, folder, "02-APR-2023", "3-APR-2023", "7-APR-2023").collect()
    again = run_report_pack(spark, sf001, folder, "2-apr-2023", "03-apr-2023", "07-Apr-2023").collect()
    counts = {r.report: r.rows_written for r in first}
    assert len(counts) == 8 and counts == {r.report: r.rows_written for r in again}
    assert counts == {name: getattr(business, name)(spark, sf001).count() for name in counts}
    assert len({(r.run_at, r.run_by) for r in first}) == 1 and first[0].run_at < again[0].run_at
    assert spark.read.parquet(f"{folder}/log").count() == 16
    run = min(p for p in Path(folder).iterdir() if p.name != "log")
    stored = spark.read.parquet(f"{run}/weekly_work_report")
    assert stored.drop("run_at", "run_by").exceptAll(business.weekly_work_report(spark, sf001)).isEmpty()
    assert stored.count() == counts["weekly_work_report"] and {r.run_at for r in stored.collect()} <= {first[0].run_at}


def test_empty_reports_are_counted(spark, sf001):
    """No log, contract or news in the days and tables asked for."""
    rows = run_report_pack(spark, sf001, new_run_dir(spark, "test"), "1-JAN-1900", "1-JAN-1900", "2-JAN-1900").collect()
    counts = {r.report: r.rows_written for r in rows}
    assert len(rows) == 8 and counts["weekly_work_report"] == counts["client_contracts_on_date"] == 0
