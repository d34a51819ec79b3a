import pytest

from strata.operators import folds as fo
from strata.plans import housing as h


@pytest.mark.parametrize("rows_per_bucket", [3, 1000])
def test_stratified_folds_worked_by_hand(spark, monkeypatch, rows_per_bucket):
    # In key order the classes are b a b b a b a, then a null class twice.  By
    # first appearance: b (4 rows), a (3), null (2).  Dealing b b b b a a a n n
    # to two folds in turn gives b 2+2, a 2+1, null 1+1; each class fills fold 0 first.
    labels = ["b", "a", "b", "b", "a", "b", "a", None, None]
    want = [0, 0, 0, 1, 0, 1, 1, 0, 1]
    rows = [(10 * i, label) for i, label in enumerate(labels)]
    monkeypatch.setattr(fo, "ROWS_PER_BUCKET", rows_per_bucket)
    df = spark.createDataFrame(rows[::-1], "key bigint, y string")
    got = {r["key"]: r["fold"] for r in fo.stratified_folds(df, "y", "key", 2).collect()}
    assert [got[10 * i] for i in range(len(labels))] == want


def test_classes_are_dealt_round_robin(spark):
    rows = [(i, "a" if i < 3 else "b") for i in range(7)]
    got = fo.stratified_folds(spark.createDataFrame(rows, "key bigint, y string"), "y", "key", 2).collect()
    assert [r["fold"] for r in sorted(got, key=lambda r: r["key"])] == [0, 0, 1, 0, 0, 1, 1]


def test_housing_stratified_folds_balance(spark, sf001):
    got = h.housing_stratified_folds(spark, sf001).toPandas()
    prepared, _ = h.prepare(spark, sf001, checkpoint=False)
    assert len(got) == prepared.count() and got.tract_id.is_unique
    sizes = got.groupby(["label", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    # each class fills its folds in key order
    assert all(rows.sort_values("tract_id").fold.is_monotonic_increasing for _, rows in got.groupby("label"))
