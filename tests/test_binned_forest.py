import numpy as np
import pytest

from strata.operators.binned_forest import BINS, best_splits, out_of_fold_predictions


def test_best_split_leaves_the_least_squared_error():
    rng = np.random.default_rng(3)
    bins, y = rng.integers(0, BINS, (60, 2)), rng.normal(0, 1, 60)
    sums = np.zeros((2, 2, 2, BINS))
    for i in range(2):
        sums[0, 0, i], sums[1, 0, i] = np.bincount(bins[:, i], minlength=BINS), np.bincount(bins[:, i], y, BINS)
    tried, last, means = best_splits(sums, 4)
    sides = lambda i, b: (y[bins[:, i] <= b], y[bins[:, i] > b])
    error = {(i, b): sum(((s - s.mean()) ** 2).sum() for s in sides(i, b)) for i in range(2) for b in range(BINS) if min(map(len, sides(i, b))) >= 4}
    assert error[tried[0], last[0]] == pytest.approx(min(error.values()))
    assert means[0] == pytest.approx([s.mean() for s in sides(tried[0], last[0])])
    assert last[1] == BINS - 1 and means[1].tolist() == [0, 0]


def test_rows_are_predicted_once_by_trees_grown_without_their_fold(spark):
    """In fold 0 the target is 100 more, which only its own rows could tell."""
    x = np.random.default_rng(1).integers(0, 11, (3000, 3)) / 10
    y = np.where(x[:, 0] > 0.5, 10.0, 0.0)
    rows = [(i, i % 3, *map(float, v), float(t + 100 * (i % 3 == 0))) for i, (v, t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id bigint, part int, a double, b double, c double, y double")
    found = out_of_fold_predictions(df, ["a", "b", "c"], "y", "id", "part", trees=20, depth=3, min_leaf=4, tries=3, seed=5).toPandas().sort_values("id")
    assert found.id.tolist() == list(range(3000)) and found.fold.tolist() == [i % 3 for i in range(3000)]
    own = found[found.fold == 0]
    assert own.prediction.to_numpy() == pytest.approx(y[own.id])


def test_only_one_pass_a_level_over_the_rows_of_all_folds(spark):
    """Five forests take as many jobs as two."""
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for folds in (2, 5):
        spark.sparkContext.setJobGroup(f"forest of {folds}", "")
        df = spark.range(400).selectExpr("id", f"CAST(id % {folds} AS int) AS part", "CAST(id % 7 AS double) AS a", "CAST(id % 7 AS double) AS y")
        assert out_of_fold_predictions(df, ["a"], "y", "id", "part", trees=3, depth=2, min_leaf=4, tries=1, seed=5).count() == 400
        jobs.append(len(tracker.getJobIdsForGroup(f"forest of {folds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
