"""Housing-tract models: cleaning, scaling, splits, regression and
classification of the median house value.

Preparation shared by every model job:

* clean rows: no null in any column (repeated rows count each time);
* features: the 13 columns standardised over all clean rows (minus mean,
  over population standard deviation, 1 when that is 0).  The 26 statistics
  come from one aggregate and enter the plan as literals;
* split: ``test`` when ``tract_id mod 10`` is 0, 1 or 2, else ``train``;
  fold ``tract_id mod 5``.  Both depend only on the id, never on row order
  or partitioning;
* label: 'ABOVE' when medv >= the clean-row mean of medv rounded to 3
  places, else 'BELOW'.

The prepared table is checkpointed into the shared folder before fitting, so
iterative fits reread files instead of rescanning and re-aggregating.
Linear models solve exactly on distributed moments
(``strata.operators.linear``); forests of fully grown trees are those of
``strata.operators.forest``, the cross-validated forest is that of
``strata.operators.binned_forest``; other trees, forests and boosting are MLlib's,
all with fixed seeds.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from strata.operators.binned_forest import out_of_fold_predictions
from strata.operators.forest import forest_predictions
from strata.operators.histogram import fixed_histogram, stacked_histogram
from strata.operators.knn import exact_knn, majority_vote
from strata.operators.linear import fit_elastic_net, fit_ridge, linear_prediction, moments
from strata.operators.folds import stratified_folds
from strata.operators.pivot_knn import pivot_knn
from strata.operators.metrics import confusion_counts, per_class, regression_errors
from strata.session import Tables, ensure_rdd_checkpoint_dir, new_run_dir, reliable_checkpoint

FEATURES = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "b", "lstat"]
TARGET = "medv"
ALL_COLUMNS = ["tract_id"] + FEATURES + [TARGET]
SEED = 42
ABOVE, BELOW = "ABOVE", "BELOW"
Result = TypeVar("Result")


# ---------------------------------------------------------------------------
# Preparation
# ---------------------------------------------------------------------------

def clean_rows(housing: DataFrame) -> DataFrame:
    """Rows with no null in any of the 15 columns."""
    present = reduce(and_, (F.col(c).isNotNull() for c in ALL_COLUMNS))
    return housing.select(*ALL_COLUMNS).filter(present)


def clean_stats(clean: DataFrame) -> dict:
    """Mean and population standard deviation of each feature, and the
    label threshold, from one aggregate over the clean rows."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    aggs.append(F.round(F.avg(TARGET), 3).alias("threshold"))
    row = clean.agg(*aggs).first()
    stats = {"threshold": row["threshold"]}
    for c in FEATURES:
        sd = row[f"s_{c}"]
        stats[c] = (row[f"m_{c}"], sd if sd else 1.0)
    return stats


def standardise(clean: DataFrame, stats: dict) -> DataFrame:
    cols = [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) for c in FEATURES]
    return clean.select("tract_id", *cols, TARGET)


def split_columns() -> list:
    last = F.pmod(F.col("tract_id"), F.lit(10))
    split = F.when(last.isin(0, 1, 2), F.lit("test")).otherwise(F.lit("train"))
    fold = F.pmod(F.col("tract_id"), F.lit(5)).cast("int")
    return [split.alias("split"), fold.alias("fold")]


def prepare(spark: SparkSession, base: str, checkpoint: bool = True) -> tuple[DataFrame, dict]:
    """Clean, standardised rows with split, fold, label and numeric label
    (1.0 = BELOW), plus the statistics used."""
    clean = clean_rows(Tables(spark, base).housing)
    stats = clean_stats(clean)
    label = F.when(F.col(TARGET) >= F.lit(stats["threshold"]), F.lit(ABOVE)).otherwise(F.lit(BELOW))
    df = standardise(clean, stats).select(
        "*", *split_columns(), label.alias("label"),
        F.when(label == BELOW, 1.0).otherwise(0.0).alias("y"),
    )
    if checkpoint:
        df = reliable_checkpoint(df)
    return df, stats


def _side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """The jobs' results.  They run at the same time, as boosting is a chain of
    short stages that leaves most of a cluster idle."""
    with ThreadPool(len(jobs)) as pool:
        results = pool.map(lambda job: job(), [inheritable_thread_target(spark)(job) for job in jobs.values()], chunksize=1)
    return dict(zip(jobs, results))


def _train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error").transform(df)


# ---------------------------------------------------------------------------
# Cleaning, scaling, splitting jobs
# ---------------------------------------------------------------------------

def housing_clean_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per column with row counts before and after dropping rows with
    any null; the clean rows are written for the model jobs."""
    housing = Tables(spark, base).housing.select(*ALL_COLUMNS)
    clean_rows(housing).write.mode("overwrite").parquet(f"{new_run_dir(spark, 'housing_clean')}/clean")
    any_null = F.lit(False)
    for c in ALL_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    agg = housing.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~any_null).alias("rows_after"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in ALL_COLUMNS],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("bigint").alias("nulls"),
                 F.col("rows_before").cast("bigint").alias("rows_before"),
                 F.col("rows_after").cast("bigint").alias("rows_after"))
        for c in ALL_COLUMNS
    ]
    return agg.select(F.inline(F.array(*entries)))


HOUSING_CLEAN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows_before, "
    f"count(*) FILTER (WHERE {' AND '.join(x + ' IS NOT NULL' for x in ALL_COLUMNS)}) AS rows_after FROM housing"
    for c in ALL_COLUMNS
)

_CLEAN_SQL = "SELECT * FROM housing WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in ALL_COLUMNS)


def housing_scaled_features(spark: SparkSession, base: str) -> DataFrame:
    """The clean rows with each feature standardised and medv unchanged."""
    clean = clean_rows(Tables(spark, base).housing)
    return standardise(clean, clean_stats(clean))


HOUSING_SCALED_FEATURES_SQL = (
    "WITH c AS (" + _CLEAN_SQL + ")\nSELECT tract_id, "
    + ", ".join(
        f"({f} - avg({f}) OVER ()) / coalesce(nullif(stddev_pop({f}) OVER (), 0), 1) AS {f}" for f in FEATURES
    )
    + ", medv FROM c"
)


def housing_split(spark: SparkSession, base: str) -> DataFrame:
    """Train/test split (70/30 by the last digit of the id) and fold 0..4."""
    return clean_rows(Tables(spark, base).housing).select("tract_id", *split_columns())


HOUSING_SPLIT_SQL = (
    "SELECT tract_id, CASE WHEN tract_id % 10 IN (0, 1, 2) THEN 'test' ELSE 'train' END AS split, "
    "CAST(tract_id % 5 AS INTEGER) AS fold FROM (" + _CLEAN_SQL + ")"
)


def housing_stratified_folds(spark: SparkSession, base: str, n_splits: int = 5) -> DataFrame:
    """Stratified, unshuffled folds of the clean rows by ABOVE/BELOW label in
    tract_id order: the fold layout a classifier's default five-fold
    cross-validation uses (every fold holds each label in proportion)."""
    df, _ = prepare(spark, base, checkpoint=False)
    folds = stratified_folds(df.select("tract_id", "label"), "label", "tract_id", n_splits)
    return folds.select("tract_id", "label", "fold")


HOUSING_STRATIFIED_FOLDS_SQL = (
    "WITH c AS (" + _CLEAN_SQL + "), m AS (SELECT round(avg(medv), 3) AS t FROM c),\n"
    "l AS (SELECT tract_id, CASE WHEN medv >= t THEN 'ABOVE' ELSE 'BELOW' END AS label FROM c, m),\n"
    "cls AS (SELECT label, count(*) AS n, min(tract_id) AS first FROM l GROUP BY label),\n"
    "st AS (SELECT label, n, coalesce(sum(n) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    " AS lo FROM cls),\n"
    "al AS (SELECT label, f AS fold, CAST(floor((lo + n - 1 - f) / 5.0) - floor((lo - 1 - f) / 5.0) AS BIGINT) AS a"
    " FROM st, range(5) r(f)),\n"
    "ce AS (SELECT label, fold, sum(a) OVER (PARTITION BY label ORDER BY fold) AS e FROM al),\n"
    "p AS (SELECT tract_id, label, row_number() OVER (PARTITION BY label ORDER BY tract_id) - 1 AS pos FROM l)\n"
    "SELECT tract_id, label, CAST((SELECT count(*) FROM ce WHERE ce.label = p.label AND ce.fold < 4 AND ce.e <= p.pos)"
    " AS INTEGER) AS fold FROM p"
)


def above_below_label(spark: SparkSession, base: str) -> DataFrame:
    """Each clean row labelled ABOVE/BELOW the rounded mean house value."""
    clean = clean_rows(Tables(spark, base).housing)
    m = clean_stats(clean)["threshold"]
    label = F.when(F.col(TARGET) >= F.lit(m), F.lit(ABOVE)).otherwise(F.lit(BELOW))
    return clean.select("tract_id", TARGET, F.lit(m).cast("double").alias("threshold"), label.alias("label"))


ABOVE_BELOW_LABEL_SQL = (
    "WITH c AS (" + _CLEAN_SQL + "), m AS (SELECT round(avg(medv), 3) AS t FROM c)\n"
    "SELECT tract_id, medv, t AS threshold, CASE WHEN medv >= t THEN 'ABOVE' ELSE 'BELOW' END AS label FROM c, m"
)


# ---------------------------------------------------------------------------
# Histograms
# ---------------------------------------------------------------------------

def medv_histogram(spark: SparkSession, base: str, lo: float = 0.0, hi: float = 50.0, bins: int = 100) -> DataFrame:
    """House values in ``bins`` fixed-width bins over ``[lo, hi]``, every bin
    present; all rows count, nulls and out-of-range values are dropped."""
    return fixed_histogram(Tables(spark, base).housing, TARGET, lo, hi, bins)


MEDV_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CASE WHEN medv = 50 THEN 99 ELSE
           CAST(floor(medv / 0.5) AS INTEGER)
           - CASE WHEN medv < floor(medv / 0.5) * 0.5 THEN 1 ELSE 0 END
           + CASE WHEN medv >= (floor(medv / 0.5) + 1) * 0.5 THEN 1 ELSE 0 END END AS bin
  FROM housing WHERE medv BETWEEN 0 AND 50)
SELECT CAST(g.bin AS INTEGER) AS bin, g.bin * 0.5 AS bin_lo, (g.bin + 1) * 0.5 AS bin_hi,
       count(b.bin) AS n
FROM range(100) g(bin) LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin
"""


def medv_histogram_stacked(
    spark: SparkSession, base: str, lo: float = 0.0, hi: float = 50.0, bins: int = 100
) -> DataFrame:
    """House values binned per river-tract flag, with counts cumulative over
    the flag values in ascending order."""
    return stacked_histogram(Tables(spark, base).housing, TARGET, "chas", lo, hi, bins)


MEDV_HISTOGRAM_STACKED_SQL = """
WITH b AS (
  SELECT chas, CASE WHEN medv = 50 THEN 99 ELSE
           CAST(floor(medv / 0.5) AS INTEGER)
           - CASE WHEN medv < floor(medv / 0.5) * 0.5 THEN 1 ELSE 0 END
           + CASE WHEN medv >= (floor(medv / 0.5) + 1) * 0.5 THEN 1 ELSE 0 END END AS bin
  FROM housing WHERE medv BETWEEN 0 AND 50 AND chas IS NOT NULL),
s AS (SELECT DISTINCT chas FROM housing WHERE chas IS NOT NULL),
c AS (SELECT CAST(g.bin AS INTEGER) AS bin, s.chas, count(b.bin) AS n
      FROM range(100) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin AND b.chas = s.chas
      GROUP BY g.bin, s.chas)
SELECT bin, chas, n, sum(n) OVER (PARTITION BY bin ORDER BY chas) AS cumulative FROM c
"""


# ---------------------------------------------------------------------------
# Linear models
# ---------------------------------------------------------------------------

def _linear_fit(spark: SparkSession, df: DataFrame, fitter) -> DataFrame:
    train, test = _train_test(df)
    intercept, coef = fitter(moments(train, FEATURES, TARGET))
    mse, r2 = regression_errors(test.withColumn("pred", linear_prediction(intercept, coef, FEATURES)), TARGET, "pred")
    rows = [("intercept", float(intercept), mse, r2)] + [
        (f, float(w), mse, r2) for f, w in zip(FEATURES, coef)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, mse double, r2 double")


def _linear_job(spark: SparkSession, base: str, fitter) -> DataFrame:
    df, _ = prepare(spark, base)
    return _linear_fit(spark, df, fitter)


def ols_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of medv on the standardised features, with test error."""
    return _linear_job(spark, base, lambda m: fit_ridge(m, 0.0))


def ridge_regression(spark: SparkSession, base: str, alpha: float = 1.0) -> DataFrame:
    """Ridge: squared error sum plus ``alpha`` times the squared coefficients."""
    return _linear_job(spark, base, lambda m: fit_ridge(m, alpha))


def lasso_regression(spark: SparkSession, base: str, alpha: float = 0.1) -> DataFrame:
    """Lasso: mean squared error / 2 plus ``alpha`` times the absolute
    coefficients."""
    return _linear_job(spark, base, lambda m: fit_elastic_net(m, alpha, 1.0))


def elastic_net_regression(
    spark: SparkSession, base: str, alpha: float = 0.1, l1_ratio: float = 0.5
) -> DataFrame:
    """Elastic net with penalty ``alpha`` and mixing ``l1_ratio``."""
    return _linear_job(spark, base, lambda m: fit_elastic_net(m, alpha, l1_ratio))


# ---------------------------------------------------------------------------
# Tree regressors
# ---------------------------------------------------------------------------

def _errors_row(spark: SparkSession, mse: float, r2: float) -> DataFrame:
    return spark.createDataFrame([(mse, r2)], "mse double, r2 double")


def _fit_predict_regressor(estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    model = estimator.fit(_assembled(train))
    return model.transform(_assembled(test)).select("tract_id", "fold", TARGET, F.col("prediction").alias("pred"))


def _forest(num_trees: int, max_depth: int, min_leaf: int, strategy: str) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol=TARGET, numTrees=num_trees, maxDepth=max_depth,
        minInstancesPerNode=min_leaf, featureSubsetStrategy=strategy, seed=SEED, checkpointInterval=10,
    )


def _regressor_eval(spark: SparkSession, df: DataFrame, estimator) -> DataFrame:
    ensure_rdd_checkpoint_dir(spark)
    train, test = _train_test(df)
    mse, r2 = regression_errors(_fit_predict_regressor(estimator, train, test), TARGET, "pred")
    return _errors_row(spark, mse, r2)


def _regressor_job(spark: SparkSession, base: str, estimator) -> DataFrame:
    df, _ = prepare(spark, base)
    return _regressor_eval(spark, df, estimator)


def _gbt_regressor() -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features", labelCol=TARGET, maxIter=300, stepSize=0.05, maxDepth=3, seed=SEED,
        checkpointInterval=10,
    )


def _deep_forest_eval(spark: SparkSession, df: DataFrame) -> DataFrame:
    pred, _ = forest_predictions(*_train_test(df), FEATURES, TARGET, "tract_id", trees=100, tries=len(FEATURES), seed=SEED)
    return _errors_row(spark, *regression_errors(pred, TARGET, "prediction"))


def forest_regression(spark: SparkSession, base: str) -> DataFrame:
    """100-tree forest, every split considering all features, trees fully
    grown."""
    df, _ = prepare(spark, base)
    return _deep_forest_eval(spark, df)


def forest_regression_tuned(spark: SparkSession, base: str) -> DataFrame:
    """100-tree forest, depth 10, at least 4 rows per leaf, square-root
    feature sampling."""
    return _regressor_job(spark, base, _forest(100, 10, 4, "sqrt"))


def gbt_regression(spark: SparkSession, base: str) -> DataFrame:
    """Squared-error boosting: 300 rounds of depth-3 trees at step 0.1."""
    return _regressor_job(spark, base, _gbt_regressor())


def forest_regression_cv(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold cross-validated 300-tree, depth-5 forest (4 rows per leaf,
    square-root features): mean and population std of the fold MSEs, and the
    R^2 of all out-of-fold predictions."""
    df, _ = prepare(spark, base)
    return _forest_cv(spark, df)


def _forest_cv(spark: SparkSession, df: DataFrame) -> DataFrame:
    preds = reliable_checkpoint(out_of_fold_predictions(df, FEATURES, TARGET, "tract_id", "fold", trees=300, depth=5, min_leaf=4, tries=4, seed=SEED))
    err = F.col("y") - F.col("prediction")
    per_fold = preds.groupBy("fold").agg(F.avg(err * err).alias("mse"))
    fold_stats = per_fold.agg(F.avg("mse").alias("mse_mean"), F.stddev_pop("mse").alias("mse_std")).first()
    _, r2 = regression_errors(preds, "y", "prediction")
    return spark.createDataFrame(
        [(float(fold_stats["mse_mean"]), float(fold_stats["mse_std"]), r2)],
        "mse_mean double, mse_std double, r2_oof double",
    )


def regression_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Test MSE and R^2 of every regression method, one row per method, all
    fitted on one prepared (checkpointed) table."""
    df, _ = prepare(spark, base)
    rows = []
    linear = [
        ("ols", lambda m: fit_ridge(m, 0.0)), ("ridge", lambda m: fit_ridge(m, 1.0)),
        ("lasso", lambda m: fit_elastic_net(m, 0.1, 1.0)), ("elastic_net", lambda m: fit_elastic_net(m, 0.1, 0.5)),
    ]
    for name, fitter in linear:
        r = _linear_fit(spark, df, fitter).first()
        rows.append((name, float(r["mse"]), float(r["r2"])))
    trees = _side_by_side(spark, {
        "gbt": lambda: _regressor_eval(spark, df, _gbt_regressor()).first(),
        "forest": lambda: _deep_forest_eval(spark, df).first(),
        "forest_tuned": lambda: _regressor_eval(spark, df, _forest(100, 10, 4, "sqrt")).first(),
        "forest_cv": lambda: _forest_cv(spark, df).first(),
    })
    for name, r in trees.items():
        rows.append((name, float(r["mse_mean" if name == "forest_cv" else "mse"]), float(r["r2_oof" if name == "forest_cv" else "r2"])))
    return spark.createDataFrame(rows, "method string, mse double, r2 double")


# ---------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------

def _report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support and accuracy of ABOVE/BELOW
    predictions (measures 0 where a denominator is 0)."""
    cells = confusion_counts(pred, "label", "predicted", labels=[ABOVE, BELOW])
    return per_class(cells, 0.0)


def _as_label(col: str) -> F.Column:
    return F.when(F.col(col) == 1.0, F.lit(BELOW)).otherwise(F.lit(ABOVE))


def _classifier_predictions(estimator, train: DataFrame, test: DataFrame):
    model = estimator.fit(_assembled(train))
    pred = model.transform(_assembled(test)).select("tract_id", "label", _as_label("prediction").alias("predicted"))
    return model, pred


def _logistic(df: DataFrame, c: float = 1.0):
    train, test = _train_test(df)
    n = train.count()
    est = LogisticRegression(
        featuresCol="features", labelCol="y", regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial",
    )
    return _classifier_predictions(est, train, test)


def logistic_classification(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression, BELOW the positive class: minimises
    ``|w|^2 / 2 + C * sum log-loss`` over train rows, i.e. MLlib's mean
    log-loss with ``regParam = 1 / (C n)`` and no internal standardisation."""
    df, _ = prepare(spark, base)
    model, pred = _logistic(df, c)
    acc = pred.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    coef = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept), float(acc))] + [
        (f, float(w), float(acc)) for f, w in zip(FEATURES, coef)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, accuracy double")


def _tree(df: DataFrame):
    train, test = _train_test(df)
    est = DecisionTreeClassifier(featuresCol="features", labelCol="y", impurity="gini", maxDepth=3, seed=SEED)
    model, pred = _classifier_predictions(est, train, test)
    return model, pred, train


def decision_tree_classification(spark: SparkSession, base: str) -> DataFrame:
    """Depth-3 Gini tree: per-class report on the test rows."""
    df, _ = prepare(spark, base)
    _, pred, _ = _tree(df)
    return _report(pred)


def tree_node_listing(spark: SparkSession, base: str) -> DataFrame:
    """Nodes of the fitted depth-3 tree in pre-order: split feature and
    threshold (value <= threshold goes left), Gini impurity and the train
    rows of each class reaching the node, and its majority class.

    The fitted tree (at most 15 nodes) is read from the model on the driver;
    its class counts are MLlib's training statistics of each node.
    """
    df, _ = prepare(spark, base)
    model, _, _ = _tree(df)
    rows = []

    def walk(node, parent, depth):
        node_id = len(rows)
        stats = list(node.impurityStats().stats())
        n_above = int(round(stats[0])) if len(stats) > 0 else 0
        n_below = int(round(stats[1])) if len(stats) > 1 else 0
        total = n_above + n_below
        gini = 1.0 - ((n_above / total) ** 2 + (n_below / total) ** 2) if total else 0.0
        prediction = BELOW if node.prediction() == 1.0 else ABOVE
        is_internal = node.getClass().getSimpleName() == "InternalNode"
        feature = threshold = None
        if is_internal:
            split = node.split()
            feature = FEATURES[split.featureIndex()]
            threshold = float(split.threshold())
        rows.append([node_id, parent, depth, feature, threshold, gini, n_above, n_below, prediction])
        if is_internal:
            walk(node.leftChild(), node_id, depth + 1)
            walk(node.rightChild(), node_id, depth + 1)

    walk(model._java_obj.rootNode(), None, 0)
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "node_id int, parent_id int, depth int, feature string, threshold double, gini double, "
        "n_above bigint, n_below bigint, prediction string",
    )


def _forest_classifier(df: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Importances and predicted labels of 300 fully grown trees that try about
    the square root of 13 features a split."""
    pred, importances = forest_predictions(*_train_test(df), FEATURES, "y", "tract_id", trees=300, tries=4, seed=SEED)
    predicted = F.when(F.col("prediction") > 0.5, F.lit(BELOW)).otherwise(F.lit(ABOVE))
    return importances, pred.select("tract_id", "label", predicted.alias("predicted"))


def _importance_rows(spark: SparkSession, importances: np.ndarray, accuracy: float | None = None) -> DataFrame:
    base_rows = [(f, float(v)) for f, v in zip(FEATURES, importances)]
    df = spark.createDataFrame(base_rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    df = df.select("feature", "importance", rank.cast("int").alias("rank_desc"))
    if accuracy is not None:
        df = df.withColumn("accuracy", F.lit(float(accuracy)))
    return df


def forest_classification(spark: SparkSession, base: str) -> DataFrame:
    """300-tree forest classifier: feature importances (mean impurity
    decrease, summing to 1) ranked, with test accuracy."""
    df, _ = prepare(spark, base)
    importances, pred = _forest_classifier(df)
    acc = pred.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    return _importance_rows(spark, importances, acc)


def feature_importance_table(spark: SparkSession, base: str) -> DataFrame:
    """Feature importances of the forest classifier, largest first."""
    df, _ = prepare(spark, base)
    importances, _ = _forest_classifier(df)
    return _importance_rows(spark, importances).orderBy("rank_desc")


def _boosted_classifier(df: DataFrame):
    ensure_rdd_checkpoint_dir(df.sparkSession)
    train, test = _train_test(df)
    est = GBTClassifier(
        featuresCol="features", labelCol="y", maxIter=100, stepSize=0.05, maxDepth=5, seed=SEED,
        lossType="logistic", checkpointInterval=10,
    )
    return _classifier_predictions(est, train, test)


def gbt_classification(spark: SparkSession, base: str) -> DataFrame:
    """Log-loss boosting, 100 rounds of depth-5 trees at step 0.05:
    per-class report on the test rows."""
    df, _ = prepare(spark, base)
    _, pred = _boosted_classifier(df)
    return _report(pred)


# ---------------------------------------------------------------------------
# Principal components
# ---------------------------------------------------------------------------

def principal_axes(df: DataFrame, k: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(means, k unit eigenvectors as columns, explained-variance shares) of
    the population covariance of the features, from one moment aggregate.
    Each vector's largest-magnitude entry is made positive."""
    m = moments(df.withColumn("__one", F.lit(0.0)), FEATURES, "__one")
    vals, vecs = np.linalg.eigh(m.cov_xx)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    for j in range(k):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    total = float(np.sum(np.clip(vals, 0, None))) or 1.0
    return m.mean_x, axes, vals[order] / total


def project(df: DataFrame, means: np.ndarray, axes: np.ndarray, names: list[str]) -> list:
    cols = []
    for j, name in enumerate(names):
        expr = F.lit(0.0)
        for i, f in enumerate(FEATURES):
            expr = expr + (F.col(f) - F.lit(float(means[i]))) * F.lit(float(axes[i, j]))
        cols.append(expr.alias(name))
    return cols


def pca_frame(df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    means, axes, explained = principal_axes(df, 2)
    return df.select("*", *project(df, means, axes, ["pc1", "pc2"])), explained


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Clean standardised rows projected on the first two principal
    components of all clean rows, with each component's variance share."""
    df, _ = prepare(spark, base)
    proj, explained = pca_frame(df)
    return proj.select(
        "tract_id", "pc1", "pc2", F.lit(float(explained[0])).alias("explained1"),
        F.lit(float(explained[1])).alias("explained2"),
    )


# ---------------------------------------------------------------------------
# Nearest neighbours
# ---------------------------------------------------------------------------

def _ids(neighbours: str = "neighbours") -> F.Column:
    return F.transform(F.col(neighbours), lambda x: x.getField("tract_id"))


def _pca_points(spark: SparkSession, base: str) -> DataFrame:
    df, _ = prepare(spark, base)
    proj, _ = pca_frame(df)
    return proj.select("tract_id", "pc1", "pc2", "split", "label")


def knn_classification(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Exact k-nearest-neighbour vote on the two principal components: every
    test row against the whole train set, ties in distance broken by the
    smaller id, equal votes going to ABOVE."""
    pts = _pca_points(spark, base)
    train, test = _train_test(pts)
    nn = exact_knn(test, train, k, ("pc1", "pc2"), ["pc1", "pc2"], "tract_id", payload=["label"])
    return test.select("tract_id", "label").join(nn, "tract_id").select(
        "tract_id", "label", majority_vote(F.col("neighbours"), "label", k, BELOW, ABOVE).alias("predicted"),
        _ids().alias("nearest_ids"),
    )


def knn_approx_neighbours(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Approximate neighbours on the two principal components for large
    inputs: one round of the grid search (the query's cell and its eight
    neighbours), so each query costs a bounded number of distance
    evaluations; up to ``k`` train ids in distance order."""
    pts = _pca_points(spark, base)
    train, test = _train_test(pts)
    nn = exact_knn(test, train, k, ("pc1", "pc2"), ["pc1", "pc2"], "tract_id", rounds=1)
    return nn.select("tract_id", _ids().alias("nearest_ids"))


def knn_k_sweep_large(spark: SparkSession, base: str, max_k: int = 19) -> DataFrame:
    """Mean five-fold accuracy of k-nearest-neighbour voting for k = 1..max_k
    on the 13 standardised features, the best k (smallest on a tie) and the
    number of rows scored.

    Each row's ``max_k`` nearest rows of the other folds are found once, exactly
    and pruned in all 13 features, and every k votes from that list.
    """
    df, _ = prepare(spark, base)
    pts = df.select("tract_id", "fold", "label", *FEATURES)
    nn = pivot_knn(pts, pts, max_k, FEATURES, "tract_id", "label", exclude_equal="fold")
    votes = (
        pts.select("tract_id", "fold", "label")
        .join(nn, "tract_id", "left")
        .select("fold", "label", "neighbours", F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k"))
    )
    hits = votes.select(
        "fold", "k",
        (F.col("label") == _vote_k(F.coalesce("neighbours", F.array()), F.col("k"))).cast("double").alias("hit"),
    )
    per_fold = hits.groupBy("k", "fold").agg(F.avg("hit").alias("acc"), F.count("*").alias("n"))
    per_k = per_fold.groupBy("k").agg(F.avg("acc").alias("accuracy"), F.sum("n").alias("rows_scored"))
    best = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("k").asc())) == 1
    return per_k.select(F.col("k").cast("int").alias("k"), "accuracy", best.alias("best"), "rows_scored")


def knn_k_sweep(spark: SparkSession, base: str, max_k: int = 19) -> DataFrame:
    """Accuracy for k = 1..max_k and the best k, without the number of rows."""
    return knn_k_sweep_large(spark, base, max_k).drop("rows_scored")


def classification_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy and place of every house-value classifier, all on the same
    prepared rows; both k-nearest-neighbour votes come from one search."""
    df, _ = prepare(spark, base)
    fitted = {"logistic": _logistic, "tree": _tree, "forest": _forest_classifier, "gbt": _boosted_classifier}
    predicted = _side_by_side(spark, {name: lambda fit=fit: fit(df)[1] for name, fit in fitted.items()})
    train, test = _train_test(pca_frame(df)[0])
    nn = exact_knn(test, train, 18, ("pc1", "pc2"), ["pc1", "pc2"], "tract_id", payload=["label"])
    voted = reliable_checkpoint(test.select("tract_id", "label").join(nn, "tract_id"))
    for k in (5, 18):
        predicted[f"knn_{k}"] = voted.select("label", majority_vote(F.col("neighbours"), "label", k, BELOW, ABOVE).alias("predicted"))
    right = F.avg((F.col("label") == F.col("predicted")).cast("double"))
    accuracy = {name: rows.agg(right).first()[0] for name, rows in predicted.items()}
    test_rows = test.count()
    order = sorted(accuracy, key=lambda name: (-(accuracy[name] or 0.0), name))
    rows = [(name, accuracy[name], test_rows, place) for place, name in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "method string, accuracy double, test_rows bigint, place int")


def _vote_k(neighbours: F.Column, k: F.Column) -> F.Column:
    first = F.slice(neighbours, F.lit(1), k)
    below = F.size(F.filter(first, lambda x: x.getField("payload") == F.lit(BELOW)))
    return F.when(below * 2 > F.size(first), F.lit(BELOW)).otherwise(F.lit(ABOVE))
