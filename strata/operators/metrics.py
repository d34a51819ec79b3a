"""Model evaluation as aggregates: regression error, confusion matrices and
per-class reports.

Every measure is one pass of sums over (actual, predicted) rows; the
confusion grid is every (actual, predicted) pair of the label set (a handful of cells)
left-joined to the observed counts so empty cells read 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_errors(df: DataFrame, actual: str, predicted: str) -> tuple[float | None, float | None]:
    """(mean squared error, R^2 around the mean of ``actual``) in one pass;
    both null without rows."""
    err = F.col(actual) - F.col(predicted)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.avg(actual).alias("my"),
        F.var_pop(actual).alias("vy"),
    ).first()
    n = row["n"]
    if not n:
        return None, None
    mse = row["sse"] / n
    sst = row["vy"] * n
    r2 = 1.0 - row["sse"] / sst if sst else float("nan")
    return float(mse), float(r2)


def label_grid(df: DataFrame, actual: str, predicted: str, labels: list | None = None) -> DataFrame:
    """The (actual, predicted) pairs of the label set: the given ``labels``, or
    every value seen in either column.  The distinct labels (a handful of
    classes) are gathered into one sorted array and exploded twice."""
    if labels is not None:
        spark = df.sparkSession
        dtype = df.schema[actual].dataType.simpleString()
        vals = spark.createDataFrame([(v,) for v in labels], f"v {dtype}")
    else:
        vals = df.select(F.col(actual).alias("v")).union(df.select(F.col(predicted).alias("v"))).distinct()
        vals = vals.filter(F.col("v").isNotNull())
    labels_row = vals.agg(F.array_sort(F.collect_set("v")).alias("labels"))
    return labels_row.select(F.explode("labels").alias("actual"), "labels").select(
        "actual", F.explode("labels").alias("predicted")
    )


def confusion_counts(df: DataFrame, actual: str, predicted: str, labels: list | None = None) -> DataFrame:
    """One row per (actual, predicted) of the label set with its row count,
    0 for empty cells."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = label_grid(df, actual, predicted, labels)
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def per_class(cells: DataFrame, zero_division: float | None = 0.0) -> DataFrame:
    """Precision, recall, F1 and support per class from confusion cells.

    ``zero_division`` is the value of a measure whose denominator is 0
    (``None`` gives null).  Adds ``accuracy`` (share of rows on the
    diagonal), repeated on every row.
    """
    def div(a, b):
        z = F.lit(zero_division).cast("double")
        return F.when(b == 0, z).otherwise(a.cast("double") / b)

    tp = cells.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("c"), F.col("n").alias("tp"))
    pred = cells.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("pred"))
    act = cells.groupBy(F.col("actual").alias("c")).agg(F.sum("n").alias("support"))
    out = tp.join(pred, "c").join(act, "c")
    p = div(F.col("tp"), F.col("pred"))
    r = div(F.col("tp"), F.col("support"))
    out = out.withColumn("precision", p).withColumn("recall", r)
    f = div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    f = F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(zero_division).cast("double")).otherwise(f)
    total = F.nullif(F.sum("support").over(Window.partitionBy()), F.lit(0))
    acc = F.sum("tp").over(Window.partitionBy()) / total
    return out.select(
        F.col("c").alias("class_label"), "precision", "recall", f.alias("f1"),
        F.col("support").cast("bigint").alias("support"), acc.cast("double").alias("accuracy"),
    )


def classification_report(cells: DataFrame) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows,
    measures 0 where a denominator is 0."""
    rows = per_class(cells, 0.0).withColumn("class_label", F.col("class_label").cast("string"))
    summary = rows.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.nullif(F.sum("support"), F.lit(0))).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.nullif(F.sum("support"), F.lit(0))).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.nullif(F.sum("support"), F.lit(0))).alias("wf"),
        F.sum("support").alias("n"), F.first("accuracy").alias("acc"),
    )
    def entry(name: str, p: str, r: str, f: str):
        return F.struct(
            F.lit(name).alias("class_label"), F.col(p).alias("precision"), F.col(r).alias("recall"),
            F.col(f).alias("f1"), F.col("n").alias("support"),
        )

    extra = summary.select(
        F.inline(F.array(
            entry("accuracy", "acc", "acc", "acc"), entry("macro avg", "mp", "mr", "mf"),
            entry("weighted avg", "wp", "wr", "wf"),
        ))
    )
    return rows.select("class_label", "precision", "recall", "f1", "support").unionByName(
        extra.select(
            "class_label", F.col("precision").cast("double"), F.col("recall").cast("double"),
            F.col("f1").cast("double"), F.col("support").cast("bigint"),
        )
    )
