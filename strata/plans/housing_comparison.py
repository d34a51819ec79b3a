"""Comparisons over the housing table that need no fit per split: cross-validated
linear regressions and correlations by value and by rank, both from matrices of
summed products that Spark gathers in one scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.linear import fit_elastic_net, fit_ridge, gram_matrices, moments_of, squared_error
from strata.operators.ranking import tied_ranks
from strata.plans.housing import FEATURES, TARGET, clean_rows, prepare
from strata.session import Tables, reliable_checkpoint

#: Method name and its fit on the moments of the training rows.
LINEAR_METHODS = {
    "ols": lambda m: fit_ridge(m),
    "ridge": lambda m: fit_ridge(m, alpha=1.0),
    "lasso": lambda m: fit_elastic_net(m, alpha=0.1, l1_ratio=1.0),
    "elastic_net": lambda m: fit_elastic_net(m, alpha=0.1, l1_ratio=0.5),
}


def linear_models_cv(spark: SparkSession, base: str, n_folds: int = 5) -> DataFrame:
    """Cross-validated error of the four linear regressions, one row per method
    and fold, from one scan.

    Each fold's sums of products are taken once.  The training rows of a fold
    are all rows less its own, and its errors follow from its sums as well.  A
    fold without rows has no error and counts in no mean.
    """
    df, _ = prepare(spark, base, checkpoint=False)
    grams = gram_matrices(df, [*FEATURES, TARGET], by="fold")
    total = sum(grams.values())
    rows = []
    for method, fit in LINEAR_METHODS.items():
        errors = {fold: squared_error(own, *fit(moments_of(total - own))) for fold, own in grams.items() if total[0, 0] > own[0, 0]}
        mse = {fold: float(error / grams[fold][0, 0]) for fold, error in errors.items()}
        spread = (float(np.mean(list(mse.values()))), float(np.std(list(mse.values())))) if mse else (None, None)
        around_mean = moments_of(total).var_y * total[0, 0] if grams else 0.0
        r2 = float(1 - sum(errors.values()) / around_mean) if around_mean > 0 else None
        for fold in range(n_folds):
            n = int(grams[fold][0, 0]) if fold in grams else 0
            rows.append((method, fold, int(total[0, 0]) - n if grams else 0, n, mse.get(fold), *spread, r2))
    return spark.createDataFrame(
        rows,
        "method string, fold int, train_rows bigint, test_rows bigint, mse double, mse_mean double, mse_std double, r2_oof double",
    )


def _correlations(gram: np.ndarray) -> np.ndarray:
    """Correlation of all columns of a gram matrix, NaN for a constant one."""
    cov = gram[1:, 1:] / gram[0, 0] - np.outer(gram[0, 1:], gram[0, 1:]) / gram[0, 0] ** 2
    scale = np.sqrt(np.diag(cov))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.clip(cov / np.outer(scale, scale), -1, 1)


def housing_rank_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson and Spearman correlation of house value and all features, one row
    per pair of columns in alphabetical order, over all clean rows.

    Spearman's is the correlation of ranks with ties averaged.  Both are null
    when a column has fewer than two different values.
    """
    clean = reliable_checkpoint(clean_rows(Tables(spark, base).housing))
    names = sorted([*FEATURES, TARGET])
    facts = clean.agg(F.count("*"), *[F.avg(c) for c in names], *[F.min(c) < F.max(c) for c in names]).first()
    n, means, varies = facts[0], facts[1 : len(names) + 1], facts[len(names) + 1 :]
    if n:
        # Centred first, so that products keep their digits.
        values = clean.select(*[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(names, means)])
        long = clean.unpivot("tract_id", names, "name", "value")
        ranks = tied_ranks(long, "value", ["name"]).groupBy("tract_id").pivot("name", names).agg(F.first("rank"))
        ranks = ranks.select(*[(F.col(c) - F.lit((n + 1) / 2)).alias(c) for c in names])
        pearson, spearman = (_correlations(gram_matrices(frame, names)[None]) for frame in (values, ranks))
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names[i + 1 :], start=i + 1):
            known = n and varies[i] and varies[j]
            rows.append((a, b, n, *((float(pearson[i, j]), float(spearman[i, j])) if known else (None, None))))
    return spark.createDataFrame(rows, "column1 string, column2 string, n bigint, pearson double, spearman double")
