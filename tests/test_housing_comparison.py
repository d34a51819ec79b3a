import numpy as np
import pytest
from strata.plans import housing as h
from strata.plans.housing_comparison import housing_rank_correlation, linear_models_cv


def test_correlations_equal_ranking_in_memory(spark, sf001):
    clean = h.clean_rows(spark.read.parquet(f"{sf001}/housing.parquet")).toPandas()
    got = housing_rank_correlation(spark, sf001).toPandas()
    assert len(got) == 91 and (got.column1 < got.column2).all() and (got.n == len(clean)).all()
    for method in ("pearson", "spearman"):
        table = clean.rank() if method == "spearman" else clean
        expected = table.corr()
        assert got[method].to_numpy() == pytest.approx([expected.loc[a, b] for a, b in zip(got.column1, got.column2)], abs=1e-9)


def test_constant_columns_and_empty_tables(spark, tmp_path):
    columns = ["tract_id", *h.FEATURES, h.TARGET]
    schema = "tract_id bigint, " + ", ".join(f"{c} double" for c in columns[1:])
    rows = [(i, *[float(i * j % 7) for j in range(1, 14)], 5.0) for i in range(30)]
    for name, data in (("some", rows), ("none", [])):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/housing.parquet")
    some = {(r.column1, r.column2): r for r in housing_rank_correlation(spark, f"{tmp_path}/some").collect()}
    assert some["crim", "medv"].pearson is None and some["crim", "medv"].spearman is None
    assert some["crim", "zn"].n == 30 and some["crim", "zn"].pearson is not None
    none = housing_rank_correlation(spark, f"{tmp_path}/none").collect()
    assert len(none) == 91 and all(r.n == 0 and r.pearson is None for r in none)
