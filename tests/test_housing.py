import numpy as np
import pytest
from compare import assert_same, duck

from strata.plans import housing as h

CASES = [
    (h.housing_clean_profile, h.HOUSING_CLEAN_PROFILE_SQL),
    (h.housing_scaled_features, h.HOUSING_SCALED_FEATURES_SQL),
    (h.housing_split, h.HOUSING_SPLIT_SQL),
    (h.housing_stratified_folds, h.HOUSING_STRATIFIED_FOLDS_SQL),
    (h.above_below_label, h.ABOVE_BELOW_LABEL_SQL),
    (h.medv_histogram, h.MEDV_HISTOGRAM_SQL),
    (h.medv_histogram_stacked, h.MEDV_HISTOGRAM_STACKED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_housing_matches_sql(spark, any_dir, job, sql):
    assert_same(job(spark, any_dir), duck(any_dir, sql), tol=1e-7)


def _numpy_data(base):
    cols = ", ".join(h.ALL_COLUMNS)
    df = duck(base, f"SELECT {cols} FROM housing WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in h.ALL_COLUMNS))
    x = df[h.FEATURES].to_numpy(float)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    y = df["medv"].to_numpy(float)
    test = (df["tract_id"].to_numpy() % 10) <= 2
    return z, y, test, df


def _metrics(z, y, test, c, w):
    pred = c + z[test] @ w
    sse = ((y[test] - pred) ** 2).sum()
    return sse / test.sum(), 1 - sse / ((y[test] - y[test].mean()) ** 2).sum()


def _coef(df):
    d = {r["term"]: r["coefficient"] for r in df.collect()}
    return d["intercept"], np.array([d[f] for f in h.FEATURES]), df.first()


def test_ols_and_ridge_match_normal_equations(spark, sf001):
    z, y, test, _ = _numpy_data(sf001)
    tr = ~test
    a = np.column_stack([np.ones(tr.sum()), z[tr]])
    for alpha, job in [(0.0, h.ols_regression), (1.0, h.ridge_regression)]:
        pen = alpha * np.eye(a.shape[1])
        pen[0, 0] = 0
        beta = np.linalg.solve(a.T @ a + pen, a.T @ y[tr])
        c, w, row = _coef(job(spark, sf001))
        assert c == pytest.approx(beta[0], rel=1e-8)
        assert w == pytest.approx(beta[1:], rel=1e-6, abs=1e-8)
        mse, r2 = _metrics(z, y, test, beta[0], beta[1:])
        assert row["mse"] == pytest.approx(mse, rel=1e-8)
        assert row["r2"] == pytest.approx(r2, rel=1e-8)


def _ista(z, y, alpha, l1_ratio, iters=200000):
    """Proximal gradient on the raw rows, an independent check of the
    coordinate-descent fit on moments."""
    n = len(y)
    zc = z - z.mean(axis=0)
    yc = y - y.mean()
    lam1, lam2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    step = 1.0 / (np.linalg.eigvalsh(zc.T @ zc / n).max() + lam2)
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        g = zc.T @ (zc @ w - yc) / n + lam2 * w
        v = w - step * g
        new = np.sign(v) * np.maximum(np.abs(v) - step * lam1, 0)
        if np.max(np.abs(new - w)) < 1e-13:
            w = new
            break
        w = new
    return y.mean() - z.mean(axis=0) @ w, w


@pytest.mark.parametrize("job,l1", [(h.lasso_regression, 1.0), (h.elastic_net_regression, 0.5)])
def test_sparse_fits_match_proximal_gradient(spark, sf001, job, l1):
    z, y, test, _ = _numpy_data(sf001)
    tr = ~test
    c0, w0 = _ista(z[tr], y[tr], 0.1, l1)
    c, w, row = _coef(job(spark, sf001))
    assert c == pytest.approx(c0, rel=1e-6)
    assert np.allclose(w, w0, atol=1e-6)
    assert all(abs(a) < 1e-12 for a, b in zip(w, w0) if abs(b) < 1e-12)


def test_logistic_matches_newton(spark, sf001):
    z, y, test, df = _numpy_data(sf001)
    m = round(float(df["medv"].mean()), 3)
    s = np.where(df["medv"].to_numpy() >= m, 0.0, 1.0)  # 1 = BELOW
    tr = ~test
    a = np.column_stack([np.ones(tr.sum()), z[tr]])
    t = s[tr]
    beta = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1])
    reg[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ beta)))
        grad = a.T @ (p - t) + reg @ beta
        hess = a.T @ (a * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    c, w, row = _coef(h.logistic_classification(spark, sf001))
    assert c == pytest.approx(beta[0], rel=1e-4, abs=1e-5)
    assert np.allclose(w, beta[1:], rtol=1e-4, atol=1e-5)
    pred = (np.column_stack([np.ones(test.sum()), z[test]]) @ beta) > 0
    assert row["accuracy"] == pytest.approx(float((pred == (s[test] == 1)).mean()), abs=1e-9)


def test_tree_listing_laws_and_accuracy(spark, sf001):
    nodes = h.tree_node_listing(spark, sf001).toPandas()
    root = nodes[nodes.node_id == 0].iloc[0]
    z, y, test, df = _numpy_data(sf001)
    m = round(float(df["medv"].mean()), 3)
    below = (df["medv"].to_numpy() < m) & ~test
    assert root.n_below == below.sum() and root.n_above == (~test).sum() - below.sum()
    assert nodes.depth.max() <= 3
    for _, n in nodes[nodes.feature.notna()].iterrows():
        kids = nodes[nodes.parent_id == n.node_id]
        assert len(kids) == 2
        assert kids.n_above.sum() == n.n_above and kids.n_below.sum() == n.n_below
    tot = nodes.n_above + nodes.n_below
    gini = 1 - (nodes.n_above / tot) ** 2 - (nodes.n_below / tot) ** 2
    assert np.allclose(gini, nodes.gini)
    rep = h.decision_tree_classification(spark, sf001).toPandas()
    # A depth-3 tree reaches about 0.75-0.78 on these tables whatever the
    # number of candidate thresholds; anything much lower means a broken fit.
    assert rep.accuracy.iloc[0] >= 0.72
    assert rep.support.sum() == test.sum()


def test_pca_components_uncorrelated(spark, sf001):
    p = h.pca_projection(spark, sf001).toPandas()
    assert abs(p.pc1.mean()) < 1e-9 and abs(p.pc2.mean()) < 1e-9
    assert p.pc1.var() >= p.pc2.var()
    assert abs(np.corrcoef(p.pc1, p.pc2)[0, 1]) < 1e-9
    z, _, _, _ = _numpy_data(sf001)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    assert p.explained1.iloc[0] == pytest.approx(vals[0] / vals.sum(), rel=1e-9)


def test_bins_follow_edges(spark):
    from pyspark.sql import functions as F

    from strata.functions.bins import fixed_bin

    vals = [0.0, 0.29, 0.5, 49.99, 50.0, 50.01, -0.01, None, 0.3 * 3]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(fixed_bin(F.col("v"), 0.0, 50.0, 100)).collect()]
    w = 0.5
    want = []
    for v in vals:
        if v is None or v < 0 or v > 50:
            want.append(None)
        elif v == 50:
            want.append(99)
        else:
            want.append(next(i for i in range(100) if i * w <= v < (i + 1) * w))
    assert got == want
    got = [r[0] for r in spark.createDataFrame([(0.29,)], "v double").select(fixed_bin(F.col("v"), 0.0, 1.0, 100)).collect()]
    assert got == [29]
