import numpy as np
import pytest
from strata.plans import housing as h


def _brute(qx, qid, cx, cid, k, q_ex=None, c_ex=None):
    out = {}
    for i in range(len(qid)):
        d = ((cx - qx[i]) ** 2).sum(axis=1)
        ok = np.ones(len(cid), bool) if q_ex is None else c_ex != q_ex[i]
        idx = np.where(ok)[0]
        order = np.lexsort((cid[idx], d[idx]))[:k]
        out[int(qid[i])] = [int(cid[idx][j]) for j in order]
    return out


def test_knn_classification_is_exact(spark, sf001):
    got = h.knn_classification(spark, sf001).toPandas()
    pts = h._pca_points(spark, sf001).toPandas()
    train = pts[pts.split == "train"]
    test = pts[pts.split == "test"]
    want = _brute(
        test[["pc1", "pc2"]].to_numpy(), test.tract_id.to_numpy(),
        train[["pc1", "pc2"]].to_numpy(), train.tract_id.to_numpy(), 5,
    )
    assert len(got) == len(test)
    labels = dict(zip(train.tract_id, train.label))
    for _, r in got.iterrows():
        assert list(r.nearest_ids) == want[r.tract_id]
        below = sum(labels[i] == "BELOW" for i in want[r.tract_id])
        assert r.predicted == ("BELOW" if below * 2 > 5 else "ABOVE")


def test_knn_approx_recall(spark, sf001):
    exact = {r.tract_id: set(r.nearest_ids) for r in h.knn_classification(spark, sf001).collect()}
    approx = h.knn_approx_neighbours(spark, sf001).collect()
    hit = total = 0
    for r in approx:
        assert len(set(r.nearest_ids)) == len(r.nearest_ids) <= 5
        hit += len(exact[r.tract_id] & set(r.nearest_ids))
        total += len(exact[r.tract_id])
    assert hit / total >= 0.9


def test_knn_k_sweep_matches_brute_force(spark, sf001):
    df, _ = h.prepare(spark, sf001)
    p = df.select("tract_id", "fold", "label", *h.FEATURES).toPandas()
    x = p[h.FEATURES].to_numpy()
    ids = p.tract_id.to_numpy()
    folds = p.fold.to_numpy()
    nn = _brute(x, ids, x, ids, 19, folds, folds)
    lab = dict(zip(ids, p.label))
    acc = {}
    for k in range(1, 20):
        per_fold = []
        for f in range(5):
            sel = ids[folds == f]
            hits = []
            for i in sel:
                below = sum(lab[j] == "BELOW" for j in nn[int(i)][:k])
                pred = "BELOW" if below * 2 > k else "ABOVE"
                hits.append(pred == lab[i])
            per_fold.append(np.mean(hits))
        acc[k] = float(np.mean(per_fold))
    got = {r.k: (r.accuracy, r.best) for r in h.knn_k_sweep(spark, sf001).collect()}
    best = min(k for k in acc if acc[k] == max(acc.values()))
    for k in acc:
        assert got[k][0] == pytest.approx(acc[k], abs=1e-12)
        assert got[k][1] == (k == best)
