import numpy as np
import pyarrow as pa
import pytest

from strata.operators import pivot_knn as blocks
from strata.operators.pivot_knn import pivot_knn


def _brute(x, ids, groups, k):
    out = {}
    for i in range(len(ids)):
        d = ((x - x[i]) ** 2).sum(axis=1)
        other = np.flatnonzero(groups != groups[i])
        out[int(ids[i])] = [int(j) for j in ids[other][np.lexsort((ids[other], d[other]))[:k]]]
    return out


@pytest.mark.parametrize("cell_rows,block_rows", [(1000, 4096), (20, 7)])
def test_equals_brute_force(spark, cell_rows, block_rows):
    """Clusters, far outliers, whole-number coordinates with many equal
    distances, and a pile of equal points."""
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(c, 0.3, (150, 5)) for c in (0, 4, 9)] + [rng.integers(0, 3, (250, 5)), np.ones((200, 5)), rng.normal(0, 500, (20, 5))])
    ids = rng.permutation(len(x)) * 7
    groups = ids % 3
    rows = [(int(i), int(g), f"L{i}", *map(float, p)) for i, g, p in zip(ids, groups, x)]
    df = spark.createDataFrame(rows, "id bigint, fold int, label string, a double, b double, c double, d double, e double").repartition(5)
    got = pivot_knn(df, df, 9, list("abcde"), "id", "label", "fold", cell_rows, block_rows).collect()
    assert {r.id: [n.id for n in r.neighbours] for r in got} == _brute(x, ids, groups, 9)
    assert all(n.payload == f"L{n.id}" for r in got for n in r.neighbours)


def test_few_and_no_candidates(spark):
    df = spark.createDataFrame([(1, 0.0, "x"), (2, 5.0, "y")], "id bigint, a double, label string")
    got = {r.id: [n.id for n in r.neighbours] for r in pivot_knn(df, df, 3, ["a"], "id", "label", "id").collect()}
    assert got == {1: [2], 2: [1]}
    assert pivot_knn(df, df.limit(0), 3, ["a"], "id", "label").count() == 0


def _block(x, ids, cells, bound):
    columns = {"id": ids, "vec": pa.array(list(x)), "grp": pa.array((ids % 3).astype(str)), "payload": pa.array(["L"] * len(ids))}
    rows = pa.table(columns | {"bound": np.full(len(ids), bound), "cell": pa.array(cells, pa.int32()), "region": pa.array(cells * 0, pa.int32())})
    packed = blocks._packed(rows).to_batches()[0]
    return blocks._Block(packed.rename_columns([f"q_{name}" for name in packed.schema.names]), 0, "q")


def test_whole_blocks_are_compared_and_far_cells_skipped():
    rng = np.random.default_rng(5)
    pivots = np.array([[0.0] * 4, [3.0] * 4, [40.0] * 4])
    x = np.concatenate([rng.normal(p, 1, (300, 4)) for p in pivots])
    ids, cells = rng.permutation(900), ((x[:, None] - pivots) ** 2).sum(axis=2).argmin(axis=1)
    members, asked = _block(x, ids, cells, np.inf), cells < 2
    wanted = {q: n for q, n in _brute(x, ids, ids % 3, 5).items() if q in ids[asked]}
    for bound in (np.inf, 6.0):
        queries = _block(x[asked], ids[asked], cells[asked], bound)
        query, member, _ = blocks._nearest(queries, members, 5, True, pivots)
        assert {int(i): [int(j) for j in members.ids[member[query == n]]] for n, i in enumerate(queries.ids)} == wanted
        assert not blocks._visits(queries, members, pivots)[:, 2].any()


def test_a_query_meets_a_smaller_share_of_a_larger_table():
    """Cells are boxes that shrink as rows are added, so the rows compared with a
    query grow far slower than the table."""
    rng = np.random.default_rng(8)
    shares = []
    for n in (4_000, 40_000):
        x = rng.normal(0, 1, (n, 6)) * [3, 3, 2, 1, 1, 1]
        ids = np.arange(n)
        members = _block(x, ids, blocks._cells(x, 100), np.inf)
        asked = ids[:200]
        kth = np.sqrt(np.sort(((x[asked, None] - x) ** 2).sum(axis=2), axis=1)[:, 5])
        queries = _block(x[asked], asked, asked * 0, np.inf)
        queries.bounds[:] = kth[queries.ids]
        shares.append(blocks._visits(queries, members, x[:50]).mean())
    assert shares[1] < shares[0] / 3
