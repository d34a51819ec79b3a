import tempfile

import pytest
from compare import assert_same, duck

from strata.operators.joins import null_safe_join
from strata.plans import crime as c
from strata.sources import crime_ingest as ci

CASES = [
    (c.incident_offense_fact, c.INCIDENT_OFFENSE_FACT_SQL),
    (c.crime_fact_fold, c.CRIME_FACT_FOLD_SQL),
    (c.fact_join_growth, c.FACT_JOIN_GROWTH_SQL),
    (c.county_offense_counts, c.COUNTY_OFFENSE_COUNTS_SQL),
    (c.incident_hour_counts, c.INCIDENT_HOUR_COUNTS_SQL),
    (c.hour_location_counts, c.HOUR_LOCATION_COUNTS_SQL),
    (c.location_treemap, c.LOCATION_TREEMAP_SQL),
    (c.county_rank_average_ties, c.COUNTY_RANK_AVERAGE_TIES_SQL),
    (c.top_county_weapon_share, c.TOP_COUNTY_WEAPON_SHARE_SQL),
    (ci.crime_ingest, ci.CRIME_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_crime_matches_sql(spark, any_dir, job, sql):
    assert_same(job(spark, any_dir), duck(any_dir, sql))


def test_null_safe_join_matches_nulls_and_suffixes(spark):
    left = spark.createDataFrame([(1, "a", 10), (None, "b", 20), (3, "c", 30)], "k int, v string, x int")
    right = spark.createDataFrame([(1, "r1", 1), (None, "rn", 2), (None, "rn2", 3)], "k int, v string, y int")
    got = sorted(null_safe_join(left, right, ["k"], "left").collect(), key=lambda r: (r.v_x, str(r.v_y)))
    assert [tuple(r) for r in got] == [
        (1, "a", 10, "r1", 1), (None, "b", 20, "rn", 2), (None, "b", 20, "rn2", 3), (3, "c", 30, None, None),
    ]
    never = null_safe_join(left, right, ["k"], "left", na_matches="never").filter("v_y IS NOT NULL")
    assert never.count() == 1
    right_j = null_safe_join(left, right, ["k"], "right").select("k").collect()
    assert sorted([r.k for r in right_j], key=lambda v: (v is None, v)) == [1, None, None]


def test_average_rank_ties(spark):
    from strata.operators.ranking import average_rank

    df = spark.createDataFrame([(v,) for v in [9, 7, 7, 7, 3, 1]], "n int")
    got = sorted([(r.n, r.r) for r in df.select("n", average_rank("n").alias("r")).collect()], reverse=True)
    assert [r for _, r in got] == [1.0, 3.0, 3.0, 3.0, 5.0, 6.0]


def test_fact_written_partitioned_and_csv(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = c.write_fact(c._fact(spark, sf001), out)
    import os

    parts = [d for d in os.listdir(out + "/fact") if d.startswith("data_year=")]
    assert len(parts) >= 1
    csv = spark.read.option("header", True).csv(out + "/fact_csv")
    assert csv.count() == stored.count()
    assert csv.filter("weapon_id = 'NA'").count() == stored.filter("weapon_id IS NULL").count()


def test_treemap_shares_sum_to_one(spark, sf001):
    rows = c.location_treemap(spark, sf001).toPandas()
    lvl1 = rows[rows.level == 1]
    assert abs(lvl1.share.sum() - 1) < 1e-9
    for t, grp in rows[rows.level == 2].groupby("offense_type_id"):
        assert abs(grp.share.sum() - 1) < 1e-9


def test_null_safe_join_suffixes_a_right_column_named_like_a_left_key(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y")], "a int, v string")
    right = spark.createDataFrame([(1, 7), (None, 8)], "b int, a int")
    joined = null_safe_join(left, right, [("a", "b")], "left")
    assert joined.columns == ["a", "v", "a_y"]
    assert {tuple(r) for r in joined.collect()} == {(1, "x", 7), (None, "y", 8)}
