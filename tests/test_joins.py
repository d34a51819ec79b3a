import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import null_safe_join, spread_join
from strata.operators.ranking import tied_ranks


@pytest.fixture(scope="module")
def tables(spark):
    """A third of the left rows have no key, a tenth share another one."""
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 10 == 1, -1).otherwise(F.col("id"))
    left = spark.range(60_000).select("id", key.alias("k"), (F.col("id") % 2).alias("part"), F.lit("l").alias("note"))
    right = spark.range(-1, 30_000).select(F.col("id").alias("key"), (F.col("id") % 2).alias("half"), F.lit("r").alias("note"))
    nulls = spark.createDataFrame([(None, 0, "n"), (None, 1, "m"), (None, 1, "o"), (-1, 0, "p")], "key bigint, half bigint, note string")
    return left, right.unionByName(nulls)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("matches", ["na", "never"])
def test_rows_are_those_of_the_plain_join(tables, how, matches):
    left, right = tables
    on = [("k", "key"), ("part", "half")]
    plain, spread = (join(left, right, on, how, na_matches=matches) for join in (null_safe_join, spread_join))
    assert spread.columns == plain.columns
    assert Counter(spread.collect()) == Counter(plain.collect())


def test_a_hot_null_key_is_spread_over_tasks(spark, tables):
    left, right = tables
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        for name, value in zip(kept, ("false", "-1", "40")):
            spark.conf.set(name, value)
        rows = {}
        for join in (null_safe_join, spread_join):
            joined = join(left, right.dropDuplicates(["key"]), [("k", "key")])
            rows[join] = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert max(rows[null_safe_join]) > 10 * statistics.median(rows[null_safe_join])
    assert max(rows[spread_join]) < 2 * statistics.median(rows[spread_join])


def test_unsupported_joins_are_refused(tables):
    with pytest.raises(ValueError):
        spread_join(*tables, [("k", "key")], "right")


def test_tied_ranks_average_positions(spark):
    values = [2.0, 5.0, 5.0, 9.0, None] + [7.0] * 500
    df = spark.createDataFrame([(g, v) for g in ("a", None) for v in values] + [("b", 1.0)], "g string, v double")
    got = {(r.g, r.v): r["rank"] for r in tied_ranks(df, "v", ["g"]).collect()}
    expected = {2.0: 1.0, 5.0: 2.5, 7.0: 253.5, 9.0: 504.0, None: None}
    assert got == {**{(g, v): r for g in ("a", None) for v, r in expected.items()}, ("b", 1.0): 1.0}
    assert tied_ranks(df, "v", ["g"]).count() == df.count()
