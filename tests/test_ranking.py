import random

from pyspark.sql import functions as F

from strata.operators.ranking import summed_before


def test_sums_before_each_row_equal_counting_by_hand(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None, "hot", "hot", "hot"]), rng.randrange(50), rng.choice([None, 1, 2, 5])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v int, n int").repartition(7)
    order = [F.desc("v"), F.asc("id")]
    expected = {}
    seen = {}
    for i, g, v, n in sorted(rows, key=lambda r: (-r[2], r[0])):
        expected[i] = seen.get(g, 0)
        seen[g] = expected[i] + (n or 0)
    got = summed_before(df, order, "before", groups=["g"], amount="n").collect()
    assert {r.id: r.before for r in got} == expected and got[0].asDict().keys() == {"id", "g", "v", "n", "before"}

    places = summed_before(df, order, "place").collect()
    assert [r.id for r in sorted(places, key=lambda r: r.place)] == [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[0]))]
    assert sorted(r.place for r in places) == list(range(3000))


def test_no_rows(spark):
    df = spark.createDataFrame([], "v int")
    assert summed_before(df, [F.asc("v")], "place").count() == 0
