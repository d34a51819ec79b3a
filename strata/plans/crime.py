"""Crime incident fact and its chart datasets.

The fact folds every incident row with its offenses (matched on incident id
and data year) and its reporting agency's county (matched on agency id), all
keys null-safe, keeping incidents without offenses.  Repeated incident rows
and several offenses per incident fan out; every count below is per fact row.

Counting datasets filter on ``offense_type_id``, a column of the offense side
of a left join.  That filter rejects nulls, so Catalyst turns the left join
into an inner join and pushes the filter into the offense Parquet scan.  The
agency table is a fixed-size dimension that AQE broadcasts at run time after
measuring it; the ranking windows run on one row per county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import FoldStep, fold, fold_growth, null_safe_join
from strata.operators.ranking import average_rank
from strata.session import Tables, new_run_dir

FACT_COLUMNS = [
    "data_year", "agency_id", "incident_id", "incident_date", "incident_hour", "cleared_flag",
    "offense_id", "offense_type_id", "location_id", "weapon_id", "county_name", "county_fips",
]

OFFENSE_KEYS = ["incident_id", "data_year"]


def crime_fact(incident: DataFrame, offense: DataFrame, agency: DataFrame) -> DataFrame:
    """Incident rows left-joined null-safe to offenses and agency county."""
    off = offense.select(*OFFENSE_KEYS, "offense_id", "offense_type_id", "location_id", "weapon_id")
    ag = agency.select("agency_id", "county_name", "county_fips")
    fact = null_safe_join(incident, off, OFFENSE_KEYS, "left")
    fact = null_safe_join(fact, ag, ["agency_id"], "left")
    return fact.select(*FACT_COLUMNS)


def _fact(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return crime_fact(t.incident, t.offense, t.agency)


def write_fact(fact: DataFrame, out_dir: str) -> DataFrame:
    """Write the fact as Parquet partitioned by ``data_year`` and export it as
    CSV with a header and ``NA`` for null; returns the stored fact."""
    parquet_dir = f"{out_dir}/fact"
    fact.write.mode("overwrite").partitionBy("data_year").parquet(parquet_dir)
    stored = fact.sparkSession.read.schema(fact.schema).parquet(parquet_dir).select(*fact.columns)
    stored.write.mode("overwrite").option("header", True).option("nullValue", "NA").option("escape", '"').csv(f"{out_dir}/fact_csv")
    return stored


def store_fact_years(fact: DataFrame, path: str) -> DataFrame:
    """Replace the years that ``fact`` holds in the fact stored at ``path`` and
    leave all others alone; returns the stored fact.  Running it again after a
    stop gives the same table."""
    fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("data_year").parquet(path)
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*fact.columns)


def incident_offense_fact(spark: SparkSession, base: str) -> DataFrame:
    """The crime fact, written partitioned by year and exported as CSV below
    a fresh run folder; returns the stored fact."""
    return write_fact(_fact(spark, base), new_run_dir(spark, "incident_offense_fact"))


INCIDENT_OFFENSE_FACT_SQL = """
SELECT i.data_year, i.agency_id, i.incident_id, i.incident_date, i.incident_hour, i.cleared_flag,
       o.offense_id, o.offense_type_id, o.location_id, o.weapon_id, a.county_name, a.county_fips
FROM incident i
LEFT JOIN offense o ON i.incident_id IS NOT DISTINCT FROM o.incident_id
                   AND i.data_year IS NOT DISTINCT FROM o.data_year
LEFT JOIN agency a ON i.agency_id IS NOT DISTINCT FROM a.agency_id
"""

_FACT_CTE = "WITH fact AS (" + INCIDENT_OFFENSE_FACT_SQL + ")\n"


def crime_fact_fold(spark: SparkSession, base: str) -> DataFrame:
    """The full fold of the crime record tables into one fact.

    Spine: every incident row; left joins, keys matched null-safe: offenses
    on (incident_id, data_year), then the agency on agency_id.  Every column
    of each table is kept; a non-key column name already present (the
    agency's ``data_year``) gets the suffix of its table (``data_year_agency``).
    Further record tables (victims, offenders, weapons, lookups) join the same
    way by adding steps to ``crime_fold_steps``.
    """
    t = Tables(spark, base)
    return fold(t.incident, crime_fold_steps(t.offense, t.agency))


def crime_fold_steps(offense: DataFrame, agency: DataFrame) -> list[FoldStep]:
    return [
        FoldStep("offense", offense, OFFENSE_KEYS, "left"),
        FoldStep("agency", agency, ["agency_id"], "left"),
    ]


CRIME_FACT_FOLD_SQL = """
SELECT i.*, o.offense_id, o.offense_type_id, o.location_id, o.weapon_id,
       a.data_year AS data_year_agency, a.agency_name, a.county_name, a.county_fips
FROM incident i
LEFT JOIN offense o ON i.incident_id IS NOT DISTINCT FROM o.incident_id
                   AND i.data_year IS NOT DISTINCT FROM o.data_year
LEFT JOIN agency a ON i.agency_id IS NOT DISTINCT FROM a.agency_id
"""


def fact_join_growth(spark: SparkSession, base: str) -> DataFrame:
    """Rows after each step of the crime fold and the null keys meeting at
    each step, derived from per-key match counts."""
    t = Tables(spark, base)
    return fold_growth(t.incident, crime_fold_steps(t.offense, t.agency))


FACT_JOIN_GROWTH_SQL = """
SELECT 1 AS step, (SELECT count(*) FROM incident) AS rows_out, 0 AS null_key_rows_left, 0 AS null_key_rows_right
UNION ALL
SELECT 2,
  (SELECT count(*) FROM incident i LEFT JOIN offense o
     ON i.incident_id IS NOT DISTINCT FROM o.incident_id AND i.data_year IS NOT DISTINCT FROM o.data_year),
  (SELECT count(*) FROM incident WHERE incident_id IS NULL OR data_year IS NULL),
  (SELECT count(*) FROM offense WHERE incident_id IS NULL OR data_year IS NULL)
UNION ALL
SELECT 3,
  (SELECT count(*) FROM incident i LEFT JOIN offense o
     ON i.incident_id IS NOT DISTINCT FROM o.incident_id AND i.data_year IS NOT DISTINCT FROM o.data_year
   LEFT JOIN agency a ON i.agency_id IS NOT DISTINCT FROM a.agency_id),
  (SELECT count(*) FROM incident i LEFT JOIN offense o
     ON i.incident_id IS NOT DISTINCT FROM o.incident_id AND i.data_year IS NOT DISTINCT FROM o.data_year
   WHERE i.agency_id IS NULL),
  (SELECT count(*) FROM agency WHERE agency_id IS NULL)
"""


# ---------------------------------------------------------------------------
# Chart datasets
# ---------------------------------------------------------------------------

def _of_type(spark: SparkSession, base: str, offense_type: int) -> DataFrame:
    return _fact(spark, base).filter(F.col("offense_type_id") == F.lit(offense_type))


def county_offense_counts(spark: SparkSession, base: str, offense_type: int = 32) -> DataFrame:
    """Map dataset: fact rows of one offense type per known county (the
    distinct non-null county_fips of agency); null, not 0, where none."""
    counts = (
        _of_type(spark, base, offense_type)
        .filter(F.col("county_fips").isNotNull())
        .groupBy("county_fips")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counties = Tables(spark, base).agency.select("county_fips").filter(F.col("county_fips").isNotNull()).distinct()
    return counties.join(counts, "county_fips", "left").select("county_fips", "n")


COUNTY_OFFENSE_COUNTS_SQL = _FACT_CTE + """
SELECT c.county_fips, n.n
FROM (SELECT DISTINCT county_fips FROM agency WHERE county_fips IS NOT NULL) c
LEFT JOIN (SELECT county_fips, count(*) AS n FROM fact WHERE offense_type_id = 32
           AND county_fips IS NOT NULL GROUP BY county_fips) n USING (county_fips)
"""


def incident_hour_counts(spark: SparkSession, base: str, offense_type: int = 32) -> DataFrame:
    """Polar-chart dataset: fact rows of one offense type per hour of day."""
    return (
        _of_type(spark, base, offense_type)
        .filter(F.col("incident_hour").isNotNull())
        .groupBy("incident_hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )


INCIDENT_HOUR_COUNTS_SQL = _FACT_CTE + """
SELECT incident_hour, count(*) AS n FROM fact
WHERE offense_type_id = 32 AND incident_hour IS NOT NULL GROUP BY incident_hour
"""


def hour_location_counts(spark: SparkSession, base: str, offense_type: int = 32) -> DataFrame:
    """Fact rows of one offense type per (hour, location type); a null
    location is its own group, null hours are left out."""
    return (
        _of_type(spark, base, offense_type)
        .filter(F.col("incident_hour").isNotNull())
        .groupBy("incident_hour", "location_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


HOUR_LOCATION_COUNTS_SQL = _FACT_CTE + """
SELECT incident_hour, location_id, count(*) AS n FROM fact
WHERE offense_type_id = 32 AND incident_hour IS NOT NULL GROUP BY incident_hour, location_id
"""


def location_treemap(spark: SparkSession, base: str) -> DataFrame:
    """Tree-map dataset: offenses per (type, location) at level 2, per type
    at level 1 and in total at level 0, each with its share of its parent.

    Counts are taken once per (type, location); the upper levels and the
    shares are computed from those few rows.
    """
    detail = (
        _fact(spark, base)
        .filter(F.col("offense_id").isNotNull())
        .groupBy("offense_type_id", "location_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    boxes = detail.rollup("offense_type_id", "location_id").agg(
        F.grouping_id().alias("gid"), F.sum("n").alias("n")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    boxes = boxes.withColumn("level", level.cast("int"))
    type_total = F.max(F.when(F.col("level") == 1, F.col("n"))).over(Window.partitionBy("offense_type_id"))
    grand = F.max(F.when(F.col("level") == 0, F.col("n"))).over(Window.partitionBy())
    share = (
        F.when(F.col("level") == 2, F.col("n") / type_total)
        .when(F.col("level") == 1, F.col("n") / grand)
        .otherwise(F.lit(1.0))
    )
    # The level-0 row has a null type and joins the type window of stored
    # null types; its share is fixed at 1, so that does not matter.
    return boxes.select(
        "level", "offense_type_id", "location_id", F.col("n").cast("bigint").alias("n"),
        share.cast("double").alias("share"),
    )


LOCATION_TREEMAP_SQL = _FACT_CTE + """
, d AS (SELECT offense_type_id, location_id, count(*) AS n FROM fact
        WHERE offense_id IS NOT NULL GROUP BY offense_type_id, location_id),
t AS (SELECT offense_type_id, sum(n) AS n FROM d GROUP BY offense_type_id),
g AS (SELECT sum(n) AS n FROM d)
SELECT 2 AS level, d.offense_type_id, d.location_id, d.n, d.n / t.n AS share
FROM d JOIN t ON d.offense_type_id IS NOT DISTINCT FROM t.offense_type_id
UNION ALL
SELECT 1, t.offense_type_id, NULL, t.n, t.n / g.n FROM t, g
UNION ALL
SELECT 0, NULL, NULL, g.n, 1.0 FROM g
"""


def _county_counts(spark: SparkSession, base: str, offense_type: int) -> DataFrame:
    return (
        _of_type(spark, base, offense_type)
        .filter(F.col("county_fips").isNotNull())
        .groupBy("county_fips")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def county_rank_average_ties(spark: SparkSession, base: str, offense_type: int = 32) -> DataFrame:
    """Counties ranked by fact rows of one offense type, most first, ties
    sharing the mean of their positions."""
    counts = _county_counts(spark, base, offense_type)
    return counts.select("county_fips", "n", average_rank("n").alias("county_rank"))


COUNTY_RANK_AVERAGE_TIES_SQL = _FACT_CTE + """
, c AS (SELECT county_fips, count(*) AS n FROM fact WHERE offense_type_id = 32
        AND county_fips IS NOT NULL GROUP BY county_fips)
SELECT county_fips, n,
       CAST(rank() OVER (ORDER BY n DESC) AS DOUBLE)
       + (count(*) OVER (PARTITION BY n) - 1) / 2.0 AS county_rank
FROM c
"""


def top_county_weapon_share(
    spark: SparkSession, base: str, offense_type: int = 32, top: int = 5
) -> DataFrame:
    """For counties ranked (average ties) below ``top`` by fact rows of one
    offense type, each weapon's share of the county's rows."""
    ranked = county_rank_average_ties(spark, base, offense_type).filter(F.col("county_rank") < top)
    rows = _of_type(spark, base, offense_type).filter(F.col("county_fips").isNotNull())
    kept = rows.join(ranked.select("county_fips", "county_rank"), "county_fips", "inner")
    per_weapon = kept.groupBy("county_fips", "county_rank", "weapon_id").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("county_fips"))
    return per_weapon.select("county_fips", "county_rank", "weapon_id", "n", share.alias("share"))


TOP_COUNTY_WEAPON_SHARE_SQL = _FACT_CTE + """
, c AS (SELECT county_fips, count(*) AS n FROM fact WHERE offense_type_id = 32
        AND county_fips IS NOT NULL GROUP BY county_fips),
r AS (SELECT county_fips, CAST(rank() OVER (ORDER BY n DESC) AS DOUBLE)
             + (count(*) OVER (PARTITION BY n) - 1) / 2.0 AS county_rank FROM c),
w AS (SELECT f.county_fips, r.county_rank, f.weapon_id, count(*) AS n
      FROM fact f JOIN r ON f.county_fips = r.county_fips
      WHERE f.offense_type_id = 32 AND r.county_rank < 5
      GROUP BY f.county_fips, r.county_rank, f.weapon_id)
SELECT county_fips, county_rank, weapon_id, n, n / sum(n) OVER (PARTITION BY county_fips) AS share FROM w
"""
