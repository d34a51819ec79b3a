"""Victims and offenders of each incident, and tree-maps counted over them.

A person-level fact row is an incident's offense met with one of its offenders,
repeated for every victim tied to that offender and every injury of the victim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import null_safe_join
from strata.plans.crime import OFFENSE_KEYS, crime_fact, write_fact
from strata.session import Tables, new_run_dir

_PERSON_COLUMNS = [
    "offender_id", "o_age_num", "o_gender", "o_race_id", "victim_id", "v_age_num", "v_gender", "v_race_id",
    "injury_name", "relationship_name",
]
_FACT_COLUMNS = [
    "data_year", "incident_id", "agency_id", "incident_date", "incident_hour", "cleared_flag", "county_name",
    "county_fips", "offense_id", "offense_type_id", "location_id", "weapon_id", *_PERSON_COLUMNS,
]


def _person(prefix: str, id_name: str) -> list:
    names = {"person_id": id_name, "age_num": f"{prefix}_age_num", "sex_code": f"{prefix}_gender", "race_id": f"{prefix}_race_id"}
    return [F.col(c).alias(name) for c, name in names.items()]


def offender_ties(people: DataFrame) -> DataFrame:
    """Every offender with the victims tied to them, one row per injury.

    Offenders without a victim stay, with nulls; victims tied to no offender
    drop out.  A tie without a sequence number ties nobody.
    """
    offenders = people.where("role = 'O'").select(*OFFENSE_KEYS, "seq_num", *_person("o", "offender_id"))
    ties = people.where("role = 'V'").select(*OFFENSE_KEYS, *_person("v", "victim_id"), "injuries", F.explode("offenders").alias("tie"))
    ties = ties.where("tie.seq_num IS NOT NULL").select("*", "tie.*").drop("tie")
    injured = ties.select("*", F.explode_outer("injuries").alias("injury_name")).drop("injuries")
    return offenders.join(injured, [*OFFENSE_KEYS, "seq_num"], "left").drop("seq_num")


def person_fact(incident: DataFrame, offense: DataFrame, agency: DataFrame, people: DataFrame) -> DataFrame:
    """Every incident row with its county, offenses, offenders and their victims."""
    fact = null_safe_join(crime_fact(incident, offense, agency), offender_ties(people), OFFENSE_KEYS, "left")
    return fact.select(*_FACT_COLUMNS)


def victim_offender_fact(spark: SparkSession, base: str) -> DataFrame:
    """The person-level fact, written by year and exported as CSV below a fresh
    run folder; returns the stored fact."""
    t = Tables(spark, base)
    return write_fact(person_fact(t.incident, t.offense, t.agency, t.crime_person), new_run_dir(spark, "victim_offender_fact"))


def treemap_pairings(incident: DataFrame, offense: DataFrame, agency: DataFrame, people: DataFrame, offense_type: int) -> DataFrame:
    """Tree-maps of one offense type by county, by location, by location within
    county and by weapon within location, with each box's share of its parent.

    Boxes count rows of the person-level fact.  That fact is never built: the
    people of an incident are counted first and weigh its offenses.
    """
    weights = offender_ties(people).groupBy(*OFFENSE_KEYS).agg(F.count("*").alias("weight"))
    offenses = crime_fact(incident, offense, agency).where(F.col("offense_type_id") == offense_type)
    text = lambda c: F.col(c).cast("string").alias(c)
    counts = (
        null_safe_join(offenses, weights, OFFENSE_KEYS, "left")
        .groupBy("county_name", F.col("county_fips").isNotNull().alias("known"), text("location_id"), text("weapon_id"))
        .agg(F.sum(F.coalesce("weight", F.lit(1))).alias("n"))
    )
    box = lambda treemap, *names: F.struct(
        F.lit(treemap).alias("treemap"), F.lit(len(names)).alias("level"), F.col(names[0]).alias("name1"),
        (F.col(names[1]) if len(names) > 1 else F.lit(None).cast("string")).alias("name2"),
    )
    boxes = F.array(
        box("county", "county_name"), box("location", "location_id"),
        box("county_location", "county_name"), box("county_location", "county_name", "location_id"),
        box("location_weapon", "location_id"), box("location_weapon", "location_id", "weapon_id"),
    )
    counted = counts.select("n", "known", F.inline(boxes)).where("known OR treemap <> 'county'")
    counted = counted.groupBy("treemap", "level", "name1", "name2").agg(F.sum("n").alias("n"))
    siblings = Window.partitionBy("treemap", "level", F.when(F.col("level") == 2, F.col("name1")))
    return counted.select("treemap", "level", "name1", "name2", "n", (F.col("n") / F.sum("n").over(siblings)).alias("share"))


def crime_treemap_pairings(spark: SparkSession, base: str, offense_type: int = 32) -> DataFrame:
    """The four tree-maps of one offense type."""
    t = Tables(spark, base)
    return treemap_pairings(t.incident, t.offense, t.agency, t.crime_person, offense_type)
