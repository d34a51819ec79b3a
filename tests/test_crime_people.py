from datetime import datetime

import pytest

from strata.plans import crime_people as cp
from strata.sources.crime_ingest import CRIME_TABLES, load_csv_tables

# Made-up records: incident 1 has two offenses, two offenders and two victims, incident 2 one offense only.
PEOPLE = (
    "person_id bigint, data_year int, incident_id bigint, role string, seq_num int, age_num int, sex_code string, race_id bigint,"
    " injuries array<string>, offenders array<struct<seq_num: int, relationship_name: string>>"
)


@pytest.fixture(scope="module")
def records(spark):
    at = datetime(2023, 5, 1)
    incident = spark.createDataFrame(
        [(2023, 7, 1, at, 3, "Y"), (2023, 8, 2, at, None, "N")],
        "data_year int, agency_id bigint, incident_id bigint, incident_date timestamp_ntz, incident_hour int, cleared_flag string",
    )
    offense = spark.createDataFrame(
        [(2023, 11, 1, 32, 5, 12), (2023, 12, 1, 9, 5, None), (2023, 13, 2, 32, None, 12)],
        "data_year int, offense_id bigint, incident_id bigint, offense_type_id int, location_id int, weapon_id int",
    )
    agency = spark.createDataFrame(
        [(7, 2023, "a", "York", "00001"), (8, 2023, "b", "Kent", None)],
        "agency_id bigint, data_year int, agency_name string, county_name string, county_fips string",
    )
    people = spark.createDataFrame(
        [
            (1, 2023, 1, "O", 1, 40, "M", 1, None, None),
            (2, 2023, 1, "O", 2, None, "F", None, None, None),
            (3, 2023, 1, "V", 1, 30, "F", 2, ["Cut, deep", None], [(1, "Friend"), None, (None, "Child")]),
            (4, 2023, 1, "V", 2, 20, "M", 3, [], [(1, None)]),
            (5, 2023, 1, "V", 3, 10, "M", 3, ["Burn"], [(9, "Friend")]),
        ],
        PEOPLE,
    )
    return incident, offense, agency, people


def test_offenders_meet_their_victims_and_injuries(records):
    rows = cp.offender_ties(records[3]).select("offender_id", "victim_id", "injury_name", "relationship_name").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, 3, "Cut, deep", "Friend"), (1, 3, None, "Friend"), (1, 4, None, None), (2, None, None, None)], key=str
    )


def test_person_fact_repeats_every_offense(records):
    incident, offense, agency, people = records
    fact = cp.person_fact(incident, offense, agency, people)
    assert {tuple(r) for r in fact.groupBy("offense_id").count().collect()} == {(11, 4), (12, 4), (13, 1)}


def test_treemap_pairings_count_person_rows(records):
    incident, offense, agency, people = records
    boxes = cp.treemap_pairings(incident, offense, agency, people, 32).collect()
    assert {tuple(b) for b in boxes} == {
        ("county", 1, "York", None, 4, 1.0),
        ("location", 1, "5", None, 4, 0.8), ("location", 1, None, None, 1, 0.2),
        ("county_location", 1, "York", None, 4, 0.8), ("county_location", 1, "Kent", None, 1, 0.2),
        ("county_location", 2, "York", "5", 4, 1.0), ("county_location", 2, "Kent", None, 1, 1.0),
        ("location_weapon", 1, "5", None, 4, 0.8), ("location_weapon", 1, None, None, 1, 0.2),
        ("location_weapon", 2, "5", "12", 4, 1.0), ("location_weapon", 2, None, "12", 1, 1.0),
    }


def test_csv_tables_arrive_as_written(spark, tmp_path):
    texts = {
        "agency": 'agency_id,data_year,agency_name,county_name,county_fips\n1,2023," A ""b"", \\c\nd",NA,00012\n2,NA,"","NA",00012\n',
        "incident": "data_year,agency_id,incident_id,incident_date,incident_hour,cleared_flag\n2023,1,5,2023-01-02T03:04:05.000006,,Y\n",
        "offense": "data_year,offense_id,incident_id,offense_type_id,location_id,weapon_id\n",
    }
    for name in CRIME_TABLES:
        (tmp_path / f"{name}.csv").write_text(texts[name])
    report = load_csv_tables(spark, str(tmp_path), str(tmp_path / "out"))
    found = {(r.table_name, r.column_name): (r.data_type, r.row_count, r.nulls, r.distinct_values) for r in report.collect()}
    assert found["agency", "agency_name"] == ("string", 2, 1, 1)
    assert found["agency", "county_name"] == ("string", 2, 2, 0)
    assert found["agency", "county_fips"] == ("string", 2, 0, 1)
    assert found["incident", "incident_hour"] == ("int", 1, 1, 0)
    assert found["offense", "offense_id"] == ("bigint", 0, 0, 0)
    assert spark.read.parquet(str(tmp_path / "out/agency")).where("agency_id = 1").first().agency_name == ' A "b", \\c\nd'
    assert spark.read.parquet(str(tmp_path / "out/incident")).first().incident_date == datetime(2023, 1, 2, 3, 4, 5, 6)
