"""Ingest of the crime record tables.

Each table is read with its declared schema (identifiers such as FIPS codes
stay text, so leading zeros survive), an empty text or the text ``NA`` reads
as null, and nothing is dropped.  Incident and offense are written
partitioned by ``data_year`` so year filters prune files; the agency table is
written as a plain dimension table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_run_dir
from strata.sources.declared import SCHEMAS

CRIME_TABLES = ["agency", "incident", "offense"]
PARTITIONED = {"incident": "data_year", "offense": "data_year"}


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a record table with a declared schema; an empty text or the text
    ``NA`` is null."""
    if fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "NA")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    else:
        df = spark.read.schema(schema).parquet(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.isin("", "NA"), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def ingest_crime_tables(spark: SparkSession, base: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the crime tables of ``base`` below ``out_dir``; returns rows
    read, rows written and null cells per table, the last two counted from
    the written files."""
    parts = []
    for name in CRIME_TABLES:
        schema = SCHEMAS[name]
        src = f"{base.rstrip('/')}/{name}.{fmt}"
        df = read_records(spark, src, schema, fmt)
        target = f"{out_dir}/{name}"
        writer = df.write.mode("overwrite")
        if name in PARTITIONED:
            writer = writer.partitionBy(PARTITIONED[name])
        writer.parquet(target)
        stored = spark.read.schema(schema).parquet(target)
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in schema.fieldNames()])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"), "rows_read",
                F.lit(0).cast("bigint").alias("rows_written"), F.lit(0).cast("bigint").alias("null_cells"),
            )
        )
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("rows_written"), nulls.alias("null_cells")).select(
                F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_read"),
                "rows_written", "null_cells",
            )
        )
    both = reduce(lambda a, b: a.unionByName(b), parts)
    return both.groupBy("table_name").agg(
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
        F.sum("null_cells").cast("bigint").alias("null_cells"),
    )


def load_csv_tables(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Load ``<files>/<table>.csv`` of every crime table with its declared
    types into ``<out_dir>/<table>`` and report what arrived: one row per table
    and column with its type, rows, nulls and distinct values."""
    reports = []
    for name in CRIME_TABLES:
        schema = SCHEMAS[name]
        read_records(spark, f"{files}/{name}.csv", schema, "csv").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored = spark.read.schema(schema).parquet(f"{out_dir}/{name}")
        counts = [F.count("*").alias("row_count")]
        for c in schema.fieldNames():
            counts += [F.count_if(F.col(c).isNull()).alias(f"nulls {c}"), F.count_distinct(c).alias(f"distinct {c}")]
        columns = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("row_count"), F.col(f"nulls {f.name}").alias("nulls"), F.col(f"distinct {f.name}").alias("distinct_values"),
            )
            for f in schema.fields
        ]
        reports.append(stored.agg(*counts).select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, reports)


def crime_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the crime record tables into a fresh run folder below the
    shared checkpoint folder; returns the per-table summary."""
    return ingest_crime_tables(spark, base, new_run_dir(spark, "crime_ingest"))


CRIME_INGEST_SQL = """
SELECT 'agency' AS table_name, count(*) AS rows_read, count(*) AS rows_written,
  sum((agency_id IS NULL)::INT + (data_year IS NULL)::INT
      + (agency_name IS NULL OR agency_name IN ('', 'NA'))::INT
      + (county_name IS NULL OR county_name IN ('', 'NA'))::INT
      + (county_fips IS NULL OR county_fips IN ('', 'NA'))::INT) AS null_cells
FROM agency
UNION ALL
SELECT 'incident', count(*), count(*),
  sum((data_year IS NULL)::INT + (agency_id IS NULL)::INT + (incident_id IS NULL)::INT
      + (incident_date IS NULL)::INT + (incident_hour IS NULL)::INT
      + (cleared_flag IS NULL OR cleared_flag IN ('', 'NA'))::INT)
FROM incident
UNION ALL
SELECT 'offense', count(*), count(*),
  sum((data_year IS NULL)::INT + (offense_id IS NULL)::INT + (incident_id IS NULL)::INT
      + (offense_type_id IS NULL)::INT + (location_id IS NULL)::INT + (weapon_id IS NULL)::INT)
FROM offense
"""
