"""Loading of positional text records into catalog tables with declared types.

A record holds the values of one row as text, in the order of its column list.
Tables are created with the declared types, text widths and defaults, and each
column list is loaded by an ``INSERT`` that names it, so Spark assigns values by
position, fills a column that the list omits with its default and leaves an
explicit null as it is.  Records that don't fit are written apart with the
reason, and the others load.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import new_run_dir, reliable_checkpoint
from strata.sources.declared import BUSINESS_RULES, COLUMN_DEFAULTS, SCHEMAS

RECORD = "columns array<string>, record array<string>"


def _type(name: str, field: T.StructField) -> str:
    width = BUSINESS_RULES[name].widths.get(field.name)
    return f"varchar({width})" if width and isinstance(field.dataType, T.StringType) else field.dataType.simpleString()


def create_typed_table(spark: SparkSession, name: str, table: str, location: str) -> None:
    """Create catalog table ``table`` for the declared business table ``name``."""
    defaults = COLUMN_DEFAULTS.get(name, {})
    columns = [
        f"`{f.name}` {_type(name, f)}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "") for f in SCHEMAS[name].fields
    ]
    spark.sql(f"CREATE TABLE {table} ({', '.join(columns)}) USING parquet LOCATION '{location}'")


def _reason(name: str, value: dict[str, Column], listed: list[str]) -> Column:
    """Why a record can't be loaded, null if it can."""
    rules, defaults = BUSINESS_RULES[name], COLUMN_DEFAULTS.get(name, {})
    problems = [F.when(F.coalesce(F.size("record"), F.lit(0)) != len(listed), F.lit("values don't match the column list"))]
    for f in SCHEMAS[name].fields:
        given = value.get(f.name)
        if given is None:
            if f.name in rules.not_null and f.name not in defaults:
                problems.append(F.lit(f"{f.name} is missing"))
            continue
        if f.name in rules.not_null:
            problems.append(F.when(given.isNull(), F.lit(f"{f.name} is null")))
        if f.name in rules.widths:
            problems.append(F.when(F.length(given) > rules.widths[f.name], F.lit(f"{f.name} is longer than {rules.widths[f.name]}")))
        if not isinstance(f.dataType, T.StringType):
            wrong = given.isNotNull() & given.try_cast(f.dataType).isNull()
            problems.append(F.when(wrong, F.lit(f"{f.name} is no {f.dataType.simpleString()}")))
    return F.coalesce(*problems)


def load_records(records: DataFrame, name: str, table: str, refused_path: str) -> None:
    """Insert ``records`` (``columns``: their column list, ``record``: the values)
    into ``table`` and write those that don't fit to ``refused_path`` with the
    ``reason``.

    Repeated records load each time.  Column lists are few, as they come from
    the programs that write records; one with an unknown or repeated column, or
    none, is refused whole.
    """
    spark = records.sparkSession
    declared = SCHEMAS[name].fieldNames()
    records = reliable_checkpoint(records.select("columns", "record"))
    refused = []
    for (listed,) in records.select("columns").distinct().collect():
        own = records.where(F.col("columns").eqNullSafe(F.array(*map(F.lit, listed)).cast("array<string>") if listed is not None else F.lit(None)))
        if not listed or len(set(listed)) < len(listed) or not set(listed) <= set(declared):
            refused.append(own.withColumn("reason", F.lit("unknown column list")))
            continue
        value = {column: F.get("record", i) for i, column in enumerate(listed)}
        judged = own.withColumn("reason", _reason(name, value, listed))
        refused.append(judged.where("reason IS NOT NULL"))
        typed = [value[c].cast(SCHEMAS[name][c].dataType).alias(c) for c in listed]
        view = f"records_{uuid.uuid4().hex}"
        judged.where("reason IS NULL").select(*typed).createTempView(view)
        try:
            spark.sql(f"INSERT INTO {table} ({', '.join(f'`{c}`' for c in listed)}) SELECT * FROM {view}")
        finally:
            spark.catalog.dropTempView(view)
    if refused:
        reduce(DataFrame.unionByName, refused).write.parquet(refused_path)
    else:
        spark.createDataFrame([], f"{RECORD}, reason string").write.parquet(refused_path)


def load_report(records: dict[str, DataFrame]) -> DataFrame:
    """Load the records of several business tables into tables of a new run,
    and report what became of them.

    One row per table: rows_sent, rows_loaded, rows_refused and, for tables with
    an hours column, how many loaded rows hold its default (hours_defaulted),
    how many hold null (hours_null), and the sum (hours_total).
    """
    reports = []
    for name, sent in records.items():
        spark = sent.sparkSession
        folder, table = new_run_dir(spark, "typed-load"), f"{name}_{uuid.uuid4().hex}"
        create_typed_table(spark, name, table, f"{folder}/{name}")
        load_records(sent, name, table, f"{folder}/refused")
        defaults = COLUMN_DEFAULTS.get(name, {})
        hours, default = next(((F.col(c), F.lit(d)) for c, d in defaults.items()), (None, None))
        counted = [F.count_if(hours == default), F.count_if(hours.isNull()), F.sum(hours)] if defaults else [F.lit(None)] * 3
        loaded = spark.table(table).agg(
            F.count("*").alias("rows_loaded"), counted[0].cast("bigint").alias("hours_defaulted"),
            counted[1].cast("bigint").alias("hours_null"), counted[2].cast("decimal(20,1)").alias("hours_total"),
        )
        refused = spark.read.parquet(f"{folder}/refused").agg(F.count("*").alias("rows_refused"))
        whole = sent.agg(F.count("*").alias("rows_sent")).crossJoin(loaded).crossJoin(refused)
        reports.append(whole.select(
            F.lit(name).alias("table_name"), "rows_sent", "rows_loaded", "rows_refused", "hours_defaulted", "hours_null", "hours_total"
        ))
    return reduce(DataFrame.unionByName, reports)
