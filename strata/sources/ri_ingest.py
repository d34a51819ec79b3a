"""Load the business tables under their declared rules, quarantining the rest.

For each table, parents before children:

1. read with the declared schema, a column missing from the files taking
   its declared default;
2. collapse exact repeated rows to one distinct row with a copy count (a
   distributed aggregate, so a row repeated a million times costs one
   partial-aggregate row per partition, never one task holding the copies);
3. flag each distinct row with every rule it breaks: NOT NULL, CHECK (a null
   operand passes), declared text width, a key shared by distinct rows, and a
   foreign key whose parent row was not accepted (so rejection cascades);
4. write the flagged rows once, then derive from that written table the
   accepted rows (one copy each) and the quarantine rows (all copies of a
   rejected row, and the extra copies of an accepted one, with the rule
   names and the row as JSON).

Every intermediate result is a written table below the run folder, so a lost
executor only recomputes from files, and children read their parents' keys
from the accepted tables on storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.rules import too_long
from strata.session import new_run_dir, table_path
from strata.sources.declared import BUSINESS_RULES, FOREIGN_KEYS, LOAD_ORDER, read_declared

COPIES = "__copies"
REASONS = "__reasons"


def _flag(spark: SparkSession, name: str, raw: DataFrame, accepted_dir: str) -> DataFrame:
    rules = BUSINESS_RULES[name]
    cols = rules.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))

    shared = (
        distinct.filter(F.col(rules.key).isNotNull())
        .groupBy(rules.key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .select(rules.key, F.lit(True).alias("__dup"))
    )
    flagged = distinct.join(shared, rules.key, "left")

    fk_flags = []
    for i, (child, col, parent, pcol) in enumerate(FOREIGN_KEYS):
        if child != name:
            continue
        keys = (
            spark.read.parquet(f"{accepted_dir}/{parent}")
            .select(F.col(pcol).alias(f"__pk{i}"))
            .distinct()
        )
        flagged = flagged.join(keys, flagged[col] == keys[f"__pk{i}"], "left")
        fk_flags.append((f"foreign_key_{col}", F.col(col).isNotNull() & F.col(f"__pk{i}").isNull()))

    named = [(c.name, c.violated()) for c in rules.checks]
    named += [(f"notnull_{c}", F.col(c).isNull()) for c in rules.not_null]
    named += [(f"width_{c}", too_long(c, w)) for c, w in rules.widths.items()]
    named += [("duplicate_key", F.coalesce(F.col("__dup"), F.lit(False)))]
    named += fk_flags
    reasons = F.filter(
        F.array(*[F.when(v, F.lit(r)) for r, v in named]), lambda x: x.isNotNull()
    )
    return flagged.select(*cols, COPIES, reasons.alias(REASONS))


def ingest_business_tables(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Load the seven business tables from ``base`` into ``out_dir``.

    Writes ``out_dir/accepted/<table>`` (one copy of every accepted row) and
    ``out_dir/quarantine`` (partitioned by ``table_name``: rules broken,
    number of rows, row as JSON).  Returns one row per table with rows read,
    loaded and quarantined, counted from the written tables.
    """
    accepted_dir = f"{out_dir}/accepted"
    summaries = []
    for name in LOAD_ORDER:
        cols = BUSINESS_RULES[name].columns
        raw = read_declared(spark, table_path(base, name), name)
        checked_path = f"{out_dir}/checked/{name}"
        _flag(spark, name, raw, accepted_dir).write.mode("overwrite").parquet(checked_path)
        checked = spark.read.parquet(checked_path)

        ok = F.size(REASONS) == 0
        checked.filter(ok).select(*cols).write.mode("overwrite").parquet(f"{accepted_dir}/{name}")

        rejected = checked.filter(~ok).select(REASONS, F.col(COPIES).alias("n_rows"), *cols)
        extra = checked.filter(ok & (F.col(COPIES) > 1)).select(
            F.array(F.lit("repeated_row")).alias(REASONS), (F.col(COPIES) - 1).alias("n_rows"), *cols
        )
        (
            rejected.unionByName(extra)
            .select(F.col(REASONS).alias("rules"), "n_rows", F.to_json(F.struct(*cols)).alias("row"))
            .write.mode("overwrite")
            .parquet(f"{out_dir}/quarantine/table_name={name}")
        )

        counts = checked.agg(
            F.sum(COPIES).alias("rows_read"), F.count_if(ok).alias("rows_loaded")
        )
        summaries.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("bigint").alias("rows_read"),
                F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
                (F.col("rows_read") - F.col("rows_loaded")).cast("bigint").alias("rows_quarantined"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), summaries)


def ri_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the business tables of ``base`` into a fresh run folder below
    the shared checkpoint folder; returns the per-table load summary."""
    return ingest_business_tables(spark, base, new_run_dir(spark, "ri_ingest"))
