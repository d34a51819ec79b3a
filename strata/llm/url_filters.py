"""Captured pages checked against domain lists as they were when fetched.

List entries are dated: a domain is put on a list or taken off it.  They turn
into intervals in which the domain is listed, and each capture is joined with
the intervals of its host and the domains above it that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-cased host of an absolute URL, else null."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1))
    return F.when(host != "", F.rtrim(host, F.lit(".")))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list_name, domain, valid_from, valid_to) from dated entries
    (list_name, domain, at, listed).

    An interval holds its start and not its end, which is null while the
    domain is listed.  Entries that repeat the state before them change
    nothing; of entries at one moment, taking off wins.  Rows with a null in
    any of the four columns are left out.
    """
    dated = entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), "at", "listed").dropna()
    dated = dated.groupBy("list_name", "domain", "at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list_name", "domain").orderBy("at")
    changes = dated.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return changes.select("list_name", "domain", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"), "listed").where(
        "listed"
    ).drop("listed")


def lists_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture (page_id, url, fetched_at) with the lists that held its
    host, or a domain above it, when it was fetched: page_id, url, fetched_at,
    blocked and lists (sorted names).

    page_id is unique.  A capture without a host or a fetch time is on no
    list.  Other columns may have any name and are not returned.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    labels = F.size(F.split(F.col("host"), r"\."))
    domains = captures.select("page_id", "fetched_at", url_host(F.col("url")).alias("host")).where("host IS NOT NULL").select(
        "page_id",
        "fetched_at",
        F.explode(F.transform(F.sequence(F.lit(1), labels), lambda k: F.array_join(F.slice(F.split("host", r"\."), -k, k), "."))).alias(
            "domain"
        ),
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = domains.join(listed_intervals(entries), "domain").where(active)
    lists = hits.groupBy("page_id").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    none = F.array().cast("array<string>")
    return captures.join(lists, "page_id", "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", none).alias("lists")
    )
