"""Removal of template lines that recur across documents.

Lines are parsed by a tree of fixed depth: token count, then the leading
tokens, with runs of digits generalised at once.  Below that, a line belongs
to several templates:

* all its tokens;
* for long lines, one half of the remaining tokens with the other half as
  variable fields;
* for other lines, the template of its node in the tree.  The documents with
  each token are counted per position, and a position is constant where most
  lines of the node agree; all others are variable fields.  A line belongs to it
  if it has all its constant tokens, and at least half of the tokens, three at
  least, have to be constant, which ordinary sentences aren't.

A template recurs when it is found in enough documents, more of them for
templates with fields and for lines of one or two words, which ordinary texts
share by chance.  Exact and near copies of a whole document count as one, or the
text they share would be lost everywhere; they are left to document
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

LEADING_TOKENS = 3
#: Lines of at least so many tokens have a variable half.  Shorter ones go by
#: their node, which has its own number of leading tokens.
MIN_TOKENS_WITH_HALVES = 16
NODE_TOKENS, MIN_CONSTANT = 2, 3
#: Documents needed at least where a line has little that is constant: for a
#: node's template, and for lines of one or two words.
WEAK_DOCUMENTS = 10
#: Texts sharing this percentage of the longer one's tokens are near copies.
COPY_PERCENT = 70


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _lines(documents: DataFrame) -> DataFrame:
    """Every line with its place and a hash of its whole text."""
    return documents.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("place", "line"))


def _templates(lines: DataFrame) -> DataFrame:
    """One row per line and template it belongs to, with the number of tokens
    that only this template of the line stands for.  Lines without halves have
    their node and a hash of each token as well."""
    tokens = F.split(F.trim(F.regexp_replace("line", "[0-9]+", "#")), "\\s+")
    parsed = lines.select("doc_id", "copy", "place", tokens.alias("tokens")).where(F.get("tokens", 0) != "")
    parsed = parsed.withColumn("n", F.size("tokens"))
    middle = (F.lit(LEADING_TOKENS) + F.ceil((F.col("n") - LEADING_TOKENS) / 2)).cast("int")
    leading = F.slice("tokens", 1, LEADING_TOKENS)
    whole = F.xxhash64(F.lit(0), "n", "tokens")
    front = F.xxhash64(F.lit(1), "n", F.slice("tokens", F.lit(1), middle))
    back = F.xxhash64(F.lit(2), "n", leading, F.slice("tokens", middle + 1, F.col("n") - middle))
    node = F.when(F.col("n") > MIN_CONSTANT, F.xxhash64(F.lit(3), "n", F.slice("tokens", 1, NODE_TOKENS)))
    hashes = F.when(F.col("n") > MIN_CONSTANT, F.transform("tokens", lambda token: F.hash(token)))
    needed = F.when(F.col("n") < MIN_CONSTANT, WEAK_DOCUMENTS).otherwise(0)

    def key(template: Column, tokens: Column, node: Column = F.lit(None).cast("bigint"), hashes: Column = F.lit(None).cast("array<int>")) -> Column:
        named = {"template": template, "tokens": tokens.cast("int"), "needed": needed, "node": node, "hashes": hashes}
        return F.struct(*[value.alias(name) for name, value in named.items()])

    halves = F.array(key(whole, F.lit(0)), key(front, middle), key(back, F.col("n") - middle))
    keys = F.when(F.col("n") >= MIN_TOKENS_WITH_HALVES, halves).otherwise(F.array(key(whole, F.col("n"), node, hashes)))
    return parsed.select("doc_id", "copy", "place", F.inline(keys))


def _node_templates(found: DataFrame) -> DataFrame:
    """Lines that have the constant tokens of their node, with the node as
    their template."""
    # Lines that many documents share are counted before a node's lines meet.
    lines = found.where("node IS NOT NULL").select("node", "copy", "hashes").distinct().groupBy("node", "hashes").agg(F.count("*").alias("found"))
    nodes = lines.groupBy("node").agg(F.sum("found").alias("lines")).where(F.col("lines") >= WEAK_DOCUMENTS)
    tokens = lines.join(nodes, "node").select("node", "lines", "found", F.posexplode("hashes").alias("position", "token"))
    agreed = tokens.groupBy("node", "lines", "position", "token").agg(F.sum("found").alias("with_token")).where(2 * F.col("with_token") > F.col("lines"))
    constants = agreed.groupBy("node").agg(F.collect_list(F.struct("position", "token")).alias("constants"))
    fits = F.forall("constants", lambda c: F.get("hashes", c["position"]) == c["token"])
    enough = (F.size("constants") >= MIN_CONSTANT) & (2 * F.size("constants") >= F.size("hashes"))
    matching = found.join(constants.where(F.size("constants") >= MIN_CONSTANT), "node").where(enough & fits)
    return matching.select("doc_id", "copy", "place", F.col("node").alias("template"), F.lit(0).alias("tokens"), F.lit(WEAK_DOCUMENTS).alias("needed"))


def _near_copies(found: DataFrame, shared: DataFrame) -> DataFrame:
    """Texts (copy) that are near copies of another one (first_copy).

    Each text is compared only with the first text of each template it shares.
    """
    sizes = staged(found.groupBy("copy", "doc_id").agg(F.sum("tokens").alias("size")).groupBy("copy").agg(F.max("size").alias("size")), "line-dedup")
    common = found.join(shared, "template").where("copy != first_copy")
    common = common.groupBy("copy", "first_copy", "doc_id").agg(F.sum("tokens").alias("common"))
    common = common.groupBy("copy", "first_copy").agg(F.max("common").alias("common"))
    first_sizes = sizes.select(F.col("copy").alias("first_copy"), F.col("size").alias("first_size"))
    near = common.join(sizes, "copy").where(100 * F.col("common") >= COPY_PERCENT * F.col("size")).join(first_sizes, "first_copy")
    return near.where(100 * F.col("common") >= COPY_PERCENT * F.col("first_size")).select("copy", F.col("first_copy").alias("copy_of"))


def recurring_lines(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """Places (doc_id, places: array of line numbers from 0) of lines whose
    template recurs in at least ``min_documents`` documents, copies of a
    document counting as one."""
    found = staged(_templates(_lines(documents)), "line-dedup")
    with_fields = staged(_node_templates(found), "line-dedup")
    found = found.drop("node", "hashes").unionByName(with_fields)
    documents_needed = F.greatest(F.lit(min_documents), F.max("needed"))
    held = found.select("template", "copy", "needed").distinct().groupBy("template")
    shared = held.agg(F.count("*").alias("documents"), F.min("copy").alias("first_copy"), documents_needed.alias("needed"))
    shared = staged(shared.where(F.col("documents") >= F.col("needed")).drop("documents"), "line-dedup")
    near = staged(_near_copies(found, shared.drop("needed")), "line-dedup")
    counted = found.drop("needed").join(shared, "template").select("template", "needed", "copy").distinct().join(near, "copy", "left")
    counted = counted.select("template", "needed", F.coalesce("copy_of", "copy").alias("copy")).distinct()
    recurring = counted.groupBy("template", "needed").agg(F.count("*").alias("documents")).where(F.col("documents") >= F.col("needed"))
    recurring = staged(recurring.select("template"), "line-dedup")
    dropped = found.join(recurring, "template").select("doc_id", "place")
    return dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))


def _without(lines: Column, places: Column) -> Column:
    """The lines between the sorted ``places``."""
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    between = lambda at: F.transform(
        F.sequence(F.lit(1), F.size(at) - 1), lambda k: F.slice(lines, F.get(at, k - 1) + 2, F.get(at, k) - F.get(at, k - 1) - 1)
    )
    return F.flatten(_let(edges, between))


def drop_recurring_lines(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """``documents`` with recurring template lines taken out of ``text``.

    Needs doc_id (unique, not null) and text; all other columns are returned
    as they are, except that n_lines and n_dropped are added, in place of
    columns of these names.  A null text stays null and has no lines.  Lines
    without words are always kept, and so are the order and the white space of
    the lines that stay.  A document may be left with an empty text.
    """
    own = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    places = recurring_lines(own.where("text IS NOT NULL"), min_documents)
    places = places.select(F.col("doc_id").alias("__doc_id"), F.col("places").alias("__places"))
    joined = documents.join(places, documents.doc_id.cast("bigint") == F.col("__doc_id"), "left")
    lines = F.split("text", "\n")
    shorter = _let(lines, lambda each: F.array_join(_without(each, F.col("__places")), "\n"))
    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *columns,
        F.when(F.col("__places").isNull(), F.col("text")).otherwise(shorter).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("__places").isNull(), 0).otherwise(F.size("__places")).cast("bigint").alias("n_dropped"),
    )
