"""How far the sources of a language differ in the words they use.

Each source of a language, and the language as a whole, has a share of every
term that is common in the language.  Two sources differ by the sum of absolute
differences of their shares over all these terms.

The matrix of sources and terms is mostly empty, the more so the more sources
there are.  It is cut into blocks of bounded size, each held as a quadtree: a
quadrant without any count is not stored, others are cut into four down to
small tiles.  Two rows of sources are compared by walking their trees together.
Where both are empty, all terms have the same two shares, so the difference is
their distance times the number of terms; only tiles with counts are compared
cell by cell.  Blocks of terms are summed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.word_arrays import byte_ranges, lower_case_words
from strata.llm.words import text_slices

SCALE = 1_000_000_000
SMOOTHING = 5
#: All but letters and whatever lies beyond ASCII.
SEPARATORS = byte_ranges((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SLICE_BYTES = 4_000_000

#: Terms and sources of a block, and cells on each side of a tile.
BLOCK_TERMS, BLOCK_SOURCES, TILE = 1024, 128, 8

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _summed(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and each amount summed by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], *(np.add.reduceat(a[order], first) if len(first) else a for a in amounts)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each group, and the documents with it; a
    group's row without a term tells that it occurs."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        words = lower_case_words(batch.column("text"), SEPARATORS)
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], names=["lang", "source"]).to_pylist()
        known = {(g["lang"], g["source"]): None for g in groups}
        number = {g: i for i, g in enumerate(known)}
        group = np.array([number[g["lang"], g["source"]] for g in groups], np.int64)
        size = max(len(words.dictionary), 1)
        pairs, n = _summed(words.texts * size + words.codes, np.ones(len(words.codes), np.int64))
        keys, n, docs = _summed(group[pairs // size] * size + pairs % size, n, np.ones(len(pairs), np.int64))
        langs, sources = (pa.array(list(names), pa.string()) for names in zip(*known))
        at = pa.array(np.concatenate([keys // size, np.arange(len(known))]))
        terms = pa.concat_arrays([words.dictionary.take(pa.array(keys % size)).cast(pa.large_string()), pa.nulls(len(known), pa.large_string())])
        none = np.zeros(len(known), np.int64)
        columns = [langs.take(at), sources.take(at), terms.cast(pa.string()), pa.array(np.concatenate([n, none])), pa.array(np.concatenate([docs, none]))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term),
    and a row with a null term for every lang and source that occur."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = documents.select(*filled).mapInArrow(_counted, _COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in whole billionths, from 1."""
    parts = ((count + SMOOTHING).cast("decimal(20,0)") * SCALE).cast("decimal(38,0)")
    return F.call_function("div", parts, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


class CountTree:
    """Shares of a block's sources as a quadtree over sources and terms.

    ``filled[l]`` tells which quadrants of ``TILE * 2**l`` cells a side hold a
    count.  ``tiles`` are the shares of the filled ones at level 0, where cells
    without a count have their source's share of an absent term.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, shares: np.ndarray, absent: np.ndarray, n_terms: int):
        self.levels = max((max(len(absent), n_terms, 1) - 1) // TILE, 0).bit_length() + 1
        side = 2 ** (self.levels - 1)
        self.n_terms = n_terms
        self.absent = np.zeros(-(-len(absent) // TILE) * TILE, np.int64)
        self.absent[: len(absent)] = absent
        self.filled = [np.zeros((side, side), bool)]
        self.filled[0][rows // TILE, terms // TILE] = True
        for _ in range(1, self.levels):
            f = self.filled[-1]
            self.filled.append(f[::2, ::2] | f[1::2, ::2] | f[::2, 1::2] | f[1::2, 1::2])
        self.number = np.cumsum(self.filled[0]).reshape(side, side) - 1
        self.tiles = np.empty((int(self.filled[0].sum()), TILE, TILE), np.int64)
        held = np.argwhere(self.filled[0])
        self.tiles[:] = self.absent.reshape(-1, TILE)[held[:, 0]][:, :, None]
        self.tiles[self.number[rows // TILE, terms // TILE], rows % TILE, terms % TILE] = shares

    def tile(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Shares of the tiles at these places, empty ones included."""
        out = np.repeat(self.absent.reshape(-1, TILE)[row][:, :, None], TILE, axis=2)
        some = self.filled[0][row, column]
        out[some] = self.tiles[self.number[row[some], column[some]]]
        return out


def differences(a: CountTree, b: CountTree, at_once: int = 20_000) -> np.ndarray:
    """For every source of ``a`` and of ``b`` the sum of absolute differences
    of their shares, walking both trees from the root."""
    size = len(a.absent)
    alike, found = np.zeros((size, size), np.int64), np.zeros((size // TILE, size // TILE, TILE, TILE), np.int64)
    i = j = c = np.zeros(1, np.int64)
    for level in range(a.levels - 1, -1, -1):
        some = a.filled[level][i, c] | b.filled[level][j, c]
        width = TILE * 2**level
        # Terms of the quadrants that are empty in both, by pair of source ranges.
        empty = np.zeros((-(-size // width), -(-size // width)), np.int64)
        np.add.at(empty, (i[~some], j[~some]), np.clip(a.n_terms - c[~some] * width, 0, width))
        alike += np.repeat(np.repeat(empty, width, axis=0), width, axis=1)[:size, :size]
        i, j, c = i[some], j[some], c[some]
        if level:
            quarter, half = np.arange(8), width // 2
            i, j, c = ((2 * x[:, None] + (quarter >> k & 1)).ravel() for k, x in enumerate((i, j, c)))
            # Beyond the last source or term nothing is left to compare.
            real = (np.maximum(i, j) * half < size) & (c * half < a.n_terms)
            i, j, c = i[real], j[real], c[real]
    for first in range(0, len(i), at_once):
        own = slice(first, first + at_once)
        cells = np.abs(a.tile(i[own], c[own])[:, :, None, :] - b.tile(j[own], c[own])[:, None, :, :])
        real = c[own, None] * TILE + np.arange(TILE) < a.n_terms
        np.add.at(found, (i[own], j[own]), (cells * real[:, None, None, :]).sum(axis=3))
    return found.transpose(0, 2, 1, 3).reshape(size, size) + alike * np.abs(a.absent[:, None] - b.absent[None, :])


_DIFFERENCES = "lang string, source string, item string, value bigint"


def _compared_block(table: pa.Table) -> pa.Table:
    """Differences of all sources of a block's left range to its right range."""
    names = table.column("source").combine_chunks().dictionary_encode()
    source, left = names.indices.to_numpy(), table.column("left").to_numpy()
    terms = table.column("term").combine_chunks().dictionary_encode()
    held = terms.indices.is_valid().to_numpy(zero_copy_only=False)
    term = terms.indices.fill_null(0).to_numpy()
    # Terms that many sources have come first, so what is empty lies together.
    often = np.argsort(-np.bincount(term[held], minlength=len(terms.dictionary)), kind="stable")
    place = np.empty(len(often), np.int64)
    place[often] = np.arange(len(often))
    shares = table.column("share").to_numpy()
    n_terms = table.column("n_terms")[0].as_py()

    sides = []
    for side in (True, False):
        own = left == side
        listed = source[own & ~held]
        row = np.zeros(len(names.dictionary), np.int64)
        row[listed] = np.arange(len(listed))
        cells = own & held
        sides.append((listed, row[source[cells]], place[term[cells]], shares[cells], shares[own & ~held]))
    rows = max(len(s[0]) for s in sides)
    trees = [CountTree(r, t, p, np.concatenate([z, np.zeros(rows - len(z), np.int64)]), n_terms) for _, r, t, p, z in sides]
    value = differences(*trees)[: len(sides[0][0]), : len(sides[1][0])]
    i, j = (x.ravel() for x in np.indices(value.shape))
    source, item = sides[0][0][i], sides[1][0][j]
    kept = source != item
    take = lambda at: names.dictionary.take(pa.array(at[kept]))
    langs = pa.array([table.column("lang")[0].as_py()] * int(kept.sum()), pa.string())
    columns = [langs, take(source), take(item), pa.array(value.ravel()[kept])]
    return pa.Table.from_arrays(columns, names=["lang", "source", "item", "value"])


def source_differences(shares: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Summed differences of every source to each other source of its lang.

    ``shares`` holds lang, source, term and share for terms that a source has;
    ``groups`` every lang and source with absent (its share of other terms) and
    terms (how many the lang has); ``terms`` every lang and term.  Each block
    compares one range of sources with another over one range of terms.
    """
    # Ranges of sources and terms by hash; their number follows from the lang's size.
    sizes = groups.groupBy("lang").agg(F.count("*").alias("n_sources"), F.max("terms").alias("terms"))
    ranges = lambda n, size: F.greatest(F.ceil(n / F.lit(size)), F.lit(1)).cast("int")
    sizes = sizes.select("lang", ranges(F.col("n_sources"), BLOCK_SOURCES).alias("rows"), ranges(F.col("terms"), BLOCK_TERMS).alias("columns"))
    numbered = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    column = F.pmod(F.xxhash64("term"), "columns").cast("int").alias("column")
    widths = terms.join(sizes, "lang").groupBy("lang", column).agg(F.count("*").alias("n_terms"))
    columns = sizes.select("lang", "rows", "columns", F.explode(numbered("columns")).alias("column")).join(widths, ["lang", "column"], "left").fillna(0, ["n_terms"])
    listed = groups.drop("terms").withColumnRenamed("absent", "share").withColumn("term", F.lit(None).cast("string"))
    cells = shares.join(sizes, "lang").select("lang", "source", "term", "share", column).join(columns, ["lang", "column"])
    cells = cells.unionByName(listed.join(columns, "lang"))
    # A range of sources stands on the left of every block in its row, and on
    # the right of every block in its column.
    own, other = F.pmod(F.xxhash64("source"), "rows").cast("int"), F.col("other")
    blocks = cells.withColumn("own", own).withColumn("other", F.explode(numbered("rows")))
    side = lambda left, i, j: F.struct(F.lit(left).alias("left"), i.alias("i"), j.alias("j"))
    sides = F.array(side(True, F.col("own"), other), side(False, other, F.col("own")))
    blocks = blocks.select("lang", "column", F.inline(sides), "source", "term", "share", "n_terms")
    compared = blocks.groupBy("lang", "column", "i", "j").applyInArrow(_compared_block, _DIFFERENCES)
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each lang with each other, and list the terms
    that each source uses more than its lang does.

    Reads lang, source and text, null as an empty string; other columns may
    have any name.  A lang's terms are its words found in at least
    ``min_documents`` of its documents.  Returns lang, source, part, item,
    value and rank (by value, ties by item):

    * part ``pair``: item is another source, value the sum of absolute
      differences of their shares of all terms, 0 without terms;
    * part ``term``: item is a term, value by how much the source's share
      exceeds the lang's, for the ``top_terms`` highest.
    """
    counts = staged(term_counts(documents), "source-divergence")
    common = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    common = common.where(F.col("docs") >= min_documents).drop("docs")
    kept = staged(counts.drop("docs").join(common, ["lang", "term"]), "source-divergence")

    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = staged(groups.fillna(0, ["terms", "lang_total", "total"]), "source-divergence")
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = groups.withColumn("absent", absent)

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    pairs = source_differences(shares.drop("lang_share"), groups.select("lang", "source", "absent", "terms"), common.select("lang", "term"))
    more = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    result = lambda rows, part: ranked(rows).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return result(pairs, "pair").unionByName(result(more, "term").where(F.col("rank") <= top_terms))
