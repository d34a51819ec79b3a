"""Quality rules whose cutoffs carry a guarantee against rejecting good text.

Each rule rejects a document when a measure of its text exceeds a cutoff.  The
cutoffs of all rules are tightened together, in a fixed order of ever stricter
sets.  For every language, labelled good documents decide how far this may go:
a set is allowed if the exact binomial test rules out that its rules together
reject more than the permitted part of good documents, and the first set that
isn't allowed ends the search.  As the order is fixed, the tests of a language
need no correction for their number.  With probability ``1 - RISK`` no language
loses more than ``FALSE_REJECTIONS`` of its good documents to all rules together.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

FALSE_REJECTIONS, RISK = 0.02, 0.05
#: Measures and their cutoffs, strictest first.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5],
    "repeat_share": [0.1, 0.2, 0.3, 0.4, 0.45],
    "duplicate_line_share": [0.1, 0.2, 0.3, 0.5],
    "mean_word_length": [8.0, 10.0, 12.0, 16.0, 24.0],
}
_SPACE = "[ \\t-\\r]+"
_PLACE_BITS = 26


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    words = F.split(text, _SPACE)
    return F.filter(words, lambda word: word != "")


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of three words that occur twice or more.

    Runs are hashed and sorted with their place in the low bits, so equal runs
    are neighbours; each repeated run then covers up to three words, fewer
    where the next repeated run starts sooner.
    """
    low = F.lit(2**_PLACE_BITS - 1).cast("bigint")
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def repeated(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))))

        def places(ordered: Column) -> Column:
            run = lambda at: F.get(hashes, F.get(ordered, at).bitwiseAND(low).cast("int"))
            again = F.filter(
                ordered,
                lambda x, i: F.coalesce(run(i) == run(i - 1), F.lit(False)) | F.coalesce(run(i) == run(i + 1), F.lit(False)),
            )
            return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low)))

        covered = lambda at: F.aggregate(
            at,
            F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).cast("bigint").alias("last")),
            lambda state, x: F.struct((state["n"] + F.least(F.lit(3).cast("bigint"), x - state["last"])).alias("n"), x.alias("last")),
            lambda state: state["n"],
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            _let(_let(packed, places), covered)
        )

    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(_let(runs, repeated))


def text_measures(documents: DataFrame) -> DataFrame:
    """Word and line counts of every whole text: doc_id, lang, n_words,
    word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs of anything but white space; a null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counts = lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words"),
    )
    distinct = lambda each: F.struct(
        F.size(each).cast("bigint").alias("n_lines"), (F.size(each) - F.size(F.array_distinct(each))).cast("bigint").alias("n_dup_lines")
    )
    measured = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _let(_words(text), counts).alias("words"),
        _let(lines, distinct).alias("lines"),
    )
    return measured.select("doc_id", "lang", "n_symbols", "words.*", "lines.*")


def _log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Logarithm of P(X <= k) for X ~ Binomial(n, p)."""
    odds = F.log(F.lit(p / (1 - p)))
    start = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        top, other = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(other - top))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(start.alias("term"), start.alias("sum")), add, lambda state: state["sum"])


def _shares() -> dict[str, Column]:
    part = lambda x, of: F.col(x) / F.greatest(F.col(of), F.lit(1))
    return {
        "symbol_share": part("n_symbols", "word_chars"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "duplicate_line_share": part("n_dup_lines", "n_lines"),
        "mean_word_length": part("word_chars", "n_words"),
    }


def _cutoff_sets() -> list[dict[str, float]]:
    """Ever stricter sets: the rules take turns in going one cutoff further."""
    sets: list[dict[str, float]] = [{}]
    for turn in range(max(map(len, CUTOFFS.values()))):
        for rule, cutoffs in CUTOFFS.items():
            if turn < len(cutoffs):
                sets.append(sets[-1] | {rule: float(cutoffs[-1 - turn])})
    return sets[1:]


def controlled_cutoffs(
    measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, risk: float = RISK
) -> DataFrame:
    """The cutoffs of the strictest allowed set of each language: lang, rule,
    cutoff.  Rules without a cutoff have no row."""
    good = labels.where("quality = 1").select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    held = measured.join(good, "doc_id")
    shares, sets = _shares(), _cutoff_sets()
    rejects = lambda cutoffs: reduce(or_, (shares[rule] > cutoff for rule, cutoff in cutoffs.items()))
    strata = held.groupBy("lang").agg(F.count("*").alias("n"), *(F.count_if(rejects(c)).alias(f"rejected {i}") for i, c in enumerate(sets)))
    level = F.log(F.lit(risk) / F.lit(max(measured.select("lang").distinct().count(), 1)))

    def passed(rejected: Column) -> Column:
        few = rejected < false_rejections * F.col("n")
        return F.coalesce(F.when(few, _log_binomial_cdf(rejected, F.col("n"), false_rejections) <= level), F.lit(False))

    tests = F.transform(F.array(*(F.col(f"rejected {i}") for i in range(len(sets)))), passed)
    allowed = F.array_position(F.concat(tests, F.array(F.lit(False))), False).cast("int") - 1
    choices = F.array(*(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff")) for r, c in each.items())) for each in sets))
    return strata.select("lang", F.inline(F.get(choices, allowed - 1)))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of each document's text, whether it fails the base rules, and
    whether it is kept.

    The base rules reject texts of fewer than 50 words and texts of which more
    than half of the words lie in repeated runs of three words.  Reads doc_id,
    text and lang (null: a language of its own) of ``documents`` and doc_id and
    quality of ``labels``; other columns may have any name.
    """
    measured = staged(text_measures(documents), "quality-rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # What the base rules reject anyway is no loss to the learnt ones.
    cutoffs = controlled_cutoffs(measured.where(~failed), labels)
    by_lang = cutoffs.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    by_lang = staged(by_lang.withColumnRenamed("lang", "stratum"), "quality-rules")
    exceeds = F.lit(False)
    for rule, share in _shares().items():
        exceeds = exceeds | F.coalesce(share > F.col("cutoffs")[rule], F.lit(False))
    return measured.join(by_lang, measured.lang.eqNullSafe(by_lang.stratum), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~exceeds).alias("kept"),
    )
