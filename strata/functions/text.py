"""Text expressions that follow the source systems' rules rather than Spark's.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote characters removed from headlines: right single quote (U+2019), left
# and right double quotes (U+201C, U+201D), straight double quote, straight
# apostrophe.  The left single quote (U+2018) is kept.
HEADLINE_QUOTES = "’“”\"'"

# Tags replaced by an edit word: '<', one or more ASCII letters, '/>'.
EDIT_TAG_PATTERN = "<[A-Za-z]+/>"

# Runs of letters/digits (words) or of anything else (separators).
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def title_case(c: Column) -> Column:
    """Oracle ``INITCAP``: lower-case, then upper-case the first character of
    every maximal run of letters or digits.

    Any other character (space, hyphen, apostrophe, ampersand) starts a new
    word, so ``mother-in-laws, inc`` becomes ``Mother-In-Laws, Inc``; Spark's
    own ``initcap`` only splits on spaces.
    """
    pieces = F.regexp_extract_all(F.lower(c), F.lit(_WORD_OR_GAP), 1)
    capped = F.transform(
        pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    )
    return F.when(c.isNotNull(), F.array_join(capped, ""))


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def literal_replacement(c: Column) -> Column:
    """Quote a replacement text so ``regexp_replace`` inserts it literally.

    Java reads ``$n`` and ``\\`` in a replacement as group references and
    escapes; doubling the backslash and escaping ``$`` keeps ``$1`` and
    ``\\1`` as written.
    """
    return F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))


def replace_tag(text: Column, word: Column, pattern: str = EDIT_TAG_PATTERN) -> Column:
    """Replace every match of ``pattern`` in ``text`` by ``word`` taken literally.

    A null word gives a null result.
    """
    return F.when(word.isNotNull(), F.regexp_replace(text, F.lit(pattern), literal_replacement(word)))


def concat_null_as_empty(*cols: Column) -> Column:
    """Oracle ``CONCAT``/``||``: a null part reads as empty text."""
    return F.concat(*[F.coalesce(c, F.lit("")) for c in cols])


def months_between_abs(end: Column, start: Column) -> Column:
    """Absolute Oracle ``MONTHS_BETWEEN``: whole months when both days share
    the day of month or are both month ends, else whole months plus the
    difference of day-and-time over a 31-day month, unrounded."""
    return F.abs(F.months_between(end, start, roundOff=False))
