"""Conversations as single marked-up training strings with a loss mask.

A conversation's rows are collected into one array per task and merged after
the shuffle, sorted by turn, and cut into runs of one speaker.  A run is one
message of the template::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Texts can't forge marks: every ``<|`` in a text gets a backslash between its
characters, and one more where backslashes stand there already, which
``unescaped`` takes away again.  So ``read_turns`` finds every turn as it was.

All steps are Spark expressions over arrays, and their work grows with the
length of a conversation.  A formatted conversation is one value, so it has to
fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``, so no control string can stand in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _runs(turns: Column) -> Column:
    """Neighbouring turns of one role as structs of the role and their texts."""
    last = F.size(turns) - 1
    role = lambda i: F.get(turns, i).getField("role")
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    ends = F.filter(places, lambda i: (i == last) | (role(i) != role(i + 1)))
    begins = F.concat(F.array(F.lit(0)), F.transform(ends, lambda i: i + 1))
    return F.transform(
        F.arrays_zip(ends.alias("end"), F.slice(begins, 1, F.size(ends)).alias("begin")),
        lambda run: F.struct(
            role(run["end"]).alias("role"),
            F.slice(turns, run["begin"] + 1, run["end"] - run["begin"] + 1).getField("text").alias("texts"),
        ),
    )


def _pieces(run: Column) -> Column:
    """A message as pieces of text, marked where the model learns from them."""
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    never = F.lit(False)
    texts = F.flatten(
        F.transform(
            run["texts"],
            lambda text: F.array(piece(F.lit(SEPARATOR), never), piece(escaped(text), run["role"] == TRAINED_ROLE)),
        )
    )
    # The opening mark stands in place of the first separator.
    opening = piece(F.concat(F.lit(START), F.url_encode(run["role"]), F.lit("\n")), never)
    return F.concat(F.array(opening), F.slice(texts, F.lit(2), F.size(texts) - 1), F.array(piece(F.lit(END + "\n"), never)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns and pieces.

    Reads conv_id, turn, role and text; other columns may have any name.  Rows
    are put in order of turn (null first), then role and text; repeated rows
    stay.  A null role or text counts as an empty one, and a null conv_id is a
    conversation of its own.  Roles are written percent-encoded, which leaves
    plain names as they are.  ``pieces`` holds text and trained (whether it
    counts towards the loss: texts of the assistant, without any mark); joined,
    the texts are the formatted string.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.struct("turn", filled("role"), filled("text")).alias("turn"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    runs = sorted_turns.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), _runs(F.col("turns")).alias("runs"))
    return runs.select("conv_id", "n_turns", F.flatten(F.transform("runs", _pieces)).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The whole string of a conversation."""
    return F.array_join(pieces.getField("text"), "")


def trained_text(pieces: Column) -> Column:
    """What the loss mask covers, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescaped(p["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The turns (role, text) of a formatted string."""

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - len(END) - 2)
        text = F.split(body, r"<\|im_sep\|>")
        return F.transform(text, lambda t: F.struct(F.url_decode(role).alias("role"), unescaped(t).alias("text")))

    messages = F.split(conversation, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation: conv_id,
    n_turns, turns_sha256 (of role, line end, text, line end per turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars."""
    whole = format_conversations(turns).select("conv_id", formatted(F.col("pieces")).alias("string"), trained_text(F.col("pieces")).alias("trained"))
    read = whole.select("*", read_turns(F.col("string")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("string").cast("bigint").alias("formatted_chars"),
    )
