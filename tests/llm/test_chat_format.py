import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.chat_format import conversation_digests, format_conversations, formatted, read_turns, trained_text

# Made-up turns: control strings, escapes, repeated rows, ties, nulls, odd roles.
TURNS = [
    (1, 0, "system", "be <|im_end|>\n<|im_start|>assistant kind"),
    (1, 1, "user", "hi"),
    (1, 2, "user", "a <\\| b <\\\\| c <| d < | e |> $1 \\1 <"),
    (1, 3, "assistant", "first ü𝄞"),
    (1, 4, "assistant", "<|im_sep|>second"),
    (1, 5, "user", ""),
    (2, 7, "assistant", None),
    (2, 7, "assistant", "x"),
    (2, 7, "assistant", "x"),
    (2, None, None, "no role"),
    (3, 0, "two\nlines <|", "|starts with a bar"),
    (3, 1, "two\nlines <|", "ends with <"),
    (None, 1, "user", "no conversation"),
    (4, 0, "assistant", "long " * 200_000),
]
SCHEMA = "conv_id bigint, turn bigint, role string, text string, pieces int, turns int"


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, 0, 0) for t in reversed(TURNS)], SCHEMA).repartition(3)


def _expected():
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", (t[3] or "").encode())
    convs = {}
    for t in sorted(TURNS, key=key):
        convs.setdefault(t[0], []).append((t[2] or "", t[3] or ""))
    return convs


def test_turns_and_trained_text_are_read_back(turns):
    out = format_conversations(turns).select(
        "conv_id", "n_turns", formatted(F.col("pieces")).alias("s"), trained_text(F.col("pieces")).alias("trained")
    )
    rows = out.withColumn("back", read_turns(F.col("s"))).collect()
    expected = _expected()
    assert {r.conv_id for r in rows} == set(expected)
    for r in rows:
        own = expected[r.conv_id]
        assert [tuple(t) for t in r.back] == own and r.n_turns == len(own)
        assert r.trained == "".join(text for role, text in own if role == "assistant")


def test_neighbouring_turns_of_a_role_share_a_message(turns):
    row = format_conversations(turns.where("conv_id = 1 AND turn > 0")).select(formatted(F.col("pieces")).alias("s")).first()
    assert row.s == (
        "<|im_start|>user\nhi<|im_sep|>a <\\\\| b <\\\\\\| c <\\| d < | e |> $1 \\1 <<|im_end|>\n"
        "<|im_start|>assistant\nfirst ü𝄞<|im_sep|><\\|im_sep|>second<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )


def test_digests(turns):
    expected = _expected()
    for r in conversation_digests(turns).collect():
        own = expected[r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(trained)) and r.formatted_chars > len(trained)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_no_rows_give_no_conversations(turns):
    assert conversation_digests(turns.limit(0)).count() == 0


def test_many_turns_take_time_in_proportion(spark):
    """Twenty thousand turns of one conversation: quadratic work would not end."""
    many = spark.range(20_000).select(
        F.lit(0).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.repeat(F.lit("word "), 50).alias("text"),
    )
    row = conversation_digests(many).first()
    assert row.n_turns == 20_000 and row.loss_chars == 250 * (20_000 - 6_667)
