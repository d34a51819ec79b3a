import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from strata.llm.target_resampling import resample_towards

# Made-up texts: null, empty, no words, accents, one word many times, a very long word.
ODD = [None, "", " .,;\n\t- ", "É là—bas ÀB c1 x_y", "Word " * 5000, "a" * 70_000 + " b", "solo", "\U0001d11e don't STOP"]
COMMON = ["the river runs through old stone towns every {} spring", "count {} apples and {} pears for the market stall", "<b>{}</b> click here to win big prizes now {}"]
TEXTS = ODD + [" ".join(COMMON[i % 3].format(i, i * 7) for _ in range(1 + i % 5)) for i in range(400)]
TARGET = ["Count 12 apples, then pears: how many for the market?", None, "the market stall", ""]


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return Counter(zlib.crc32(r.encode()) % 10_000 for r in runs), len(words)


def _expected(documents, target, percent):
    counts = {i: _features(t) for i, t in documents}
    corpus, wanted = sum((c for c, _ in counts.values()), Counter()), sum((_features(t)[0] for t in target), Counter())
    given, total = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * given / ((corpus[b] + 1) * total)))
    rows = {}
    for i, (c, n_words) in counts.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(n * gain(b) for b, n in c.items())
        rows[i] = [n_words, c.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][3], i))
    for place, i in enumerate(able[: len(able) * percent // 100], start=1):
        rows[i][4] = place
    return {(i, *r) for i, r in rows.items()}


@pytest.mark.parametrize("percent", [5, 60])
def test_equals_counting_feature_by_feature(spark, percent):
    documents = list(enumerate(TEXTS))
    frame = spark.createDataFrame([(i, t, 0, 0) for i, t in documents], "doc_id bigint, text string, rank int, planes int").repartition(5)
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, doc_id int")
    got = resample_towards(frame, target, percent).collect()
    assert len(got) == len(TEXTS) and {tuple(r) for r in got} == _expected(documents, TARGET, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample_towards(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    row = resample_towards(one, none).first()
    assert (row.n_words, row.n_features, row["rank"]) == (3, 6, None)
