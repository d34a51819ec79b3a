import re

import pytest

from strata.llm import near_dedup

# Made-up documents for the test: copies, near copies in a chain, a text shorter
# than a shingle, empty and null texts, and another column named like a result.
BASE = [f"w{i}" for i in range(60)]


def _edited(*places):
    return " ".join("x" + w if i in places else w for i, w in enumerate(BASE))


TEXTS = {
    9: _edited(), 3: _edited(0), 5: _edited(0, 59), 7: _edited(0, 59, 20), 8: _edited().upper(), 11: "two words", 12: "Two  words",
    13: "", 14: None, 15: " \n", 16: " ".join(f"u{i}" for i in range(50)), 17: _edited(10, 25, 40, 55),
}


def _groups(texts, size, percent):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for d, t in texts.items()}
    sets = {d: {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for d, w in words.items()}
    group = {d: d for d in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in texts}


@pytest.mark.parametrize("block", [2, 2048])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    docs = spark.createDataFrame([(d, t, "other") for d, t in TEXTS.items()], "doc_id bigint, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 4, 80).collect()}
    assert found == _groups(TEXTS, 4, 80)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
