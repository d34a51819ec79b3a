import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import source_divergence
from strata.llm.source_divergence import CountTree, audit_sources, differences


def _expected(rows, min_documents, top_terms):
    rows = [tuple(x or "" for x in r) for r in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    kept = {lang: {t for t, n in docs[lang].items() if n >= min_documents} for lang, _, _ in rows}

    def shares(lang, counter):
        total, terms = sum(counter[t] for t in kept[lang]), len(kept[lang])
        return {t: 1 + 1_000_000_000 * (counter[t] + 5) // (total + 5 * terms) for t in kept[lang]}

    p = {g: shares(g[0], c) for g, c in counts.items()}
    q = {lang: shares(lang, sum((c for g, c in counts.items() if g[0] == lang), Counter())) for lang in kept}
    out = set()
    for lang, source in counts:
        own = p[lang, source]
        parts = {
            "pair": [(sum(abs(own[t] - v) for t, v in p[lang, s].items()), s) for l, s in counts if l == lang and s != source],
            "term": [(own[t] - q[lang][t], t) for t in own if counts[lang, source][t] and own[t] > q[lang][t]],
        }
        for part, items in parts.items():
            items = sorted(items, key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(items, 1) if part == "pair" or i <= top_terms}
    return out


def _documents():
    """Made-up texts: sources with words of their own, null and empty columns,
    a language without common words, a source without any."""
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Éa", "éa", "ÀB", "𝄞x"]
    rows = []
    for i in range(900):
        source = rng.choice(["a", "b", "b", "b", "long tail", None, "", *map(str, range(20))])
        start = sum(map(ord, source or "")) % 200
        rows.append((rng.choice(["en", "en", "de", None]), source, " ".join(rng.choices(words[start : start + 90] + words[-4:], k=rng.randrange(1, 40))) + "."))
    return rows + [("en", "empty", None), ("en", "no words", "12 34 !?"), ("xx", "one", "rare words"), ("xx", "two", ""), ("yy", "alone", "x")]


@pytest.mark.parametrize("blocks", [(1024, 128), (16, 4)])
def test_equals_comparing_every_term(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", blocks[0])
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", blocks[1])
    rows = _documents()
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, term int").repartition(6)
    got = audit_sources(frame, min_documents=10, top_terms=7).collect()
    expected = _expected(rows, 10, 7)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_trees_equal_whole_matrices():
    rng = np.random.default_rng(1)
    for n_sources, n_terms, filled in [(1, 1, 1.0), (3, 70, 0.02), (40, 33, 0.2), (9, 200, 0.0)]:
        absent = rng.integers(1, 50, (2, n_sources))
        whole = np.repeat(absent[:, :, None], n_terms, axis=2)
        trees = []
        for side in range(2):
            rows, terms = np.nonzero(rng.random((n_sources, n_terms)) < filled)
            shares = rng.integers(1, 1000, len(rows))
            whole[side][rows, terms] = shares
            trees.append(CountTree(rows, terms, shares, absent[side], n_terms))
        expected = np.abs(whole[0][:, None, :] - whole[1][None, :, :]).sum(axis=2)
        assert (differences(*trees)[:n_sources, :n_sources] == expected).all()


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
