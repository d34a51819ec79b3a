import random
import re
from collections import Counter

from strata.llm.quality_classifier import keep_good_documents, quality_scores
from strata.llm.quality_rules import quality_verdicts


def _documents(spark, n=400):
    """Made-up documents: every fourth is full of symbols."""
    rng = random.Random(3)
    rows = []
    for d in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(80)]
        rows.append((d, " ".join(w + "###" if d % 4 == 0 else w for w in words), "en", "other"))
    rows += [(n, None, None, None), (n + 1, "", "en", ""), (n + 2, "a b c a b c a b\n\nx\nx\n \n", "en", "x"), (n + 3, "a b c " * 60, "de", "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")


def _labels(spark, n=400):
    return spark.createDataFrame([(d, int(d % 4 > 0)) for d in range(n)] + [(5, None)], "doc_id bigint, quality int")


def test_rule_counts_equal_brute_force(spark):
    docs = _documents(spark)
    rows = {r.doc_id: r for r in quality_verdicts(docs, _labels(spark)).collect()}
    for doc in docs.collect():
        words, text = re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""), doc.text or ""
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        r = rows[doc.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    assert all(rows[d].kept for d in range(400) if d % 4)


def test_three_hundred_labels_are_enough_for_cutoffs(spark):
    rows = {r.doc_id: r.kept for r in quality_verdicts(_documents(spark), _labels(spark)).collect()}
    assert [rows[d] for d in range(400)] == [d % 4 > 0 for d in range(400)]


def test_cutoffs_without_labels_reject_nothing(spark):
    rows = quality_verdicts(_documents(spark), _labels(spark).where("false")).collect()
    assert all(r.kept != r.base_failed for r in rows)


def test_scores_tell_held_out_documents_apart(spark):
    docs, labels = _documents(spark), _labels(spark)
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels.where("doc_id % 5 > 0")).collect()}
    held = [d for d in range(400) if d % 5 == 0]
    assert len(scores) == 404 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[d] >= 0.3) == (d % 4 > 0) for d in held) >= 0.95 * len(held)
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and 290 <= kept.count() <= 304


def test_scores_without_labels(spark):
    assert {r.score for r in quality_scores(_documents(spark, 8), _labels(spark).where("false")).collect()} == {0.5}


def test_what_the_base_rules_reject_counts_for_no_cutoff(spark):
    """Thirty short texts full of symbols are labelled good: they fail anyway."""
    short = spark.createDataFrame([(d, "a### " * 20, "en", "") for d in range(1000, 1030)], "doc_id bigint, text string, lang string, score string")
    labels = _labels(spark).unionByName(spark.createDataFrame([(d, 1) for d in range(1000, 1030)], "doc_id bigint, quality int"))
    rows = {r.doc_id: r for r in quality_verdicts(_documents(spark).unionByName(short), labels).collect()}
    assert all(rows[d].kept == (d % 4 > 0) for d in range(400))
    assert all(rows[d].base_failed for d in range(1000, 1030))
