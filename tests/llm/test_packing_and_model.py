import math
import os
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm.ngram_model import _stored, fit_bigram_model, score_texts
from strata.llm.packing import pack_documents

# Made-up texts: runs of white space, special-token text, accents, empty and null.
TEXTS = ["a b  c\n\n d", "<|endoftext|> x", "", None, "É là bas  ", " lead", "tab\t tab", "word " * 300, "it's 12,345 don't"]


def _documents(spark):
    rows = [(i, t, ["s", None, "t"][i % 3], 0) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, window int")


@pytest.mark.parametrize("shares", [None, {"s": 0.5, "t": 0.25, None: 0.25}])
def test_packing_is_an_exact_round_trip(spark, shares):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    docs = _documents(spark)
    pieces = pack_documents(docs, folder, shares, sequence_tokens=64, window_sequences=4).collect()
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        own, at = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start), 0
        for p in own:
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length])
            at += p.length
        assert at == len(ids)
    places = sorted((64 * p.sequence_id + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(p.offset + p.length <= 64 for p in pieces)


@pytest.mark.parametrize("shares", [None, {"large": 1.0, "small": 1e-7}, {"large": 1e-7, "small": 1.0}])
def test_a_source_may_hold_almost_nothing(spark, shares):
    """One source has less than a token for each window."""
    rows = [(0, "", "small"), (1, "word " * 400_000, "large"), (2, "word", "large")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = pack_documents(docs, os.environ["TOKENIZER_DIR"], shares, sequence_tokens=64, window_sequences=4).collect()
    places = sorted((64 * p.sequence_id + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(0 < p.length <= 64 for p in pieces)
    for doc in range(3):
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert own[0][0] == 0 and sum(n for _, n, _ in own) == own[0][2]
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(own, own[1:]))


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_model_equals_counting_by_hand(spark):
    docs = _documents(spark)
    model = fit_bigram_model(docs.where("doc_id % 5 != 1"))
    words, pairs = Counter(), Counter()
    for doc in docs.where("doc_id % 5 != 1").collect():
        tokens = _tokens(doc.text)
        words.update(tokens)
        pairs.update(zip([0, *tokens], tokens))
    total, kinds = sum(words.values()), len(words)
    for r in score_texts(docs, model).collect():
        tokens = _tokens(TEXTS[r.doc_id % len(TEXTS)])
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(words[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(0, "a b a c a b"), (1, "b a c d"), (2, "a b")], "doc_id bigint, text string")
    model = fit_bigram_model(docs)
    # one-word texts: P(w | start) * P(end | w); the unseen word stands for all others
    from strata.llm.ngram_model import _tokens as hashed

    words = ["a", "b", "c", "d", "", "unseen"]
    first = [10 ** model.log_probabilities(*hashed(pa.array([w])))[0] for w in words]
    assert sum(first) == pytest.approx(1)


def test_a_lost_model_file_is_an_error(spark):
    docs = _documents(spark)
    model = fit_bigram_model(docs)
    # no file of this folder exists, as if it weren't shared
    with pytest.raises(Exception, match="No such file"):
        score_texts(docs, replace(model, folder=model.folder + "-lost")).collect()


def test_totals_beyond_32_bits(tmp_path):
    # made-up counts: one word is followed by another eight billion times
    pair = np.array([5 << 32 | 7], np.uint64).tobytes()
    row = {"kind": "pairs", "shard": 0, "keys": pair, "counts": np.array([2**32 - 1], np.uint32).tobytes()}
    list(_stored([pa.RecordBatch.from_pylist([row, row])], str(tmp_path), 0))
    assert np.load(tmp_path / "history-0-total.npy").tolist() == [2 * (2**32 - 1)]
