import random

import pyarrow as pa

from strata.llm.substring_dedup import _compared, _sampled, remove_repeated_strings


def _expected(texts, length):
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        strings = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(length)}
        seen.update(strings)
        out[doc] = (len(data), bytes(x for i, x in enumerate(data) if i not in gone))
    return out


def test_removal_equals_brute_force(spark):
    # Made-up texts: shared passages of 49 to 200 bytes between random ones,
    # copies, one long run of a single letter, empty and null texts.
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(n) for n in (43, 45, 60, 120, 200)]
    texts = {d: noise(rng.randrange(80)) + rng.choice(passages) + noise(rng.randrange(80)) for d in range(60)}
    texts |= {60: texts[3], 61: "a" * 300, 62: "a" * 120, 63: "", 64: None, 65: noise(49), -1: texts[7][5:]}
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id bigint, text string, kept int")
    found = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in remove_repeated_strings(docs, 50).collect()}
    assert found == _expected(texts, 50)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_bytes_are_compared_only_where_documents_share_enough(spark):
    # Made-up texts: one passage of 26 bytes in all of them can't make a string
    # of 50 bytes that two share; one of 50 bytes in two of them can.
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    short, long = noise(26), noise(50)
    texts = {d: noise(60) + short + noise(60) for d in range(200)} | {d: noise(60) + long + noise(60) for d in (200, 201)}
    columns = [pa.array(list(texts), pa.int64()), pa.array(list(texts.values()))]
    batch = pa.RecordBatch.from_arrays(columns, names=["doc_id", "text"])
    edges = [d for rows in _compared(_sampled([batch], 50, 0), 50) for d, e in zip(*map(pa.Array.to_pylist, (rows["doc_id"], rows["edge"]))) if e]
    assert set(edges) == {200, 201}
