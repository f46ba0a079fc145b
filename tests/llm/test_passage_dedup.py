"""Repeated passages against a dictionary of all strings, and suffix arrays
against sorted suffixes."""

import hashlib
import os
import random

import numpy as np
import pytest

from sightline.llm import passage_dedup
from sightline.llm.passage_dedup import documents_without_repeated_passages, drop_repeated_passages
from sightline.llm.suffix_array import repeats_one_before, suffix_array


def expected(docs, length):
    first, out = {}, {}
    for doc_id, text in sorted(docs):
        data = text.encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], doc_id)
    for doc_id, text in docs:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < doc_id:
                gone[k : k + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc_id] = (len(data), sum(gone), len([r for r in bytes(gone).split(b"\x00") if r]), kept)
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def corpus(rng, n):
    signs = "abcdefgh é"
    text = lambda k: "".join(rng.choices(signs, k=k))
    passages = [text(rng.randrange(20, 300)) for _ in range(15)] + ["xy" * 100, "=" * 150]
    docs = [(k, "".join(rng.choice(passages) if rng.random() < 0.6 else text(rng.randrange(60)) for _ in range(rng.randrange(6)))) for k in range(n)]
    whole = docs[3][1] + text(100)
    return docs + [(n + k, whole) for k in range(20)] + [(n + 30, ""), (n + 31, passages[0] * 40)]


@pytest.mark.parametrize("limits", [{}, {"STRETCH_BYTES": 700, "GATHERED_BLOCKS": 50, "GROUP_BYTES": 9000, "SHARD_BYTES": 4000}, {"HOT_BLOCKS": 3, "GROUP_BYTES": 9000}])
def test_random_documents(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(passage_dedup, name, value)
    docs = corpus(random.Random(len(limits)), 150)
    assert found(drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"))) == expected(docs, 50)


def test_odd_tables(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = "a text that is long enough to hold a string of fifty bytes"
    odd = [(None, text, 1), (None, text * 2, 1), (4, text, None), (4, text, None), (2, None, 3), (9, text, 3)]
    rows = drop_repeated_passages(spark.createDataFrame(odd, "doc_id long, text string, kept int")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (0, 0), (2, 0), (4, 0), (4, 0), (9, len(text))]


def test_suffix_arrays():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choices(rng.choice([b"ab", b"abc", b"\x00\x01\xff", b"a", bytes(range(256))]), k=rng.randrange(1, 60)))
        array = np.frombuffer(text, np.uint8)
        assert suffix_array(array, 10**6).tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        length = rng.randrange(1, len(text) + 1)
        strings = [text[k : k + length] for k in range(len(text) - length + 1)]
        assert len(strings) - repeats_one_before(array, suffix_array(array, length), length).sum() == len(set(strings))


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {k: (*v[:3], hashlib.sha256(v[3]).hexdigest()) for k, v in expected(docs, 50).items()}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeated_passages(spark, folder).collect()} == want
