"""Fingerprints against a plain computation, groups against all pairs."""

import os
import random

import numpy as np
import pytest
import xxhash

from sightline.llm import simhash
from sightline.llm.simhash import fingerprint, fingerprint_links, near_duplicate_documents, near_duplicates
from sightline.operators.stars import component_roots


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    """The smallest member of each value's group, by comparing all pairs."""
    arr = np.array(values, np.uint64)
    root = list(range(len(arr)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(arr)):
        for j in np.flatnonzero(np.bitwise_count(arr[i] ^ arr[:i]) <= max_bits):
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    return [find(i) for i in range(len(arr))]


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "É é\xa0x y z \x1c q", "w " * 70000, "the cat sat on The mat \t\x0b\x0c\r and more"])
def test_fingerprint(text):
    assert fingerprint(text.encode(), 3) == np.array([plain_fingerprint(text)], np.uint64).view(np.int64)[0]


@pytest.mark.parametrize("max_bits, leaf_rows", [(3, 8000), (3, 50), (7, 8000), (0, 8000)])
def test_links_connect_exactly_the_near_pairs(spark, monkeypatch, max_bits, leaf_rows):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(60)]
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    values = list({flip(rng.choice(centres), rng.randrange(7)) for _ in range(1500)} | {rng.getrandbits(64) for _ in range(1500)})
    monkeypatch.setattr(simhash, "LEAF_AIM", 100)
    monkeypatch.setattr(simhash, "LEAF_ROWS", leaf_rows)
    rows = [(int(v), k) for k, v in enumerate(np.array(values, np.uint64).view(np.int64))]
    found = component_roots(fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), max_bits))
    roots = {r.node: r.root for r in found.collect()}
    assert [roots.get(k, k) for k in range(len(values))] == plain_groups(values, max_bits)


def test_odd_tables(spark):
    schema = "doc_id long, text string, fingerprint int"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    odd = [(5, None, 1), (3, "", 1), (9, " ", None), (None, "", 2), (7, "some words in a row here", 1), (7, "some words in a row here", 1), (None, "alone with other words", 3)]
    rows = near_duplicates(spark.createDataFrame(odd, schema)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows if r.component_id is not None) == [(-1, 3), (3, 3), (5, 3), (7, 7), (7, 7), (9, 3)]
    assert len(rows) == 7


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    values = [plain_fingerprint(t) for _, t in docs]
    groups = plain_groups(values, 3)
    want = {d: (f"{v:016x}", docs[g][0]) for (d, _), v, g in zip(docs, values, groups, strict=True)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_documents(spark, folder).collect()} == want
