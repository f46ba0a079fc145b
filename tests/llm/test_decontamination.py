"""Benchmark text in documents against a direct comparison of word lists."""

import os
import random
import re

from sightline.llm.decontamination import contaminated_documents, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")


def expected(text, items, width=10):
    words = [m for m in WORD.finditer(lower(text))]
    plain, hit, found = [m[0] for m in words], set(), set()
    at = {}
    for k, w in enumerate(plain):
        at.setdefault(w, []).append(k)
    for item_id, item in items:
        own = WORD.findall(lower(item))
        for k in range(max(1, len(own) - width + 1) if own else 0):
            window = own[k : k + width]
            for p in at.get(window[0], []):
                if plain[p : p + len(window)] == window:
                    hit |= set(range(p, p + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def test_random_texts_in_one_and_many_blocks(spark):
    rng = random.Random(5)
    words = ["ab", "abab", "É", "x1", "b", "a", "日本"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", " \x7f"]) for _ in range(n))
    items = [(k, text(rng.choice([2, 3, 4, 7]))) for k in range(12)] + [(50, None), (51, "..."), (52, "AB")]
    docs = [(k, text(rng.randrange(40))) for k in range(80)] + [(90, None), (91, ""), (92, "…")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    corpus = spark.createDataFrame(docs, "doc_id long, text string")
    want = {d: expected(t, items, 3) for d, t in docs}
    for block_bytes in (10**6, 60):
        rows = find_benchmark_text(corpus, benchmark, 3, block_bytes).collect()
        assert {r.document.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want


def test_places_in_the_text(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote the long letter?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "É😀 said: WHO wrote, the long  letter! Who wrote", 3)], "doc_id long, text string, items int")
    (row,) = find_benchmark_text(docs, benchmark, keep_text=True).collect()
    (span,) = row.spans
    assert row.document.text[span.start : span.end] == "WHO wrote, the long  letter" and row.document["items"] == 3


def test_items_without_an_id(spark):
    benchmark = spark.createDataFrame([(None, "one two"), (7, "two three")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero one two"), (2, "one two three")], "doc_id long, text string")
    assert {r.document.doc_id: (r.n_hit, r["items"]) for r in find_benchmark_text(docs, benchmark).collect()} == {1: (2, []), 2: (3, [7])}


def test_odd_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a b", 2), (2, "a b", 2)], "doc_id long, text string, n_words int")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_text(docs, none).collect()] == [(2, 0)] * 3
    assert find_benchmark_text(docs.limit(0), none).collect() == []


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    hits = 0
    for r in contaminated_documents(spark, folder).collect():
        n_words, n_hit, found = expected(texts.pop(r.doc_id), items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0)
        hits += n_hit > 0
    assert hits and not texts
