"""Repeated-line removal against a direct walk over all lines."""

import hashlib
import os
import random

from sightline.llm.line_dedup import documents_without_repeated_lines, drop_repeated_lines

STRIP = " \t\n\x0b\x0c\r"


def expected(docs, min_chars=20, min_docs=3):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(STRIP))
    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def found(df):
    return {r.document.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in df.collect()}


def test_random_documents_equal_a_direct_walk(spark):
    rng = random.Random(3)
    pool = [f"  Shared line number {k} of the corpus{' ' * (k % 3)}" for k in range(12)] + ["short", "", "ÀÉ exactly twenty ch", " wide blank stays at the ends"]
    docs = [(k, "\n".join(rng.choice([str.upper, str.lower, str])(rng.choice(pool)) for _ in range(rng.randrange(9)))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join(["only here but in every line of it"] * 50))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for batches in (1, 4, 7):
        assert found(drop_repeated_lines(df, batches=batches)) == expected(docs)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).collect() == []
    line = "a line that is long enough to count"
    odd = spark.createDataFrame([(None, line, 1, "x"), (1, line, 2, "y"), (2, line, None, None), (2, line, None, None)], "doc_id long, text string, place int, key_a string")
    rows = drop_repeated_lines(odd).collect()
    assert sorted((r.document.doc_id or 0, r.kept_text, r.document.place) for r in rows if r.document.doc_id != 2) == [(0, "", 1), (1, "", 2)]
    assert [r.kept_text for r in rows if r.document.doc_id == 2] == [line, line]


def test_texts_that_share_an_id_lose_their_own_lines_only(spark):
    x, y = "a first line that many documents hold", "a second line that many documents hold"
    for shared in (None, 0):
        texts = [f"{x}\nonly here", f"only there\n{y}", f"{y}\n{x}\n\nlast", "short", x, x]
        docs = [(shared, t) for t in texts] + [(k, f"{x}\n{y}") for k in (1, 2, 3)]
        rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        assert sorted((r.document.text, r.kept_text, r.n_dropped) for r in rows if r.document.doc_id == shared) == sorted(
            zip(texts, ["only here", "only there", "\nlast", "short", "", ""], [1, 1, 2, 0, 1, 1], strict=True)
        )
    # texts under one id count once: two documents are too few
    docs = spark.createDataFrame([(None, x), (None, f"{x}\nmore"), (1, x)], "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(docs).collect())


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {k: (n, d, hashlib.sha256(t.encode()).hexdigest()) for k, (n, d, t) in expected(docs).items()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in documents_without_repeated_lines(spark, folder).collect()}
    assert got == want
