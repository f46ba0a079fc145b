"""The audit equals applying the filters one after another."""

import re
from itertools import permutations

from sightline.llm.filter_audit import COUNTS, audit_filters

#: Made up for the test: long and short, repetitive, shouting and code-like texts.
PLAIN = " ".join(f"w{k}" for k in range(100))
TEXTS = [PLAIN, PLAIN + " $", PLAIN.upper() + "\n", "Few words", "few few few few few few", "A # A # A", "", None, " \t\x0b\x1c ", "é" * 9 + "A", "é" * 8 + "AA", " ".join(["same"] * 200), "x " * 99 + "%"]


def failing(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text))]
    return {f for f, fails in zip("ABCD", tests, strict=True) if fails}


def expected(docs, labels):
    found = []
    for doc_id, text, lang in docs:
        fails = failing(text or "")
        if any((t or "") == (text or "") and i is not None and (doc_id is None or i < doc_id) for i, t, _ in docs):
            fails.add("E")
        quality, toxic = labels.get(doc_id, (0, 0))
        found.append((lang or "", fails, quality == 1, toxic == 1))
    rows = {}
    for part in {f[0] for f in found}:
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine = [f for f in found if f[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                fails = [f for f in mine if name in f[1]]
                share[name] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(f[1] == {name} for f in fails), sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(share[order[step - 1]])
    return rows


def test_equals_one_filter_after_another(spark):
    docs = [(k, text, lang) for k, (text, lang) in enumerate((t, g) for g in ("en", None, "", "de") for t in TEXTS)]
    docs += [(None, PLAIN, "en"), (None, "only without an id", "en"), (None, "only without an id", "en"), (3, "Few words", "en"), (500, "twice", "fr"), (500, "twice", "fr")]
    labels = {k: (k % 2, k % 3 % 2) for k in range(0, 52, 2)} | {1: (None, 1)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (4, 0, 0)], "doc_id long, quality int, toxic int")
    rows = audit_filters(table, marks).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in rows} == expected(docs, labels)
    assert len(rows) == 4 * 120 * 5


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
