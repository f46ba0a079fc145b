"""Personal data against plain searches with the stated patterns.

All addresses, numbers and accounts here are made up for the test."""

import os
import re

import pytest

from sightline.llm.personal_data import documents_personal_data, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


TEXTS = [
    None, "", "nothing here", "write to ann.lee+x@mail.example.org, or bob@x.y@z.w and a@b.c_d@e.f.",
    "hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8 and 001.02.3.255", "é😀 card 4111 1111 1111 1111 then 4111-1111-1111-1112, 41111111111111111",
    "4111 1111 1111 1111 5 and 12  4111111111111111", "call +1 (555) 010-9999 or +12, +44 20 7946 0958.", "+" * 50 + "1234567890" * 40,
    "1.1.1.1" * 3 + " 4111111111111111-4111111111111111", "a" * 20000 + " " + "7" * 20000, "@@ a@ @b.c a@b a@b. a@-.-",
    "\n".join(f"user{k}@host{k}.example" for k in range(3000)),
]


def test_base_kinds_equal_plain_searches(spark):
    rows = find_personal_data(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in PATTERNS] for r in rows}
    assert got == {k: expected(t) for k, t in enumerate(TEXTS)}


@pytest.mark.parametrize("text, kinds", [
    ("account GB82 WEST 1234 5698 7654 32 today", ["iban"]), ("account GB83 WEST 1234 5698 7654 32 today", []),
    ("card 378282246310005", ["short_card"]), ("part 378282246310005", []),
])
def test_added_kinds_need_checksum_and_context(spark, text, kinds):
    (row,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [s.kind for s in row.spans] == kinds


def test_odd_tables(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    odd = spark.createDataFrame([(1, "a@b.c", "z"), (1, "a@b.c", "z"), (None, None, None)], "doc_id long, text string, kind string")
    assert sorted((r.doc_id or 0, len(r.spans)) for r in find_personal_data(odd).collect()) == [(0, 0), (1, 1), (1, 1)]


def test_whole_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in documents_personal_data(spark, folder).collect():
        want = expected(texts.pop(r.doc_id))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for n, *_ in want) for k in PATTERNS]
        assert [s for s in r.spans.split(",") if s.split(":")[0] in PATTERNS] == [f"{k}:{a}:{b}" for k, a, b in want]
    assert not texts


def test_very_long_address(spark):
    """Made up for the test: an address of 50,000 parts is one span."""
    text = "write to a@b" + ".c" * 50_000 + " now"
    (row,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("email", 9, len(text) - 4)]
