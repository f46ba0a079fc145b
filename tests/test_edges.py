"""Inputs that are rare in the tables but must not break a rule: odd markup,
long chains, tables stored as folders, unusual numbers and broken text.
All pages, accounts and reviews here are made up for the test."""

import os
from datetime import datetime

import pytest

from sightline.functions.html import parse
from sightline.functions.text import python_float_repr
from sightline.sources import accounts as S
from sightline.streaming import accounts as SA
from tests.conftest import write_table

T0 = datetime(2026, 1, 5)
ITEMS = "<ul><li>one</li><li>two</li></ul>"


def items(html):
    return ["".join(c for c in e.children if isinstance(c, str)) for e in parse(html).iter_elements() if e.tag == "li"]


@pytest.mark.parametrize("before", ["<!-- <script> -->", "<p title='<script>'>x</p>", "<a href=it's>x</a>", "<script>var a = '<li>no</li>';</script>", "<STYLE>li > a {}</Style >"])
def test_items_after_odd_markup_are_read(before):
    assert items(before + ITEMS) == ["one", "two"]


@pytest.mark.parametrize("cut", ["<p class='" + "x " * 5000, "<p title='a > b", "<li data-x=" + "'a' b=" * 4000, "</ul", "<!-- li", "<p title=\"a > b\" c"])
def test_a_cut_tag_leaves_no_text(cut):
    assert items(f"<ul><li>one</li><li>two{cut}") == ["one", "two"]


def test_numbers_are_written_as_plain_decimals(spark):
    values = [1e7, 12345678.9, 5e-4, 1e-4, 1e15, 9e-5, 1e16, 4.5, 0.0, -2e8, 0.00012345678901234567]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(python_float_repr(df.v)).collect()] == [repr(v) for v in values]


def test_half_a_surrogate_pair_rejects_one_record_only(spark):
    good = '"b@x.com": {"email": "b@x.com", "password": "p", "username": "B"}'
    body = '{"a@x.com": {"email": "a@x.com", "password": "\\ud800", "username": "A"}, ' + good + "}"
    store = spark.createDataFrame([(1, "users.json", body, T0)], "shard_id long, store_path string, body string, saved_at timestamp")
    records = {r.key: r for r in S.judge_store_records(S.parse_store_files(store)).collect()}
    assert records["b@x.com"].password == "p" and records["a@x.com"].password is None


def test_streams_read_tables_that_are_folders(spark, tmp_path):
    rows = [(k, "login", f"user{k}@example.com", "p", None, None, T0, T0) for k in range(6)]
    os.makedirs(tmp_path / "account_requests.parquet")
    for part in range(3):
        write_table(spark, tmp_path / "account_requests.parquet", "account_requests", rows[part::3], f"part-{part}.parquet")
    assert SA.stream_ingest_account_requests(spark, str(tmp_path)).count() == 6
