"""Physical plans: predicates and column pruning reach the Parquet scan,
sequential walks never run as one unpartitioned window, and top lists keep
partial limits before their shuffle."""

import re

from pages import kakaomap_page, snapshot

from sightline.operators import collection, sites
from sightline.plans import accounts as P
from sightline.plans import kakaomap as K
from sightline.plans import reports, reviews
from sightline.sources import snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str):
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def _small_tables(tables):
    rows = [snapshot(i, "kakaomap", f"1000000{i % 3}", i, kakaomap_page([("4.0", "2026.01.01.", f"리뷰 {i}")]))
            for i in range(1, 13)]
    return tables(page_snapshots=rows)


def test_page_filters_reach_the_scan(spark, tables):
    d = _small_tables(tables)
    scans = _scans(_plan(sites.captures(spark, d, ["kakaomap"])))
    assert len(scans) == 1
    assert "EqualTo(source,kakaomap)" in scans[0] and "IsNotNull(html)" in scans[0]


def test_pages_are_not_shuffled(spark, tables):
    d = _small_tables(tables)
    for source in sites.REVIEW_SOURCES_ORDER:
        plan = _plan(sites.site_items(sites.captures(spark, d, [source]), source))
        assert "html" in plan and "Exchange" not in plan.split("MapInArrow")[-1]


def test_ingest_leaves_pages_in_place(spark, tables):
    rows = [snapshot(i, "kakaomap", "10000001", i, f"<p>{i}</p>") for i in (1, 2, 2, 3)]
    clean = snapshots.ingest_page_snapshots(spark, tables(page_snapshots=rows))
    assert "hashpartitioning" not in _plan(clean)
    assert sorted(r.html for r in clean.collect()) == ["<p>1</p>", "<p>2</p>", "<p>3</p>"]


def test_kept_reviews_are_not_shuffled_again(spark, tables):
    d = _small_tables(tables)
    assert "hashpartitioning" not in _plan(K.collect_kakaomap_reviews(spark, d))


def test_reports_without_pages_do_not_read_html(spark, tables):
    d = _small_tables(tables)
    for df in (reports.capture_arrival_delays(spark, d),):
        for scan in _scans(_plan(df)):
            assert "html" not in scan.split("ReadSchema:")[1]


def _unpartitioned_windows(plan: str):
    # Window [exprs], [partition keys], [order keys]: an empty key list means
    # every row of the input goes through one task
    return [line for line in plan.split("\n") if re.search(r"\bWindow \[.*\], \[\], \[", line)]


def test_walks_and_replay_use_partitioned_windows(spark, tables):
    d = _small_tables(tables)
    for df in (K.collection_progress(spark, d), K.collect_kakaomap_reviews(spark, d)):
        assert _unpartitioned_windows(_plan(df)) == []


def test_replay_windows_are_partitioned(spark, tables):
    from datetime import datetime

    t = datetime(2026, 1, 1)
    # made-up accounts and requests for the test
    store = [(0, "users.json", '{"a@x.com": {"email": "a@x.com", "password": "p", "username": "A"}}', t)]
    requests = [(i, "login", "a@x.com", "p", None, None, t, t) for i in range(1, 20)]
    d = tables(account_store=store, account_requests=requests)
    outcomes, table = P.replay_log(spark, d)
    assert _unpartitioned_windows(_plan(outcomes)) == []
    assert outcomes.where("code = 200").count() == 19


def test_top_list_limits_before_shuffle(spark, tables):
    d = _small_tables(tables)
    plan = _plan(reports.top_rated_places(spark, d))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sightings_are_put_together_without_sorting_their_texts(spark):
    items = spark.createDataFrame([("p", 1, 0, "5.0", "d", "x")], "place_id string, snapshot_seq long, item_pos int, rating string, date string, content string")
    before_any_shuffle = _plan(collection.first_sightings(items)).split("Exchange")[-1]
    assert "HashAggregate" in before_any_shuffle and "Sort" not in before_any_shuffle


def test_pages_are_read_once_for_all_sources(spark, tables, monkeypatch):
    d = _small_tables(tables)
    read = []
    captures = sites.captures
    monkeypatch.setattr(sites, "captures", lambda spark, d, sources, *more: read.append(list(sources)) or captures(spark, d, sources, *more))
    assert {r.source for r in reviews.collect_all_reviews(spark, d).collect()} <= set(sites.REVIEW_SOURCES_ORDER)
    assert read == [list(sites.REVIEW_SOURCES_ORDER)]
