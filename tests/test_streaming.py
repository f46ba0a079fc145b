"""Streams give the batch results, and survive restarts without repeating
or losing rows.  Pages, emails and passwords are made up for the tests."""

import os
from datetime import datetime, timedelta

import pytest
from conftest import write_table
from pages import kakaomap_page, snapshot

from sightline.plans import accounts as P
from sightline.plans import kakaomap as K
from sightline.sources import accounts as S
from sightline.streaming import accounts as SA
from sightline.streaming import reviews as SR

T0 = datetime(2026, 1, 1)


def _kakao_snapshots():
    reviews = [("4.0", f"2026.01.0{i % 9 + 1}.", f"맛집 {i}") for i in range(12)]
    rows = []
    sid = 0
    for place in ("10000001", "10000002"):
        for seq in range(1, 7):
            window = reviews[max(0, seq * 2 - 4) : seq * 2 + 1]
            sid += 1
            rows.append(snapshot(sid, "kakaomap", place, seq, kakaomap_page(window), loaded_minutes=1))
    return rows


def test_kakaomap_stream_equals_batch_and_restarts(spark, tmp_path):
    rows = _kakao_snapshots()
    batch_dir, stream_dir = tmp_path / "batch", tmp_path / "stream"
    os.makedirs(batch_dir)
    os.makedirs(stream_dir)
    write_table(spark, batch_dir, "page_snapshots", rows)
    want = {tuple(r) for r in K.dedup_first_seen_reviews(spark, str(batch_dir)).drop("n_sightings").collect()}
    work = str(tmp_path / "work")
    # first half, a copy of one capture, then a restart with the rest
    write_table(spark, stream_dir, "page_snapshots", rows[:5] + [rows[2]], "page_snapshots-1.parquet")
    SR.stream_kakaomap_reviews(spark, str(stream_dir), work)
    write_table(spark, stream_dir, "page_snapshots", rows[5:] + [rows[0]], "page_snapshots-2.parquet")
    got = SR.stream_kakaomap_reviews(spark, str(stream_dir), work).collect()
    cols = ["place_id", "date", "content", "rating", "snapshot_seq", "item_pos"]
    assert len(got) == len({(r.place_id, r.date, r.content) for r in got})
    assert {tuple(r[c] for c in cols) for r in got} == want


def test_progress_stream_counts(spark, tmp_path):
    rows = _kakao_snapshots()
    stream_dir = tmp_path / "stream"
    os.makedirs(stream_dir)
    write_table(spark, stream_dir, "page_snapshots", rows[:7], "page_snapshots-1.parquet")
    work = str(tmp_path / "work")
    SR.stream_collection_progress(spark, str(stream_dir), work)
    write_table(spark, stream_dir, "page_snapshots", rows[7:] + [rows[3]], "page_snapshots-2.parquet")
    got = {r.snapshot_id: r for r in SR.stream_collection_progress(spark, str(stream_dir), work).collect()}
    assert len(got) == len(rows)
    for place in ("10000001", "10000002"):
        mine = sorted((r for r in got.values() if r.place_id == place), key=lambda r: r.snapshot_seq)
        totals = [r.running_total for r in mine]
        assert totals == [sum(r.n_new for r in mine[: i + 1]) for i in range(len(mine))]
        assert totals[-1] == 12 if place == "10000001" else True


def _request_rows():
    rows = []
    emails = ["a@example.com", "b@example.com"]
    ops = [("register", "p1", None, "A"), ("login", "p1", None, None), ("update", None, "p2", None),
           ("login", "p1", None, None), ("delete", None, None, None), ("register", "p3", None, "B")]
    seq = 0
    for i, (op, pw, new_pw, name) in enumerate(ops * 2):
        seq += 1
        email = emails[i % 2]
        sent = T0 + timedelta(minutes=seq)
        late = timedelta(days=2) if seq in (3, 8) else timedelta(seconds=5)
        rows.append((seq, op, email, pw, new_pw, name, sent, sent + late))
    rows.append((99, "signin", "c@example.com", "x", None, None, T0, T0))
    return rows


def test_account_stream_follows_arrival_order(spark, tmp_path):
    rows = _request_rows()
    store = [(0, "users.json", '{"a@example.com": {"email": "a@example.com", "password": "p0", "username": "Z"}}', T0)]
    batch_dir, stream_dir = tmp_path / "batch", tmp_path / "stream"
    os.makedirs(batch_dir)
    os.makedirs(stream_dir)
    write_table(spark, batch_dir, "account_requests", rows)
    write_table(spark, batch_dir, "account_store", store)
    write_table(spark, stream_dir, "account_store", store)
    want = {r.seq: (r.code, r.message, r.username) for r in P.replay_log(spark, str(batch_dir), by_arrival=True)[0].collect()}
    by_arrival = sorted(rows, key=lambda r: (r[7], r[0]))
    work = str(tmp_path / "work")
    write_table(spark, stream_dir, "account_requests", by_arrival[:6], "account_requests-1.parquet")
    SA.stream_account_requests(spark, str(stream_dir), work)
    # fold the first batches' changes into a new base before the rest arrives
    SA.compact_account_state(spark, work)
    write_table(spark, stream_dir, "account_requests", by_arrival[6:] + by_arrival[:2], "account_requests-2.parquet")
    got = SA.stream_account_requests(spark, str(stream_dir), work).collect()
    assert len(got) == len(rows)
    assert {r.seq: (r.code, r.message, r.username) for r in got} == want
    table_after = {tuple(r) for r in P.replay_log(spark, str(batch_dir), by_arrival=True)[1].collect()}
    assert {tuple(r) for r in SA.current_account_table(spark, work).collect()} == table_after
    by_seq = {r.seq: r.code for r in P.replay_log(spark, str(batch_dir))[0].collect()}
    assert by_seq != {s: c for s, (c, _, _) in want.items()}  # the late rows change outcomes


def test_ingest_stream_and_login_bursts(spark, tmp_path):
    rows = []
    for i in range(25):
        sent = T0 + timedelta(minutes=1, seconds=20 * i)
        rows.append((i + 1, "login", "burst@Example.COM", "p", None, None, sent, sent + timedelta(hours=i % 3)))
    rows.append((100, "login", "bad email", "p", None, None, T0, T0))
    batch_dir, stream_dir = tmp_path / "batch", tmp_path / "stream"
    os.makedirs(batch_dir)
    os.makedirs(stream_dir)
    write_table(spark, batch_dir, "account_requests", rows)
    want = {tuple(r) for r in S.ingest_account_requests(spark, str(batch_dir)).collect()}
    write_table(spark, stream_dir, "account_requests", rows[:10], "account_requests-1.parquet")
    write_table(spark, stream_dir, "account_requests", rows[10:] + rows[:4], "account_requests-2.parquet")
    got = SA.stream_ingest_account_requests(spark, str(stream_dir), str(tmp_path / "ingest")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    bursts = SA.stream_login_burst_windows(spark, str(stream_dir), str(tmp_path / "bursts")).collect()
    # 25 logins every 20 seconds from 00:01: count them per ten-minute window
    expected = {}
    for r in rows[:25]:
        start = r[6].replace(minute=r[6].minute - r[6].minute % 10, second=0)
        expected[start] = expected.get(start, 0) + 1
    assert {(b.email, b.window_start.replace(tzinfo=None), b.n) for b in bursts} == {
        ("burst@example.com", w, n) for w, n in expected.items() if n >= 20
    }


@pytest.mark.parametrize("stream, written, table", [
    (SA.stream_account_requests, "outcomes", "account_requests"),
    (SA.stream_ingest_account_requests, "clean", "account_requests"),
    (SA.stream_login_burst_windows, "window_counts", "account_requests"),
    (SR.stream_kakaomap_reviews, "reviews", "page_snapshots"),
    (SR.stream_collection_progress, "progress", "page_snapshots"),
])
def test_small_files_share_a_micro_batch(spark, tmp_path, stream, written, table):
    rows = _request_rows() if table == "account_requests" else _kakao_snapshots()
    write_table(spark, tmp_path, "account_store", [(0, "users.json", "{}", T0)])
    for k in range(3):
        write_table(spark, tmp_path, table, rows[k::3], f"{table}-{k}.parquet")
    stream(spark, str(tmp_path), str(tmp_path / "work"))
    assert len(list((tmp_path / "work" / written).glob("batch_id=*"))) == 1


def test_login_windows_add_up_over_restarts(spark, tmp_path):
    rows = [(i, "login", "a@example.com", "p", None, None, T0 + timedelta(seconds=i), T0) for i in range(24)]
    for k in range(2):
        write_table(spark, tmp_path, "account_requests", rows[12 * k : 12 * k + 12], f"account_requests-{k}.parquet")
        bursts = SA.stream_login_burst_windows(spark, str(tmp_path), str(tmp_path / "work")).collect()
        assert [b.n for b in bursts] == [24] * k
