"""Whole-table checks on the sf0.01 tables: the collection walk and the
request-log replay against small sequential models fed with the same
extracted rows."""

import os
from collections import defaultdict

from sightline.operators.sites import kakaomap_items
from sightline.plans import accounts as P
from sightline.plans import kakaomap as K
from sightline.sources import accounts as S


def test_kakaomap_collection_matches_sequential_walk(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    captures = defaultdict(dict)
    for r in kakaomap_items(spark, folder, with_empty_pages=True).collect():
        items = captures[r.place_id].setdefault(r.snapshot_seq, [])
        if r.item_pos is not None:
            items.append(r)
    expected, reasons = set(), {}
    for place, by_seq in captures.items():
        seen, held, stall, reason, stop, walked = set(), 0, 0, "exhausted", None, 0
        for seq in sorted(by_seq):
            if held >= 500:
                reason = "target"
                break
            walked, stop, new = walked + 1, seq, 0
            for r in sorted(by_seq[seq], key=lambda r: r.item_pos):
                if r.content and (r.date, r.content) not in seen:
                    seen.add((r.date, r.content))
                    expected.add((place, seq, r.item_pos, r.rating, r.date, r.content))
                    new += 1
                    held += 1
            stall = stall + 1 if new == 0 else 0
            if stall >= 8:
                reason = "stall"
                break
        reasons[place] = (reason, stop, walked)
    got = {(r.place_id, r.snapshot_seq, r.item_pos, r.rating, r.date, r.content)
           for r in K.collect_kakaomap_reviews(spark, folder).collect()}
    assert got == expected
    stops = {r.place_id: (r.reason, r.stop_seq, r.n_captures) for r in K.collection_stop_reasons(spark, folder).collect()}
    assert stops == reasons


def test_replay_matches_sequential_service(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    state = {r.email: (r.password, r.username) for r in S.load_account_store(spark, folder).collect()}
    expected = {}
    for r in sorted(S.checked_requests(spark, folder).collect(), key=lambda r: r.seq):
        if not r.valid:
            expected[r.seq] = (422, r.reason, None)
            continue
        cur = state.get(r.email)
        if r.op == "login":
            if cur is None:
                expected[r.seq] = (400, "User not Found.", None)
            elif cur[0] != r.password:
                expected[r.seq] = (400, "Invalid ID/PW", None)
            else:
                expected[r.seq] = (200, "Login Success.", cur[1])
        elif r.op == "register":
            if cur is None:
                state[r.email] = (r.password, r.username)
                expected[r.seq] = (201, "User registration success.", r.username)
            else:
                expected[r.seq] = (400, "User already Exists.", None)
        elif r.op == "update":
            if cur is None:
                expected[r.seq] = (404, "User not Found.", None)
            else:
                state[r.email] = (r.new_password, cur[1])
                expected[r.seq] = (200, "User password update success.", cur[1])
        else:
            if cur is None:
                expected[r.seq] = (404, "User not Found.", None)
            else:
                del state[r.email]
                expected[r.seq] = (200, "User Deletion Success.", cur[1])
    outcomes, table = P.replay_log(spark, folder)
    assert {r.seq: (r.code, r.message, r.username) for r in outcomes.collect()} == expected
    assert {r.email: (r.password, r.username) for r in table.collect()} == state


def _collected(spark, folder):
    from sightline.plans import reviews as R

    return R.collect_all_reviews(spark, folder).collect()


def _py_rating(text):
    import math

    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def test_review_reports_match_direct_counts(spark, data_dir):
    import datetime as dt
    import math
    import re

    from sightline.plans import reports

    folder = os.path.join(data_dir, "sf0.01")
    rows = _collected(spark, folder)

    summary = defaultdict(list)
    for r in rows:
        summary[(r.source, r.place_id)].append(_py_rating(r.rating))
    got = {(r.source, r.place_id): r for r in reports.place_rating_summary(spark, folder).collect()}
    assert set(got) == set(summary)
    for key, values in summary.items():
        rated = [v for v in values if v is not None]
        g = got[key]
        assert (g.n_reviews, g.n_rated) == (len(values), len(rated))
        if rated:
            assert math.isclose(g.avg_rating, sum(rated) / len(rated)) and g.min_rating == min(rated)

    def month(text):
        text = text.strip()
        m = re.match(r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})\.", text) or re.match(
            r"([0-9]{4})년 ([0-9]{1,2})월 ([0-9]{1,2})일", text
        )
        if not m:
            return None
        try:
            dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None
        return f"{int(m.group(1)):04d}-{int(m.group(2)):02d}"

    per_month = defaultdict(int)
    for r in rows:
        per_month[(r.source, month(r.date or ""))] += 1
    assert {(r.source, r.month): r.n for r in reports.reviews_per_month(spark, folder).collect()} == dict(per_month)

    quantiles = {r.source: r for r in reports.approx_rating_quantiles(spark, folder).collect()}
    for source in {r.source for r in rows}:
        values = sorted(v for v in (_py_rating(r.rating) for r in rows if r.source == source) if v is not None)
        n = len(values)
        assert quantiles[source].n_rated == n
        for q, got_value in ((0.5, quantiles[source].p50), (0.9, quantiles[source].p90)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert any(abs(rank - want_rank) <= 0.01 * n for rank in ranks)


def test_request_sketches_within_bounds(spark, data_dir):
    from sightline.plans import reports

    folder = os.path.join(data_dir, "sf0.01")
    valid = S.valid_requests(spark, folder).collect()
    per_day, per_email = defaultdict(set), defaultdict(int)
    for r in valid:
        per_day[r.sent_at.date()].add(r.email)
        per_email[r.email] += 1
    days = {r.day: r for r in reports.approx_daily_active_emails(spark, folder).collect()}
    assert set(days) == set(per_day)
    close = sum(1 for d, emails in per_day.items() if abs(days[d].approx_emails - len(emails)) <= 0.03 * len(emails))
    assert close >= 0.95 * len(per_day)
    heavy = {r.email: r.approx_count for r in reports.approx_heavy_request_emails(spark, folder).collect()}
    n = len(valid)
    for email, count in per_email.items():
        if count >= 0.01 * n:
            assert email in heavy and count - 0.001 * n <= heavy[email] <= count
        if count < 0.009 * n:
            assert email not in heavy


def _pages(folder, source):
    import duckdb

    rows = duckdb.sql(
        f"SELECT DISTINCT snapshot_id, place_id, snapshot_seq, html FROM read_parquet('{folder}/page_snapshots.parquet') "
        f"WHERE source = '{source}' AND html IS NOT NULL"
    ).fetchall()
    return rows


def _navermap_model(html):
    """Navermap field rules in plain Python over the standard-library tree."""
    import re

    from sightline.functions import html as H

    doc = H.parse_with_stdlib(html)
    out = []
    for item in H.Selector("li.place_apply_pui.EjjAW").select(doc):
        body = H.Selector("div.pui__vn15t2").select_first(item)
        content = H.raw_text(body).replace("더보기", "").strip() if body is not None else ""
        score = H.Selector("div.pui__6abRMf").select_first(item)
        m = re.search(r"\d+(\.\d+)?", H.raw_text(score)) if score is not None else None
        rating = m.group(0) if m else ""
        box = H.Selector("div.Vk05k span.pui__gfuUIT").select_first(item)
        date = ""
        if box is not None:
            for blind in H.Selector("span.pui__blind").select(box):
                text = H.raw_text(blind).strip()
                if "년" in text and "월" in text:
                    date = text
                    break
        tags = {"visit_time": "", "reservation": "", "wait_time": ""}
        for tag in H.Selector("div.pui__-0Ter1 span.pui__V8F9nN").select(item):
            em = H.Selector("em").select_first(tag)
            em_text = H.raw_text(em).strip() if em is not None else ""
            if "방문" in em_text:
                tags["visit_time"] = em_text
            elif "예약" in em_text:
                tags["reservation"] = em_text
            elif "대기" in H.raw_text(tag).strip():
                tags["wait_time"] = em_text
        out.append((rating, date, content, tags["visit_time"], tags["reservation"], tags["wait_time"]))
    return out


def test_navermap_collection_matches_python_rules(spark, data_dir):
    from sightline.plans import reviews as R

    folder = os.path.join(data_dir, "sf0.01")
    per_place = defaultdict(list)
    for sid, place, seq, html in _pages(folder, "navermap"):
        per_place[place].append((seq, _navermap_model(html)))
    expected = set()
    for place, caps in per_place.items():
        caps.sort()
        chosen = next((c for c in caps if len(c[1]) >= 570), caps[-1])
        for pos, fields in enumerate(chosen[1]):
            if fields[2]:
                expected.add((place, chosen[0], pos, *fields))
    got = {(r.place_id, r.snapshot_seq, r.item_pos, r.rating, r.date, r.content, r.visit_time, r.reservation, r.wait_time)
           for r in R.collect_navermap_reviews(spark, folder).collect()}
    assert got == expected


def test_diningcode_collection_matches_python_rules(spark, data_dir):
    from sightline.functions import html as H
    from sightline.plans import reviews as R

    folder = os.path.join(data_dir, "sf0.01")
    last = {}
    for sid, place, seq, html in _pages(folder, "diningcode"):
        if place not in last or seq > last[place][0]:
            last[place] = (seq, html)
    expected, rejected = set(), set()
    for place, (seq, html) in last.items():
        doc = H.parse_with_stdlib(html)
        for pos, item in enumerate(H.Selector(".latter-graph").select(doc)):
            score = H.Selector(".total_score").select_first(item)
            date = H.Selector(".date").select_first(item)
            body = H.Selector(".review_contents").select_first(item)
            if score is None or date is None:
                rejected.add((place, pos))
                continue
            text = H.rendered_text(score).strip().removesuffix("점").strip()
            try:
                rating = float(text)
            except ValueError:
                rejected.add((place, pos))
                continue
            content = H.rendered_text(body) if body is not None else ""
            expected.add((place, seq, pos, rating, H.rendered_text(date), content))
    got = {(r.place_id, r.snapshot_seq, r.item_pos, r.rating, r.date, r.content)
           for r in R.collect_diningcode_reviews(spark, folder).collect()}
    assert got == expected
    assert {(r.place_id, r.item_pos) for r in R.reject_malformed_diningcode_items(spark, folder).collect()} == rejected


def test_kakaomap_fields_match_python_rules(spark, data_dir):
    from sightline.functions import html as H

    folder = os.path.join(data_dir, "sf0.01")
    ratings, contents = {}, {}
    for sid, place, seq, html in _pages(folder, "kakaomap"):
        doc = H.parse_with_stdlib(html)
        for pos, item in enumerate(H.Selector("ul.list_review > li").select(doc)):
            grade = H.Selector("span.starred_grade").select_first(item)
            texts = [H.raw_text(s).strip() for s in H.Selector("span.screen_out").select(grade)] if grade is not None else []
            rating = ""
            for text in texts:
                try:
                    float(text)
                except ValueError:
                    continue
                rating = text
                break
            ratings[(sid, pos)] = (rating, len(texts))
            body = H.Selector("p.desc_review").select_first(item)
            if body is None:
                contents[(sid, pos)] = ""
            else:
                more = H.Selector("span.btn_more").select_first(body)
                contents[(sid, pos)] = "".join(p.strip() for p in H.text_pieces(body, more))
    got_ratings = {(r.snapshot_id, r.item_pos): (r.rating, r.n_candidates) for r in K.kakaomap_ratings(spark, folder).collect()}
    got_contents = {(r.snapshot_id, r.item_pos): r.content for r in K.kakaomap_contents(spark, folder).collect()}
    assert got_ratings == ratings
    assert got_contents == contents
