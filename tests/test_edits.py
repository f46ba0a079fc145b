"""Edited and removed reviews equal a plain comparison of every return capture
with the first visit.  Reviews and addresses are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest
from pages import kakaomap_page, snapshot

from sightline.plans.edits import pair_up, removed_reviews, review_edits_between_visits, visited_reviews

T0 = datetime(2026, 2, 1)
PLACES = ["10000001", "10000002"]


def visits(seed):
    """First visits of two places, and return captures on which some reviews
    are reworded, rated anew, gone or new.  Every third page breaks off."""
    rng = random.Random(seed)
    words = ["soup", "rice", "good", "bad", "very", "slow", "warm", "cup", "tea"]
    text = lambda: " ".join(rng.choices(words, k=rng.choice([1, 3, 5])))
    review = lambda: (rng.choice(["", "3.0", "5.0"]), f"2026.01.0{rng.randrange(1, 4)}.", text())
    first, later, sid = [], [], 0
    for place in PLACES:
        reviews = [review() for _ in range(14)]
        for seq in range(1, 4):
            sid += 1
            first.append(snapshot(sid, "kakaomap", place, seq, kakaomap_page(reviews[4 * seq - 4 : 4 * seq + 2])))
        for day in range(6):
            now = [review() for _ in range(rng.randrange(3))]
            for rating, date, content in reviews[: rng.choice([8, 14])]:
                change = rng.randrange(8)
                if change:
                    parts = content.split()
                    parts[-1] = rng.choice(words) if change < 3 else parts[-1]
                    now.append((rng.choice(["", "1.0"]) if change == 3 else rating, date, " ".join(parts)))
            page = kakaomap_page(now)
            page = page if day % 3 else page.replace("</html>", "")
            later.append((len(later), "kakaomap", place, T0 + timedelta(days=day), T0 + timedelta(days=day), page))
    return first, later


def items(page):
    from sightline.functions import html

    read = [html.Selector("ul.list_review > li").select(html.parse(page))][0]
    found = []
    for item in read:
        date, content = (html.raw_text(html.Selector(s).select_first(item), None) for s in ("span.txt_date", "p.desc_review"))
        rating = [html.raw_text(e, None) for e in html.Selector("span.screen_out").select(item)][-1]
        found.append((rating, date, content))
    return found if "</html>" in page else found[:-1]


def expected(first, later):
    match = lambda a, b: a[1:] == b[1:] and (a[0] == b[0] or "" in (a[0], b[0]))
    edits, removed = {}, []
    for place in PLACES:
        seen, last = {}, {}
        for row in (r for r in first if r[2] == place):
            for pos, review in enumerate(items(row[6])):
                seen.setdefault(review, None)
                rank, at = last.get(review[1:], ((row[3], pos), row[4]))
                last[review[1:]] = min(rank, (row[3], pos)), max(at, row[4])
        reached = []
        for row in (r for r in later if r[2] == place):
            shown, at = set(items(row[5])), row[3]
            old = [o for o in seen if not any(match(o, s) for s in shown)]
            new = [s for s in shown if not any(match(o, s) for o in seen)]
            likeness = lambda a, b: len(set(a[2].split()) & set(b[2].split())) / len(set(a[2].split()) | set(b[2].split()))
            pairs = sorted((-likeness(o, n), o[2], o[0], n[2], n[0], o, n) for o in old for n in new if o[1] == n[1] and likeness(o, n) >= 0.5)
            used, showing = set(), {s[1:] for s in shown}
            for *_, o, n in pairs:
                if ("old", o) not in used and ("new", n) not in used:
                    used |= {("old", o), ("new", n)}
                    showing.add(o[1:])
                    edits.setdefault((place, o[1], o[0], o[2], n[0], n[2]), at)
            reached.append((at, showing, max((last[s[1:]][0] for s in shown if s[1:] in last), default=(0, 0))))
        for review, (rank, at) in last.items():
            at = max([at, *(when for when, showing, _ in reached if review in showing)])
            gone = [when for when, showing, reach in reached if when > at and reach > rank]
            if gone:
                removed.append((place, *review, at, min(gone)))
    return edits, removed


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_comparison(spark, tables, seed):
    first, later = visits(seed)
    checks = [r for r in later if r[0] % 2]
    again = [(i, source, None, f"https://place.example/{place}/review", at, loaded, page) for i, source, place, at, loaded, page in later if not i % 2]
    folder = tables(
        page_snapshots=[*first, first[0]], page_rechecks=[*checks, checks[0], (99, "kakaomap", PLACES[0], T0, T0, None)],
        page_revisits=[*again, again[0]], places=[(p, "kakaomap", "Bakery", None, None, T0) for p in PLACES],
    )
    edits, removed = expected(first, later)
    assert len(edits) > 5 and removed
    rows = review_edits_between_visits(spark, folder).collect()
    assert {tuple(r)[1:-1]: r.first_seen for r in rows} == edits and len(rows) == len(edits)
    assert sorted(tuple(r)[1:] for r in removed_reviews(spark, folder).collect()) == sorted(removed)


def test_first_visits_keep_each_review_once(spark, tables):
    first, later = visits(3)
    folder = tables(page_snapshots=first, page_rechecks=later, page_revisits=[], places=[])
    reviews = visited_reviews(spark, folder)[0].select("place_id", "date", "rating", "content").collect()
    assert {tuple(r) for r in reviews} == {(row[2], date, rating, text) for row in first for rating, date, text in items(row[6])}
    assert len(reviews) == len(set(reviews))


def test_first_places_are_numbers_in_page_order(spark, tables):
    """Spark sorts all texts to aggregate a struct, but not for a number."""
    first, later = visits(4)
    folder = tables(page_snapshots=first, page_rechecks=later, page_revisits=[], places=[])
    reviews = visited_reviews(spark, folder)[0]
    assert reviews.schema["rank"].dataType.typeName() == "decimal"
    stood = {}
    for row in first:
        for pos, review in enumerate(items(row[6])):
            stood[row[2], *review] = min(stood.get((row[2], *review), (row[3], pos)), (row[3], pos))
    ranked = [(r.rank, stood[r.place_id, r.rating, r.date, r.content]) for r in reviews.collect()]
    assert [place for _, place in sorted(ranked)] == sorted(stood.values())


def test_each_review_is_in_one_pair_of_a_page(spark):
    columns = "visit string, date string, old_rating string, old_content string, new_rating string, new_content string, likeness double"
    candidates = [
        ("v1", "d1", "5.0", "a", "5.0", "x", 0.6), ("v1", "d1", "5.0", "a", "5.0", "y", 0.9), ("v1", "d1", "5.0", "b", "5.0", "y", 0.8),
        ("v1", "d1", "5.0", "b", "5.0", "x", 0.5), ("v1", "d1", "1.0", "a", "5.0", "z", 0.5), ("v2", "d1", "5.0", "a", "5.0", "x", 0.6),
    ]
    pairs = pair_up(spark.createDataFrame(candidates, columns)).select("visit", "old_rating", "old_content", "new_content")
    assert sorted(tuple(r) for r in pairs.collect()) == [("v1", "1.0", "a", "z"), ("v1", "5.0", "a", "y"), ("v1", "5.0", "b", "x"), ("v2", "5.0", "a", "x")]
