"""Return visits, new reviews per week, the master table and distinctive words,
with expected rows written by hand.  Review texts and addresses are made up."""

from datetime import date, datetime

from pages import kakaomap_page, snapshot

from sightline.plans import reports, visits

T0 = datetime(2026, 1, 1)  # a Thursday
PLACES = [("10000001", "kakaomap", " Bakery ", None, "North", T0), ("10000002", "kakaomap", "Cafe", None, None, T0)]


def _visit(revisit_id, place_id, url, day=1, html="", source="kakaomap"):
    at = datetime(2026, 1, day)
    return (revisit_id, source, place_id, url, at, at, html)


def test_places_of_return_visits(spark, tables):
    rows = [
        _visit(1, "10000002", "https://place.example/10000001?tab=reviews"),
        _visit(2, "10000002", "https://place.example/"),
        _visit(3, "10000002", None),
        _visit(4, None, "https://place.example/99999999/10000001"),
        _visit(5, "10000001", "https://place.example/10000001#top", source="navermap"),
        _visit(6, None, "https://place.example/10000001/review", html=None),
        _visit(6, None, "https://place.example/10000001/review", html=None),
    ]
    d = tables(page_revisits=rows, places=PLACES)
    got = {r.revisit_id: (r.place_id, r.basis) for r in visits.attribute_page_revisits(spark, d).collect()}
    assert got == {1: ("10000001", "url"), 2: ("10000002", "recorded"), 3: ("10000002", "recorded"), 4: (None, "none"),
                   5: (None, "none"), 6: ("10000001", "url")}
    assert visits.attribute_page_revisits(spark, d).count() == 6


def test_new_reviews_per_week(spark, tables):
    a, b, c = [("5.0", "2026.01.01.", text) for text in ("first", "second", "third")]
    url = "https://place.example/10000001"
    d = tables(
        page_snapshots=[snapshot(1, "kakaomap", "10000001", 1, kakaomap_page([a, ("5.0", "2026.01.01.", "")]))] * 2,
        page_revisits=[
            _visit(1, None, url, 5, kakaomap_page([b, a])),
            _visit(2, None, url, 11, kakaomap_page([b, a])),
            _visit(3, None, url, 12, kakaomap_page([b, a])),
            _visit(4, "10000002", url, 19, kakaomap_page([c, b])),
            _visit(5, None, None, 19, kakaomap_page([c])),
        ],
        places=PLACES,
    )
    got = sorted(tuple(r)[2:] for r in visits.place_review_velocity(spark, d).collect())
    assert got == [(date(2025, 12, 29), 1, 1, None), (date(2026, 1, 5), 2, 1, 1), (date(2026, 1, 12), 1, 0, 1), (date(2026, 1, 19), 1, 1, 0)]


def test_master_table(spark, tables):
    def export(i, *lines, day=1):
        return (i, "kakaomap", "10000001", "reviews_kakaomap.csv", "﻿rating,date,content\n" + "".join(x + "\n" for x in lines), datetime(2026, 1, day))

    d = tables(
        page_snapshots=[snapshot(1, "kakaomap", "10000001", 1, kakaomap_page([("5.0", "2024.02.29.", "both"), ("4.0", "어제", "new")])),
                        snapshot(2, "kakaomap", "10000009", 1, kakaomap_page([("4.0", "2023.02.29.", "unlisted")]))],
        review_exports=[export(1, ",2024.02.29.,both", "2,,gone", day=3), export(2, "nan,2024.02.29.,both", "1,,gone", "3,,gone")],
        places=PLACES,
    )
    got = {r.content: tuple(r)[4:] for r in reports.review_master_table(spark, d).collect()}
    assert got == {
        "both": (5.0, date(2024, 2, 29), 2, True, "Bakery", "North"),
        "gone": (1.0, None, 2, False, "Bakery", "North"),
        "new": (4.0, None, 0, True, "Bakery", "North"),
        "unlisted": (4.0, None, 0, True, None, None),
    }


def test_distinctive_words(spark, tables):
    def place(i, place_id, *texts):
        return snapshot(i, "kakaomap", place_id, 1, kakaomap_page([("5.0", f"2026.01.0{n}.", t) for n, t in enumerate(texts, 1)]))

    d = tables(page_snapshots=[place(1, "1", "good rye rye", "good　rye", "good bun", "bun"), place(2, "2", "good", "good soup")])
    got = sorted(tuple(r)[1:] for r in reports.place_distinctive_words(spark, d).collect())
    assert got == [("1", 1, "bun", 2, 1, 1.386294), ("1", 2, "rye", 2, 1, 1.386294)]
