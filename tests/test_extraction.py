"""Page reading and the per-site field rules on hand-written pages."""

import random

from sightline.functions import html as H
from sightline.plans import kakaomap as K
from sightline.plans import reviews as R

from pages import (
    DININGCODE_MINIMAL,
    KAKAOMAP_MINIMAL,
    NAVERMAP_MINIMAL,
    navermap_item,
    page,
    snapshot,
)


def _tree(doc):
    out = []
    for node in doc.children:
        if isinstance(node, str):
            out.append(node)
        else:
            out.append((node.tag, sorted(node.classes), _tree(node)))
    return out


ODD_MARKUP = [
    "<div class=a><p>x &amp; y<br>z</div>tail",
    "<ul><li>one<li>two</ul><p>unclosed",
    "<div class='q'>a<!-- c -->b</span>c</div>",
    '<a title="x>y" class="k l">t</a><img src=x.png/><p>after',
    "<p>cut &am",
    "<div><span>cut<li cla",
    "<script>if (a<b) {}</script><p class=x>ok</p>",
    "<p>5 < 6 and <3</p>",
    "",
]


def test_fast_reader_builds_the_stdlib_tree():
    for markup in ODD_MARKUP:
        assert _tree(H.parse(markup)) == _tree(H.parse_with_stdlib(markup)), markup


def test_fast_reader_on_random_markup():
    rng = random.Random(7)
    parts = ["<div>", "</div>", "<li class='a b'>", "</li>", "<ul class=list_review>", "</ul>", "<br>", "x", " y ",
             "&amp;", "<p>", "</p>", "<!-- c -->", "</span>", "<span class=screen_out>", "<em>", "</em>"]
    for _ in range(300):
        markup = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert _tree(H.parse(markup)) == _tree(H.parse_with_stdlib(markup)), markup


def test_fast_reader_on_tags_that_hold_markup():
    rng = random.Random(11)
    parts = ['<a title="x>y">', "<a title='<b>'>", "</a>", "<script>if (a<b) {}</script>", "<!-- <p> -->", "5 < 6", "<br/>", "<p>", "</p>", "x"]
    for _ in range(300):
        markup = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert _tree(H.parse(markup)) == _tree(H.parse_with_stdlib(markup)), markup


def test_tags_written_alike_are_read_once():
    H._whole_tag.cache_clear()
    assert len(H.parse('<li class="a">x</li>' * 100).children) == 100
    assert H._whole_tag.cache_info().misses == 2


def test_selectors_scope_and_child():
    doc = H.parse('<ul class="list_review"><li>a<ul><li>nested</li></ul></li></ul><ul><li>other</li></ul>')
    items = H.Selector("ul.list_review > li").select(doc)
    assert [H.raw_text(i) for i in items] == ["anested"]
    assert len(H.Selector("ul li").select(doc)) == 3


def test_minimal_pages(spark, tables):
    d = tables(page_snapshots=[
        snapshot(1, "diningcode", "d000000001", 1, DININGCODE_MINIMAL),
        snapshot(2, "kakaomap", "10000001", 1, KAKAOMAP_MINIMAL),
        snapshot(3, "navermap", "1000000001", 1, NAVERMAP_MINIMAL),
    ])
    dining = [(r.rating, r.date, r.content) for r in R.collect_diningcode_reviews(spark, d).orderBy("item_pos").collect()]
    assert dining == [(4.5, "2024년 3월 5일", "맛있어요"), (3.0, "어제", "")]
    kakao = [(r.rating, r.date, r.content) for r in K.collect_kakaomap_reviews(spark, d).collect()]
    assert kakao == [("2.0", "2024.03.05.", "goodbread")]
    naver = [tuple(r)[4:] for r in R.collect_navermap_reviews(spark, d).collect()]
    assert naver == [("4.5", "2024년 3월 5일 화요일", "fresh bread", "점심에 방문", "예약 없이 이용", "10분 이내")]


def test_navermap_field_edge_cases(spark, tables):
    wait_em = '<span class="pui__V8F9nN">대기 시간 <em>10분</em></span>'
    wait_bare = '<span class="pui__V8F9nN">대기 시간 없음</span>'
    booked_visit = '<span class="pui__V8F9nN"><em>예약 후 방문</em></span>'
    items = [
        navermap_item("a더보기b 더보기", rating="-3.5/5", tags=(booked_visit,)),
        navermap_item("더보기", rating="4.", tags=(wait_em, wait_bare)),
        navermap_item("x &amp; y", rating="별점", dates=("3월 5일", "2024년 3월 5일", "2023년 1월 1일")),
    ]
    d = tables(page_snapshots=[snapshot(1, "navermap", "1000000001", 1, page("<ul>" + "".join(items) + "</ul>"))])
    rows = {r.item_pos: r for r in R.navermap_contents(spark, d).collect()}
    assert [rows[i].content for i in range(3)] == ["ab", "", "x & y"]
    ratings = {r.item_pos: r.rating for r in R.navermap_ratings(spark, d).collect()}
    assert ratings == {0: "3.5", 1: "4", 2: ""}
    tags = {r.item_pos: (r.visit_time, r.reservation, r.wait_time) for r in R.navermap_visit_tags(spark, d).collect()}
    assert tags[0] == ("예약 후 방문", "", "")
    assert tags[1] == ("", "", "")
    dates = {r.item_pos: r.date for r in R.navermap_visit_dates(spark, d).collect()}
    assert dates[2] == "2024년 3월 5일"
    # the empty content is dropped from the collected rows
    assert R.collect_navermap_reviews(spark, d).count() == 2


def test_kakaomap_rating_candidates(spark, tables):
    html = page(
        '<ul class="list_review">'
        '<li><span class="starred_grade"><span class="screen_out">별점</span><span class="screen_out">4d</span>'
        '<span class="screen_out">2.0</span><span class="screen_out">5</span></span><p class="desc_review">a</p></li>'
        '<li><span class="starred_grade"><span class="screen_out">nan</span></span><p class="desc_review">b</p></li>'
        '<li><p class="desc_review"> c <span class="btn_more">더보기</span> d <span class="btn_more">x</span></p></li>'
        "</ul>"
    )
    d = tables(page_snapshots=[snapshot(1, "kakaomap", "10000001", 1, html)])
    got = {r.item_pos: (r.rating, r.n_candidates) for r in K.kakaomap_ratings(spark, d).collect()}
    assert got == {0: ("2.0", 4), 1: ("nan", 1), 2: ("", 0)}
    contents = {r.item_pos: r.content for r in K.kakaomap_contents(spark, d).collect()}
    assert contents[2] == "cdx"


def test_diningcode_rejects(spark, tables):
    html = page(
        '<div class="latter-graph"><span class="total_score">4점점</span><span class="date">d</span></div>'
        '<div class="latter-graph"><span class="date">d</span></div>'
        '<div class="latter-graph"><span class="total_score">5점</span></div>'
        '<div class="latter-graph"><span class="total_score">2.5점</span><span class="date">d</span>'
        '<p class="review_contents">a<br>  b   c</p></div>'
    )
    d = tables(page_snapshots=[
        snapshot(1, "diningcode", "d000000001", 1, page("")),
        snapshot(2, "diningcode", "d000000001", 2, html),
    ])
    rejects = {r.item_pos: (r.reason, r.rating_text) for r in R.reject_malformed_diningcode_items(spark, d).collect()}
    assert rejects == {0: ("bad_rating", "4점점"), 1: ("no_rating", None), 2: ("no_date", "5점")}
    kept = R.collect_diningcode_reviews(spark, d).collect()
    assert [(r.snapshot_seq, r.item_pos, r.rating, r.content) for r in kept] == [(2, 3, 2.5, "a\nb c")]


def test_capture_choice_and_counts(spark, tables):
    few = page("<ul>" + navermap_item("x") * 2 + "</ul>")
    d = tables(page_snapshots=[
        snapshot(1, "navermap", "1000000001", 1, few),
        snapshot(2, "navermap", "1000000001", 2, page("<ul>" + navermap_item("y") * 3 + "</ul>")),
        snapshot(3, "navermap", "1000000001", 3, None),
        snapshot(4, "blogpost", "bp-1", 1, page("<p>blog</p>")),
        # a re-delivered copy: the same row again
        snapshot(2, "navermap", "1000000001", 2, page("<ul>" + navermap_item("y") * 3 + "</ul>")),
    ])
    counts = {r.snapshot_id: r.n_items for r in R.count_raw_items(spark, d).collect()}
    assert counts == {1: 2, 2: 3}
    chosen = R.select_capture_snapshot(spark, d).collect()
    assert [(r.snapshot_seq, r.n_items, r.reached_target) for r in chosen] == [(2, 3, False)]


def test_capture_choice_thresholds(spark):
    counts = spark.createDataFrame(
        [("navermap", "a", 1, 560), ("navermap", "a", 2, 580), ("navermap", "a", 3, 600),
         ("navermap", "b", 1, 10), ("navermap", "b", 2, 20)],
        "source string, place_id string, snapshot_seq long, n_items int",
    )
    chosen = {r.place_id: (r.snapshot_seq, r.n_items, r.reached_target) for r in R.choose_captures(counts, 570).collect()}
    assert chosen == {"a": (2, 580, True), "b": (2, 20, False)}
    last = {r.place_id: r.snapshot_seq for r in R.choose_captures(counts, None).collect()}
    assert last == {"a": 3, "b": 2}


def test_unused_trees_go_without_the_collector():
    import gc

    from sightline.functions import html

    count = lambda: sum(isinstance(o, html.Element) for o in gc.get_objects())
    gc.collect()
    gc.disable()
    try:
        before = count()
        html.release(html.parse("<ul><li>a</li><li>b<br></li></ul>"))
        assert count() == before
    finally:
        gc.enable()


def test_pages_of_a_batch_are_read_one_at_a_time():
    import pyarrow as pa

    from sightline.operators.extract import each_page

    pages = each_page(pa.array(["<p>1</p>", None]))
    assert iter(pages) is pages and list(pages) == ["<p>1</p>", None]


def test_reading_a_page_makes_no_object_per_element():
    import gc

    from sightline.operators.extract import _Compiled
    from sightline.operators.sites import KAKAOMAP

    reader = _Compiled(KAKAOMAP)
    markup = '<ul class="list_review">' + '<li><span class="txt_date">a</span><p class="desc_review">b</p></li>' * 500 + "</ul>"
    gc.collect()
    gc.disable()
    try:
        before = len(gc.get_objects())
        opened = reader.page(markup)
        assert len(gc.get_objects()) - before < 100
    finally:
        gc.enable()
    assert len(opened.select(reader.item)) == 500
