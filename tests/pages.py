"""Small review pages for tests, following each site's markup (the review
texts and dates are made up for the tests)."""

from datetime import datetime, timedelta

T0 = datetime(2026, 1, 1)


def snapshot(snapshot_id, source, place_id, seq, html, loaded_minutes=None):
    captured = T0 + timedelta(minutes=snapshot_id)
    loaded = captured + timedelta(minutes=loaded_minutes if loaded_minutes is not None else 1)
    return (snapshot_id, source, place_id, seq, captured, loaded, html)


def page(body):
    return f'<!DOCTYPE html><html><head><script>var x = "<li>";</script></head><body><main>{body}</main></body></html>'


def kakaomap_item(rating, date, content, extra_grades=("별점",)):
    grades = "".join(f'<span class="screen_out">{g}</span>' for g in extra_grades)
    grade = f'<span class="starred_grade">{grades}<span class="screen_out">{rating}</span></span>' if rating is not None else ""
    body = f'<p class="desc_review">{content}</p>' if content is not None else ""
    return f'<li><div class="info_grade">{grade}<span class="txt_date">{date}</span></div>{body}</li>'


def kakaomap_page(items):
    return page('<ul class="list_review">' + "".join(kakaomap_item(*i) for i in items) + "</ul>")


DININGCODE_MINIMAL = page(
    '<div class="latter-graph"><span class="total_score">4.5점</span><span class="date">2024년 3월 5일</span>'
    '<p class="review_contents"> 맛있어요 </p></div>'
    '<div class="latter-graph"><span class="total_score">3점</span><span class="date">어제</span></div>'
)

KAKAOMAP_MINIMAL = page(
    '<ul class="list_review">'
    '<li><span class="starred_grade"><span class="screen_out">별점</span><span class="screen_out">2.0</span></span>'
    '<span class="txt_date">2024.03.05.</span>'
    '<p class="desc_review">good <br> bread<span class="btn_more">더보기</span></p></li>'
    '<li><span class="starred_grade"><span class="screen_out">5.0</span></span>'
    '<span class="txt_date">2024.03.05.</span><p class="desc_review">goodbread</p></li>'
    '<li><span class="txt_date">2024.03.06.</span></li>'
    "</ul>"
)

NAVERMAP_MINIMAL = page(
    '<ul><li class="place_apply_pui EjjAW">'
    '<div class="pui__6abRMf">별점 4.5점</div><div class="pui__vn15t2">fresh bread <a>더보기</a></div>'
    '<div class="pui__-0Ter1"><span class="pui__V8F9nN"><em>점심에 방문</em></span>'
    '<span class="pui__V8F9nN"><em>예약 없이 이용</em></span>'
    '<span class="pui__V8F9nN">대기 시간 <em>10분 이내</em></span></div>'
    '<div class="Vk05k"><span class="pui__gfuUIT"><span class="pui__blind">방문일</span>'
    '<span class="pui__blind">2024년 3월 5일 화요일</span></span></div>'
    "</li></ul>"
)


def navermap_item(content, rating="별점 4점", tags=(), dates=("방문일", "2024년 3월 5일 화요일")):
    tag_html = "".join(tags)
    blinds = "".join(f'<span class="pui__blind">{d}</span>' for d in dates)
    return (
        f'<li class="place_apply_pui EjjAW"><div class="pui__6abRMf">{rating}</div>'
        f'<div class="pui__vn15t2">{content}</div><div class="pui__-0Ter1">{tag_html}</div>'
        f'<div class="Vk05k"><span class="pui__gfuUIT">{blinds}</span></div></li>'
    )
