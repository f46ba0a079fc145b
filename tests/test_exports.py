"""CSV export rendering and reading back: exact round trips."""

import csv
import io
from datetime import datetime

from pages import kakaomap_page, page, snapshot

from sightline.plans import jobs, reports
from sightline.sources import exports as X


def _reviews(spark, rows):
    schema = ("source string, place_id string, snapshot_seq long, item_pos int, rating string, date string, "
              "content string, visit_time string, reservation string, wait_time string")
    return spark.createDataFrame(rows, schema)


# made-up review texts with the characters CSV must protect
ROWS = [
    ("kakaomap", "10000001", 2, 0, "4.0", "2024.03.05.", 'say "hi", ok', None, None, None),
    ("kakaomap", "10000001", 1, 5, "", "", "첫 줄\n둘째 줄", None, None, None),
    ("navermap", "1000000001", 1, 0, "4.5", "2024년 3월 5일", "a,b", "점심에 방문", "", "10분 이내"),
    ("diningcode", "d000000001", 1, 0, "3.0", "어제", "", None, None, None),
]


def test_bodies_match_python_csv_writer(spark):
    bodies = {(r.source, r.place_id): r for r in X.render_csv_bodies(_reviews(spark, ROWS)).collect()}
    for (source, place), row in bodies.items():
        mine = [r for r in ROWS if r[0] == source and r[1] == place]
        mine.sort(key=lambda r: (r[2], r[3]))
        out = io.StringIO()
        columns = X.NAVERMAP_COLUMNS if source == "navermap" else X.SHORT_COLUMNS
        writer = csv.writer(out, lineterminator="\r\n" if source == "navermap" else "\n")
        writer.writerow(columns)
        for r in mine:
            writer.writerow([v or "" for v in r[4 : 4 + len(columns)]])
        assert row.body == "\ufeff" + out.getvalue()
        assert row.n_rows == len(mine)
        assert row.file_name == f"reviews_{source}.csv"


def test_round_trip_and_truncation(spark, tables):
    bodies = X.render_csv_bodies(_reviews(spark, ROWS)).collect()
    exports = [(i, b.source, b.place_id, b.file_name, b.body, None) for i, b in enumerate(bodies)]
    cut = bodies[0].body[:-3]
    exports.append((99, bodies[0].source, bodies[0].place_id, bodies[0].file_name, cut, None))
    exports.append((100, "kakaomap", "10000009", "reviews_kakaomap.csv", None, None))
    d = tables(review_exports=[(*e[:5], datetime(2026, 1, 1)) for e in exports])
    loaded = X.load_review_exports(spark, d).collect()
    by_export = {}
    for r in loaded:
        by_export.setdefault(r.export_id, []).append(r)
    for i, b in enumerate(bodies):
        src = sorted([r for r in ROWS if r[0] == b.source and r[1] == b.place_id], key=lambda r: (r[2], r[3]))
        got = sorted(by_export[i], key=lambda r: r.row_no)
        assert [r.content for r in got] == [r[6] for r in src]
        assert [r.rating for r in got] == [r[4] or "" for r in src]
        if b.source != "navermap":
            assert all(r.visit_time is None for r in got)
    assert len(by_export.get(99, [])) == len(by_export[0]) - 1
    problems = {r.export_id: r.reason for r in X.export_problems(spark, d).collect()}
    assert problems == {99: "truncated", 100: "null_body"}


def test_written_files_are_exact(spark, tmp_path):
    bodies = X.render_csv_bodies(_reviews(spark, ROWS))
    saved = {(r.source, r.place_id): r for r in X.write_review_files(bodies, f"file://{tmp_path}/out").collect()}
    for row in bodies.collect():
        folder = tmp_path / "out" / f"source={row.source}" / f"place_id={row.place_id}"
        assert [p.name for p in folder.iterdir()] == [f"reviews_{row.source}.csv"]
        data = (folder / row.file_name).read_bytes()
        assert data == row.body.encode("utf-8")
        listed = saved[row.source, row.place_id]
        assert (listed.n_rows, listed.n_bytes) == (row.n_rows, len(data))


def test_published_files(spark, tables, tmp_path):
    day = datetime(2026, 1, 1)
    empty = "\ufeffrating,date,content\n"
    d = tables(
        page_snapshots=[
            snapshot(1, "kakaomap", "10000001", 1, kakaomap_page([("4.0", "2024.03.05.", "good, bread")])),
            snapshot(2, "kakaomap", "a/b", 1, kakaomap_page([])),
            snapshot(3, "navermap", "1000000001", 1, page("")),
            snapshot(4, "diningcode", "d000000001", 1, None),
            snapshot(5, "blogpost", "b1", 1, page("")),
        ],
        review_exports=[
            (1, "kakaomap", "a/b", "reviews_kakaomap.csv", "old", day),
            (2, "kakaomap", "a/b", "reviews_kakaomap.csv", empty, day),
            (3, "kakaomap", "a/b", "reviews_kakaomap.csv", None, day),
            (4, "kakaomap", "10000001", "reviews_kakaomap.csv", empty, day),
        ],
    )
    for _ in range(2):  # a second run leaves the same files
        rows = {tuple(r) for r in reports.publish_review_files(spark, d, f"{tmp_path}/published").collect()}
        full = empty + '4.0,2024.03.05.,"good, bread"\n'
        naver = "\ufeffrating,date,content,visit_time,reservation,wait_time\r\n"
        assert rows == {
            ("kakaomap", "10000001", "reviews_kakaomap.csv", 1, len(full.encode()), 4, True),
            ("kakaomap", "a/b", "reviews_kakaomap.csv", 0, len(empty.encode()), 2, False),
            ("navermap", "1000000001", "reviews_navermap.csv", 0, len(naver.encode()), None, True),
        }
        files = {str(p.relative_to(tmp_path / "published")): p.read_bytes().decode() for p in (tmp_path / "published").rglob("*.csv")}
        assert files == {
            "source=kakaomap/place_id=10000001/reviews_kakaomap.csv": full,
            "source=kakaomap/place_id=a%2Fb/reviews_kakaomap.csv": empty,
            "source=navermap/place_id=1000000001/reviews_navermap.csv": naver,
        }


def test_merged_files_keep_row_order(spark, tables, tmp_path):
    body = "\ufeffrating,date,content\n3,2024.01.02.,zebra\n4,2024.01.01.,apple\n"
    d = tables(
        page_snapshots=[snapshot(1, "kakaomap", "10000001", 1, kakaomap_page([
            ("5.0", "2024.02.02.", "young"), ("1.0", "2024.01.02.", "zebra"), ("5.0", "2024.02.01.", "old")]))],
        review_exports=[(1, "kakaomap", "10000001", "reviews_kakaomap.csv", body, datetime(2026, 1, 1))],
    )
    version = jobs.merge_exports(spark, d, str(tmp_path / "merged"))
    (file,) = (tmp_path / "merged").rglob("reviews_kakaomap.csv")
    assert version.startswith(str(tmp_path / "merged"))
    assert file.read_bytes().decode() == body + "5.0,2024.02.02.,young\n5.0,2024.02.01.,old\n"
