"""First-sighting de-duplication, the collection walk and prefix scans,
compared with small sequential models."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sightline.operators import collection as C
from sightline.operators.scan import Agg, prefix_scan

ITEMS = "place_id string, snapshot_seq long, item_pos int, rating string, date string, content string"


def _walk_rows(spark, captures, target=C.ROW_TARGET, patience=C.STALL_PATIENCE, block_width=1 << 16):
    """captures: {place: [[(rating, date, content), ...] per capture]}"""
    rows, caps = [], []
    for place, history in captures.items():
        for seq, items in enumerate(history, start=1):
            caps.append((place, seq * 10, len(items), sum(1 for i in items if i[2])))
            for pos, (rating, date, content) in enumerate(items):
                rows.append((place, seq * 10, pos, rating, date, content))
    items = spark.createDataFrame(rows, ITEMS).where(F.col("content") != "")
    table = spark.createDataFrame(caps, "place_id string, snapshot_seq long, n_items int, n_nonempty int")
    first = C.first_sightings(items)
    walk = C.capture_walk(table, C.new_per_capture(first), target=target, patience=patience, block_width=block_width)
    kept = first.join(walk.where("kept").select("place_id", "snapshot_seq"), ["place_id", "snapshot_seq"])
    return {(r.place_id, r.date, r.content, r.rating, r.snapshot_seq) for r in kept.collect()}, walk


def _sequential(captures, target=C.ROW_TARGET, patience=C.STALL_PATIENCE):
    out = set()
    for place, history in captures.items():
        seen, held, stall = set(), 0, 0
        for seq, items in enumerate(history, start=1):
            if target is not None and held >= target:
                break
            new = 0
            for rating, date, content in items:
                if content and (date, content) not in seen:
                    seen.add((date, content))
                    out.add((place, date, content, rating, seq * 10))
                    new += 1
                    held += 1
            stall = stall + 1 if new == 0 else 0
            if patience is not None and stall >= patience:
                break
    return out


def _fresh(counter, n):
    start = counter[0]
    counter[0] += n
    return [("4.0", "2026.01.01.", f"review {i}") for i in range(start, start + n)]


def test_target_is_soft(spark):
    c = [0]
    captures = {"p1": [_fresh(c, 300), _fresh(c, 300), _fresh(c, 300)], "p2": [_fresh(c, 500), _fresh(c, 10)]}
    got, _ = _walk_rows(spark, captures)
    counts = {p: sum(1 for r in got if r[0] == p) for p in captures}
    assert counts == {"p1": 600, "p2": 500}
    assert got == _sequential(captures)


def test_stall_after_eight_empty_captures(spark):
    c = [0]
    stalls = {"p1": [_fresh(c, 5)] + [[]] * 8 + [_fresh(c, 5)], "p2": [_fresh(c, 5)] + [[]] * 7 + [_fresh(c, 5)]}
    got, walk = _walk_rows(spark, stalls)
    counts = {p: sum(1 for r in got if r[0] == p) for p in stalls}
    assert counts == {"p1": 5, "p2": 10}
    reasons = {r.place_id: (r.reason, r.stop_seq) for r in C.stop_reasons(walk).collect()}
    assert reasons == {"p1": ("stall", 90), "p2": ("exhausted", 90)}


def test_random_histories_match_sequential_model(spark):
    rng = random.Random(3)
    captures = {}
    for p in range(12):
        pool = [(rng.choice(["1.0", "2.5", "", "nan"]), rng.choice(["2026.01.0%d." % d for d in range(1, 4)]),
                 rng.choice(["", "a", "b", "c", "d", "e", "f", "g"]) + str(rng.randint(0, 6))) for _ in range(60)]
        history = []
        for _ in range(rng.randint(1, 30)):
            history.append(rng.sample(pool, rng.randint(0, 6)) if rng.random() < 0.6 else [])
        captures[f"p{p}"] = history
    for target, patience in ((5, 3), (None, 2), (8, None), (1000, 8)):
        got, _ = _walk_rows(spark, captures, target, patience)
        assert got == _sequential(captures, target, patience), (target, patience)
    # a place split into many narrow blocks gives the same walk
    got, _ = _walk_rows(spark, captures, 1000, 8, block_width=25)
    assert got == _sequential(captures, 1000, 8)


def test_first_sighting_keeps_earliest_rating(spark):
    rows = [("p", 2, 0, "5.0", "d", "x"), ("p", 1, 3, "2.0", "d", "x"), ("p", 1, 4, "1.0", "d", "x"), ("q", 1, 0, "3.0", "d", "x")]
    first = C.first_sightings(spark.createDataFrame(rows, ITEMS)).collect()
    got = {(r.place_id, r.rating, r.snapshot_seq, r.item_pos, r.n_sightings) for r in first}
    assert got == {("p", "2.0", 1, 3, 3), ("q", "3.0", 1, 0, 1)}


def test_prefix_scan_across_blocks_matches_window(spark):
    rng = random.Random(11)
    rows = [(f"k{rng.randint(0, 3)}", seq, rng.choice([None, rng.randint(-5, 9)])) for seq in rng.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    aggs = [
        Agg("s", "sum", F.coalesce(F.col("v"), F.lit(0))),
        Agg("mx", "max", F.col("v")),
        Agg("mn", "min", F.col("v"), inclusive=False),
        Agg("last", "last", F.col("v"), inclusive=False),
    ]
    got = prefix_scan(df, ["k"], "seq", aggs, block_width=7)
    w = Window.partitionBy("k").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "k", "seq",
        F.sum(F.coalesce(F.col("v"), F.lit(0))).over(upto).alias("s"),
        F.max("v").over(upto).alias("mx"),
        F.min("v").over(before).alias("mn"),
        F.last("v", ignorenulls=True).over(before).alias("last"),
    )
    cols = ["k", "seq", "s", "mx", "mn", "last"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_first_sighting_without_a_capture_number(spark):
    rows = [("p", None, 2, "5.0", "d", "x"), ("p", 1, 3, "2.0", "d", "x"), ("q", -7, 1, None, "d", "x"), ("q", -7, 1, "3.0", "d", "x")]
    first = C.first_sightings(spark.createDataFrame(rows, ITEMS)).collect()
    got = {(r.place_id, r.rating, r.snapshot_seq, r.item_pos, r.n_sightings) for r in first}
    assert got == {("p", "5.0", None, 2, 2), ("q", None, -7, 1, 2)}
