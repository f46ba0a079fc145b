"""Reports over captures and collected reviews, and the export jobs.

* CSV exports of each place's collected reviews, reading earlier exports
  back, merging a fresh kakaomap collection into the latest export, and the
  difference between the two;
* capture health: arrival delays and coverage of the place catalog;
* review summaries: ratings per place, top places, reviews per month, visit
  tag counts;
* sketches: approximate distinct reviews, rating quantiles, daily active
  accounts, heavy senders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.text import PY_WHITESPACE_CLASS, is_finite, py_float, py_strip
from sightline.operators import sites
from sightline.operators.materialize import write_through
from sightline.plans import kakaomap as K
from sightline.plans import reviews as R
from sightline.plans.accounts import utc_day
from sightline.session import new_work_dir
from sightline.sources import accounts as S
from sightline.sources import exports as X
from sightline.sources.tables import REVIEW_SOURCES, read_table

# --- exports -------------------------------------------------------------------


def export_reviews_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV file text each collector writes, per source and place."""
    return X.render_csv_bodies(R.collect_all_reviews(spark, tables_dir))


def place_files(spark: SparkSession, tables_dir: str, reviews: DataFrame, sources=REVIEW_SOURCES) -> DataFrame:
    """The CSV file of every captured place of ``sources``, from its collected
    ``reviews``; the header alone where nothing was collected."""
    snaps = read_table(spark, tables_dir, "page_snapshots")
    places = snaps.where(F.col("source").isin(*sources) & F.col("html").isNotNull()).select("source", "place_id").distinct()
    collected = X.render_csv_bodies(reviews).select("source", "place_id", "body")
    return places.join(collected, ["source", "place_id"], "left").select(
        "source", "place_id", X.csv_file_name(F.col("source")).alias("file_name"),
        F.coalesce(F.col("body"), X.csv_start(F.col("source"))).alias("body"),
    )


def publish_review_files(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Save every captured place's review file, with the header alone where
    nothing was collected, and list the saved files as read back, each with the
    place's latest earlier export and whether its text differs from that.

    Files go below ``target_dir``, by default a new folder in the shared one."""
    bodies = place_files(spark, tables_dir, R.collect_all_reviews(spark, tables_dir))
    saved = X.write_review_files(bodies, target_dir or new_work_dir(spark, "published-reviews"))
    return saved.join(X.latest_export_digests(spark, tables_dir), ["source", "place_id"], "left").select(
        "source", "place_id", "file_name", "n_rows", "n_bytes", "last_export_id",
        (~F.col("sha256").eqNullSafe(F.col("last_sha256"))).alias("changed"),
    )


load_review_exports = X.load_review_exports


def _latest_kakaomap_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = X.latest_exports(spark, tables_dir, "kakaomap")
    rows = X.load_review_exports(spark, tables_dir).join(latest.select("export_id"), "export_id", "left_semi")
    return rows.select("place_id", "row_no", "rating", "date", "content")


def merged_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest kakaomap export per place plus newly collected reviews whose
    (date, content) it lacks; within the export a repeated pair keeps its
    first row.  ``row_no``, ``snapshot_seq`` and ``item_pos`` say where a row
    stood in the export or on the captured pages."""
    old = (
        _latest_kakaomap_export_rows(spark, tables_dir)
        .groupBy("place_id", "date", "content")
        .agg(F.min_by("rating", "row_no").alias("rating"), F.min("row_no").alias("row_no"))
        .withColumn("origin", F.lit("export"))
    )
    new = K.collect_kakaomap_reviews(spark, tables_dir).select(
        "place_id", "date", "content", "rating", "snapshot_seq", "item_pos"
    )
    added = new.join(old.select("place_id", "date", "content"), ["place_id", "date", "content"], "left_anti")
    return old.unionByName(added.withColumn("origin", F.lit("collected")), allowMissingColumns=True)


def merge_reviews_into_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged review set of every kakaomap place, with each row's origin."""
    return merged_export_rows(spark, tables_dir).select("place_id", "date", "content", "rating", "origin")


def export_collection_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kakaomap place with both an export and collected reviews: pairs
    only in the fresh collection ('added') or only in the export ('gone').  An
    export may hold no reviews at all."""
    old = _latest_kakaomap_export_rows(spark, tables_dir).select("place_id", "date", "content").distinct()
    new = K.collect_kakaomap_reviews(spark, tables_dir).select("place_id", "date", "content").distinct()
    exported = X.latest_exports(spark, tables_dir, "kakaomap").select("place_id").distinct()
    places = exported.join(new.select("place_id").distinct(), "place_id")
    o = old.join(places, "place_id", "left_semi").withColumn("in_old", F.lit(True))
    n = new.join(places, "place_id", "left_semi").withColumn("in_new", F.lit(True))
    both = o.join(n, ["place_id", "date", "content"], "full_outer")
    side = F.when(F.col("in_old").isNull(), F.lit("added")).when(F.col("in_new").isNull(), F.lit("gone"))
    return both.select("place_id", "date", "content", side.alias("side")).where(F.col("side").isNotNull())


# --- captures ------------------------------------------------------------------


def _distinct_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot_id without the page (html pruned from the scan)."""
    snaps = read_table(spark, tables_dir, "page_snapshots")
    return snaps.select("snapshot_id", "source", "place_id", "snapshot_seq", "captured_at", "loaded_at").dropDuplicates(
        ["snapshot_id"]
    )


def capture_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC capture day: captures, late arrivals (over an
    hour) and the largest delay in whole seconds."""
    caps = _distinct_captures(spark, tables_dir)
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros("captured_at")) / F.lit(1_000_000)).cast("bigint")
    return (
        caps.select("source", utc_day(F.col("captured_at")).alias("day"), delay.alias("delay"))
        .groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("delay") > 3600, F.lit(1))).alias("n_late"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def place_catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog places never captured and captured places missing from the
    catalog, with capture counts."""
    snaps = read_table(spark, tables_dir, "page_snapshots").where(F.col("source").isin(*REVIEW_SOURCES))
    captured = snaps.groupBy("source", "place_id").agg(F.count_distinct("snapshot_id").alias("n_captures"))
    catalog = read_table(spark, tables_dir, "places").select("source", "place_id", F.lit(True).alias("listed"))
    both = catalog.join(captured, ["source", "place_id"], "full_outer")
    issue = F.when(F.col("n_captures").isNull(), F.lit("never_captured")).when(F.col("listed").isNull(), F.lit("not_in_catalog"))
    return both.select(
        "source", "place_id", issue.alias("issue"), F.coalesce(F.col("n_captures"), F.lit(0)).cast("bigint").alias("n_captures")
    ).where(F.col("issue").isNotNull())


# --- review summaries ------------------------------------------------------------


def _rated(reviews: DataFrame) -> DataFrame:
    """Add ``rating_value``: the rating text read as a finite number, else null."""
    with_value = reviews.withColumn("rating_value", py_float(py_strip(F.col("rating"))))
    return with_value.withColumn("rating_value", F.when(is_finite(F.col("rating_value")), F.col("rating_value")))


def place_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: reviews, rated reviews and average/lowest/highest rating."""
    rows = _rated(R.collect_all_reviews(spark, tables_dir))
    return rows.groupBy("source", "place_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating_value").alias("n_rated"),
        F.avg("rating_value").alias("avg_rating"),
        F.min("rating_value").alias("min_rating"),
        F.max("rating_value").alias("max_rating"),
    )


TOP_PLACES = 10
MIN_RATED = 20


def top_rated_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten places per source by average rating among places with at
    least 20 rated reviews.  ``row_number() <= 10`` lets Spark keep a partial
    top ten per task before the shuffle."""
    summary = place_rating_summary(spark, tables_dir).where(F.col("n_rated") >= MIN_RATED)
    w = Window.partitionBy("source").orderBy(F.col("avg_rating").desc(), F.col("n_rated").desc(), F.col("place_id").asc())
    ranked = summary.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= TOP_PLACES).select(
        "source", F.col("rank").cast("int"), "place_id", "avg_rating", "n_rated"
    )


_DOTTED = "^([0-9]{4})\\.([0-9]{2})\\.([0-9]{2})\\."  # 2024.03.05.
_KOREAN = "^([0-9]{4})년 ([0-9]{1,2})월 ([0-9]{1,2})일"  # 2024년 3월 5일


def display_day(date_text) -> "F.Column":
    """The real calendar day that a display date names in full, else null."""
    d = py_strip(date_text)
    parts = []
    for pattern in (_DOTTED, _KOREAN):
        parts.append([F.regexp_extract(d, pattern, i) for i in (1, 2, 3)])
    dotted = d.rlike(_DOTTED)
    korean = d.rlike(_KOREAN)
    y, m, day = [F.when(dotted, parts[0][i]).when(korean, parts[1][i]).cast("int") for i in range(3)]
    first = F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))
    return F.when((day >= 1) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def display_month(date_text) -> "F.Column":
    """'YYYY-MM' of a display date that names a real day, else null."""
    day = display_day(date_text)
    return F.when(day.isNotNull(), F.format_string("%04d-%02d", F.year(day), F.month(day)))


SAME_ERROR = 1e-6  # splits whose errors differ by no more are equally good


def rating_shifts(rated: DataFrame) -> DataFrame:
    """The day that best splits each place's ratings (source, place_id, day,
    rating_value, none null) into an earlier and a later level; the earliest of
    equally good ones.  Places rated on one day only have none.

    The best split leaves the smallest squared error around the averages of its
    two parts.  The error that a split removes follows from the sums of the parts,
    so ratings are summed per day first, and a window holds one row a day."""
    place = ["source", "place_id"]
    days = rated.groupBy(*place, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating_value").alias("total"))
    whole = Window.partitionBy(*place)
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        *place, "day", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("before"),
        F.sum("n").over(whole).alias("n_all"), F.sum("total").over(whole).alias("all"),
    ).where(F.col("n_before").isNotNull())
    n_after = F.col("n_all") - F.col("n_before")
    off = F.col("before") - F.col("n_before") * F.col("all") / F.col("n_all")
    splits = splits.withColumn("removed", off * off * (1 / F.col("n_before") + 1 / n_after))
    best = splits.withColumn("most", F.max("removed").over(whole)).where(F.col("removed") >= F.col("most") - SAME_ERROR)
    split = F.struct(
        F.col("day").alias("shift_day"), "n_before", n_after.alias("n_after"), (F.col("before") / F.col("n_before")).alias("avg_before"),
        ((F.col("all") - F.col("before")) / n_after).alias("avg_after"),
    )
    return best.groupBy(*place).agg(F.min(split).alias("split")).select(*place, "split.*")


def place_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when each place is rated better or worse: the day that best splits
    its rated, dated reviews into two levels."""
    rows = _rated(R.collect_all_reviews(spark, tables_dir)).withColumn("day", display_day(F.col("date")))
    return rating_shifts(rows.where("rating_value IS NOT NULL AND day IS NOT NULL"))


def reviews_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected reviews per source and month of their display date
    (null month for relative, yearless or empty dates)."""
    rows = R.collect_all_reviews(spark, tables_dir)
    return rows.groupBy("source", display_month(F.col("date")).alias("month")).agg(F.count(F.lit(1)).alias("n"))


def navermap_visit_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each visit time, reservation and wait time value occurs
    among collected navermap reviews, with its share of reviews."""
    rows = R.collect_navermap_reviews(spark, tables_dir)
    stacked = rows.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("visit_time", "reservation", "wait_time")]
            )
        ).alias("t")
    ).select("t.kind", "t.value")
    counts = stacked.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("kind"))  # every review has one value per kind
    return counts.select("kind", "value", "n", (F.col("n") / total).alias("share"))


TOP_WORDS = 10
LEAST_REVIEWS_WITH_WORD = 2


def place_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each place's reviews apart: the number of its
    reviews with the word times ln(places with any word / places with this word).

    Words are counted per place first; what follows moves one row a place and
    word, not one a review."""
    rows = R.collect_all_reviews(spark, tables_dir)
    words = F.array_distinct(F.split("content", f"{PY_WHITESPACE_CLASS}+"))
    per_place = write_through(
        rows.select("source", "place_id", F.explode(words).alias("word"))
        .where(F.col("word") != "")
        .groupBy("source", "place_id", "word")
        .agg(F.count(F.lit(1)).alias("n_reviews")),
        "place-words",
    )
    n_all = per_place.select("source", "place_id").distinct().count()
    places = per_place.groupBy("word").agg(F.count(F.lit(1)).alias("n_places"))
    score = F.round(F.col("n_reviews") * F.log(F.lit(float(n_all)) / F.col("n_places")), 6)
    scored = (
        per_place.where(F.col("n_reviews") >= LEAST_REVIEWS_WITH_WORD).join(places, "word").withColumn("score", score).where("score > 0")
    )
    best = Window.partitionBy("source", "place_id").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_WORDS)
    return ranked.select("source", "place_id", "rank", "word", "n_reviews", "n_places", "score")


# --- master table ----------------------------------------------------------------


def review_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review ever collected or exported, once, with its first readable
    rating (exports before collections, each in order), its calendar day, where it
    was found and its place's catalogue data.

    The table is written to the shared folder, and beside it what was left out:
    broken exports and rejected items, each with the reason."""
    key = ["source", "place_id", "date", "content"]
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("date", "content")]
    exported = X.parse_exports(read_table(spark, tables_dir, "review_exports").where(F.col("source").isin(*REVIEW_SOURCES)))
    old = exported.where(F.col("row_no").isNotNull()).select(
        "source", "place_id", *text, "rating", "export_id",
        F.struct(F.lit(False).alias("collected"), F.col("exported_at").alias("at"), F.col("export_id").alias("page"), F.col("row_no").alias("pos")).alias("found"),
    )
    new = R.collect_all_reviews(spark, tables_dir).select(
        "source", "place_id", *text, "rating", F.lit(None).cast("long").alias("export_id"),
        F.struct(F.lit(True).alias("collected"), F.lit(None).cast("timestamp").alias("at"), F.col("snapshot_seq").alias("page"), F.col("item_pos").alias("pos")).alias("found"),
    )
    reviews = _rated(old.unionByName(new)).groupBy(*key).agg(
        F.min_by("rating_value", F.when(F.col("rating_value").isNotNull(), F.col("found"))).alias("rating"),
        F.count_distinct("export_id").alias("n_exports"),
        F.max("found.collected").alias("collected"),
    )
    places = read_table(spark, tables_dir, "places").select("source", "place_id", py_strip(F.col("place_name")).alias("place_name"), "district")
    left_out = X.export_problems(spark, tables_dir).select(
        F.lit("export").alias("kind"), "source", "place_id", F.col("export_id").alias("found_in"), "reason"
    ).unionByName(
        R.reject_malformed_diningcode_items(spark, tables_dir).select(
            F.lit("item").alias("kind"), F.lit("diningcode").alias("source"), "place_id", F.col("snapshot_seq").alias("found_in"), "reason"
        )
    )
    write_through(left_out, "review-master-rejects")
    master = reviews.join(places, ["source", "place_id"], "left").select(
        *key, "rating", display_day(F.col("date")).alias("review_date"), "n_exports", "collected", "place_name", "district"
    )
    return write_through(master, "review-master")


# --- sketches ------------------------------------------------------------------

DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation


def approx_distinct_reviews_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-empty review contents per place over all its
    captures (HyperLogLog++, mergeable partial sketches per task).  Copies of a
    page add nothing distinct, so they stay in and no item is shuffled."""
    frames = []
    for source in REVIEW_SOURCES:
        items = sites.site_items(sites.captures(spark, tables_dir, [source]), source).select("source", "place_id", "content")
        frames.append(items)
    items = frames[0].unionByName(frames[1]).unionByName(frames[2]).where(F.col("content") != "")
    return items.groupBy("source", "place_id").agg(F.approx_count_distinct("content", DISTINCT_RSD).alias("approx_distinct"))


QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rated reviews and approximate median and 90th percentile."""
    rated = _rated(R.collect_all_reviews(spark, tables_dir)).where(F.col("rating_value").isNotNull())
    q = F.percentile_approx("rating_value", [0.5, 0.9], QUANTILE_ACCURACY)
    return rated.groupBy("source").agg(F.count(F.lit(1)).alias("n_rated"), q.alias("q")).select(
        "source", "n_rated", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_daily_active_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: estimated distinct accounts sending a valid request."""
    valid = S.valid_requests(spark, tables_dir)
    return valid.groupBy(utc_day(F.col("sent_at")).alias("day")).agg(
        F.approx_count_distinct("email", DISTINCT_RSD).alias("approx_emails"), F.count(F.lit(1)).alias("n_requests")
    )


HEAVY_SHARE = 0.01


def approx_heavy_request_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails sending at least 1% of all valid requests.  Counts come from a
    hash aggregation with map-side combining, so they are exact (an exact
    count meets any undercount bound) and the hot sender costs nothing extra;
    the total is one scalar computed first."""
    valid = S.valid_requests(spark, tables_dir)
    total = valid.count()
    counts = valid.groupBy("email").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(HEAVY_SHARE * total))


# Independent DuckDB statements of some reports, over views named like the
# input tables; used to check the Spark jobs.
CAPTURE_ARRIVAL_DELAYS_SQL = """
WITH caps AS (SELECT DISTINCT snapshot_id, source, captured_at, loaded_at FROM page_snapshots),
d AS (
  SELECT source,
    DATE '1970-01-01' + CAST(floor(epoch_us(captured_at) / 86400000000) AS INTEGER) AS day,
    CAST(floor((epoch_us(loaded_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS delay
  FROM caps
)
SELECT source, day, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_s
FROM d GROUP BY source, day
"""

PLACE_CATALOG_COVERAGE_SQL = """
WITH captured AS (
  SELECT source, place_id, count(DISTINCT snapshot_id) AS n_captures FROM page_snapshots
  WHERE source IN ('diningcode', 'kakaomap', 'navermap') GROUP BY source, place_id
)
SELECT coalesce(p.source, c.source) AS source, coalesce(p.place_id, c.place_id) AS place_id,
  CASE WHEN c.place_id IS NULL THEN 'never_captured' ELSE 'not_in_catalog' END AS issue,
  coalesce(c.n_captures, 0) AS n_captures
FROM places p FULL OUTER JOIN captured c ON p.source = c.source AND p.place_id = c.place_id
WHERE c.place_id IS NULL OR p.place_id IS NULL
"""
