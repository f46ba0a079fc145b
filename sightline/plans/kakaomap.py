"""Kakaomap collection jobs.

Kakaomap pages show a sliding window of the latest loaded reviews, so one
place is captured many times and most reviews are seen in many captures.  The
collector keeps each non-empty review the first time its (date, content) is
seen for the place, stops before a capture once 500 rows are held, and stops
after 8 consecutive captures that add nothing.  The jobs here compute that
collection and the reports around it for every place at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import collection as C
from sightline.operators.materialize import write_through
from sightline.operators.sites import kakaomap_items, stored_items


def _nonempty(items: DataFrame) -> DataFrame:
    return items.where(F.col("item_pos").isNotNull() & (F.col("content") != ""))


def _capture_table(items_all: DataFrame) -> DataFrame:
    """One row per capture with all-item and non-empty counts (zeros kept).

    Items are summed up where they lie.  Each delivery of a capture has one first
    row, so these tell how often its items were counted."""
    filled = F.col("item_pos").isNotNull() & (F.col("content") != "")
    delivered = F.count_if(F.coalesce("item_pos", F.lit(0)) == 0)
    captured = items_all.groupBy("place_id", "snapshot_seq", "snapshot_id").agg(
        F.max("n_items").alias("n_items"), (F.count_if(filled) / delivered).alias("n_nonempty")
    )
    return captured.groupBy("place_id", "snapshot_seq").agg(
        F.max("n_items").cast("int").alias("n_items"), F.sum("n_nonempty").cast("int").alias("n_nonempty")
    )


def kakaomap_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating of every kakaomap item: the first hidden grade text that reads
    as a number, unchanged, and how many grade texts were looked at."""
    return kakaomap_items(spark, tables_dir).select("snapshot_id", "item_pos", "rating", "n_candidates")


def kakaomap_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned body of every kakaomap item (empty ones included)."""
    return kakaomap_items(spark, tables_dir).select("snapshot_id", "item_pos", "content")


def dedup_first_seen_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sighting of every distinct non-empty review per place, with no
    target or stall rule, and how often it was seen."""
    return C.first_sightings(_nonempty(kakaomap_items(spark, tables_dir)))


def _walk(items_all: DataFrame, target, patience):
    """First sightings and the walk over the captures, from stored kakaomap items."""
    # stored: the texts of all sightings are shuffled once, for the counts and the rows
    first = write_through(C.first_sightings(_nonempty(items_all)).drop("n_sightings"), "first-sightings")
    walk = C.capture_walk(_capture_table(items_all), C.new_per_capture(first), target=target, patience=patience)
    return first, walk


def _kept_reviews(first: DataFrame, walk: DataFrame) -> DataFrame:
    # the walk reads a place's captures up to one of them.  A table of places is
    # small, and as it is stored, Spark knows that and leaves the reviews in place
    read = walk.where("kept").groupBy("place_id").agg(F.max("snapshot_seq").alias("last_seq"), F.max("first_stall_seq").alias("first_stall_seq"))
    return first.join(write_through(read, "walked-places"), "place_id").where("snapshot_seq <= last_seq").drop("last_seq")


def collect_kakaomap_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's rows: first-seen non-empty reviews of the captures the
    walk reads, stopping at the 500-row target or an 8-capture stall."""
    return collected(stored_items(spark, tables_dir, ["kakaomap"]))


def collected(items: DataFrame) -> DataFrame:
    """:func:`collect_kakaomap_reviews` from stored kakaomap items."""
    first, walk = _walk(items, C.ROW_TARGET, C.STALL_PATIENCE)
    return _kept_reviews(first, walk).select(
        F.lit("kakaomap").alias("source"), "place_id", "snapshot_seq", "item_pos", "rating", "date", "content"
    )


def limit_reviews_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen reviews of the captures before which fewer than 500 rows
    were held (the crossing capture kept whole); no stall rule."""
    first, walk = _walk(stored_items(spark, tables_dir, ["kakaomap"]), C.ROW_TARGET, None)
    return _kept_reviews(first, walk).select("place_id", "date", "content", "rating", "snapshot_seq")


def limit_reviews_by_stall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen reviews of the captures before the 8th consecutive capture
    adding nothing; ``stopped_at`` is that capture's snapshot_seq."""
    first, walk = _walk(stored_items(spark, tables_dir, ["kakaomap"]), None, C.STALL_PATIENCE)
    return _kept_reviews(first, walk).select(
        "place_id", "date", "content", "rating", "snapshot_seq", F.col("first_stall_seq").alias("stopped_at")
    )


def collection_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture: items loaded, non-empty items, new reviews and the
    running total, zeros kept."""
    _, walk = _walk(stored_items(spark, tables_dir, ["kakaomap"]), None, None)
    return walk.select("place_id", "snapshot_seq", "n_items", "n_nonempty", "n_new", "running_total")


def collection_stop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each place's collection stopped, where, with how many rows."""
    _, walk = _walk(stored_items(spark, tables_dir, ["kakaomap"]), C.ROW_TARGET, C.STALL_PATIENCE)
    return C.stop_reasons(walk)


def repeated_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place: item sightings, distinct reviews, and distinct reviews seen
    with two or more different rating texts."""
    per_review = (
        _nonempty(kakaomap_items(spark, tables_dir))
        .groupBy("place_id", "date", "content")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rating").alias("n_ratings"))
    )
    return per_review.groupBy("place_id").agg(
        F.sum("n").cast("bigint").alias("n_sightings"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("n_ratings") >= 2, F.lit(1))).alias("n_rating_conflicts"),
    )
