"""Streaming review collection.

``stream_kakaomap_reviews`` emits each distinct non-empty kakaomap review of
a place exactly once, as first seen in arrival order.  The seen set never
expires, so it cannot be a watermarked state store: the reviews already
emitted are the seen set, and each micro-batch anti-joins its first
sightings against them before appending.

``stream_collection_progress`` keeps, per capture of the three sources, the
item count, the reviews new to the place and the place's running total in
arrival order; processed snapshot ids, seen reviews and per-place totals are
the state tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators import sites
from sightline.operators.keyed import attach
from sightline.operators.materialize import write_through
from sightline.operators.scan import Agg, prefix_scan
from sightline.session import new_work_dir
from sightline.sources.tables import REVIEW_SOURCES
from sightline.streaming.common import read_batches, read_stream, run_until_caught_up, write_batch

KAKAOMAP_REVIEWS = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("snapshot_seq", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PAGE_COLUMNS = ["snapshot_id", "source", "place_id", "snapshot_seq", "loaded_at", "html"]


def _arrival_first(items: DataFrame, keys) -> DataFrame:
    first = F.min(F.struct("loaded_at", "snapshot_seq", "item_pos", "rating")).alias("f")
    return items.groupBy(*keys).agg(first).select(
        *keys, F.col("f.rating").alias("rating"), F.col("f.snapshot_seq").alias("snapshot_seq"),
        F.col("f.item_pos").alias("item_pos"), F.col("f.loaded_at").alias("loaded_at"),
    )


def kakaomap_review_batch(pages: DataFrame, emitted: DataFrame) -> DataFrame:
    """New reviews of one micro-batch of pages, given those already emitted."""
    pages = pages.where((F.col("source") == "kakaomap") & F.col("html").isNotNull()).select(*PAGE_COLUMNS)
    items = sites.site_items(pages, "kakaomap").where(F.col("item_pos").isNotNull() & (F.col("content") != ""))
    keys = ["place_id", "date", "content"]
    first = write_through(_arrival_first(items, keys), "batch-first-sightings")  # read twice below
    # only the places in this batch matter: the (small) place set filters the
    # ever-growing emitted table before it is shuffled
    relevant = emitted.select(*keys).join(first.select("place_id").distinct(), "place_id", "left_semi")
    return first.join(relevant, keys, "left_anti").select(*KAKAOMAP_REVIEWS.names)


def stream_kakaomap_reviews(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the kakaomap review stream over everything available and return
    the emitted reviews."""
    root = work_dir or new_work_dir(spark, "stream-kakaomap")
    out = f"{root}/reviews"

    def process(batch: DataFrame, batch_id: int) -> None:
        emitted = read_batches(spark, out, KAKAOMAP_REVIEWS, before=batch_id)
        write_batch(kakaomap_review_batch(batch, emitted), out, batch_id)

    stream = read_stream(spark, tables_dir, "page_snapshots")
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, out, KAKAOMAP_REVIEWS).select(
        "place_id", "date", "content", "rating", "snapshot_seq", "item_pos"
    )


PROGRESS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("snapshot_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("n_items", T.IntegerType()),
    T.StructField("n_new", T.IntegerType()),
    T.StructField("running_total", T.LongType()),
])

SEEN = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("content", T.StringType()),
])


def progress_batch(pages: DataFrame, done: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(progress rows, newly seen reviews) of one micro-batch, given the
    progress rows and seen reviews of earlier batches."""
    pages = pages.where(F.col("source").isin(*REVIEW_SOURCES) & F.col("html").isNotNull()).select(*PAGE_COLUMNS)
    frames = [
        sites.site_items(pages.where(F.col("source") == s), s).select(
            "snapshot_id", "source", "place_id", "snapshot_seq", "loaded_at", "n_items", "item_pos", "date", "content"
        )
        for s in REVIEW_SOURCES
    ]
    # read by several branches: parse once, where the pages lie.  Copies of a
    # capture change neither its count nor the first sighting of a review, and
    # the reviews of captures done earlier have been seen
    items = write_through(frames[0].unionByName(frames[1]).unionByName(frames[2]), "progress-items")
    places = write_through(items.select("source", "place_id").distinct(), "progress-places")
    done = done.join(places, ["source", "place_id"], "left_semi")
    seen = seen.join(places, ["source", "place_id"], "left_semi")
    capture = F.struct("source", "place_id", "snapshot_seq", "loaded_at", F.col("n_items").cast("int").alias("n_items"))
    caps = items.groupBy("snapshot_id").agg(F.min(capture).alias("capture")).select("snapshot_id", "capture.*")
    caps = caps.join(done.select("snapshot_id"), "snapshot_id", "left_anti")
    keys = ["source", "place_id", "date", "content"]
    reviews = items.where(F.col("item_pos").isNotNull() & (F.col("content") != ""))
    first = reviews.groupBy(*keys).agg(F.min(F.struct("loaded_at", "snapshot_seq", "snapshot_id")).alias("f"))
    # reviews without a date count as seen too, so nulls have to match
    known = seen.select(*[F.col(k).alias(f"seen_{k}") for k in keys])
    new = first.join(known, reduce(and_, [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in keys]), "left_anti")
    new = write_through(new, "progress-new")  # counted here, and kept as seen by the caller
    n_new = new.groupBy(F.col("f.snapshot_id").alias("snapshot_id")).agg(F.count(F.lit(1)).cast("int").alias("n_new"))
    caps = caps.join(n_new, "snapshot_id", "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)))
    carried = done.groupBy("source", "place_id").agg(F.max("running_total").alias("carried"))
    block = F.floor(F.unix_micros("loaded_at") / F.lit(3_600_000_000))
    scanned = prefix_scan(
        caps, ["source", "place_id"], "loaded_at", [Agg("in_batch", "sum", F.col("n_new").cast("bigint"))],
        block=block, tie_breakers=["snapshot_seq", "snapshot_id"],
    )
    # per-place carry attached per arrival-hour block: no hot-place partition
    progress = attach(scanned, carried, ["source", "place_id"], block).select(
        *[c for c in PROGRESS.names if c != "running_total"],
        (F.coalesce("carried", F.lit(0)) + F.col("in_batch")).cast("bigint").alias("running_total"),
    )
    return progress, new.select(*keys)


def stream_collection_progress(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the progress stream over everything available and return one
    row per capture."""
    root = work_dir or new_work_dir(spark, "stream-progress")
    progress_root, seen_root = f"{root}/progress", f"{root}/seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, progress_root, PROGRESS, before=batch_id)
        seen = read_batches(spark, seen_root, SEEN, before=batch_id)
        progress, new = progress_batch(batch, done, seen)
        write_batch(new, seen_root, batch_id)
        write_batch(progress, progress_root, batch_id)

    stream = read_stream(spark, tables_dir, "page_snapshots")
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{root}/checkpoint")
    return read_batches(spark, progress_root, PROGRESS).select(
        "snapshot_id", "source", "place_id", "snapshot_seq", "n_items", "n_new", "running_total"
    )
