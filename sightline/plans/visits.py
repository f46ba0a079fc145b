"""Return visits to review pages, and how fast places gain reviews.

Places are captured in one session and some are visited again about weekly.
The capture tool may record a return visit under no place or under another
one; the address it asked for tells the right place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators import sites
from sightline.plans.accounts import utc_day
from sightline.sources.tables import REVIEW_SOURCES, read_table

# the first path segment of scheme://host/segment, as written
ADDRESS_ID_REGEX = "^[^:/?#]+://[^/?#]*/([^/?#]+)"


def attribute_page_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue place of each return visit: the one its address names,
    else the recorded one, each only if the catalogue lists it for the source;
    ``basis`` says which (url, recorded or none)."""
    visits = (
        read_table(spark, tables_dir, "page_revisits")
        .select("revisit_id", "source", F.col("place_id").alias("recorded_place_id"), "request_url")
        .dropDuplicates(["revisit_id"])
        .withColumn("address_id", F.regexp_extract("request_url", ADDRESS_ID_REGEX, 1))
    )
    listed = read_table(spark, tables_dir, "places").select("source", "place_id").distinct()
    by_address = listed.select("source", F.col("place_id").alias("address_id"), F.col("place_id").alias("named"))
    by_record = listed.select("source", F.col("place_id").alias("recorded_place_id"), F.col("place_id").alias("recorded"))
    both = visits.join(by_address, ["source", "address_id"], "left").join(by_record, ["source", "recorded_place_id"], "left")
    basis = F.when(F.col("named").isNotNull(), "url").when(F.col("recorded").isNotNull(), "recorded").otherwise("none")
    return both.select(
        "revisit_id", "source", F.coalesce("named", "recorded").alias("place_id"), basis.alias("basis"), "recorded_place_id"
    )


# The same attribution in DuckDB.
PAGE_REVISIT_PLACES_SQL = """
WITH visits AS (
  SELECT DISTINCT revisit_id, source, place_id AS recorded_place_id,
    regexp_extract(request_url, '^[^:/?#]+://[^/?#]*/([^/?#]+)', 1) AS address_id
  FROM page_revisits
)
SELECT v.revisit_id, v.source, coalesce(a.place_id, r.place_id) AS place_id,
  CASE WHEN a.place_id IS NOT NULL THEN 'url' WHEN r.place_id IS NOT NULL THEN 'recorded' ELSE 'none' END AS basis,
  v.recorded_place_id
FROM visits v
LEFT JOIN places a ON a.source = v.source AND a.place_id = v.address_id
LEFT JOIN places r ON r.source = v.source AND r.place_id = v.recorded_place_id
"""


def place_review_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and week with a capture: captures, reviews first seen then, and
    how many were new in the place's captured week before.

    Pages are read where they lie and only review texts move.  A review counts in
    the week of the earliest capture showing it, a minimum that copies of a
    page do not change."""
    places = attribute_page_revisits(spark, tables_dir).where(F.col("place_id").isNotNull()).select("revisit_id", "place_id")
    again = (
        read_table(spark, tables_dir, "page_revisits")
        .where(F.col("html").isNotNull() & F.col("source").isin(*REVIEW_SOURCES))
        .select("revisit_id", "source", "captured_at", "html")
    )
    key = ["source", "place_id"]
    shown = []
    for source in REVIEW_SOURCES:
        first_session = sites.captures(spark, tables_dir, [source], ["captured_at"])
        later = again.where(F.col("source") == source)
        shown.append(sites.shown_reviews(first_session, source).select(*key, "date", "content", "captured_at"))
        shown.append(sites.shown_reviews(later, source).join(places, "revisit_id").select(*key, "date", "content", "captured_at"))
    reviews = shown[0]
    for more in shown[1:]:
        reviews = reviews.unionByName(more)
    week = F.trunc(utc_day(F.col("captured_at")), "week").alias("week")
    first_seen = reviews.groupBy(*key, "date", "content").agg(F.min("captured_at").alias("captured_at"))
    new = first_seen.groupBy(*key, week).agg(F.count(F.lit(1)).alias("n_new"))

    snaps = read_table(spark, tables_dir, "page_snapshots").where(F.col("html").isNotNull() & F.col("source").isin(*REVIEW_SOURCES))
    captures = snaps.select("snapshot_id", *key, "captured_at").dropDuplicates(["snapshot_id"]).drop("snapshot_id")
    visits = again.drop("html").dropDuplicates(["revisit_id"]).join(places, "revisit_id").drop("revisit_id")
    weeks = captures.unionByName(visits).groupBy(*key, week).agg(F.count(F.lit(1)).alias("n_captures"))
    counted = weeks.join(new, [*key, "week"], "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)))
    before = F.lag("n_new").over(Window.partitionBy(*key).orderBy("week"))
    return counted.select(*key, "week", "n_captures", "n_new", before.alias("previous_new"))
