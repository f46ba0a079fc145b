"""What happened to reviews after a place's first visit: edited or taken down.

A place's captures in ``page_snapshots`` are its first visit; weekly visits and
later checks are return captures.  A return capture shows the newest reviews
only, so a review missing from it need not be gone, and a text not seen before
may be a new review or an old one reworded.  The two review lists are aligned:
equal reviews match, and what is left pairs up by date and likeness, each review
at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import python_float_repr
from sightline.operators import sites
from sightline.operators.materialize import write_through
from sightline.plans.similarity import words_of
from sightline.plans.visits import attribute_page_revisits
from sightline.sources.tables import REVIEW_SOURCES, read_table

PLACE = ["source", "place_id"]
EDIT = [*PLACE, "date", "old_rating", "old_content", "new_rating", "new_content"]
REVIEW_PAIR = ["old_content", "old_rating", "new_content", "new_rating"]


def visited_reviews(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(reviews of first visits, items of return captures): the reviews that
    collectors would take from every capture.  First visits show most reviews
    many times: each is kept once, with ``rank``, where it stood first, and
    ``last_shown``.  Items of return captures have ``visit`` naming the capture."""
    first = shown_items(spark, tables_dir, "page_snapshots", F.struct("snapshot_seq").alias("visit"))
    # one number, captures first: unlike structs, numbers are aggregated without sorting all texts
    capture = F.coalesce("visit.snapshot_seq", F.lit(-(1 << 63))).cast("decimal(19,0)")
    rank = capture * F.lit(1 << 31).cast("decimal(10,0)") + F.col("item_pos")
    first = first.groupBy(*PLACE, "date", "rating", "content").agg(F.min(rank).alias("rank"), F.max("captured_at").alias("last_shown"))
    visit = lambda table, key: F.struct(F.lit(table).alias("table"), F.col(key).alias("id")).alias("visit")
    places = attribute_page_revisits(spark, tables_dir).where("place_id IS NOT NULL").select(F.col("revisit_id").alias("id"), "place_id")
    revisits = shown_items(spark, tables_dir, "page_revisits", visit("page_revisits", "revisit_id")).drop("place_id")
    revisits = revisits.withColumn("id", F.col("visit.id")).join(places, "id").drop("id")
    later = revisits.unionByName(shown_items(spark, tables_dir, "page_rechecks", visit("page_rechecks", "recheck_id")))
    return write_through(first, "first-reviews"), write_through(later.drop("item_pos").distinct(), "return-reviews")


def shown_items(spark: SparkSession, tables_dir: str, table: str, visit: Column) -> DataFrame:
    """Items that collectors would take from the pages of ``table``, read where
    they lie.  The last item of a page that breaks off may be cut short and is left out."""
    pages = read_table(spark, tables_dir, table).where(F.col("html").isNotNull() & F.col("source").isin(*REVIEW_SOURCES))
    pages = pages.select(visit, *PLACE, "captured_at", F.col("html").contains("</html>").alias("whole"), "html")
    items = None
    for source in REVIEW_SOURCES:
        shown = sites.shown_reviews(pages.where(F.col("source") == source), source)
        if source == "diningcode":
            shown = shown.withColumn("rating", python_float_repr(F.col("rating")))
        shown = shown.where(F.col("whole") | (F.col("item_pos") < F.col("n_items") - 1))
        shown = shown.select("visit", *PLACE, "captured_at", "item_pos", "date", "rating", "content")
        items = shown if items is None else items.unionByName(shown)
    return items


def agree(x: str, y: str) -> Column:
    """Ratings agree if they are equal or one of them is not shown."""
    return (F.col(x) == F.col(y)) | (F.col(x) == "") | (F.col(y) == "")


def similar_reviews(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new reviews of equal place and date whose word sets have a Jaccard
    similarity of 1/2 or more.  Such sets of n and m words share one of the
    first n // 2 + 1 and m // 2 + 1 words in any common order, here the longest
    first, so only reviews with a rarer word in common meet."""
    def by_length_of(name: str) -> Column:
        words = F.array_distinct(words_of(F.col(f"{name}.content")))
        return F.array_sort(F.transform(words, lambda w: F.struct((-F.length(w)).alias("rank"), w.alias("word"))))

    def side(reviews: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        numbered = reviews.select(F.monotonically_increasing_id().alias(f"{name}_id"), *PLACE, "date", F.struct("content", "rating").alias(name))
        words = write_through(numbered.withColumn(f"{name}_words", F.transform(by_length_of(name), lambda w: w["word"])), f"{name}-words")
        first = F.slice(f"{name}_words", F.lit(1), F.floor(F.size(f"{name}_words") / 2).cast("int") + 1)
        meeting = F.explode(F.transform(first, lambda w: F.xxhash64(*PLACE, "date", w))).alias("meeting")
        return words, words.select(f"{name}_id", meeting)

    # reviews meet by number, and at a hash of place, date and word; texts join
    # the pairs only afterwards, when place and date are compared themselves
    (old_words, old_index), (new_words, new_index) = side(old, "old"), side(new, "new")
    pairs = old_index.join(new_index, "meeting").drop("meeting").distinct()
    pairs = pairs.join(old_words, "old_id").join(new_words, ["new_id", *PLACE, "date"])
    shared = F.size(F.array_intersect("old_words", "new_words"))
    every = F.size(F.array_union("old_words", "new_words"))
    return pairs.where(2 * shared >= every).select(
        *PLACE, "date", F.col("old.rating").alias("old_rating"), F.col("old.content").alias("old_content"),
        F.col("new.rating").alias("new_rating"), F.col("new.content").alias("new_content"), (shared / every).alias("likeness"),
    )


def pair_up(candidates: DataFrame) -> DataFrame:
    """The pairs of each page and date, most alike first, each review once."""
    page = ["visit", "date"]
    rest = [c for c in candidates.columns if c not in (*page, *REVIEW_PAIR, "likeness")]
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("likeness")).alias("order"), *REVIEW_PAIR, *rest)))

    def taken(pair: Column, other: Column) -> Column:
        same = lambda side: (pair[f"{side}_content"] == other[f"{side}_content"]) & (pair[f"{side}_rating"] == other[f"{side}_rating"])
        return same("old") | same("new")

    def keep(kept: Column, pair: Column) -> Column:
        return F.when(F.exists(kept, lambda other: taken(pair, other)), kept).otherwise(F.concat(kept, F.array(pair)))

    pages = candidates.groupBy(*page).agg(best_first.alias("pairs"))
    none = F.slice("pairs", 1, 0)
    return pages.select(*page, F.inline(F.aggregate("pairs", none, keep))).select(*[c for c in candidates.columns if c != "likeness"])


def edits_by_visit(first: DataFrame, later: DataFrame) -> DataFrame:
    """The edited reviews that each return capture shows against the first
    visit: ``visit``, ``captured_at`` and the columns of EDIT."""
    # only reviews of places and dates that return captures show can have changed there
    dates = write_through(later.select(*PLACE, "date").distinct(), "return-dates")
    old = write_through(first.select(*PLACE, "date", "rating", "content").join(dates, [*PLACE, "date"], "left_semi"), "first-reviews")
    known = old.withColumnRenamed("rating", "old_rating")
    key = [*PLACE, "date", "content"]
    same = [later[c] == known[c] for c in key]
    new = write_through(later.join(known, [*same, agree("rating", "old_rating")], "left_anti"), "new-reviews")
    similar = similar_reviews(old, new.select(*PLACE, "date", "rating", "content").distinct())
    found = new.select("visit", "captured_at", *PLACE, "date", F.col("rating").alias("new_rating"), F.col("content").alias("new_content"))
    candidates = found.join(similar, [*PLACE, "date", "new_rating", "new_content"])
    # old reviews that the capture still shows are no candidates
    shown = later.select("visit", "date", F.col("content").alias("old_content"), "rating").alias("shown")
    on = [candidates[c] == F.col(f"shown.{c}") for c in ("visit", "date", "old_content")]
    free = candidates.join(shown, [*on, agree("old_rating", "shown.rating")], "left_anti").select("visit", "captured_at", *EDIT, "likeness")
    return pair_up(free)


def review_edits_between_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose rating or text changed between a place's first visit and
    its return captures, with the first capture that shows the change."""
    return edits_by_visit(*visited_reviews(spark, tables_dir)).groupBy(*EDIT).agg(F.min("captured_at").alias("first_seen"))


def removed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of the first visit that were taken down later.

    Pages list the newest reviews first.  So a review is missing from a return
    capture that shows an older one, but neither it nor a new version of it.
    It counts as removed if that holds for a capture after the last showing it."""
    first, later = visited_reviews(spark, tables_dir)
    review = [*PLACE, "date", "content"]
    ranked = first.groupBy(*review).agg(F.min("rank").alias("rank"), F.max("last_shown").alias("last_shown"))
    ranked = write_through(ranked, "ranked-reviews")
    held = later.select("visit", "captured_at", *review).distinct().join(ranked.drop("last_shown"), review)
    edited = edits_by_visit(first, later).select("captured_at", *PLACE, "date", F.col("old_content").alias("content"))
    again = held.select("captured_at", *review).unionByName(edited).groupBy(*review).agg(F.max("captured_at").alias("again"))
    shown = ranked.join(again, review, "left").withColumn("last_shown", F.greatest("last_shown", "again")).drop("again")
    reach = held.groupBy(*PLACE, "visit", "captured_at").agg(F.max("rank").alias("reach")).drop("visit")
    missing = shown.join(reach, PLACE).where("captured_at > last_shown AND reach > rank")
    return missing.groupBy(*review, "last_shown").agg(F.min("captured_at").alias("missing_from"))
