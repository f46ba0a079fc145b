"""Review collection jobs for diningcode and navermap, the combined
collection entry point, and per-item field reports.

* diningcode: the collector reads only each place's final capture and keeps
  every item (empty contents and repeats included); an item without a score
  or date element, or with an unreadable score, is rejected.
* navermap: the collector reads one capture per place - the first holding at
  least 570 raw items, else the last - and drops items with empty content.
* ``collect_reviews`` runs any of the three collectors and unions their rows
  into one table with the ratings as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import python_float_repr
from sightline.operators import sites
from sightline.operators.extract import Field, Profile, extract_items
from sightline.operators.materialize import write_through
from sightline.plans import kakaomap as K

NAVERMAP_MIN_ITEMS = 570  # navermap collection stops loading at this many items
MIN_ITEMS = {"navermap": NAVERMAP_MIN_ITEMS, "diningcode": None}  # None: the last capture is taken

REVIEW_COLUMNS = [
    "source", "place_id", "snapshot_seq", "item_pos", "rating", "date", "content",
    "visit_time", "reservation", "wait_time",
]


# --- capture choice ----------------------------------------------------------


def count_raw_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review item elements on each capture of the three sources."""
    return sites.capture_counts(spark, tables_dir, sites.REVIEW_SOURCES_ORDER)


def choose_captures(counts: DataFrame, min_items: int | None) -> DataFrame:
    """Per (source, place): the first capture with at least ``min_items``
    items, else the last (``min_items`` None: always the last).  A grouped
    aggregation over one row per capture."""
    if min_items is None:
        reached = F.lit(None)
    else:
        reached = F.min(F.when(F.col("n_items") >= min_items, F.struct("snapshot_seq", "n_items")))
    agg = counts.groupBy("source", "place_id").agg(
        reached.alias("reached"), F.max(F.struct("snapshot_seq", "n_items")).alias("last")
    )
    chosen = F.coalesce(F.col("reached"), F.col("last"))
    return agg.select(
        "source",
        "place_id",
        chosen["snapshot_seq"].alias("snapshot_seq"),
        chosen["n_items"].cast("int").alias("n_items"),
        F.col("reached").isNotNull().alias("reached_target"),
    )


def select_capture_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture each navermap and diningcode place is collected from."""
    # stored, as both choices read them: one row per capture
    counts = write_through(sites.capture_counts(spark, tables_dir, list(MIN_ITEMS)), "capture-counts")
    naver, dining = [choose_captures(counts.where(F.col("source") == s), MIN_ITEMS[s]) for s in ("navermap", "diningcode")]
    return naver.unionByName(dining)


def chosen_items(items: DataFrame, source: str) -> DataFrame:
    """The items of the captures that ``source`` is collected from, out of its stored ones."""
    counts = items.select("source", "place_id", "snapshot_seq", "n_items").dropDuplicates(["source", "place_id", "snapshot_seq"])
    chosen = choose_captures(counts, MIN_ITEMS[source]).select("source", "place_id", "snapshot_seq")
    # stored: one row per place, whose size Spark then knows, so items need not be shuffled for it
    chosen = write_through(chosen, "chosen-captures")
    taken = items.where(F.col("item_pos").isNotNull()).join(chosen, ["source", "place_id", "snapshot_seq"], "left_semi")
    return sites.distinct_items(taken)


# --- diningcode --------------------------------------------------------------


def _diningcode_checked(stored: DataFrame) -> DataFrame:
    items = chosen_items(stored, "diningcode").withColumn("rating", sites.diningcode_rating(F.col("rating_text")))
    reason = (
        F.when(F.col("rating_text").isNull(), F.lit("no_rating"))
        .when(F.col("date").isNull(), F.lit("no_date"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
    )
    return items.withColumn("reason", reason)


def collect_diningcode_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows of each place's final diningcode capture."""
    return diningcode_collected(sites.stored_items(spark, tables_dir, ["diningcode"]))


def diningcode_collected(items: DataFrame) -> DataFrame:
    """:func:`collect_diningcode_reviews` from stored diningcode items."""
    return (
        _diningcode_checked(items)
        .where(F.col("reason").isNull())
        .select("source", "place_id", "snapshot_seq", "item_pos", "rating", "date", "content")
    )


def reject_malformed_diningcode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the final diningcode captures the collector rejects, with why."""
    return (
        _diningcode_checked(sites.stored_items(spark, tables_dir, ["diningcode"]))
        .where(F.col("reason").isNotNull())
        .select("place_id", "snapshot_seq", "item_pos", "reason", "rating_text")
    )


def diningcode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score text and numeric rating of every diningcode item of every capture."""
    return sites.diningcode_items(spark, tables_dir).select("snapshot_id", "item_pos", "rating_text", "rating")


def diningcode_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered date and review text of every diningcode item."""
    return sites.diningcode_items(spark, tables_dir).select("snapshot_id", "item_pos", "date", "content")


# --- navermap ----------------------------------------------------------------


def collect_navermap_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty review rows, with visit details, of each place's chosen capture."""
    return navermap_collected(sites.stored_items(spark, tables_dir, ["navermap"]))


def navermap_collected(items: DataFrame) -> DataFrame:
    """:func:`collect_navermap_reviews` from stored navermap items."""
    return chosen_items(items, "navermap").where(F.col("content") != "").select(*REVIEW_COLUMNS)


def navermap_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.navermap_items(spark, tables_dir).select("snapshot_id", "item_pos", "rating")


def navermap_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.navermap_items(spark, tables_dir).select("snapshot_id", "item_pos", "content")


def navermap_visit_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.navermap_items(spark, tables_dir).select("snapshot_id", "item_pos", "date")


def navermap_visit_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.navermap_items(spark, tables_dir).select(
        "snapshot_id", "item_pos", "visit_time", "reservation", "wait_time"
    )


# --- generic extraction ------------------------------------------------------

# Raw fields read for every item by the generic extraction: each site's item
# rule with its raw field selectors (first match or all matches).
GENERIC_FIELDS = {
    "diningcode": (("total_score", ".total_score", False), ("date", ".date", False), ("review_contents", ".review_contents", False)),
    "kakaomap": (
        ("screen_out", "span.starred_grade span.screen_out", True),
        ("txt_date", "span.txt_date", False),
        ("desc_review", "p.desc_review", False),
    ),
    "navermap": (
        ("rating", "div.pui__6abRMf", False),
        ("body", "div.pui__vn15t2", False),
        ("blind", "div.Vk05k span.pui__gfuUIT span.pui__blind", True),
        ("tag", "div.pui__-0Ter1 span.pui__V8F9nN", True),
    ),
}


def generic_profile(source: str) -> Profile:
    fields = tuple(Field(name, sel, many=many) for name, sel, many in GENERIC_FIELDS[source])
    return Profile(source, sites.PROFILES[source].item, fields)


def extract_review_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic extraction: one row per item element of each capture of the
    three sources, with every declared field's matches as raw text in a map
    (field name -> texts; a first-match field gives zero or one text)."""
    frames = []
    for source in sites.REVIEW_SOURCES_ORDER:
        profile = generic_profile(source)
        items = extract_items(sites.captures(spark, tables_dir, [source]), profile).where(F.col("item_pos").isNotNull())
        names = [f.name for f in profile.fields]
        values = [
            F.col(f.name) if f.many else F.when(F.col(f.name).isNull(), F.array()).otherwise(F.array(F.col(f.name)))
            for f in profile.fields
        ]
        frames.append(
            items.select(
                *sites.CAPTURE_COLUMNS, "item_pos",
                F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*values)).alias("fields"),
            )
        )
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.dropDuplicates(["snapshot_id", "item_pos"])


# --- all sources -------------------------------------------------------------


def _as_review_rows(df: DataFrame) -> DataFrame:
    cols = []
    for name in REVIEW_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


COLLECTORS = {
    "diningcode": lambda items: diningcode_collected(items).withColumn("rating", python_float_repr(F.col("rating"))),
    "kakaomap": K.collected,
    "navermap": navermap_collected,
}


def collect_reviews(spark: SparkSession, tables_dir: str, sources=(), all_sources: bool = False) -> DataFrame:
    """Run the named collectors (or all three) and union their rows.

    Raises ``ValueError`` when no source is chosen.  Pages are read once for all
    sources; from there each source is its own branch of the plan, so a source's
    rejected items never affect another."""
    if all_sources:
        chosen = list(sites.REVIEW_SOURCES_ORDER)
    else:
        chosen = [s for s in sites.REVIEW_SOURCES_ORDER if s in set(sources)]
        unknown = set(sources) - set(sites.REVIEW_SOURCES_ORDER)
        if unknown:
            raise ValueError(f"unknown review sources: {sorted(unknown)}")
    if not chosen:
        raise ValueError("No crawlers.")
    items = sites.stored_items(spark, tables_dir, chosen)
    frames = [_as_review_rows(COLLECTORS[s](items.where(F.col("source") == s))) for s in chosen]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    # the collected table feeds many reports: store it once per run
    return write_through(out, "reviews")


def collect_all_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collect_reviews`` over all three sources."""
    return collect_reviews(spark, tables_dir, all_sources=True)


def drop_empty_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items the empty-content rule removes, per kakaomap and navermap place."""
    items = sites.stored_items(spark, tables_dir, ["kakaomap", "navermap"])
    # of the texts only this is needed, so they are not shuffled
    items = items.select(*sites.CAPTURE_COLUMNS, "n_items", "item_pos", (F.col("content") == "").alias("empty"))
    kakao = sites.distinct_items(items.where((F.col("source") == "kakaomap") & F.col("item_pos").isNotNull()))
    naver = chosen_items(items.where(F.col("source") == "navermap"), "navermap")
    return kakao.unionByName(naver).groupBy("source", "place_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if("empty").alias("n_empty")
    )
