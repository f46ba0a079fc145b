"""Review markup of the three map sites and the field rules applied to it.

Each site has a :class:`~sightline.operators.extract.Profile` describing where
items and their raw fields sit in the page, and a function turning the raw
fields into review columns with Spark expressions:

* diningcode - items ``.latter-graph``; rating from ``.total_score`` with one
  trailing '점' removed; date ``.date``; content ``.review_contents``; all as
  rendered text;
* kakaomap - items ``ul.list_review > li``; rating is the first hidden grade
  text (``span.screen_out`` in the first ``span.starred_grade``) that reads as
  a Python float, kept as text; date ``span.txt_date``; content is the first
  ``p.desc_review`` without its first ``span.btn_more``, each text piece
  stripped and joined without separator;
* navermap - items ``li.place_apply_pui.EjjAW``; rating is the first unsigned
  number in ``div.pui__6abRMf``; content ``div.pui__vn15t2`` with every
  '더보기' removed; date is the first hidden text holding '년' and '월' in the
  first ``div.Vk05k span.pui__gfuUIT``; visit tags sorted by keyword.

``captures`` reads the pages of chosen sources (null pages dropped, the source
filter pushed into the scan); the ``*_items`` functions extract and clean
items and drop re-delivered copies on the narrow extracted rows, never by
shuffling page HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import (
    UNSIGNED_NUMBER_REGEX,
    is_py_float,
    py_float,
    py_strip,
    remove_one_suffix,
)
from sightline.operators.extract import Field, Profile, count_items, extract_items, extract_site_items
from sightline.operators.materialize import write_through
from sightline.sources.tables import read_table

MORE_MARKER = "더보기"  # the 'more' button text navermap leaves in review bodies
SCORE_SUFFIX = "점"  # 'points', after a diningcode score
YEAR_MARK, MONTH_MARK = "년", "월"  # a full navermap visit date holds both
VISIT_WORD, RESERVATION_WORD, WAIT_WORD = "방문", "예약", "대기"  # visit tag keywords

DININGCODE = Profile(
    source="diningcode",
    item=".latter-graph",
    fields=(
        Field("score", ".total_score", text="rendered"),
        Field("date", ".date", text="rendered"),
        Field("body", ".review_contents", text="rendered"),
    ),
)

KAKAOMAP = Profile(
    source="kakaomap",
    item="ul.list_review > li",
    fields=(
        Field("grade", "span.starred_grade", text=None, fields=(Field("texts", "span.screen_out", many=True),)),
        Field("date", "span.txt_date"),
        Field("pieces", "p.desc_review", text="pieces", drop_first="span.btn_more"),
    ),
)

NAVERMAP = Profile(
    source="navermap",
    item="li.place_apply_pui.EjjAW",
    fields=(
        Field("rating_text", "div.pui__6abRMf"),
        Field("body", "div.pui__vn15t2"),
        Field("date_box", "div.Vk05k span.pui__gfuUIT", text=None, fields=(Field("blinds", "span.pui__blind", many=True),)),
        Field("tags", "div.pui__-0Ter1 span.pui__V8F9nN", many=True, fields=(Field("em", "em"),)),
    ),
)

PROFILES = {p.source: p for p in (DININGCODE, KAKAOMAP, NAVERMAP)}
REVIEW_SOURCES_ORDER = ("diningcode", "kakaomap", "navermap")

CAPTURE_COLUMNS = ["snapshot_id", "source", "place_id", "snapshot_seq"]


def captures(spark: SparkSession, tables_dir: str, sources, extra_columns=()) -> DataFrame:
    """Pages of the given sources with non-null html (copies not yet removed).

    Pages are read where they lie: the file splits of the scan spread the work,
    down to one row group each, and no page is shuffled for it."""
    snaps = read_table(spark, tables_dir, "page_snapshots")
    return snaps.where(F.col("source").isin(*sources) & F.col("html").isNotNull()).select(
        *CAPTURE_COLUMNS, *extra_columns, "html"
    )


# --- field rules -------------------------------------------------------------


def kakaomap_rating(texts: Column) -> Column:
    stripped = F.transform(F.coalesce(texts, F.array()), py_strip)
    return F.coalesce(F.get(F.filter(stripped, is_py_float), 0), F.lit(""))


def kakaomap_content(pieces: Column) -> Column:
    return F.coalesce(F.array_join(F.transform(pieces, py_strip), ""), F.lit(""))


def navermap_rating(text: Column) -> Column:
    return F.coalesce(F.regexp_extract(text, UNSIGNED_NUMBER_REGEX, 1), F.lit(""))


def navermap_content(text: Column) -> Column:
    return F.coalesce(py_strip(F.replace(text, F.lit(MORE_MARKER), F.lit(""))), F.lit(""))


def navermap_date(blinds: Column) -> Column:
    stripped = F.transform(F.coalesce(blinds, F.array()), py_strip)
    full = F.filter(stripped, lambda s: s.contains(YEAR_MARK) & s.contains(MONTH_MARK))
    return F.coalesce(F.get(full, 0), F.lit(""))


def navermap_tag_kinds(tags: Column) -> Column:
    """Each tag as (kind, value): kind by the first keyword rule that holds,
    value the stripped text of the tag's first ``em`` ('' without one)."""

    def classify(tag):
        em = F.coalesce(py_strip(tag["em"]), F.lit(""))
        span = py_strip(tag["text"])
        kind = (
            F.when(em.contains(VISIT_WORD), F.lit("visit_time"))
            .when(em.contains(RESERVATION_WORD), F.lit("reservation"))
            .when(span.contains(WAIT_WORD), F.lit("wait_time"))
        )
        return F.struct(kind.alias("kind"), em.alias("value"))

    return F.transform(F.coalesce(tags, F.array()), classify)


def last_tag(kinds: Column, kind: str) -> Column:
    chosen = F.filter(kinds, lambda t: t["kind"] == F.lit(kind))
    return F.coalesce(F.try_element_at(chosen, F.lit(-1))["value"], F.lit(""))


def diningcode_rating(score_text: Column) -> Column:
    """Strip, remove one trailing '점', strip again, read as a Python float."""
    return py_float(py_strip(remove_one_suffix(py_strip(score_text), SCORE_SUFFIX)))


# --- cleaned item tables -----------------------------------------------------


# Each site's cleaned columns; ``raw`` gives the column of a raw field.


def _kakaomap_columns(raw) -> dict:
    return {
        "rating": kakaomap_rating(raw("grade.texts")),
        "date": F.coalesce(py_strip(raw("date")), F.lit("")),
        "content": kakaomap_content(raw("pieces")),
        "n_candidates": F.size(F.coalesce(raw("grade.texts"), F.array())).cast("int"),
    }


def _navermap_columns(raw) -> dict:
    kinds = navermap_tag_kinds(raw("tags"))
    return {
        "rating": navermap_rating(raw("rating_text")),
        "date": navermap_date(raw("date_box.blinds")),
        "content": navermap_content(raw("body")),
        "visit_time": last_tag(kinds, "visit_time"),
        "reservation": last_tag(kinds, "reservation"),
        "wait_time": last_tag(kinds, "wait_time"),
    }


def _diningcode_columns(raw) -> dict:
    return {
        "rating_text": raw("score"),
        "rating": diningcode_rating(raw("score")),
        "date": raw("date"),
        "content": F.coalesce(raw("body"), F.lit("")),
    }


_CLEANED = {"diningcode": _diningcode_columns, "kakaomap": _kakaomap_columns, "navermap": _navermap_columns}


def site_items(pages: DataFrame, source: str) -> DataFrame:
    """Extract and clean the items of ``source`` pages (any table with the
    capture columns and ``html``): every input column but html is kept, a
    page without items keeps one row with null ``item_pos``."""
    keep = [c for c in pages.columns if c != "html"]
    cleaned = [c.alias(name) for name, c in _CLEANED[source](F.col).items()]
    return extract_items(pages, PROFILES[source]).select(*keep, "n_items", "item_pos", *cleaned)


REVIEW_TEXTS = ("rating_text", "rating", "date", "content", "visit_time", "reservation", "wait_time")


def stored_items(spark: SparkSession, tables_dir: str, sources) -> DataFrame:
    """The items of all captures of ``sources`` with their cleaned texts, for
    plans that read them in several branches: pages are read once, for all sources
    together, and every later plan starts from a small stored table.

    A page without items keeps one row with null ``item_pos``.  Items of re-delivered
    captures stay: plans drop them (:func:`distinct_items`) where few columns or rows
    are left, or take minima that copies don't change.  ``rating`` is a text; that of
    diningcode items is read from their ``rating_text`` (:func:`diningcode_rating`)."""
    items = extract_site_items(captures(spark, tables_dir, sources), [PROFILES[s] for s in sources])
    texts = {name: F.lit(None).cast("string") for name in REVIEW_TEXTS}
    for source in sources:
        cleaned = _CLEANED[source](lambda name, source=source: F.col(f"{source}.{name}"))
        if source == "diningcode":
            del cleaned["rating"]
        for name in texts.keys() & cleaned.keys():
            texts[name] = F.when(F.col("source") == source, cleaned[name]).otherwise(texts[name])
    return write_through(items.select(*CAPTURE_COLUMNS, "n_items", "item_pos", *[c.alias(n) for n, c in texts.items()]), "items")


def shown_reviews(pages: DataFrame, source: str) -> DataFrame:
    """Items of ``source`` pages with content that the source's collector would take."""
    items = site_items(pages, source).where(F.col("content") != "")
    if source == "diningcode":
        items = items.where(F.col("rating").isNotNull() & F.col("date").isNotNull())
    return items


def distinct_items(items: DataFrame) -> DataFrame:
    """``items`` without those of re-delivered captures."""
    return items.dropDuplicates(["snapshot_id", "item_pos"])


def _site_table(spark: SparkSession, tables_dir: str, source: str, extra_columns, with_empty_pages: bool) -> DataFrame:
    items = site_items(captures(spark, tables_dir, [source], extra_columns), source)
    if not with_empty_pages:
        items = items.where(F.col("item_pos").isNotNull())
    return distinct_items(items)


def kakaomap_items(spark: SparkSession, tables_dir: str, extra_columns=(), with_empty_pages: bool = False) -> DataFrame:
    """Every kakaomap item: rating, date and content as the collector reads
    them (empty contents kept), plus ``n_candidates`` hidden grade texts.
    ``with_empty_pages`` keeps one row with null ``item_pos`` per page
    without items, so per-capture counts keep their zeros."""
    return _site_table(spark, tables_dir, "kakaomap", extra_columns, with_empty_pages)


def navermap_items(spark: SparkSession, tables_dir: str, extra_columns=(), with_empty_pages: bool = False) -> DataFrame:
    """Every navermap item with rating, visit date, content and visit tags
    as the collector reads them (empty contents kept)."""
    return _site_table(spark, tables_dir, "navermap", extra_columns, with_empty_pages)


def diningcode_items(spark: SparkSession, tables_dir: str, extra_columns=(), with_empty_pages: bool = False) -> DataFrame:
    """Every diningcode item with its score text (null when absent), numeric
    rating (null when absent or unreadable), date (null when absent) and
    content ('' when absent)."""
    return _site_table(spark, tables_dir, "diningcode", extra_columns, with_empty_pages)


SITE_ITEMS = {"diningcode": diningcode_items, "kakaomap": kakaomap_items, "navermap": navermap_items}


def capture_counts(spark: SparkSession, tables_dir: str, sources, extra_columns=()) -> DataFrame:
    """One row per distinct capture of the given sources with its raw item
    count (0 for pages without items)."""
    pages = captures(spark, tables_dir, sources, extra_columns)
    counted = count_items(pages, {source: PROFILES[source].item for source in sources})
    return counted.select(*CAPTURE_COLUMNS, *extra_columns, "n_items").dropDuplicates(["snapshot_id"])
