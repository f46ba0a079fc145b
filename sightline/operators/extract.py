"""Selector-driven extraction of item rows from captured pages.

``extract_items`` turns a table of pages into one row per item element, in
document order, with each declared field read as raw text.  It is the only
stage that runs Python on executors: pages are parsed per Arrow batch inside
``mapInArrow`` (no shuffle, no driver round trip), and every rule applied to
the extracted text afterwards is a Spark expression.

A :class:`Profile` names the item selector and the fields of one site's review
markup.  A :class:`Field` reads the first match of a selector inside the item
(null when absent) or all matches (an array), as

* ``raw``      - all descendant text joined as written (``textContent``),
* ``rendered`` - whitespace collapsed, ``<br>`` as a line break, stripped,
* ``pieces``   - the list of text nodes, for callers that strip each piece,

optionally after removing the first match of ``drop_first`` from the element,
and may carry sub-fields read inside each match (giving a struct).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sightline.functions import html as H


@dataclass(frozen=True)
class Field:
    name: str
    selector: str | None  # None reads the item element itself
    many: bool = False
    text: str | None = "raw"  # raw | rendered | pieces | None
    drop_first: str | None = None
    fields: tuple = ()


@dataclass(frozen=True)
class Profile:
    source: str
    item: str
    fields: tuple


def _text_type(mode: str) -> T.DataType:
    return T.ArrayType(T.StringType(), False) if mode == "pieces" else T.StringType()


def field_type(f: Field) -> T.DataType:
    if f.fields:
        members = []
        if f.text:
            members.append(T.StructField("text", _text_type(f.text)))
        members += [T.StructField(sub.name, field_type(sub)) for sub in f.fields]
        base: T.DataType = T.StructType(members)
    else:
        base = _text_type(f.text or "raw")
    return T.ArrayType(base, False) if f.many else base


def items_schema(input_schema: T.StructType, html_col: str, *profiles: Profile) -> T.StructType:
    keep = [fld for fld in input_schema.fields if fld.name != html_col]
    extra = [
        T.StructField("n_items", T.IntegerType(), False),
        T.StructField("item_pos", T.IntegerType(), True),
    ]
    fields = [T.StructField(f.name, field_type(f)) for profile in profiles for f in profile.fields]
    return T.StructType(keep + extra + fields)


class _Compiled:
    """A profile's selectors and field readers, compiled once per task.  A reader
    takes a page and the element to read in; structs are tuples of their members."""

    def __init__(self, profile: Profile):
        self._selectors: dict = {}
        self.item = self._selector(profile.item)
        self.readers = [self._reader(f) for f in profile.fields]
        self._together = H.Selectors(self._selectors.values())

    def _selector(self, text: str) -> H.Selector:
        return self._selectors.setdefault(text, H.Selector(text))

    def page(self, html: str) -> H.Page:
        page = H.Page(html)
        self._together.find(page)
        return page

    def _reader(self, f: Field):
        value = self._value_reader(f)
        if f.selector is None:
            return (lambda page, scope: [value(page, scope)]) if f.many else value
        selector = self._selector(f.selector)
        if f.many:
            return lambda page, scope: [value(page, node) for node in page.select(selector, scope)]

        def first(page, scope):
            nodes = page.select(selector, scope)
            return value(page, nodes[0]) if nodes else None

        return first

    def _value_reader(self, f: Field):
        drop = self._selector(f.drop_first) if f.drop_first else None
        read = {"raw": _raw_text, "rendered": H.Page.rendered_text, "pieces": H.Page.text_pieces, None: None}[f.text]

        def text(page, node):
            dropped = page.select(drop, node) if drop else None
            return read(page, node, dropped[0] if dropped else None)

        if not f.fields:
            return text if read else lambda page, node: None
        members = [text] * bool(read) + [self._reader(sub) for sub in f.fields]
        return lambda page, node: tuple([member(page, node) for member in members])


def _nothing(page: H.Page, node: int) -> None:
    """Reads the fields of other sites."""


def _raw_text(page: H.Page, node: int, skip: int | None) -> str:
    return "".join(page.text_pieces(node, skip))


def each_page(column: pa.Array):
    """The pages of an Arrow column, one at a time: a batch may hold many
    megabytes of them, so they are never all turned into Python texts at once."""
    return (page.as_py() for page in column)


def _extractor(profiles: list, html_col: str, out_schema: T.StructType, flush_rows: int = 2048):
    """Several profiles take the pages of their own ``source`` each."""
    fields = [(profile.source, f) for profile in profiles for f in profile.fields]
    field_types = [to_arrow_type(field_type(f)) for _, f in fields]
    keep_names = [n for n in out_schema.names if n not in {"n_items", "item_pos"} | {f.name for _, f in fields}]

    def run(batches):
        readers = {profile.source: _Compiled(profile) for profile in profiles}
        by_source = {s: [next(of_source) if source == s else _nothing for source, _ in fields]
                     for s, of_source in ((s, iter(reader.readers)) for s, reader in readers.items())}
        for batch in batches:
            sources = repeat(profiles[0].source) if len(profiles) == 1 else batch.column("source").to_pylist()
            take: list = []
            n_items: list = []
            item_pos: list = []
            values: list = [[] for _ in field_types]

            def flush():
                idx = pa.array(take, pa.int64())
                cols = [batch.column(name).take(idx) for name in keep_names]
                cols.append(pa.array(n_items, pa.int32()))
                cols.append(pa.array(item_pos, pa.int32()))
                for at, vals in zip(field_types, values):
                    cols.append(pa.array(vals, at))
                return pa.RecordBatch.from_arrays(cols, names=out_schema.names)

            for row, (source, page) in enumerate(zip(sources, each_page(batch.column(html_col)))):
                if page is None:
                    items = []
                else:
                    page = readers[source].page(page)
                    items = page.select(readers[source].item)
                if not items:
                    take.append(row)
                    n_items.append(0)
                    item_pos.append(None)
                    for vals in values:
                        vals.append(None)
                for pos, item in enumerate(items):
                    take.append(row)
                    n_items.append(len(items))
                    item_pos.append(pos)
                    for read, vals in zip(by_source[source], values):
                        vals.append(read(page, item))
                if len(take) >= flush_rows:
                    yield flush()
                    take, n_items, item_pos = [], [], []
                    values = [[] for _ in field_types]
            if take:
                yield flush()

    return run


def extract_items(pages: DataFrame, profile: Profile, html_col: str = "html") -> DataFrame:
    """One row per item element of each page (``item_pos`` from 0 in document
    order), plus one row with ``item_pos`` null for a page without items, so
    per-page counts keep their zeros.  ``n_items`` is the page's item count.
    Every input column other than ``html_col`` is carried through."""
    out_schema = items_schema(pages.schema, html_col, profile)
    return pages.mapInArrow(_extractor([profile], html_col, out_schema), out_schema)


def extract_site_items(pages: DataFrame, profiles: list, html_col: str = "html") -> DataFrame:
    """:func:`extract_items` for the pages of several sites in one pass: each
    page's ``source`` says which profile it has.  A site's fields are the members
    of a struct named after it, null for the other sites' items."""
    profiles = [Profile(p.source, p.item, (Field(p.source, None, text=None, fields=p.fields),)) for p in profiles]
    out_schema = items_schema(pages.schema, html_col, *profiles)
    return pages.mapInArrow(_extractor(profiles, html_col, out_schema), out_schema)


def count_items(pages: DataFrame, rules: dict[str, str], html_col: str = "html") -> DataFrame:
    """One row per page: its columns but ``html_col``, and ``n_items``, how many
    items the rule of the page's ``source`` selects.  Sources share one pass."""
    keep = [fld for fld in pages.schema.fields if fld.name != html_col]
    out_schema = T.StructType([*keep, T.StructField("n_items", T.IntegerType(), False)])

    def run(batches):
        compiled = {source: _Compiled(Profile(source, rule, ())) for source, rule in rules.items()}
        for batch in batches:
            counts = []
            for source, page in zip(batch.column("source").to_pylist(), each_page(batch.column(html_col)), strict=True):
                reader = compiled[source]
                counts.append(len(reader.page(page).select(reader.item)))
            columns = [batch.column(fld.name) for fld in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], names=out_schema.names)

    return pages.mapInArrow(run, out_schema)
