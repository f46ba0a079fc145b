"""Lenient HTML reading for review pages, run inside executor tasks.

Captured pages are raw HTML, often truncated or malformed, and neither Spark's
XPath functions nor an XML parser accept them.  This module reads a page into
flat lists of elements and texts (:class:`Page`) and matches the CSS selectors
review markup needs: tag and class compounds joined by descendant
(space) or child (``>``) combinators.  It is a per-page helper called from
``mapInArrow`` (see ``sightline.operators.extract``); all row-level rules
applied to the extracted text live in Spark expressions.

Tree rules (what a lenient browser-like reader does):

* an end tag closes the nearest open element with that name, and everything
  opened inside it; an end tag with no open match is ignored;
* void elements (``br``, ``img``, ...) never hold children;
* elements still open at the end of the page end there;
* a start tag cut off by the end of the page is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from itertools import islice, pairwise

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "classes", "children", "parent", "order", "end", "doc")

    def __init__(self, tag: str, classes: frozenset, parent: "Element | None", order: int = -1, doc: list | None = None):
        self.tag = tag
        self.classes = classes
        self.children: list = []  # Element or str (text node), in document order
        self.parent = parent
        self.order = order  # position in document order, set by parse
        self.end = order  # order of the last descendant, set by parse
        self.doc = doc  # the document's element list, set by parse

    def iter_elements(self):
        """Descendant elements in document order (pre-order), excluding self."""
        if self.doc is not None:
            return self.doc[self.order + 1 : (self.end if self.end >= 0 else self._end()) + 1]
        out = []
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            out.append(node)
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))
        return out

    def _end(self) -> int:
        """Order of the last descendant (self.order when there is none)."""
        node = self
        while True:
            last = None
            for child in reversed(node.children):
                if isinstance(child, Element):
                    last = child
                    break
            if last is None:
                return node.order
            node = last


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", frozenset(), None)
        self._open = [self.root]
        self._joinable = False

    def handle_starttag(self, tag, attrs):
        self._joinable = False
        classes = frozenset()
        for name, value in attrs:
            if name == "class" and value:
                classes = frozenset(value.split())
                break
        parent = self._open[-1]
        node = Element(tag, classes, parent)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self._open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._open.pop()

    def handle_endtag(self, tag):
        self._joinable = False
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                return

    def handle_data(self, data):
        # consecutive data calls (html.parser splits text at a stray '<') form
        # one text node; tags and comments end a text node
        kids = self._open[-1].children
        if self._joinable and kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)
        self._joinable = True

    def handle_comment(self, data):
        self._joinable = False


def _trim_cut_tag(html: str) -> str:
    """``html`` without the tag that its end cuts off, if any."""
    for m in _TOKENS.finditer(html):
        if m[6] and not m[8]:
            return html[: m.start()]
    return html


def parse_with_stdlib(html: str) -> Element:
    """Parse with the standard library's ``html.parser`` (slower; kept as the
    independent reader that :func:`parse` is tested against)."""
    builder = _TreeBuilder()
    builder.feed(_trim_cut_tag(html))
    builder.close()
    return builder.root


# What stands in a tag after its name.  Quotes count only where a value begins;
# the possessive form never goes back, however long or broken a tag is.
_ATTRS = r"""((?:[^>"'=]+|=\s*+(?:"[^"]*"|'[^']*')?|["'])*+)"""

# Markup tokens: 1 a text run, 2-4 a script or style element (name, attributes,
# raw text), 5-8 a start or end tag (slash, name, attributes, and the closing
# '>', which a tag cut off by the end of the page lacks), 9 a '<' that starts no
# tag (kept as text).  Comments, declarations and processing instructions match
# with no group set.
_TOKENS = re.compile(
    r"([^<]+)"
    r"|<!--.*?(?:--!?>|\Z)"
    r"|<((?i:script|style))(?=[\s/>])" + _ATTRS + r">(.*?)(?:</(?i:\2)\s*>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)" + _ATTRS + r"(>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(<)",
    re.S,
)
_CLASS_ATTR = re.compile(r"""(?:^|[\s/])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))""", re.I)


@lru_cache(maxsize=8192)  # review markup repeats the same attribute strings
def _classes(attrs: str) -> frozenset:
    if attrs and "class" in attrs.lower():
        cm = _CLASS_ATTR.search(attrs)
        if cm is not None:
            value = cm.group(1) if cm.group(1) is not None else cm.group(2) if cm.group(2) is not None else cm.group(3)
            return frozenset(unescape(value).split())
    return frozenset()


# A start or end tag that ends at its first '>': slash, name and attributes, in
# which every quoted value is closed.
_WHOLE_TAG = re.compile(r"""(/?)([A-Za-z][^\s/>]*+)((?:[^>"'=]+|=\s*+(?:"[^"]*"|'[^']*'|(?!["'])))*+)""")


@lru_cache(maxsize=8192)  # review markup repeats the same tags
def _whole_tag(text: str) -> tuple | None:
    """(closing, tag, classes, holds children) of the tag written as ``<text>``;
    None if more than these characters must be read to understand it."""
    m = _WHOLE_TAG.fullmatch(text)
    if m is None:
        return None
    closing, tag, attrs = m[1] == "/", m[2].lower(), m[3]
    if closing:
        return True, tag, None, False
    if tag in ("script", "style"):
        return None
    return False, tag, _classes(attrs), tag not in VOID_TAGS and not attrs.endswith("/")


class Page:
    """A page's elements and text nodes as flat lists in document order.

    An element is its number in ``tags``; 0 is the document.  ``texts[text_from[n]
    : text_to[n]]`` are the text nodes under element n, and elements n + 1 to
    ``ends[n]`` its descendants.  No object is made for an element, so reading a
    page costs little more than cutting it up."""

    __slots__ = ("tags", "parents", "ends", "text_from", "text_to", "texts", "hits")

    def __init__(self, html: str):
        self.tags = tags = [(False, "#document", frozenset(), True)]  # as _whole_tag gives them
        self.parents = parents = [0]
        self.ends = ends = [0]
        self.text_from = text_from = [0]
        self.text_to = text_to = [0]
        self.texts = texts = []
        self.hits: dict = {}  # elements by selector, set by Selectors.find
        top, top_name = 0, "#document"  # the innermost open element
        text_open = False  # the last text node is growing

        chunks = html.split("<")
        first = chunks[0]
        if first:
            texts.append(unescape(first))
            text_open = True
        known, start = 0, len(first)  # a chunk, and where in the page it ends
        following = enumerate(chunks)
        next(following)
        for i, chunk in following:
            written, whole, text = chunk.partition(">")
            tag = _whole_tag(written) if whole else None
            raw_text = None
            if tag is None:
                start += sum(map(len, chunks[known + 1 : i])) + i - 1 - known
                token = _TOKENS.match(html, start)
                end = token.end()
                after = html.find("<", end)
                if after < 0:
                    after = len(html)
                text = html[end:after]
                more = html.count("<", start + 1, after)
                next(islice(following, more, more), None)  # chunks that the token and its text cover
                known, start = i + more, after
                if token[9]:
                    text = "<" + text
                else:
                    text_open = False
                    if token[2]:
                        raw_text = token[4]
                        tag = (False, token[2].lower(), _classes(token[3]), False)
                    elif token[8]:
                        name, attrs = token[6].lower(), token[7]
                        if token[5]:
                            tag = (True, name, None, False)
                        else:
                            tag = (False, name, _classes(attrs), name not in VOID_TAGS and not attrs.endswith("/"))
                    # else a comment, declaration, processing instruction or cut tag
            else:
                text_open = False
            if tag is not None:
                if tag[0]:
                    name = tag[1]
                    node = top
                    if top_name != name:  # not the usual, well-nested case
                        while node and tags[node][1] != name:
                            node = parents[node]
                    if node:  # everything opened since is a descendant, and ends here too
                        last, n_texts, outer = len(tags) - 1, len(texts), parents[node]
                        while top != outer:
                            ends[top] = last
                            text_to[top] = n_texts
                            top = parents[top]
                        top_name = tags[top][1]
                else:
                    node = len(tags)
                    tags.append(tag)
                    parents.append(top)
                    ends.append(node)
                    text_from.append(len(texts))
                    if raw_text:
                        texts.append(raw_text)
                    text_to.append(len(texts))
                    if tag[3]:
                        top, top_name = node, tag[1]
            if text:
                if "&" in text:
                    text = unescape(text)
                if text_open:
                    texts[-1] += text
                else:
                    texts.append(text)
                    text_open = True
        while True:  # elements still open end at the end of the page
            ends[top] = len(tags) - 1
            text_to[top] = len(texts)
            if not top:
                break
            top = parents[top]

    def select(self, selector: "Selector", scope: int = 0) -> list:
        """As :meth:`Selector.select`, for a selector that :class:`Selectors` looked for."""
        hits = self.hits[selector]
        start = bisect_right(hits, scope)
        nodes = hits[start : bisect_right(hits, self.ends[scope], start)]
        if nodes and len(selector.steps) > 1:
            return [n for n in nodes if self._stands(n, selector.steps, len(selector.steps) - 1, scope)]
        return nodes

    def _stands(self, node: int, steps: tuple, index: int, scope: int) -> bool:
        """Whether ancestors of ``node`` inside ``scope`` match the steps before ``index``."""
        if not index:
            return True
        child_only = steps[index][0] == ">"
        _, tag, classes = steps[index - 1]
        node = self.parents[node]
        while node > scope:
            _, name, own, _ = self.tags[node]
            if (tag is None or name == tag) and classes <= own and self._stands(node, steps, index - 1, scope):
                return True
            if child_only:
                return False
            node = self.parents[node]
        return False

    def text_pieces(self, node: int, skip: int | None = None) -> list:
        """The text nodes under ``node``, leaving out those under ``skip``."""
        return self._pieces(self.text_from[node], self.text_to[node], skip)

    def _pieces(self, start: int, end: int, skip: int | None) -> list:
        if skip is None:
            return self.texts[start:end]
        return self.texts[start : min(end, self.text_from[skip])] + self.texts[max(start, self.text_to[skip]) : end]

    def rendered_text(self, node: int, skip: int | None = None) -> str:
        """As :func:`rendered_text`."""
        breaks = [n for n in range(node + 1, self.ends[node] + 1) if self.tags[n][1] == "br"]
        if skip is not None:
            breaks = [n for n in breaks if not skip <= n <= self.ends[skip]]
        cuts = [self.text_from[node], *(self.text_from[n] for n in breaks), self.text_to[node]]
        return _rendered([self._pieces(start, end, skip) for start, end in pairwise(cuts)])


def parse(html: str) -> Element:
    """Parse a page leniently and return the document node.

    Builds the same tree as :func:`parse_with_stdlib` out of a :class:`Page`:
    the page is cut at each '<', and tags are looked up as written.  Where that
    isn't enough (scripts, comments, '<' or '>' in a value, broken tags), one
    token is read with ``_TOKENS``.  Script and style contents are kept as raw
    text."""
    page = Page(html)
    elements: list = []
    placed = page.text_from[:]  # per element, the first of its texts that has no place yet
    for n, (_, tag, classes, _) in enumerate(page.tags):
        parent = elements[page.parents[n]] if n else None
        node = Element(tag, classes, parent, n, elements)
        node.end = page.ends[n]
        elements.append(node)
        if n:
            parent.children += page.texts[placed[parent.order] : page.text_from[n]]
            parent.children.append(node)
            placed[parent.order] = page.text_to[n]
    for node in elements:
        node.children += page.texts[placed[node.order] : page.text_to[node.order]]
    return elements[0]


def release(root: Element) -> None:
    """Take the tree that :func:`parse` built apart.  Its elements refer to each
    other, so unused trees would otherwise pile up until Python's collector runs."""
    elements = root.doc
    for node in elements:
        node.parent = None
    elements.clear()


# --- selectors ---------------------------------------------------------------

_COMPOUND = re.compile(r"^([A-Za-z][A-Za-z0-9-]*|\*)?((?:\.[A-Za-z0-9_-]+)*)$")


class Selector:
    """A compiled selector such as ``ul.list_review > li``."""

    __slots__ = ("text", "steps")

    def __init__(self, text: str):
        self.text = text
        tokens = text.replace(">", " > ").split()
        steps = []  # list of (combinator, tag, classes); combinator of first is None
        combinator = None
        for tok in tokens:
            if tok == ">":
                combinator = ">"
                continue
            m = _COMPOUND.match(tok)
            if m is None:
                raise ValueError(f"unsupported selector part {tok!r} in {text!r}")
            tag = m.group(1)
            tag = None if tag in (None, "*") else tag.lower()
            classes = frozenset(c for c in m.group(2).split(".") if c)
            steps.append((combinator if steps else None, tag, classes))
            combinator = " "
        if not steps:
            raise ValueError(f"empty selector {text!r}")
        self.steps = tuple(steps)

    @staticmethod
    def _compound_matches(node: Element, tag, classes) -> bool:
        return (tag is None or node.tag == tag) and classes <= node.classes

    def _matches_from(self, node: Element, index: int, scope: Element) -> bool:
        _, tag, classes = self.steps[index]
        if not self._compound_matches(node, tag, classes):
            return False
        if index == 0:
            return True
        next_comb = self.steps[index][0]
        parent = node.parent
        if next_comb == ">":
            return parent is not None and parent is not scope and self._matches_from(parent, index - 1, scope)
        while parent is not None and parent is not scope:
            if self._matches_from(parent, index - 1, scope):
                return True
            parent = parent.parent
        return False

    def select(self, scope: Element) -> list:
        """All matching descendants of ``scope`` in document order.  Ancestors
        named by the selector must also lie inside ``scope``."""
        last = len(self.steps) - 1
        _, tag, classes = self.steps[last]
        out = [node for node in scope.iter_elements() if (tag is None or node.tag == tag) and classes <= node.classes]
        return [node for node in out if self._matches_from(node, last, scope)] if last else out

    def select_first(self, scope: Element):
        last = len(self.steps) - 1
        _, tag, classes = self.steps[last]
        for node in scope.iter_elements():
            if (tag is None or node.tag == tag) and classes <= node.classes and (not last or self._matches_from(node, last, scope)):
                return node
        return None


class Selectors:
    """Selectors that are looked for together, in one pass over a page's tags."""

    def __init__(self, selectors):
        self.selectors = tuple(selectors)
        self._named = lru_cache(maxsize=8192)(self._naming)  # review markup repeats the same tags

    def _naming(self, tag: tuple) -> tuple:
        """The selectors whose last part matches ``tag``."""
        return tuple(s for s in self.selectors if s.steps[-1][1] in (None, tag[1]) and s.steps[-1][2] <= tag[2])

    def find(self, page: Page) -> None:
        """Let ``page`` know where elements for the selectors may stand."""
        page.hits = hits = {s: [] for s in self.selectors}
        for node, named in enumerate(map(self._named, page.tags)):
            for selector in named:
                hits[selector].append(node)


# --- text --------------------------------------------------------------------


def text_pieces(node: Element, skip: "Element | None" = None) -> list:
    """The text nodes under ``node`` in document order, leaving out the
    subtree of ``skip``."""
    if len(node.children) == 1 and isinstance(node.children[0], str) and node is not skip:
        return node.children[:]
    out = []
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            out.append(cur)
        elif cur is not skip:
            stack.extend(reversed(cur.children))
    return out


def raw_text(node: Element, skip: "Element | None" = None) -> str:
    """``textContent``: all descendant text joined as written."""
    return "".join(text_pieces(node, skip))


def rendered_text(node: Element, skip: "Element | None" = None) -> str:
    """Text as a browser shows it for inline content: each ``<br>`` with the
    whitespace around it becomes one line break, other whitespace runs one
    space, and the result is stripped."""
    segments = [[]]
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            segments[-1].append(cur)
            continue
        if cur is skip:
            continue
        if cur.tag == "br" and cur is not node:
            segments.append([])
            continue
        stack.extend(reversed(cur.children))
    return _rendered(segments)


def _rendered(segments: list) -> str:
    """The text pieces of each line, as lists, put together as a browser shows them."""
    return "\n".join([" ".join("".join(pieces).split()) for pieces in segments]).strip()
