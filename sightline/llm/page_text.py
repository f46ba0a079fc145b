"""Extracts the main text of web pages with a recurrent block labeller.

A page is read as a sequence of blocks, the pieces of text between block-level
tags.  Each block is a vector: its tag path (names, classes and ids of the open
elements) and its words, both hashed, and a few measures.  A bidirectional LSTM
reads the whole sequence in both directions, so that every block is judged with
the page around it, and tells main text from menus, notices, adverts, comments
and the like.  The text of the main blocks is joined in page order.

The labeller is trained when the job starts, on at most ``TRAINING_PAGES`` of
the given pages that mark their article with HTML's own elements.  Such marks
are rare elsewhere, so training pages are dressed anew: containers get other
tags and classes, and made-up side bars, forms, notices and reader comments are
put between the blocks, filled with words of the page itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sightline.llm.texts import map_texts

TRAINING_PAGES = 400
PATH_BUCKETS, WORD_BUCKETS, MEASURES = 192, 24, 5
HIDDEN = 16
EPOCHS, BATCH, RATE = 10, 32, 0.01
#: Pages that are labelled side by side; the blocks of all together are bounded.
SIDE_BY_SIDE, BLOCKS_AT_ONCE = 256, 20_000

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is neither text of the page nor markup; without an end tag they last to the end of the page.
RAW = frozenset("title script style iframe textarea".split())
#: Elements whose content is markup, but no text of the page.
UNSEEN = frozenset("noscript template svg math object select canvas audio video".split())
#: Start tags that end an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SCOPES = frozenset("article aside body div footer form header main nav section table td ul ol".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]+|=\s*+(?:"[^"]*"|'[^']*')?|["'])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int = 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, white space folded.

    What stands in an unseen element is dropped at its end tag, so that nothing
    is lost where that tag is missing."""
    blocks: list[Block] = []
    unseen: list[tuple[str, int, int]] = []  # those open: name, and the numbers of blocks and of open elements before
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(tuple(n for _, names in stack for n in names), text, linked))
        pieces.clear()
        linked = 0

    while tag := TAG.search(html, at):
        if tag.start() > at:
            piece = unescape(html[at : tag.start()])
            pieces.append(piece)
            linked += len(piece) * in_link
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            flush()
        elif name == "head":  # its tags may be left out, so they tell nothing
            flush()
        elif name in UNSEEN:
            flush()
            if not tag[1]:
                if not tag[3].endswith("/"):
                    unseen.append((name, len(blocks), len(stack)))
            elif (k := next((k for k in range(len(unseen) - 1, -1, -1) if unseen[k][0] == name), None)) is not None:
                _, n_blocks, n_open = unseen[k]
                del blocks[n_blocks:], stack[n_open:], unseen[k:]
        elif name in INLINE:
            in_link = not tag[1] if name == "a" else in_link
        elif tag[1]:
            flush()
            if any(name == open_name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in EMPTY:
            pieces.append(" ")
            if name == "hr":
                flush()
        else:
            flush()
            closing = SELF_CLOSING.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set())
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in closing:
                    del stack[k:]
                    break
                if stack[k][0] in SCOPES:
                    break
            own = [n for found in NAMES.findall(tag[3]) for n in "".join(found).lower().split()]
            stack.append((name, (name, *(f".{n}" for n in own))))
    pieces.append(unescape(html[at:]))
    flush()
    return blocks


def vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), PATH_BUCKETS + WORD_BUCKETS + MEASURES), np.float32)
    for k, b in enumerate(blocks):
        for name in b.path:
            out[k, crc32(name.encode()) % PATH_BUCKETS] = 1
        words = b.text.lower().split()
        hashed = np.bincount([crc32(w.encode()) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
        out[k, PATH_BUCKETS : PATH_BUCKETS + WORD_BUCKETS] = hashed / len(words)
        out[k, -MEASURES:] = np.log1p(len(words)) / 5, b.linked / len(b.text), b.text[-1] in ".!?", k / len(blocks), 1
    return out


class Labeller:
    """A bidirectional LSTM with one output a block, and its training."""

    def __init__(self, width: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.parameters = [p for _ in range(2) for p in (scale(width, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN))] + [scale(2 * HIDDEN + width, 1)]
        for k in (0, 2):  # the last input is always one; gates start open for what is remembered
            self.parameters[k][-1, HIDDEN : 2 * HIDDEN] += 1

    @staticmethod
    def one_way(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step; padding leaves them as they are."""
        steps, pages = x.shape[:2]
        h, c, states, saved = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32), [], []
        inputs = x @ w
        for t in range(steps):
            z = inputs[t] + h @ u
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t, :, None]
            c_new = f * c + i * g
            s = np.tanh(c_new)
            saved.append((h, c, i, f, o, g, s, m))
            h, c = m * o * s + (1 - m) * h, m * c_new + (1 - m) * c
            states.append(h)
        return np.stack(states), saved

    @staticmethod
    def one_way_slopes(x: np.ndarray, saved: list, above: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dz_all, du = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
        dh, dc = np.zeros_like(above[0]), np.zeros_like(above[0])
        for t in range(len(saved) - 1, -1, -1):
            h, c, i, f, o, g, s, m = saved[t]
            dh = dh + above[t]
            own, inner = dh * m, dc * m
            ds = own * o * (1 - s * s) + inner
            dz = np.concatenate([ds * g * i * (1 - i), ds * c * f * (1 - f), own * s * o * (1 - o), ds * i * (1 - g * g)], axis=1)
            dz_all[t] = dz
            du += h.T @ dz
            dh, dc = dh * (1 - m) + dz @ u.T, dc * (1 - m) + ds * f
        return np.einsum("tpw,tpz->wz", x, dz_all, optimize=True), du

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The probability of main text for ``x`` (blocks, pages, width)."""
        wf, uf, wb, ub, v = self.parameters
        ahead, saved_f = self.one_way(x, mask, wf, uf)
        back, saved_b = self.one_way(x[::-1], mask[::-1], wb, ub)
        joined = np.concatenate([ahead, back[::-1], x], axis=2)
        return 1 / (1 + np.exp(-np.clip((joined @ v)[..., 0], -30, 30))), (joined, saved_f, saved_b)

    def slopes(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        _, uf, _, ub, v = self.parameters
        p, (joined, saved_f, saved_b) = self.forward(x, mask)
        error = ((p - wanted) * mask / mask.sum()).astype(np.float32)[..., None]
        above = error @ v.T
        dwf, duf = self.one_way_slopes(x, saved_f, above[..., :HIDDEN], uf)
        dwb, dub = self.one_way_slopes(x[::-1], saved_b, above[::-1, :, HIDDEN : 2 * HIDDEN], ub)
        return [dwf, duf, dwb, dub, np.einsum("tpj,tpk->jk", joined, error)]

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 2) -> None:
        rng = np.random.default_rng(seed)
        first, second, step = [np.zeros_like(p) for p in self.parameters], [np.zeros_like(p) for p in self.parameters], 0
        for _ in range(EPOCHS):
            for at in np.array_split(rng.permutation(len(pages)), -(-len(pages) // BATCH)):
                x, mask = side_by_side([pages[k][0] for k in at])
                wanted = np.zeros(mask.shape, np.float32)
                for n, k in enumerate(at):
                    wanted[: len(pages[k][1]), n] = pages[k][1]
                step += 1
                for k, slope in enumerate(self.slopes(x, mask, wanted)):
                    slope = np.clip(slope, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.99 * second[k] + 0.01 * slope**2
                    self.parameters[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            number = max(1, min(SIDE_BY_SIDE, BLOCKS_AT_ONCE // len(pages[order[-1]])))
            at, order = order[-number:], order[:-number]
            found = self.forward(*side_by_side([pages[k] for k in at]))[0] > 0.5
            for n, k in enumerate(at):
                out[k] = found[: len(pages[k]), n]
        return out


def side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


#: Other ways to mark what HTML has elements for; the first is the element itself.
DRESSES = {
    "article": [("article",), ("main",), ("div", ".content"), ("div", ".post-body"), ("div", ".entry-content"), ("section", ".story"), ("div", ".article")],
    "nav": [("nav",), ("div", ".menu"), ("ul", ".navbar"), ("div", ".breadcrumbs"), ("header", ".site-header")],
    "footer": [("footer",), ("div", ".footer"), ("div", ".copyright")],
}
#: What pages have beside their article: the path, the number of blocks and of words in each.
ASIDES = [
    (("section", ".comments"), 6, 30), (("div", ".comment"), 4, 20), (("ol", ".comment-list", "li"), 5, 25), (("aside",), 5, 8), (("aside", ".sidebar", "ul", "li"), 8, 4),
    (("div", ".sidebar"), 5, 6), (("div", ".cookie-notice"), 1, 15), (("div", ".notice"), 1, 20), (("div", ".banner"), 1, 10), (("form",), 4, 3), (("form", ".newsletter"), 2, 8),
    (("div", ".ad"), 1, 12), (("div", ".advert"), 1, 12), (("div", ".sponsored"), 2, 10), (("div", ".related", "ul", "li"), 5, 7), (("header",), 2, 5), (("div", ".share"), 3, 1),
    (("div", ".popup"), 1, 12), (("div", ".comments", "p"), 5, 40), (("div", "#comments", "p"), 5, 30),
]
SIDE_ELEMENTS = frozenset("nav header footer aside form .ad .ads .advert .comments .comment .sidebar .notice".split())


def is_main(path: tuple[str, ...]) -> bool:
    inside = path[path.index("article") :] if "article" in path else ()
    return bool(inside) and not SIDE_ELEMENTS & set(inside) and "article" not in inside[1:]


def dressed(blocks: list[Block], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A page with its labels, containers renamed and sides added at random."""
    pick = lambda options: options[0] if rng.random() < 0.5 else options[rng.integers(len(options))]
    names = {name: pick(options) for name, options in DRESSES.items()}
    rename = lambda path: tuple(n for name in path for n in names.get(name, (name,)))
    words = " ".join(b.text for b in blocks).split()
    out = [(Block(rename(b.path), b.text, b.linked), is_main(b.path)) for b in blocks]
    for _ in range(rng.integers(4)):
        path, number, length = ASIDES[rng.integers(len(ASIDES))]
        within = rng.random() < 0.3
        around = ("html", "body", *(names["article"] if within else ()))
        places = [k for k in range(len(out) + 1) if within or k in (0, len(out)) or not (out[k - 1][1] and out[k][1])]
        added = []
        for _ in range(rng.integers(1, number + 1)):
            start, size = rng.integers(len(words)), rng.integers(1, 2 * length)
            text = " ".join(words[start : start + size]) or words[0]
            added.append((Block((*around, *path, *(("p",) if rng.random() < 0.4 else ())), text, len(text) * int(rng.random() < 0.2)), False))
        at = places[rng.integers(len(places))]
        out[at:at] = added
    return vectors([b for b, _ in out]), np.array([m for _, m in out], np.float32)


#: A page to learn from where none of the given ones marks its article.
PLAIN_PAGE = (
    "<body><nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article><h1>A plain page</h1><p>It has some text to learn from.<p>And a second paragraph, which is longer than the first.</article>"
    "<footer>All rights reserved</footer></body>"
)


def train_labeller(pages: DataFrame, most: int = TRAINING_PAGES, seed: int = 3) -> Labeller:
    """Trained on those of ``pages`` (page_id, html) whose ids have the smallest hashes."""
    marked = pages.where(F.lower("html").contains("<article"))
    drawn = marked.select("html", F.xxhash64("page_id").alias("draw")).orderBy("draw", "html").limit(most).select("html").collect()
    known = [b for b in (page_blocks(r.html) for r in drawn) if b] or [page_blocks(PLAIN_PAGE)] * 30
    rng = np.random.default_rng(seed)
    labeller = Labeller(PATH_BUCKETS + WORD_BUCKETS + MEASURES)
    labeller.train([dressed(b, rng) for b in known for _ in range(max(2, 600 // len(known)))])
    return labeller


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """One row per row of ``pages`` (page_id, html, any more): ``document``,
    the row as a struct without its html, and ``main_text``.

    A null or empty page, and one without main text, gives an empty text.
    Markup that is cut off or never closed is read as far as it goes."""

    def start():
        def work(texts: list[bytes]):
            for k in range(0, len(texts), SIDE_BY_SIDE):
                blocks = [page_blocks(t.decode("utf-8", "replace")) for t in texts[k : k + SIDE_BY_SIDE]]
                for own, main in zip(blocks, labeller.main_blocks([vectors(b) for b in blocks]), strict=True):
                    yield (" ".join(b.text for b, m in zip(own, main, strict=True) if m),)

        return work

    other = [c for c in pages.columns if c not in ("html", "text")]
    return map_texts(pages.select(*other, F.col("html").alias("text")), StructType([StructField("main_text", StringType())]), start)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    found = main_text(pages, train_labeller(pages))
    return found.select("document.page_id", "document.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
