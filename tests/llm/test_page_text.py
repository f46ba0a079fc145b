"""Blocks of odd markup, the network's slopes, and pages held out from training."""

import os
import re
from html import unescape

import numpy as np
import pytest

from sightline.llm.page_text import Labeller, main_text, page_blocks, page_main_texts, side_by_side, train_labeller

SIDES = '<aside><p>Read more of this</aside><div class="comments"><p>First reader: I liked it.<p>Second reader: so did I.</div><form><p>Subscribe here</form>'


@pytest.mark.parametrize("html, texts", [
    ("", []), ("plain &amp; simple", ["plain & simple"]), ("<p>one<p>two <b>bo</b>ld\n x<br>y", ["one", "two bold x y"]),
    ("<script>var a = '<p>no</p>';</script>yes", ["yes"]), ("<!-- <p>no</p> <script> -->yes<script>no", ["yes"]),
    ("<p title=\"a > b\">x</p><a href=it's>y</a><p>z", ["x", "y", "z"]), ("<div><p>a</div>b</p>c<img src=x", ["a", "b", "c"]), ("a < b &lt; c", ["a < b < c"]),
    ("<head><title>T</title><meta charset=x><article>yes</article>", ["yes"]), ("<head><style>no</style></head>yes", ["yes"]),
    ("<div><video src=x></div><p>one</p><video>no</video><p>two", ["one", "two"]), ("a<svg><svg>no</svg>no</svg>b<canvas>c", ["a", "b", "c"]),
    ("<select><option>no<option>no</select>yes<object><p>no</object></object>", ["yes"]),
])
def test_blocks(html, texts):
    assert [b.text for b in page_blocks(html)] == texts


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    x, mask = side_by_side([rng.standard_normal((n, 6)) for n in (4, 2, 1)])
    wanted = (rng.random(mask.shape) < 0.5) * mask
    net = Labeller(6)
    net.parameters = [p.astype(np.float64) for p in net.parameters]

    def loss():
        p = net.forward(x.astype(np.float64), mask)[0]
        return -(mask * np.log(np.where(wanted > 0, p, 1 - p))).sum() / mask.sum()

    for parameter, slope in zip(net.parameters, net.slopes(x, mask, wanted), strict=True):
        for at in zip(*(rng.integers(n, size=6) for n in parameter.shape), strict=True):
            kept = parameter[at]
            values = []
            for step in (1e-4, -1e-4):
                parameter[at] = kept + step
                values.append(loss())
            parameter[at] = kept
            assert (values[0] - values[1]) / 2e-4 == pytest.approx(slope[at], abs=1e-4)


def article_text(html):
    """What stands in the article element, for pages that have no more in it."""
    inner = re.search(r"<article>(.*)</article>", html, re.S)[1]
    return " ".join(unescape(re.sub(r"</?b>", "", re.sub(r"</?(p|h1|br)>", " ", inner))).split())


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_main_texts(spark, folder).collect()
    assert len(rows) == len(html) and all(r.n_chars == len(r.text) for r in rows)
    assert sum(r.text == article_text(html[r.page_id]) for r in rows) == len(rows)


def test_held_out_pages_with_other_marks(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    labeller = train_labeller(pages.where("page_id % 5 <> 0"))
    held_out = [(r.page_id, r.html) for r in pages.where("page_id % 5 = 0").collect()]
    changed = [(k, h.replace("</article>", "</div>" + SIDES).replace("<article>", '<div class="content">')) for k, h in held_out]
    found = {r.document.page_id: r.main_text for r in main_text(spark.createDataFrame(changed, "page_id long, html string"), labeller).collect()}
    assert sum(found[k] == article_text(h) for k, h in held_out) >= 0.9 * len(held_out)


def test_odd_tables(spark):
    odd = spark.createDataFrame([(None, None, "t"), (1, "", "t"), (1, "<nav>a</nav>", None), (1, "<nav>a</nav>", None)], "page_id long, html string, main_text string")
    labeller = train_labeller(odd)
    assert [r.main_text for r in main_text(odd, labeller).collect()] == [""] * 4
    assert main_text(odd.limit(0), labeller).collect() == []
