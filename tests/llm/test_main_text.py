"""Main text of held-out labelled pages, of hand-written ones, and of the given pages."""

import html
import itertools
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm.main_text import Model, fit_pages, main_blocks, main_text, page_texts
from wayfare.llm.page_blocks import Block, blocks_of, labelled_pages


@pytest.fixture(scope="module")
def model():
    return fit_pages(list(labelled_pages()))


def test_held_out_pages(model):
    right = total = 0
    for page in labelled_pages(150, seed=9):
        blocks = blocks_of(page)
        found = {id(b) for b in main_blocks(blocks, model)}
        right += sum((id(b) in found) == b.main for b in blocks)
        total += len(blocks)
    assert right / total > 0.97


def test_viterbi_is_the_best_labelling():
    random = np.random.default_rng(1)
    for _ in range(50):
        scores, links = random.normal(size=6), random.normal(size=(2, 2))
        model = Model({str(k): s for k, s in enumerate(scores)}, links)
        blocks = [Block(str(k), [str(k)], False) for k in range(6)]
        value = lambda y: sum(s for s, on in zip(scores, y) if on) + sum(links[a, b] for a, b in itertools.pairwise(y))
        best = max(itertools.product((0, 1), repeat=6), key=value)
        assert [b.text for b in main_blocks(blocks, model)] == [str(k) for k in range(6) if best[k]]


def test_given_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_texts(spark, sf001).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("<p>|</p>|<h1>|</h1>", article)]
        assert r.text == "\n".join(filter(None, blocks))
        assert r.n_chars == len(r.text)


def test_head_without_end_tag():
    # Made-up pages for the test.
    for opening in ("<body>", ""):
        page = f"<html><head><title>Name</title><meta charset=utf-8>{opening}<p>One two.</p><p>Three.</p></html>"
        assert [b.text for b in blocks_of(page)] == ["One two.", "Three."]
    assert [b.text for b in blocks_of("<head><template><p>no</p></template></head><p>yes")] == ["yes"]


def test_odd_pages(spark, model):
    # Made-up pages for the test.
    article = "<article><h1>A &lt;b&gt;</h1><p>One  two\n<i>th</i>ree&nbsp;four.<p>It ends &amp; stops"
    rows = [(0, None), (1, ""), (2, "<nav><a href=x>menu</a></nav><script>if (a</b>) {}</script>" + article), (3, article.replace("One", "long " * 20_000))]
    table = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in table.select("page_id", main_text(F.col("html"), model).alias("text")).collect()}
    assert (found[0], found[1]) == ("", "")
    assert found[2] == "A <b>\nOne two three four.\nIt ends & stops"
    assert len(found[3]) > 100_000


#: Made-up paragraphs for the tests.
STORY = "".join(f"<p>The {x} boat left the harbour before sunrise and came back with nets full of fish.</p>" for x in ("first", "second", "third"))


def main_lines(page, model):
    return [b.text for b in main_blocks(blocks_of(page), model)]


@pytest.mark.parametrize("opening", ['<div id="bodyContent">', '<div class="td-page">', '<div class="x17">', "<div>"])
def test_unknown_names_around_an_article(model, opening):
    menu = '<div class="q1"><ul><li><a href="/a">Home</a></li><li><a href="/b">Boats</a></li></ul></div>'
    page = f'<body>{menu}{opening}<h1>Boats at dawn</h1>{STORY}</div><div class="q2">© Harbour news</div></body>'
    assert main_lines(page, model) == ["Boats at dawn", *(b.text for b in blocks_of(STORY))]


def test_comments_and_forms_with_unknown_names(model):
    comments = '<div id="disqus_thread"><div><b>Ann</b><p>I liked it a lot.</p></div><div><b>Bo</b><p>So did I, thanks.</p></div></div>'
    form = '<div class="signup-form"><label>Your address</label><input><p>We write once a week.</p><button>Send</button></div>'
    for rest in (comments, form):
        page = f"<body><article><h1>Boats at dawn</h1>{STORY}</article>{rest}</body>"
        assert main_lines(page, model) == ["Boats at dawn", *(b.text for b in blocks_of(STORY))]


def test_missing_end_tags():
    assert [b.text for b in blocks_of("<head><title>Name</title>Some text<p>More")] == ["Some text", "More"]
    assert [b.text for b in blocks_of("<div><svg><path><text>no</text><p>Shown</div>")] == ["Shown"]


def test_time_is_linear_in_open_tags():
    def seconds(n):
        start = time.process_time()
        assert len(blocks_of("<div class=a>x" * n)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 8 * max(seconds(8000), 0.02)
