"""Main text of pages: blocks, training, decoding and whole tables. All pages are made up for the tests."""

import itertools
import time

import pytest

from corpuslab.llm.labelled_pages import labelled_pages
from corpuslab.llm.page_blocks import page_blocks
from corpuslab.llm.page_text import BlockLabeller, _form, _marked, default_labeller, main_text

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><script>var a="<p>no</p>";</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies. Accept them to go on reading this page.</div>
<article><h1>Tea &amp;  biscuits</h1><!-- <p>hidden</p> --><p>First <b>bold</b><br>line,
and more.<p>Ok.</p><div class="ad">Buy now and save a lot of money today.</div><p>It ends &lt;here&gt;.</p>
<section class="comments"><h3>Comments</h3><p>I liked this article a lot, thank you.</p></section></article>
<aside><p>Other stories that you may like to read.</p></aside><form><p>Subscribe to our letter.</p><input></form>
<footer>&copy; Site</footer>"""
TEXT = "Tea & biscuits\nFirst bold line, and more.\nOk.\nIt ends <here>."


def test_blocks_split_at_block_elements_only():
    blocks = page_blocks("a <i>b</i>\n c<div class='SideBar x'>d<br>e<p>f<p>g &eacute;<a href=1>hi</a></div>1 < 2")
    assert [b.text for b in blocks] == ["a b c", "d e", "f", "g éhi", "1 < 2"]
    assert {"in div", "named side", "named bar", "named x"} <= blocks[1].around and "in p" not in blocks[4].around
    assert blocks[3].linked == pytest.approx(2 / 5)


@pytest.mark.parametrize("part", ["<", "<!--", "<a \"", "<a ", "<!", "</", "<a b='", "<svg>", "<script>", "<p>", "<li>", "&", "<a \"'>"])
def test_pages_of_broken_tags_take_linear_time(part):
    start = time.perf_counter()
    page_blocks(part * (400_000 // len(part)))
    assert time.perf_counter() - start < 10


def test_decoding_finds_the_best_labels():
    model = BlockLabeller({"in p": 0.7, "in li": -0.9, "under 5 words": -0.3}, [[0.5, -0.4], [-0.6, 0.8]], [0.1, -0.2])
    for tags in itertools.product(["p", "li"], repeat=6):
        blocks = page_blocks("".join(f"<{t}>word</{t}>" for t in tags))

        def total(labels):
            own = sum(sum(model.weights.get(f, 0) for f in b.around | _form(b)) for b, main in zip(blocks, labels) if main)
            return own + model.first[labels[0]] + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))

        assert total(model.labels(blocks)) == pytest.approx(max(map(total, itertools.product([0, 1], repeat=6))))


def test_held_out_pages():
    pairs = [(a, b) for blocks, labels in map(_marked, labelled_pages(300, seed=77)) for a, b in zip(labels, default_labeller().labels(blocks))]
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.985


def test_table_of_pages(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, "x"), (None, "v", "", "x"), (3, "w", "<nav><a href='/'>Home</a></nav>", "x")]
    rows.append((4, "long", "<article>" + "<p>One more line of text, as before.</p>" * 50_000 + "</article>", "x"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text(df)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    long = "\n".join(["One more line of text, as before."] * 50_000)
    want = [(1, "u", TEXT, len(TEXT))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0), (4, "long", long, len(long))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert main_text(df.limit(0)).count() == 0
