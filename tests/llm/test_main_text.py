"""Article text that is easily taken for a menu or an aside. All pages are made up."""

from __future__ import annotations

import tracemalloc

import pytest

from millrace.llm.main_text import extracted, main_texts, page_texts

BODY = "<p>Some words of the article, enough of them to be its largest part by far.</p>"
TEXT = "Some words of the article, enough of them to be its largest part by far."


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<article>{BODY}<section class="discussion">What it means</section></article>', f"{TEXT} What it means"),
        (f'<article>{BODY}<div class="search-methods related-work">How we searched</div></article>', f"{TEXT} How we searched"),
        (f"<article>{BODY}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>.</p></article>", f"{TEXT} So x=2."),
        (f"<article><header><h1>Title</h1></header>{BODY}</article>", f"Title {TEXT}"),
        (f'<div class="text">{BODY}</div><ul><li><a href="http://b.org/1">First source</a></li></ul>', f"{TEXT} First source"),
        (f'<div class="text">{BODY}</div><ul><li><a href="/1">Home</a></li><li><a href="http://a.net/2">News</a></li></ul>', TEXT),
        *((f'<article>{BODY}<div class="{name}">Gone</div></article>', TEXT) for name in ("comments", "ad-slot", "comment-list", "nav", "share-buttons")),
        (f"<article>{BODY}<aside>Gone</aside><footer>Gone</footer><form>Gone</form></article>", TEXT),
    ],
)
def test_what_belongs_to_an_article(page, text):
    assert extracted(f"<html><body><nav><a href=/>Menu</a></nav>{page}<footer>End</footer></body></html>", None, "a.net") == text


def test_a_lead_beside_the_usual_path_stays(spark):
    usual = f'<body><div class="story">{BODY}</div></body>'
    lead = f'<body><div class="lead">The lead.</div><div class="story">{BODY}</div></body>'
    rows = [(i, "http://a.net/", usual, "clash") for i in range(3)] + [(3, "http://a.net/", lead, ""), (3, "http://a.net/", lead, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    assert sorted(tuple(r)[::2] for r in main_texts(pages).collect()) == [(i, TEXT) for i in range(3)] + [(3, f"The lead. {TEXT}")] * 2


def test_deep_pages_take_little_memory():
    page = '<div class="level">' * 20_000 + "deep text" + "</div>" * 20_000
    tracemalloc.start()
    assert extracted(page, None) == "deep text"
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()


def test_job_describes_every_page(spark, sf0001):
    found = page_texts(spark, sf0001)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    assert found.count() == pages.count() and found.where("n_chars != char_length(text)").isEmpty()
