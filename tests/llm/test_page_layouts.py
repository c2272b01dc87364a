"""Main text of layouts that were written apart from the pages that the model learns from."""

from __future__ import annotations

import time

import pytest

from sparkcast.llm import pages

LINES = [f"{'This paragraph tells the reader something of interest about the matter. ' * n}".strip() for n in (3, 2, 4, 3, 2, 3)]
TEXT = "<h1>A heading</h1>" + "".join(f"<p>{line}</p>" for line in LINES)
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li><li><a href="/n">News</a></li></ul></nav>'
FOOT = '<footer><p>Copyright 2026, all rights reserved. <a href="/i">Imprint</a></p></footer>'
SIDE = '<div class="col-md-4 sidebar"><h3>More</h3><ul><li><a href="/q">One more story</a></li><li><a href="/r">Another</a></li></ul></div>'
LAYOUTS = {
    "link list": (f'<article>{TEXT}<ul><li><a href="/x">Further reading</a></li></ul></article>', ["Further reading"]),
    "paragraph of one link": (f'<article>{TEXT}<p><a href="/x">Further reading</a></p></article>', ["Further reading"]),
    "label": (f"<article>{TEXT}<label>Name</label></article>", []),
    "boxes": (f'<div class="container"><div class="row"><div class="col">{TEXT}</div></div></div>', []),
    "boxes with a sidebar": (f'<div class="container"><div class="row"><div class="col-md-8">{TEXT}</div>{SIDE}</div></div>', []),
    "table": (f"<table><tr><td>{TEXT}</td></tr></table>", []),
}


@pytest.fixture(scope="module")
def model():
    return pages.fit(pages.labelled_pages())


@pytest.mark.parametrize("name", LAYOUTS)
def test_text_of_other_layouts(model, name):
    body, more = LAYOUTS[name]
    got = pages.main_text(f"<html><head><title>t</title></head><body>{MENU}{body}{FOOT}</body></html>", model)
    assert got == "\n".join(["A heading", *LINES, *more])


def test_unclosed_tags_take_no_time(model):
    begin = time.monotonic()
    pages.main_text("<a " * 330_000, model)
    assert time.monotonic() - begin < 2


def test_pages_without_anything(spark, model):
    rows = [(1, None, None), (2, "u", ""), (2, "u", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r["page_id"] for r in pages.extract_text(table).where("text = '' and n_chars = 0").collect()) == [1, 2, 2]
    assert pages.extract_text(table.where("page_id < 0")).isEmpty()
