"""Main text of small pages made up for the test, and of the whole table."""

from __future__ import annotations

import re

import pytest

from recurra.llm.html_text import extract_text, main_text, page_texts

PROSE = "The river is wide and it runs to the sea, as the people of the valley have told us for many years."
MORE = "In the winter the ice is so thick that the boats of the village stay on the bank until the end of March."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain", ""), ("<p>", ""), ("<<<>>>", ""),
    (f"<p>{PROSE}", PROSE),
    (f"<nav><a href='/'>Home</a></nav><p>{PROSE}</p><p>So it is.</p><p>{MORE}</p><footer>{PROSE}</footer>", f"{PROSE} So it is. {MORE}"),
    (f"<div class='ad'>{PROSE}</div><article><h1>River</h1><p><b>{PROSE}<br>&amp;&nbsp;more<p>Yes.</article><p>{MORE}", f"River {PROSE} & more Yes."),
    (f"<main><p>{PROSE}</p><section id=comments><p>{MORE}</p></section><form>{MORE}</form><p>x  y\n z</p></main>", f"{PROSE} x y z"),
    (f"<script>var a = '<p>{MORE}</p>';</script><style>p{{}}</style><p title='a > b'>{PROSE}</p><!-- <p>{MORE}</p> -->", PROSE),
    (f"<p>{PROSE}</p><ul><li><a href=1>{MORE}</a></li></ul>", PROSE),
    ("<article><p>Short.</p></article>", "Short."),
    (f"<div class='no-sidebar'><p>{PROSE}</p></div>", PROSE),
    (f"<div class='site-content has-sidebar'><p>{PROSE}</p><div class=sidebar><p>{MORE}</p></div></div>", PROSE),
    (f"<div class='page search-results'><p>{PROSE}</p><div class=comments><p>{MORE}</p></div></div>", PROSE),
    (f"<div class='page search-results'><article><p>{PROSE}</p></article></div><p>{MORE}</p>", PROSE),
    (f"<div><p>{PROSE}</p><p>{MORE}</p><p>{PROSE}</p></div><article><a href=1>Read on</a></article><article><a href=2>And on</a></article>", f"{PROSE} {MORE} {PROSE}"),
    (f"<article><p>{PROSE}</p><figure><img src=a><figcaption>The river.</figcaption></figure><fieldset><p>{MORE}</p></fieldset></article>", f"{PROSE} The river. {MORE}"),
    (f"<article><p>{PROSE}</p></article><div class='comments'>{f'<p>{MORE}</p>' * 15}</div>", PROSE),
    (f"<div class=post><p>{PROSE}</p><div class='comment-list'>{f'<article class=comment><p>{MORE}</p></article>' * 15}</div></div>", PROSE),
    (f"<article><p>{PROSE}</p><p><a href=1>{MORE}</a></p><p>{PROSE}</p></article>", f"{PROSE} {MORE} {PROSE}"),
    (f"<article><p>{PROSE}</p><p>It is <math><mi>a</mi><mo>+</mo><mi>b</mi></math> then.</p></article>", f"{PROSE} It is a+b then."),
    (f"<div><p>{'河流很宽，一直流到大海。' * 8}</p></div>", "河流很宽，一直流到大海。" * 8),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (None, "u", f"<p>{PROSE}" * 5000, "x"), (1, None, None, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r["n_chars"] for r in got)) == [0, 0, 5000 * (len(PROSE) + 1) - 1]


def test_whole_table(spark, odd):
    pages = {(r["page_id"], r["url"]): r["html"] for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    for row in page_texts(spark, odd).collect():
        page = pages[row["page_id"], row["url"]] or ""
        article = re.search(r"<article>(.*)</article>", page, re.S)
        letters = lambda s: re.sub(r"[^a-z]", "", s)
        if article and "&" not in article[1]:
            assert letters(row["text"]) == letters(re.sub(r"<[^>]*>", "", article[1]))
