"""Main texts of made-up pages with and without a marked article."""

import re
from html import unescape

import pytest

from kinora.llm.main_text import extract_main_text, main_text

PROSE = "The harbour was quiet that morning and nobody had seen the ferry leave, so we walked on. "
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(12)) + "</ul>"


def page(article):
    return f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="with-sidebar">
<header><h1>Site name</h1>{MENU}</header><div id="cookie-notice"><p>{PROSE}</p></div><form><p>Find us</p></form>
{article}<aside><p>{PROSE * 3}</p></aside><section class="comments"><article><p>{PROSE * 9}</p></article></section>
<footer>&copy; {PROSE}</footer></body></html>"""


def test_marked_article():
    article = f"""<article><header><h1>A &amp; B</h1><p>By someone</p></header><p>{PROSE}\n <b>{PROSE}</b>
<div class="ad">Buy now</div><p>one<br>two&nbsp;<i>th</i>ree<ul><li>x<li>y</ul><form>Reply <input></form>
<script>'<p>no</p>'</script><div id="comments">first!</div></article>"""
    assert main_text(page(article)).split("\n") == ["A & B", f"{PROSE}{PROSE}".strip(), "one two three", "x", "y"]
    assert main_text(page("<article>short</article><article>A longer text</article>")) == "A longer text"


def test_density_finds_unmarked_articles():
    body = f"<div><h2>Part</h2><p>{PROSE * 2}</p><p>{PROSE}</p><p>{PROSE * 3}</p></div>"
    found = main_text(page(f"<div>{MENU}</div><div><h1>Title</h1>{body}</div><div>{MENU}<p>tail</p></div>"))
    assert found.split("\n") == ["Title", "Part", *((PROSE * n).strip() for n in (2, 1, 3))]


def test_two_dense_parts_belong_together():
    parts = [f"<div><p>{PROSE * n}</p><p>{PROSE * n}</p></div>" for n in (4, 5)]
    assert main_text(page(f"<div>{MENU}</div><div>{parts[0]}{MENU}{parts[1]}</div>")).count("harbour") == 18


def test_a_form_around_the_whole_page():
    assert main_text(f"<body><form id=all><div>{MENU}</div><div><p>{PROSE}</p><p>{PROSE}</p></div></form>") == (
        f"{PROSE.strip()}\n{PROSE.strip()}")


def test_odd_pages(spark, data_root):
    for html in (None, "", "<p", "<p>", "<article></article>", "<body><nav>x</nav>", "<!--"):
        assert main_text(html) == ""
    assert main_text("just text") == "just text"
    assert len(main_text("<div>" * 20_000 + "<p>a" * 20_000)) == 39_999
    rows = spark.createDataFrame([(1, None, "<p>ü", 1), (1, "u", None, 2), (None, "u", "<p>b<p>c", 3)],
                                 "page_id long, url string, html string, n_chars int")
    assert sorted(map(tuple, extract_main_text(rows).collect()), key=repr) == [
        (1, "u", "", 0), (1, None, "ü", 1), (None, "u", "b\nc", 3)]
    assert extract_main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_pages(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    found = extract_main_text(pages).collect()
    html = [r.html or "" for r in pages.select("html").collect()]
    expected = []
    for text in html:
        article = text[text.find("<article>"):text.find("</article>")]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        expected.append("\n".join(b for b in blocks if b))
    assert sorted(r.text for r in found) == sorted(expected)
    assert all(r.n_chars == len(r.text) for r in found)
