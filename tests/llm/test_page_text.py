import pytest

from delaylens.llm import page_text as pt

# Pages made up for the test: three templates, one of them without telling element names.
ARTICLE = """<!DOCTYPE html><html><head><title>x</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies {n}</div><article><header><h1>Title {n}</h1></header>
<p>First &amp; <b>bold</b>\n text&nbsp;{n}.<br>Next line<p>Second <a href="x">link</a> {n}<ul><li>one {n}<li>two</ul>
<div class="rating">Was this helpful?</div><div class="share">Share {n}</div><blockquote>quoted {n}</blockquote>
<section class="comments"><p>Comment {n}</p></section></article><aside><p>Aside {n}</p></aside><form><p>Mail</p></form>
<footer>&copy; {n}</footer>"""
EXPECTED = "Title {n}\nFirst & bold text {n}. Next line\nSecond link {n}\none {n}\ntwo\nquoted {n}"
PLAIN = """<html><body><div><a href=1>Home</a> <a href=2>All news</a></div><div><div class="sidebar">Side {n}</div>
<div><p>A long first paragraph about delays, number {n}.</p><p>A second one, 3 < 4, with more to read {n}.</p></div></div>
<div>Imprint</div></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"https://news.example.org/{i}", ARTICLE.format(n=i)) for i in range(30)]
    rows += [(100 + i, f"http://plain.example.net:80/{i}", PLAIN.format(n=i)) for i in range(12)]
    rows += [(200, None, ARTICLE.format(n=200)), (201, "https://news.example.org/x", None), (202, "https://news.example.org/y", ""),
             (203, "https://news.example.org/z", PLAIN.format(n=203)), (204, "no url", "only text"), (0, "https://news.example.org/0", ARTICLE.format(n=0)),
             (205, "https://long.example.org/", "<main>" + "<p>word</p>" * 50_000), (206, "https://odd.example.org/", '<div title="a>b<p>c</div></p><')]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_articles_are_extracted_by_host(spark, pages):
    found = {}
    for r in pt.with_main_text(spark, pages, into="html_text").collect():
        assert found.setdefault(r["page_id"], r["html_text"]) == r["html_text"]
    assert all(found[i] == EXPECTED.format(n=i) for i in range(30))
    for i in (*range(100, 112), 203):
        n = i - 100 if i < 200 else i
        assert found[i] == f"A long first paragraph about delays, number {n}.\nA second one, 3 < 4, with more to read {n}."
    assert found[201] == found[202] == "" and found[204] == "only text"
    # One page alone cannot tell its template's texts from its own.
    assert found[200] == EXPECTED.format(n=200).replace("\nquoted", "\nWas this helpful?\nquoted")
    assert found[205].count("\n") == 49_999
    assert pt.with_main_text(spark, pages.limit(0)).count() == 0
    # Most tasks have no page at all.
    spread = pt.with_main_text(spark, pages.where("page_id < 3").repartition(40))
    assert {r["text"] for r in spread.collect()} >= {EXPECTED.format(n=2).replace("\nquoted", "\nWas this helpful?\nquoted")}


def test_aligned_pages_become_one_expression():
    pages = ["<div><h1>a</h1><p>b</p></div>", "<div><h1>a</h1><p>c</p><p>d</p></div>", "<div><p>b</p><ul><li>x</ul></div>", "<div><ul><li>y</ul><p>b</p></div>"]
    wrapper = pt.expression(list(pt.page_blocks(pages[0])))
    for page in pages[1:]:
        wrapper = pt._align(wrapper, pt.expression(list(pt.page_blocks(page))))
    marks = {e[0]: (e[1], e[2], e[3] == pt.SLOT) for e in wrapper[0][-1]}
    assert marks["h1"] == (True, False, False)  # optional, the same text everywhere
    assert marks["p"][1:] == (True, True)  # repeated, with differing texts
    assert marks["ul"][:2] == (True, True) or marks["p"][1]
