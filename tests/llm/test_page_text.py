"""Main texts of made-up web pages."""

from __future__ import annotations

from promiselens.llm.page_text import Page, extract, main_text

ARTICLE = ["html", "body", "div.post.post-0"]
STORY = "A long story that fills a whole paragraph of this page, and then some more."


def _page(number: int, story: str, beside: str = "") -> str:
    return (f'<html><head><title>T</title><script>var t = "</p>";</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>'
            f'<div class="post post-{number}"><h1>Head &amp; line</h1><p>{story}<p><b>Second<br>part</b></div>'
            f'<div>{beside}</div><div class="comments"><p>{STORY}</div><footer>&copy; me</footer>')


def test_text_of_one_page():
    page = Page(_page(7, f"{STORY}\n <a href=x>link</a>"))
    assert page.best_path() == ARTICLE
    assert page.text_at(ARTICLE) == f"Head & line\n\n{STORY} link\n\nSecond part"
    assert page.text_at(["html", "body", "article"]) is None


def test_header_of_an_article_stays_and_that_of_the_site_goes():
    html = f"<header><p>Site</header><article><header><h1>Title</h1></header><p>{STORY}</p><aside>Ad</aside></article>"
    assert main_text(html, None) == f"Title\n\n{STORY}"


def test_odd_pages():
    for html in (None, "", " \n", "<!-- x <p>y", "<div", "<a href='x>y", "</p></div>", "<script>var x", "<nav>menu</nav>"):
        assert main_text(html, None) == ""
    assert main_text("plain <b>text", None) == "plain text"
    assert main_text("<div>" * 3000 + STORY, None) == STORY
    assert main_text("<b>" * 3000 + "<p>a</p>" * 3000, None).count("a") == 3000


def test_pages_of_a_host_agree(spark):
    crowded = _page(9, "Short.", beside=" ".join([STORY] * 9))
    rows = [(k, f"http://a.org/{k}", _page(k, STORY), "x") for k in range(3)]
    rows += [(3, "http://A.org/other", crowded, "x"), (3, "http://A.org/other", crowded, "x"), (4, "http://a.org", None, "x"),
             (5, None, f"<article>{STORY}</article>", "x"), (6, "http://b.org", "", None), (7, "http://a.org/z", f"<main>{STORY}</main>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    found = sorted((r.page_id, r.text) for r in extract(pages).collect())
    usual = f"Head & line\n\n{STORY}\n\nSecond part"
    short = "Head & line\n\nShort.\n\nSecond part"
    assert found == [(0, usual), (1, usual), (2, usual), (3, short), (3, short), (4, ""), (5, STORY), (6, ""), (7, STORY)]
    assert Page(crowded).best_path() != ARTICLE
    assert extract(pages.limit(0)).count() == 0
