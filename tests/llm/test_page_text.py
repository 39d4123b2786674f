"""Pages of several layouts, each with text that must and must not come out."""

import tracemalloc

import pytest

from sensorium.llm import page_text

ARTICLE = "<h1>A &amp; B</h1><p>First <b>bold</b>\n line<br>two.<p>Second&nbsp;&#233; <i>x</i>y</p><ul><li>one<li>two</ul>"
TEXT = "A & B\n\nFirst bold line two.\n\nSecond é xy\n\none\n\ntwo"
PAGES = {
    "article": f"<html><head><title>t</title><style>p{{}}</style><script>var a='</p>';</script></head><body><nav><ul><li>m</ul></nav>"
               f"<div class='ad'>buy</div><article>{ARTICLE}</article><footer>f</footer></body></html>",
    "comments": f"<header><h1>Site</h1></header><main><article>{ARTICLE}<aside>s</aside></article><section id=comments><article class='comment'>"
                "nice</article></section></main>",
    "inside": f"<article><header>{ARTICLE}</header><div class='share social'>tweet</div><form><p>mail?</p></form><footer>tags</footer></article>",
    "plain": f"<div id='cookie-notice'>ok?</div><div class=content>{ARTICLE}</div><div class='sidebar'>more</div>",
    "form": f"<form id=aspnet><div role=navigation>m</div><main>{ARTICLE}</main></form>",
    "quoted": f"<!-- <article>no</article> --><article title='a > b'>{ARTICLE}",
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    assert page_text.main_text(PAGES[name]) == TEXT


def test_names_of_parts_of_an_article_are_no_reason_to_drop_them():
    parts = ('<h2 id="related-work">Related work</h2><section id="search-results"><p>Found</p></section>'
             '<div class="notice"><p>Mind the gap</p></div><div id="header-files">Headers</div>')
    want = "Related work\n\nFound\n\nMind the gap\n\nHeaders"
    for tag in ("article", "main"):
        assert page_text.main_text(f"<nav>m</nav><{tag}>{parts}</{tag}><div class='related'>more</div>") == want
    assert page_text.main_text('<div><h2 id="related-work">Related work</h2>text</div>') == "Related work\n\ntext"


def test_adverts_and_comments_inside_an_article_go():
    inserts = ('<div class="advert"><p>buy</p></div>', '<section id="comments" class="comments-area"><p>nice</p></section>',
               '<div class="related">more</div>', '<ul class="wide related-posts"><li>more</ul>')
    for insert in inserts:
        assert page_text.main_text(f"<article><p>One</p>{insert}<p>Two</p></article>") == "One\n\nTwo"
    kept = '<div class="related-work-figure">Figure</div><h2 class="comments">Comments on method</h2>'
    assert page_text.main_text(f"<article>{kept}</article>") == "Figure\n\nComments on method"


def test_thousands_of_unclosed_tags_take_little_memory():
    tracemalloc.start()
    assert page_text.main_text("<font color=red>x" * 10_000).startswith("x")
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_odd_markup():
    assert page_text.main_text("") == page_text.main_text("<article></article>") == page_text.main_text("<script>x") == ""
    assert page_text.main_text("1 < 2 <3 & ok") == "1 < 2 <3 & ok"
    assert page_text.main_text("<p>" * 3000 + "x" + "</div>" * 50) == "x"
    assert page_text.main_text('<p title="x>a</p><p>b</p>').endswith("b")


def test_template_reaches_into_articles(spark):
    def page(k):
        notice = "Own remark" if k == 0 else "Read our terms"
        return f"<article><h1>Title {k}</h1><div class=box>{notice}</div><p>Own text {k}</p></article>"

    rows = [(f"http://a.example/{k}", page(k)) for k in range(12)]
    rows += [(f"http://b.example/{k}", f"<i>{k}</i><article><p>Same everywhere</p></article>") for k in range(6)]
    found = {r.url: r.main_text for r in page_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://a.example/0"] == "Title 0\n\nOwn remark\n\nOwn text 0"
    assert all(found[f"http://a.example/{k}"] == f"Title {k}\n\nOwn text {k}" for k in range(1, 12))
    assert {found[f"http://b.example/{k}"] for k in range(6)} == {"Same everywhere"}


def test_text_shared_by_a_host_is_template(spark):
    def page(k):
        return f"<body><div class=x>Welcome to our site</div><div class=y><p>Own text {k}</p><p>Common passage</p></div></body>"

    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(8)]
    rows += [(20, "http://b.example/", page(20)), (21, None, page(21)), (22, "http://a.example/0", None), (0, "http://a.example/0", page(0))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, fixed string")
    out = page_text.extract_text(pages)
    assert out.columns == [*pages.columns, "main_text"]
    found = [(r.page_id, r.main_text) for r in out.collect()]
    assert len(found) == len(rows)
    for k, text in found:
        own = f"Own text {k}\n\nCommon passage"
        assert text == ("" if k == 22 else own if k < 20 else "Welcome to our site\n\n" + own)
    assert page_text.extract_text(pages.limit(0)).count() == 0
