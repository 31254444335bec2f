"""Tests for extracting the full article without boilerplate from HTML. All pages are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pytest
from pyspark.sql.functions import lit

from parcel_ledger.llm.main_text import extract_main_text
from parcel_ledger.llm.queries import read_corpus_table
from tests.builders import make_df
from tests.llm.corpus import (
    has_conflicting_columns,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

FIRST = generate_text(1, 90)
SECOND = generate_text(2, 70)
ASIDE = generate_text(3, 60)
KEYWORDS = "cheap flights hotels rentals " * 12
MENU = "<ul>" + '<li><a href="/a">Home of the news</a>' * 5 + "</ul>"
BODY = f"<h1>A title</h1><p>{FIRST}<p>Quite so.<p>{SECOND}</p>"
ARTICLE = f"A title {FIRST} Quite so. {SECOND}"

PAGES = {
    "semantic elements": (
        f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{MENU}</nav><!-- <p>ad -->
        <div>{ASIDE}</div><article>{BODY}<aside>{ASIDE}</aside><p>Bye.</p></article>
        <section id="comments"><article>{ASIDE}</article></section><footer>{ASIDE}</footer>""",
        f"{ARTICLE} Bye.",
    ),
    "class names only": (
        f"""<div class="cookieNotice">{ASIDE}</div><div class="loaded reader">{BODY}</div>
        <div class="comment-list"><p>{ASIDE}</div><form>{ASIDE}<button>Send</button></form>""",
        ARTICLE,
    ),
    "no markup to go by": (
        f"""<div>Sign in</div>{MENU}<div>{BODY}</div><div>Print</div>{MENU}<p>Short and alone.
        <div>{KEYWORDS}</div>{MENU}<p>{ASIDE[:120]}</p><div>&copy; {ASIDE}</div>""",
        ARTICLE,
    ),
    "short paragraphs at the edges, and comments under a heading": (
        f"""{MENU}<div><p>Hello.<p>{FIRST}<p>Bye.</div><div>Print</div>
        <div><h3>2 Comments</h3><div><p>{ASIDE}</div><p>{SECOND}</div>""",
        f"Hello. {FIRST} Bye.",
    ),
    "meaningless class names": (
        f"""<div class="k1"><p>{ASIDE}</div>{MENU}<h1>A title</h1>
        <div class="k2"><p>{FIRST}<p>Quite so.</div><div class="k2"><p>{SECOND}</div>
        <div class="k3"><div class="k4"><p>{ASIDE}</div></div>""",
        ARTICLE,
    ),
    "a table layout": (f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table>", ARTICLE),
    "an article with its own header and inserts": (
        f"""<main><article><header><h1><a href="/">Title</a></h1></header><p>{KEYWORDS}
        <div class="ad">Buy</div><p>Go on.</p>{MENU}<p hidden>Unseen<p>End.</article></main>""",
        f"Title {KEYWORDS}Go on. End.",
    ),
    "references, white space and broken tags": (
        "<article><p> a&amp;b &lt;p&gt;&#233;&#x1F600;\n\t <b>bo</i>ld<br>next</div><p>1 < 2",
        "a&b <p>é😀 bold next 1 < 2",
    ),
    "blocks inside an unseen element": (
        "<article><p>un<noscript><div>Enable scripts</div></noscript>broken",
        "unbroken",
    ),
    "a misleading wrapper": (
        f'<form><div class="sidebar-left"><main>{BODY}</main>',
        ARTICLE,
    ),
    "adverts and comments inside a misleading wrapper": (
        f"""<div class="sidebar-left"><main>{BODY}<div class="ad">Buy</div>
        <div class="comments"><p>{ASIDE}</div></main>""",
        ARTICLE,
    ),
    "a misleading wrapper around an unmarked article": (
        f"""<form><header><h1>Site</h1></header><div class="page menu-top">{MENU}<div>{BODY}</div>
        <div id="comments"><article>{ASIDE}</article></div>""",
        ARTICLE,
    ),
    "an article with a misleading name": (
        f'<article class="post comments-open"><p>{FIRST}<div class="comments">{ASIDE}</div>',
        FIRST,
    ),
    "comments as articles within the article": (
        f"<article><article>{BODY}<section><article><p>{ASIDE}</article></section><p>Bye.",
        f"{ARTICLE} Bye.",
    ),
    "microdata": (
        f'<p>{ASIDE}<div itemprop="articleBody">{BODY}<p itemprop="comment">{ASIDE}</div>',
        ARTICLE,
    ),
    "an advert within a paragraph": (
        '<article><p>Run <span class="ad-inline">Buy</span> <span class="comment"># this</span>',
        "Run # this",
    ),
    "a site's header right before the text": (
        f'<div id="site-header"><h2>Site</h2></div><div>{BODY}</div>',
        ARTICLE,
    ),
    "a very short article without markup": (
        f"{MENU}<div><h1>A title</h1><p>Closed today.<p>Sorry.</div><div>Print</div>",
        "A title Closed today. Sorry.",
    ),
    "one modest paragraph": (f"{MENU}<p>{FIRST[:150]}x</p>{MENU}", f"{FIRST[:150]}x"),
    "a very long and deep page": (
        "<div>" * 5000 + BODY * 500,
        " ".join([ARTICLE] * 500),
    ),
    "no article": (
        f'<nav>{MENU}</nav><div class="ad">{ASIDE}</div><article></article>',
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(None, name, html) for name, (html, _) in PAGES.items()] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )
    return extract_main_text(pages_df.withColumn("text", lit(0))).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    rows = [row for row in extracted if row.url == name]
    assert [row.text for row in rows] == [
        PAGES[name][1]
    ] * 2 and has_conflicting_columns(rows)


def test_extraction_handles_empty_input_and_avoids_shuffle(spark, capsys):
    pages_df = make_df(spark, [("<p>",)], "html string")
    assert extract_main_text(pages_df.limit(0)).collect() == []
    assert "Exchange" not in get_query_plan(extract_main_text(pages_df), capsys)


def test_extracted_text_matches_article_element_on_sample_pages(spark, large_folder):
    pages_df = extract_main_text(read_corpus_table(spark, large_folder, "pages"))
    for html, text in pages_df.select("html", "text").collect():
        article_html = re.search(r"(?s)<article>(.*)</article>", html)[1]
        plain_text = re.sub(r"<[^>]*>", "", re.sub(r"</?(h1|p|br)>", " ", article_html))
        assert text == " ".join(unescape(plain_text).split())
