"""Tests for main-text extraction from web pages. All pages and sites are synthetic."""

import re
from collections import Counter
from html import unescape

import pytest

from flagfall.llm import jobs, templates
from flagfall.llm.outline import Outline
from flagfall.sources.local import create_local_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import rows, sorted_rows


def make_pages(spark, pages):
    return create_local_dataframe(spark, pages, "page_id long, url string, html string")


def extract_texts(spark, pages):
    pages_df = make_pages(spark, [(n, *page) for n, page in enumerate(pages)])
    return [row.text for row in sorted(templates.extract_main_text(pages_df).collect())]


def paragraphs(text):
    return "".join(f"<p>{line}" for line in text.split("\n"))


def make_unmarked_page(page_number, text):
    """Build a page whose boilerplate is detectable only by repetition across the site."""
    return f"""<div class="c{page_number}"><div>Daily Planet</div><div>All the  news</div></div>
        <div>{paragraphs(text)}<p>Thanks for reading.</div><div>Offer {page_number % 2}</div>"""


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a <b>bo</b>ld\n\t word<p>next<br>line", ["a bold word", "next", "line"]),
        ("&lt;p&gt; &amp;lt; &#233;&#xE9;&eacute;&nbsp; 1 < 2", ["<p> &lt; ééé 1 < 2"]),
        (
            '<SCRIPT>x="</p>"</SCRIPT ><style>p{}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p title='a>b' x=\"<\">a</i></div>b</p>c<ul><li>d<li>e</ul>",
            ["ab", "c", "d", "e"],
        ),
        ('<iframe src="/a"/>a<iframe>b</iframe>', ["a"]),
        pytest.param(f"&#{'9' * 5_000};", ["\ufffd"], id="endless_reference"),
        ("<p><b>a<br><p>b</b>c</p>", ["a", "bc"]),
        (
            "<p>a<button>x</button><span hidden>y</span><svg/>b<p style='display: none'>z",
            ["ab"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<p", ["a", "b", "c", "d"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert Outline(html).blocks == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", '<a b="', "<b></p>", "<script>", "<i></u>"]
)
def test_parses_large_malformed_html_without_hanging(unit):
    assert Outline("text" + unit * 50_000).blocks == ["text"]


@pytest.mark.usefixtures("either_join")
def test_removes_subtrees_repeated_within_same_host(spark):
    texts = [generate_text(n) for n in range(8)]
    hosts = ["https://news.example", "HTTP://user@News.Example:80"] * 3 + [
        "//other.example",
        None,
    ]
    pages = [
        (host and f"{host}/{n}", make_unmarked_page(n, texts[n]))
        for n, host in enumerate(hosts)
    ]
    page_template = "Daily Planet\nAll the news\n{}\nThanks for reading.\nOffer {}"
    texts_with_boilerplate = [page_template.format(texts[n], n % 2) for n in (6, 7)]
    assert extract_texts(spark, pages) == texts[:6] + texts_with_boilerplate


def test_duplicate_articles_and_shared_paragraphs_are_not_boilerplate(spark):
    texts = (
        [generate_text(0)] * 30
        + [f"{generate_text(n)}\nA quote." for n in range(1, 5)]
        + [generate_text(5), generate_text(6)]
    )
    pages = [
        ("http://a.example", f"<article>{paragraphs(text)}</article><p>{n}")
        for n, text in enumerate(texts)
    ]
    assert extract_texts(spark, pages) == texts


def test_markup_heuristics_remove_non_repeated_boilerplate(spark):
    pages = [
        """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id=cookieBar>Accept</div>
        <main><article class="post has-comments"><header><h1>Title</h1></header><p>One <a>link</a>
        <div class="ad-slot">Buy</div><form><label>Mail</label></form><ul><li>Two</ul>
        <section id=comments><article><p>First!</article></section></article>
        <aside><article>Teaser</article></aside></main><footer>Imprint</footer>""",
        """<form><div><a>Home</a> | <a>About</a></div><div class="page sidebar-left"><h1>Title</h1>
        <p>One link<p>Two</div><div role=contentinfo>Imprint</div></form>""",
        "<p>Hi<div><h1>Title</h1><div><p>One link</div><div><p>Two</div></div><div>First!</div>",
    ]
    assert (
        extract_texts(spark, [(None, page) for page in pages])
        == ["Title\nOne link\nTwo"] * 3
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    def extract_article(html):
        blocks = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = sorted_rows(jobs.read_table(spark, medium_data, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    result = jobs.extract_page_texts(spark, medium_data)
    assert sorted_rows(result, "page_id", "url", "text", "n_chars") == expected


@pytest.mark.usefixtures("either_join")
def test_preserves_all_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    cases = [
        (1, "http://a.example", None, ""),
        (2, "", "", ""),
        (None, None, None, ""),
        (None, "not a url", "plain 😀", "plain 😀"),
        (3, "http://[::1]/", paragraphs(long_text), long_text),
        *[(4, "http://b.example", "<p>same", "same")] * 4,
        (4, "http://b.example", "<p>other", "other"),
    ]
    pages = with_conflicting_columns(make_pages(spark, [case[:3] for case in cases]))
    result = rows(templates.extract_main_text(pages), "page_id", "url", "text")
    assert Counter(result) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert templates.extract_main_text(make_pages(spark, [])).isEmpty()
