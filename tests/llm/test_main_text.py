"""Tests for main text extraction using learned site templates and markup heuristics. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwise.llm.jobs import page_main_texts
from tillwise.llm.main_text import build_style_trees, extract_main_text
from tillwise.llm.tables import SCHEMAS, read_table

ARTICLE_TEXT = "A story that is long enough to be the main content of its page."

SINGLE_PAGE_CASES = {
    "<p>a &amp; b&nbsp;&#x1F600; &lt;p&gt; 1 < 2<P>un<b>break</b>able<br>line\n\t two": (
        "a & b \U0001f600 <p> 1 < 2\n\nunbreakable line two"
    ),
    '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes<script>cut': "yes",
    f"<header><h1>Site</h1></header><nav>menu</nav><p>{ARTICLE_TEXT}</p><aside>x</aside><form>y</form><footer>z": ARTICLE_TEXT,
    f'<div class="cookieNotice">x</div><div id="ad-3">y</div><div class="has-sidebar"><p>{ARTICLE_TEXT}</div>': ARTICLE_TEXT,
    f'<p>{ARTICLE_TEXT}<span hidden>x</span></p><div style="display: none">y</div><div role="navigation">z</div>': ARTICLE_TEXT,
    f'<div><a href="/a">Home</a> <a href="/b">News</a></div><div><p>{ARTICLE_TEXT}<p><a href="/c">Source</a></div>': (
        f"{ARTICLE_TEXT}\n\nSource"
    ),
    f"<p>teaser<article><header><h1>Title</h1></header><p>{ARTICLE_TEXT}<article>{ARTICLE_TEXT * 3}</article></article>": (
        f"Title\n\n{ARTICLE_TEXT}"
    ),
    f'<main><p>{ARTICLE_TEXT}<section id="comments"><p>{ARTICLE_TEXT * 5}</section></main>': ARTICLE_TEXT,
    f'<form><div class="sidebar-layout"><h1>Title</h1><p>{ARTICLE_TEXT}<div class="sidebar">x</div></div></form>': (
        f"Title\n\n{ARTICLE_TEXT}"
    ),
    "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>end</article>": (
        "one\n\ntwo\n\na\n\nb\n\nc\n\nend"
    ),
    f"<div>Hello</div><div><h1>Title</h1><p>A short story.</div><div><div>{ARTICLE_TEXT}</div></div>": (
        "Title\n\nA short story."
    ),
    f"<div><article>Teaser</article></div><div><h1>Title</h1><div>{ARTICLE_TEXT}</div><div>End</div></div>": (
        f"Title\n\n{ARTICLE_TEXT}\n\nEnd"
    ),
    f"<table><tr><td>Hello<td><p>{ARTICLE_TEXT}<p>End<td>Bye</table>": f"{ARTICLE_TEXT}\n\nEnd",
    '<nav>menu</nav><div class="ad">buy</div><article></article>': "",
    f"&#{'9' * 5000};": "\ufffd",
    "<div>" * 5000 + "deep": "deep",
}


def _build_site_page(page_id: int, article_text: str) -> tuple:
    """Build a page record whose title is surrounded by boilerplate that cannot be identified from markup alone."""
    markup = (
        f'<div class="x1">Welcome to the finest site on the whole web</div><h1>Title {page_id}</h1>'
        f'<div class="body"><p>{article_text}</p><p>Thanks for reading.</p><div class="k">Tell your friends</div></div>'
        f"<div><div>Copyright by the owners, who reserve all their rights and a few more</div><div>{page_id}</div></div>"
    )
    return page_id, f"https://Example.org/{page_id}", markup


def _create_pages_df(spark, records):
    return table(spark, SCHEMAS["pages"], records)


def test_single_pages_use_markup_heuristics(spark):
    pages_df = _create_pages_df(
        spark,
        [(page_id, None, markup) for page_id, markup in enumerate(SINGLE_PAGE_CASES)],
    )
    assert [
        row.text
        for row in collect_by_id(extract_main_text(pages_df), "page_id").values()
    ] == list(SINGLE_PAGE_CASES.values())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_removes_unmarked_boilerplate_only_on_host_that_repeats_it(spark):
    site_pages = [_build_site_page(i, generate_text(30, i)) for i in range(6)]
    other_host_page = (6, "https://example.net/", site_pages[0][2])
    texts = [
        row.text
        for row in collect_by_id(
            extract_main_text(_create_pages_df(spark, [*site_pages, other_host_page])),
            "page_id",
        ).values()
    ]
    assert texts[:6] == [
        f"Title {i}\n\n{generate_text(30, i)}\n\nThanks for reading." for i in range(6)
    ]
    assert all(
        phrase in texts[6] for phrase in ("Welcome", "Tell your friends", "Copyright")
    )


def test_node_importance_is_entropy_with_page_count_as_log_base(spark):
    bodies = [
        "<p>same<div></div>",
        "<p>same<div></div>",
        "<p>third<ul></ul>",
        "<p>fourth<ul></ul>",
    ]
    (tree,) = build_style_trees(
        _create_pages_df(spark, [(0, "http://a.example/", body) for body in bodies])
    ).collect()
    assert [(node.styles, node.presentation, node.content) for node in tree.nodes] == [
        (2, 0.5, 0.75)
    ]


def test_preserves_article_when_host_has_only_duplicate_pages(spark):
    pages_df = _create_pages_df(spark, [_build_site_page(1, ARTICLE_TEXT * 3)] * 5)
    assert all(
        ARTICLE_TEXT * 3 in row.text for row in extract_main_text(pages_df).collect()
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(60_000, 0)
    records = [
        (None, None, None),
        (1, "no host", ""),
        (2, "//a/", f"<p>{long_text}"),
        (2, "//a/", "<a " * 9999),
    ]
    pages_df = with_conflicting_columns(_create_pages_df(spark, records)).withColumn(
        "TEXT", lit("replaced")
    )
    extracted = extract_main_text(pages_df).collect()
    assert_columns_preserved(extracted, 4)
    assert sorted(row.text for row in extracted) == ["", "", "", long_text]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    sf_dir = str(sample_data / "sf0.01")
    expected = [
        extract_article_text(row.html)
        for row in collect_by_id(read_table(spark, sf_dir, "pages"), "page_id").values()
    ]
    extracted = collect_by_id(page_main_texts(spark, sf_dir), "page_id").values()
    assert [(row.text, row.n_chars) for row in extracted] == [
        (text, len(text)) for text in expected
    ]
