"""Tests for main text extraction: markup-based rules and site-level boilerplate removal."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.html_extraction import extract_text
from ebbwatch.llm.page_outline import parse_outline
from ebbwatch.llm.queries import page_texts, read_table
from ebbwatch.runtime import create_literal_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages in this file are synthetic test data.
MARKUP_CASES = {
    "<p>a <b>bo</b>ld\n\t word<p>next": ["a bold word", "next"],
    "&lt;2&gt; &amp;amp; &#233;&nbsp;x": ["<2> &amp; é x"],
    "one<br>line<br> <br>two<hr>three": ["one line", "two", "three"],
    "<title>t</title><SCRIPT>if (a<b) '</p>'</SCRIPT><!-- <p>no -->1 < 2": ["1 < 2"],
    '<a title="a>b" href=/x/>Home</a><p>See <a href=x>this</a> for more': [
        "See this for more"
    ],
    "<header>Site</header><article><header><h1>Title</h1></header>Text": [
        "Title",
        "Text",
    ],
    "<nav><li>a<li>b</nav><aside>c</aside><p>Text<footer>d</footer><form>e</form>": [
        "Text"
    ],
    '<p class="cookieNotice">a<p>Text<div id=comments><article>b</article></div>': [
        "Text"
    ],
    '<div hidden>a</div><i style="display: none">b</i><p class="has-sidebar">Text': [
        "Text"
    ],
    "<form><h1>Title</h1><p>Text</p><button>Send</button></form>": ["Title", "Text"],
    '<pre>x <span class="comment"># why</span></pre><span class="ad">a</span>': [
        "x # why"
    ],
    '<ul><li class="ad">a<li>b</ul><table><tr><td>c<td>d</table>': ["b", "c", "d"],
    '<article><section id="related-work"><h2>Related work</h2></section>': [
        "Related work"
    ],
    "<b><p>one</b> two</p></div></p>three <![bad <a": ["one two", "three"],
}


def make_non_semantic_page(page_number: int, article: list[str]) -> str:
    """Build a page without semantic markup, adding a banner to every third page."""
    banner = "<section><p>Spring sale, ending on Sunday</p></section>" * (
        page_number % 3 == 0
    )
    paragraphs = "".join(f"<p>{text}</p>" for text in article[1:])
    return (
        f"<body><div><p>The Daily Example, all the news since 1901</p></div>{banner}"
        f"<div><div><h1>{article[0]}</h1></div><div>{paragraphs}</div></div>"
        f"<div><div><p>{generate_text(0, words=300)}</p></div><div><p>Served in {page_number} ms</p></div></div>"
    )


@pytest.mark.parametrize("markup", MARKUP_CASES)
def test_parses_markup_into_text_blocks(markup):
    assert [block.text for block in parse_outline(markup)[1]] == MARKUP_CASES[markup]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^<>]*>|.", "".join(MARKUP_CASES))), max_size=40
    )
)
def test_parses_arbitrary_tag_soup(fragments):
    nodes, blocks = parse_outline("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes))
    assert all(0 <= block.branch < len(nodes) and block.text for block in blocks)


@pytest.mark.parametrize("unit", ["<div>x", "<a b='", "<!--", "<", "<b></i>", "&#9999"])
def test_parses_long_malformed_markup(unit):
    parse_outline(unit * 100_000 + "9" * 5000)


def test_extracts_article_text_from_corpus(spark, corpus_dir):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        read_table(spark, corpus_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        parts = [
            re.sub("<.*?>", "", part) for part in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    result_df = page_texts(spark, corpus_dir)
    assert get_physical_plan(result_df).count("each_text") == 1
    assert collect_sorted_rows(result_df) == expected


def test_removes_boilerplate_repeated_across_site(spark, like_a_cluster):
    articles = [
        [generate_text(n, 5), generate_text(n + 50), "A line in every article."]
        for n in range(1, 13)
    ]
    articles += [articles[0]] * 5
    rows = [
        (n, f"https://news.example.org/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    other_site_page = (99, "https://other.example.org/", rows[1][2])
    *site_results, other_site_result = collect_sorted_rows(
        extract_text(create_literal_df(spark, [*rows, other_site_page], PAGE_SCHEMA))
    )
    assert [text for _, _, text in site_results] == [
        "\n\n".join(article) for article in articles
    ]
    assert other_site_result[2].startswith("The Daily Example")


def test_handles_boilerplate_only_subtrees_and_pages(spark):
    advert = '<div class="ad">Buy now</div>'
    expected_by_markup = {
        f"{advert}<article><h1></h1><p><b> <br></article>": "",
        f"<div>{advert}</div><p>Beside a wrapper": "Beside a wrapper",
        f"<article><p>One</p><figure><div>{advert}</div></figure><p>Two</article>": "One\n\nTwo",
        f"{advert}<article><h1>Title</h1><p>Text</article>": "Title\n\nText",
    }
    rows = [
        (n, f"https://news.example.org/{n}", markup)
        for n, markup in enumerate(expected_by_markup)
    ]
    extracted_df = extract_text(create_literal_df(spark, rows, PAGE_SCHEMA))
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(expected_by_markup.values())
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, words=200_000)
    duplicate_html = (
        "<div>Elsewhere</div><article><h1 class=t>Title</h1><p>Same text</p></article>"
    )
    rows = [
        (None, None, "<p>No host", "No host"),
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://a.example/", "<nav>Only a menu</nav>", ""),
        (4, "http://b.example/1", duplicate_html, "Title\n\nSame text"),
        (4, "http://b.example/1", duplicate_html, "Title\n\nSame text"),
        (5, "http://b.example/2", duplicate_html, "Title\n\nSame text"),
        (6, "", long_text, long_text),
        (7, None, duplicate_html, "Title\n\nSame text"),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert collect_sorted_rows(extract_text(pages_df)) == [
        (*row[:2], row[3]) for row in rows
    ]
    assert extract_text(pages_df.limit(0)).isEmpty()
