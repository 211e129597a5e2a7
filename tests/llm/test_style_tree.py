"""All pages here, the broken ones too, are made up for the tests."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.dom import Page
from millrace.llm.jobs import page_main_texts, read_table
from millrace.llm.style_tree import (
    _select_main_blocks,
    extract_main_text,
    build_site_style_trees,
)
from tests.compare import assert_rows
from tests.llm.corpus import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def alone(markup):
    """Extract the main text of a page with no other pages from its site to compare against."""
    return " ".join(
        block.text for block in _select_main_blocks(Page("", markup), {}, 0.35)
    )


def make_page_without_hints(page_id):
    """Build a page with no semantic markup, so only cross-page comparison finds its boilerplate."""
    parts = [generate_text((page_id, i), 6 + 5 * i) for i in range(2 + page_id % 3)]
    body = f"<h2>{parts[0]}</h2><div class=q>Tell a friend.</div><p>" + "<p>".join(
        parts[1:]
    )
    footer = f"<div>{generate_text('template', 150)}</div>No. {page_id}"
    return f"<div>Welcome!</div><div>{body}</div><div>{footer}</div>", parts


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("just  text, 1 < 2 &amp;&#x20;&eacute;\n", "just text, 1 < 2 & é"),
        ("<P title='a>b'>wo<B>r</B>d<br>next<p>last<!-- <p>no -->", "word next last"),
        (
            "<title>t</title><script>'</p><p>'</script>a<style>p{}</STYLE >b<script>c",
            "ab",
        ),
        (
            "<nav>n</nav><header><h1>site</h1></header><p>a</p><aside>b</aside><footer>f",
            "a",
        ),
        (
            "<div class='cookieNotice'>c</div><p hidden>h<p>a<form>name<input></form>",
            "a",
        ),
        ("<p>a</p><ul><li><a href=/>one</a><li><a href=/>two</a></ul>", "a"),
        (
            "<form><div class=has-sidebar><h1>T</h1>body<div id=sidebar>s</div></div>",
            "T body",
        ),
        (
            "<div>stray</div><div><div><h1>T</h1></div><div>longest text</div>",
            "T longest text",
        ),
        (
            "<div class=p1><h1>T</h1>a</div><div class=p2>buy</div><div class=p1>b</div>",
            "T a b",
        ),
        (
            "<div class=c3ad7><h1>T</h1>short</div><div class=x>a longer remark</div>",
            "T short",
        ),
        (
            "<div>a long stray line of text</div><article><header><h1><a href=/>T</a></h1></header>"
            "<ul><li>x<li>y</ul><table><tr><td>1<td>2</table>"
            "<section id=comments><article>a very long remark</article></section></article>",
            "T x y 1 2",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "<a " * 20_000, "deep", id="deep and unclosed"
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert alone(markup) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &x", "div", "<p>", "</p>", "<!--", "<svg", "<h1>"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = alone("".join(fragments))
    assert text == " ".join(text.split())


def test_node_entropies_match_formula(spark):
    bodies = [
        "<div>Same.</div>",
        "<div>Same.</div>",
        "<div>Else.</div>",
        "<section>Own.</section>",
    ]
    rows = [
        (page_id, "http://a.example/", markup) for page_id, markup in enumerate(bodies)
    ]
    root, child = (
        build_site_style_trees(table(spark, rows, PAGE_SCHEMA))
        .orderBy("depth")
        .collect()
    )
    assert (root.pages, root.styles, child.pages, child.parent) == (4, 2, 3, root.node)
    assert root.presentation == pytest.approx(
        -sum(p * math.log(p, 4) for p in (0.75, 0.25))
    )
    assert (
        child.content == child.importance == pytest.approx(1 - 2 / 3 * math.log(2, 3))
    )


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_removes_cross_page_boilerplate_and_handles_edge_cases(request, session):
    rows, long_text = [], generate_text("long", 300_000)
    for i in range(12):
        markup, parts = make_page_without_hints(i)
        rows.append((i, f"https://Site.example/{i}", markup, " ".join(parts)))
    duplicate_html = (
        "<article><div><h1>Copied</h1></div><div>Every page says this.</div></article>"
    )
    rows += [
        (20, "http://copies.example/", duplicate_html, "Copied Every page says this.")
    ] * 3
    rows += [
        (None, None, None, ""),
        (22, "no host", f"<p>{long_text}", long_text),
        (23, None, "<nav>x", ""),
    ]
    pages_df = table(
        request.getfixturevalue(session), [row[:3] for row in rows], PAGE_SCHEMA
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    expected = [(page_id, "own host", text) for page_id, _, _, text in rows]
    assert_rows(extracted_df.select("page_id", "host", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(extract_main_text(table(spark, [], PAGE_SCHEMA)), [])


def test_job_extracts_full_article_text(spark, sample_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page.page_id, page.url, text, len(text)

    pages = read_table(spark, sample_dir, "pages").collect()
    assert_rows(page_main_texts(spark, sample_dir), map(build_expected_row, pages))
