"""Tests for extracting article text from HTML. The test pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from speechtables.llm import jobs
from speechtables.llm.corpus import read_corpus_table
from speechtables.llm.main_text import extract_main_text, main_text
from tests.llm.made_up_pages import STYLES, make_random_page
from tests.llm.support import collect_by_id, get_physical_plan, make_prose

FIRST, SECOND, THIRD = (make_prose(seed, 70) for seed in range(3))
STORY = (
    f"<h1>The title</h1><p class='lead'>{FIRST}</p><h2 id='search'>A heading</h2><p>{SECOND}<p>Short."
    f"<ul><li>one<li>two</ul><blockquote><p>A quote</p></blockquote><table><tr><td>7<td>8</table><p>{THIRD}</p>"
)
STORY_TEXT = "\n".join(
    [
        "The title",
        FIRST,
        "A heading",
        SECOND,
        "Short.",
        "one",
        "two",
        "A quote",
        "7",
        "8",
        THIRD,
    ]
)
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>Section number {i}</a></li>" for i in range(30))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div class='c'><b>ann</b><p>{make_prose(seed, 18)}</p></div>" for seed in range(6)
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article><div>{COMMENTS_HTML}</div></main>"
    f"<aside><p>{make_prose(9, 300)}</p></aside><footer>© Site.</footer>",
    "names": f"<div class='page has-sidebar'><div id='cookieBanner'>We use cookies.</div><div class='entry-content'>"
    f"{STORY}<div class='ad-slot'>Buy, now!</div></div><div id='comments'><p>{make_prose(8, 500)}</p></div></div>",
    "no hints": f"<div><div>{MENU}</div><div class='x1'>{STORY}</div><div class='x2'>{COMMENTS_HTML}</div>"
    "<div><p>All rights reserved.</p></div></div>",
    "wrapped": f"<div class='sidebar-left'><div class='sidebar'><p>Buy, now.</p></div><div>{STORY}</div></div>",
    "bare": f"<div>{MENU}</div>{STORY}<div>Imprint</div>",
    "table": f"<table><tr><td class='l'>{MENU}</td><td class='m'>{STORY}</td><td class='r'>Buy it.</td></tr></table>",
    "form": f"<form><p>Log in, please.</p><article>{STORY}{MENU}<form><p>Your name.</p></form></article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var end = '</p>';</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == STORY_TEXT
    )


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_random_pages(style):
    pages = [make_random_page(seed, style) for seed in range(100)]
    assert sum(main_text(page) == "\n".join(blocks) for page, blocks in pages) >= 97


def test_extracts_paragraphs_from_divs_line_breaks_and_sections():
    blocks = [FIRST, "Short.", SECOND]
    for template in (
        "<div>{}</div>",
        "<div class='p'>{}</div>",
        "{}<br>",
        "<div class='part'><p>{}</p></div>",
    ):
        article_html = "".join(map(template.format, blocks))
        page = f"<div class='a'>{MENU}</div><div class='b'><h1>Title</h1>{article_html}</div><div class='c'>Imprint.</div>"
        assert main_text(page).split("\n") == ["Title", *blocks]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a &amp;lt; <b>b</b><i>c</i>\n\t<a href=x>d</a>&#233;&nbsp;&#x1F600;<!-- no -->"
    assert main_text(page + "<span hidden>no</span><br>e") == "a &lt; bc dé 😀\ne"


def test_short_or_empty_article_does_not_fall_back_to_boilerplate():
    template = f"<nav>{MENU}</nav><div class='ad'>{FIRST}</div><article>{{}}</article><footer>{SECOND}</footer>"
    assert [main_text(template.format(content)) for content in ("<p>Yes.</p>", "")] == [
        "Yes.",
        "",
    ]


def test_handles_long_and_deeply_nested_pages():
    assert main_text("<article>" + f"<p><b>{FIRST}<br>" * 5000) == "\n".join(
        [FIRST] * 5000
    )
    assert main_text("<div><span>" * 20_000 + FIRST + "</i>" * 20_000) == FIRST


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <div> </div> <li> <a <![ <![x ]> <!-- &# &am ; ' x . <td>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [(1, None), (2, ""), (3, "plain"), (3, "plain"), (None, "<p>x</p>")]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string").withColumn(
        "text", F.lit(0)
    )
    extracted_df = extract_main_text(pages_df)
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "plain",
        "plain",
        "x",
    ]
    assert (
        "Exchange" not in get_physical_plan(extracted_df)
        and extract_main_text(pages_df.limit(0)).count() == 0
    )


def test_extracted_text_matches_sample_articles(spark, sample_dir):
    expected = {}
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id] = (page.page_id, page.url, text, len(text))
    assert {
        page_id: tuple(row)
        for page_id, row in collect_by_id(
            jobs.page_texts(spark, sample_dir), "page_id"
        ).items()
    } == expected
