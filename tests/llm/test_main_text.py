from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from auditloom.llm import jobs
from auditloom.llm.main_text import composite_density, extract_main_text, main_text
from auditloom.llm.page_tree import parse_blocks
from tests.llm.samples import generate_text, table
from tests.support.compare import assert_same_rows

# All pages, comments and notices here are synthetic test data.
FIRST, SECOND, THIRD = (generate_text(seed, 60) for seed in range(3))
ARTICLE_HTML = f"<h1>The headline</h1><p>{FIRST}</p><p>Short.</p><p>See <a href=x>this</a>. {SECOND}</p>"
ARTICLE_TEXT = f"The headline\n{FIRST}\nShort.\nSee this. {SECOND}"
LINKS_HTML = "<ul>" + "<li><a href=x>Another page</a>" * 6 + "</ul>"
COMMENTS_HTML = (
    f"<div><div><a href=x>reader</a></div><p>{generate_text(9, 25)}</p></div>" * 4
)

HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> </a> <td> <tr> <li> <![ <!-- < & x <br> <h1>".split(),
    "<a href>",
]
HTML_FRAGMENTS += ["&#" + "9" * 5000]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{THIRD}</aside></main><footer>{THIRD}</footer>",
    "named": f'<div class="page with-sidebar"><div class="cookieNotice">{THIRD}</div><div id="post">{ARTICLE_HTML}</div>'
    f'<div id="comments">{f"<article><p>{THIRD}</p></article>" * 9}</div></div>',
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div>{COMMENTS_HTML}</div></div>"
    "<div>All rights reserved. <a href=x>Terms</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "one form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><input name=q><button>Send</button></form>",
    "inserts": f'<article>{ARTICLE_HTML}<div class="ad">{THIRD}</div><form>Sign up</form>{LINKS_HTML}'
    f'<p hidden>{THIRD}</p><script>let end = "</p>"</script><!-- <p>note</p> --></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_joins_article_sections_that_meet_density_threshold():
    sections = f"<div><p>{FIRST}<p>{SECOND}</div><div>Buy now</div><div><p>{THIRD}<p>{FIRST}</div>"
    assert main_text(f"<div>{LINKS_HTML}</div><div>{sections}</div>") == "\n".join(
        [FIRST, SECOND, THIRD, FIRST]
    )


def test_keeps_content_with_boilerplate_like_class_names():
    title = '<div class="entry-header"><h1>Title</h1></div>'
    page = f'<div>{title}<div class="text has-ads tag-social"><p>{FIRST}<p>{SECOND}</div></div>'
    assert main_text(page) == "\n".join(["Title", FIRST, SECOND])


def test_handles_html_entities_whitespace_and_block_boundaries():
    page = "<article><header><h1> A &amp;\n B </h1></header>loose"
    page += "<p>un<b>brok</b>en &lt;p&gt; &#233;<br>next<li>one<li>two"
    assert main_text(page) == "A & B\nloose\nunbroken <p> é\nnext\none\ntwo"


def test_composite_density_matches_formula():
    body = parse_blocks(
        f"<div><p>{'x' * 80}<a href=x>{'y' * 20}</a></p></div><p>{'z' * 100}</p>"
    )
    body.measured()
    expected = (
        100
        / 3
        * math.log(100 / 20 * 3 / 1, math.log(100 / 80 * 20 + 20 / 200 * 100 + math.e))
    )
    assert composite_density(body.children[0], body) == pytest.approx(expected)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_cases(spark):
    long_text = generate_text(0, 300_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS_HTML}</nav><footer>Only furniture</footer>", ""),
        (4, "no markup", "no markup"),
        (4, "no markup", "no markup"),
        (None, '<p>cut off</p><a href="ht', "cut off"),
        (5, "<div>" * 5000 + "deep", "deep"),
        (6, f"<p>{long_text}", long_text),
        (7, "<article>one</article><article>two</article>", "one"),
    ]
    schema = "page_id bigint, html string, text string"
    pages_df = table(
        spark, [(page_id, page, "earlier") for page_id, page, _ in cases], schema
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "html", "text").collect(), cases
    )
    assert extract_main_text(table(spark, [], schema)).count() == 0


def test_job_extracts_article_text_from_sample_pages(spark, sample_dir, sample_rows):
    expected = []
    for page_id, url, page in sample_rows("pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_dir).collect(), expected)
