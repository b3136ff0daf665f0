"""Test text layout of hand-written HTML and word preservation in generated or malformed pages."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from reelwise.llm.html_text import extract_text, render_page
from reelwise.runtime import create_small_dataframe
from tests.comparing import assert_rows_equal

# Synthetic test pages, many of them intentionally malformed.
PAGES = {
    "<h1>Title</h1><p>one  <b>two</b>,\n three<p>four<br>five<br><br>six": (
        "Title\n\none two, three\n\nfour\nfive\n\nsix"
    ),
    "<div>a</div><div>b<div>c</div></div>d<span style='display:block'>e</span>": "a\nb\nc\nd\ne",
    "<p><b>bold<br><p>next</b> plain</p>after</p>end": "bold\n\nnext plain\n\nafter\n\nend",
    "<b>x<div>y</b>z</div>w": "x\nyz\nw",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e<li value=1>f</ol><li>g</ul>": (
        "- a\n- b\n  9. c\n  10. d\n      e\n  1. f\n- g"
    ),
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>meaning<dt>next</dl>": (
        "2. a\n1. b\n\nterm\n  meaning\nnext"
    ),
    "<blockquote>said<br>twice</blockquote><pre>\n  a  b\n\n c</pre>": (
        "> said\n> twice\n\n  a  b\n\n c"
    ),
    "<table><caption>Stock<tr><th>Fruit<th>N<tr><td>fig<td>1200<tr><td>漢字<td>3</table>": (
        "Stock\nFruit | N\nfig   | 1200\n漢字  | 3"
    ),
    "<table><td colspan=2>a wide cell<td>c<tr><td rowspan=2>d<td>e<td>f<tr><td>g<td>h</table>": (
        "a wide cell | c\nd | e       | f\n  | g       | h"
    ),
    "<table><tfoot><td>sum<thead><td>head<tbody><td>a<br>b<td>c</table>": (
        "head\na    | c\nb    |\nsum"
    ),
    "<table>stray<tr hidden><td>no<tr><td>a<td hidden>no<td>b</table>": "stray\n\na | b",
    "<table><td><table><td>a<td>b</table><td>side</table>": "a | b\n\nside",
    "<td>no<td>table": "notable",
    "<style>.code{white-space:pre-wrap}</style><div class=code>if a:\n  <b>b</b></div>"
    "<pre style='white-space: normal'>c\n  d</pre>": "if a:\n  b\n\nc d",
    "a<script>var t = '</p><b>';</script>b<style>p{}</style><!-- <p>c -->d<template>e</template>": (
        "abd"
    ),
    "<p hidden>no<p>yes<span style='color:red; DISPLAY : none'>no</span>": "yes",
    "<div style='visibility:hidden'>no <i style='visibility:visible'>yes</i></div>": "yes",
    "<p class='x ad'>no<p id=k class=ad>yes<p class=p>too"
    "<style>#k{display:block} i, .ad{display:none} @media print{.p{display:none}}</style>": (
        "yes\n\ntoo"
    ),
    "<details><summary>shown</summary>no</details><details open>yes</details><dialog>no": (
        "shown\nyes"
    ),
    "<a title='1 > 0' href=x>&lt;a&gt;&nbsp;&eacute;&#233;&#xE9; &bogus; 1 < 2</a><b": (
        "<a> ééé &bogus; 1 < 2"
    ),
    "<svg><title>icon</title><style/><text>label</text></svg> rest<!-- open": "label rest",
}
TAGS = (
    "p div b ul ol li table tr td th tbody caption pre h1 a dl dd br svg option".split()
)
MARKUP = st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")])


@pytest.mark.parametrize("page", PAGES)
def test_layout(page):
    assert render_page(page) == (None, PAGES[page])


@given(st.lists(MARKUP | st.none(), max_size=60))
@settings(deadline=None, max_examples=500)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_words(parts):
    page = "".join(part or f" w{i} " for i, part in enumerate(parts))
    assert sorted(re.findall(r"w\d+", render_page(page)[1])) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    "unit", ["<div>w ", "<table><td>w ", "<table>w ", "<b>w ", "<ul><li>w "]
)
def test_deep_nesting_preserves_all_words(unit):
    for prefix in ("", "<div>", "<div><div>", "<div><div><div>"):
        assert render_page(prefix + unit * 1500)[1].count("w") == 1500


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "&#1", "1", "<style>{", "= "]
)
def test_pathological_markup_renders_in_linear_time(unit):
    start_time = time.process_time()
    render_page("&#" + unit * 100_000)
    assert time.process_time() - start_time < 5


def test_edge_case_rows_and_column_name_collisions(spark):
    schema = "page_id bigint, text int, html string"
    rows = [(None, 0, None), (1, 0, ""), (2, 0, "<title> A &amp;\nB</title>c")]
    expected = [(None, "", None), (1, "", None), (2, "c", "A & B")]
    rows.append((3, 0, "<p>w" * 50_000))
    expected.append((3, "\n\n".join("w" * 50_000), None))
    pages = extract_text(create_small_dataframe(spark, rows * 2, schema))
    assert pages.columns == ["page_id", "text", "title"]
    assert_rows_equal(pages, expected * 2)
    assert extract_text(create_small_dataframe(spark, [], schema)).collect() == []
