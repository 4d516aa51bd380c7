"""Tests for the HTML page parser. The malformed pages used here are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.functions.markup import PageField, PageParser, SelectorStep
from rooftally.operators.extraction import by_class
from tests.page_tree import extract_page_fields
from tests.support import measure_peak_memory

ITEMS_FIELD = PageField("items", [by_class("list"), SelectorStep("li")])
LINK_TARGETS_FIELD = PageField("targets", [SelectorStep("a")], "href")
FIELDS = [
    ITEMS_FIELD,
    LINK_TARGETS_FIELD,
    PageField("nested", [SelectorStep("div"), SelectorStep("div")]),
    PageField("p", [SelectorStep("p")]),
]
HTML_FRAGMENTS = (
    "<ul class=list>|<ul class='list wide'>|</ul>|<ol>|</ol>|<li>|<LI>|</li>|<div>|</div>|<div/>|"
    "<p>|</p>|<b>|</b>|<br>|<a href='/x?a=1&amp;b=>'>|<A HREF=/y/>|<a>|</a>|<!-- <li>x -->|"
    "<script>'<li></div>'</script>|<style>p>a{}</style>|text| &#355;&nbsp;|1 < 2|\n"
).split("|")


@pytest.mark.parametrize(
    "html, items",
    [
        ("<ul class=list><li>a<li> b<b>c</b>\n</ul>d", ["a", " bc\n"]),
        ("<UL CLASS='list'><Li>a</lI><li>a</UL>", ["a", "a"]),
        ('<ul class="list wide"><li>a</ul><ul class="List"><li>b</ul>', []),
        (
            "<ul class=list><li>a<ul class=list><li>b<li>c</ul>d<li>e",
            ["abcd", "b", "c", "e"],
        ),
        ("<ul class=list><li>&lt;b&gt;&#355;&amp;amp;", ["<b>ţ&amp;"]),
        ("<ul class=list><li>a<!-- <li>b --><script>'<li>c'</script>d", ["ad"]),
        ("<ul class=list><li>a<!-- <li>cut off", ["a"]),
        ('<ul class=list><li>a<li title="cut > off', ["a"]),
        ("<ul class=list><li>1 < 2</span></div> & 3", ["1 < 2 & 3"]),
        ("<img class=list><li>a", []),
        ("", []),
    ],
)
def test_extracts_list_items(html, items):
    assert PageParser([ITEMS_FIELD]).read(html) == [items]


def test_extracts_attribute_values():
    html = """<a href="?a=1&amp;b=>"><a><A HREF = /x/><a href href=b><a href='?p=1&copy=2&#38;'>"""
    assert PageParser([LINK_TARGETS_FIELD]).read(html) == [
        ["?a=1&b=>", "/x/", "", "?p=1&copy=2&"]
    ]


@pytest.mark.parametrize(
    "piece", ["<b></i>", "<a ", '<a b="', "<!--", "<script>", "&#" + "9" * 5000]
)
def test_parses_pathological_html_to_completion(piece):
    html = "<ul class=list><li>" + piece * (500_000 // len(piece))
    assert len(PageParser([ITEMS_FIELD]).read(html)[0]) == 1


@pytest.mark.parametrize(
    "piece", ["<script>{}</script>", "<!--{}-->", '<img src="data:{}">']
)
def test_does_not_retain_large_markup_between_pages(piece):
    parser = PageParser([ITEMS_FIELD])

    def parse_pages():
        for n in range(150):
            html = f"<ul class=list>{piece.format(str(n) + 'x' * 100_000)}<li>{n}"
            assert parser.read(html) == [[str(n)]]

    assert measure_peak_memory(parse_pages) < 3_000_000


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_matches_tree_based_reference_parser(html):
    assert PageParser(FIELDS).read(html) == list(
        extract_page_fields(html, FIELDS).values()
    )


@settings(deadline=None, database=None)
@given(st.text("<>/!-=\"' &#;aplix0"))
def test_does_not_raise_on_arbitrary_text(html):
    assert len(PageParser(FIELDS).read(html)) == len(FIELDS)
