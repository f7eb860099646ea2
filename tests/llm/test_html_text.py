"""Test HTML text extraction on known examples, on pathological markup and against the standard library's parser."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loopwise.llm.documents import CORPUS_TABLES, read_table
from loopwise.llm.html_text import extract_text, visible_text
from loopwise.llm.queries import page_texts
from loopwise.plans.workspace import create_local_df
from tests.llm.corpus import with_conflicting_columns

EXAMPLES = {
    "inline": (
        "a  <b>b\n c</b>d <i> e</i> &amp;&nbsp;&#233; 1 < 2",
        "a b cd e & é 1 < 2",
    ),
    "blocks": (
        "<h1>T</h1><p>a<br>b</p><div>c</div><div><div>d</div></div>e",
        "T\n\na\nb\n\nc\nd\ne",
    ),
    "implied paragraph ends": (
        "<p hidden><b>a<p>b<div>c</div>d</p>e",
        "b\n\nc\nd\n\ne",
    ),
    "implied head": (
        "<!DOCTYPE html><head><title>a <b></title><meta charset=x>text",
        "text",
    ),
    "misnesting": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "scripts and comments": (
        '<script>"</p><p>"</SCRIPT >a<!-- <p>b -->c<style>p{}</style><!-- open',
        "ac",
    ),
    "quoted brackets": ("<a title='>' href=\"x>y\">a</a>", "a"),
    "hidden": (
        "<p style='color:red; DISPLAY : none'>a<p>b<template><p>c</template><dialog>d</dialog>",
        "b",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "display": (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\ncd",
    ),
    "foreign": ("<svg><title/><defs/><text>a</text></svg><div hidden/>b", "a"),
    "preformatted": ("a<pre>\n  b  c\n\n d</pre>e", "a\n\n  b  c\n\n d\n\ne"),
    "lists": (
        "<ol start=9><li>a<br>b<li>c<ul><li>d<li hidden>x<li>e</ul><li value=20>f</ol>g",
        "9. a\n   b\n10. c\n    * d\n    * e\n20. f\n\ng",
    ),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>Fruit<tr><th>name<th>kg<tr><td>fig<td align=right>1<tr><td>melon<td>12</table>end",
        "Fruit\nname   kg\nfig     1\nmelon  12\n\nend",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<br>c<td>d<tr hidden><td>x</table>",
        "a  wide cell\n   b  d\n   c",
    ),
    "wide letters": (
        "<table><tr><td>日本<td>a<tr><td>b<td>c</table>",
        "日本  a\nb     c",
    ),
    "nested table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table></table>",
        "a  b   c\n   dd  e",
    ),
    "stray text in a table": ("<table><tr><td>a</td>stray<td>b</table>", "stray\na  b"),
    "layout table": (f"<table><td>a<br>b<td>{'w' * 300}</table>", f"a\nb\n{'w' * 300}"),
    "nothing": ("\N{BYTE ORDER MARK}<html> \0<br></html>", ""),
}
STYLED_PAGE = "<b class='x y'>a </b><i class=x id=k>b </i><u class=x style='display:inline'>c </u><s>d <q>e</q></s>"
STYLE_SHEETS = {
    "class": (".x { display: none }", "c d e"),
    "tag, id and list": ("S,#k{display:none}", "a c"),
    "tag with class": ("b.x{display:none} .X{display:none}", "b c d e"),
    "the more specific wins": (
        "#k{display:inline} .x{display:none} b{display:block}",
        "b c d e",
    ),
    "the later wins": (".x{display:none} .y{display:inline}", "a c d e"),
    "the important wins": (".x{display:none !important} #k{display:inline}", "d e"),
    "visibility is inherited": (
        "s{visibility:hidden} q{visibility:visible}",
        "a b c e",
    ),
    "conditions never hide": (
        "@media print{.x{display:none}} p .x, s:hover{display:none} q{display:none}",
        "a b c d",
    ),
    "conditions may show": (
        ".x{display:none} @media (min-width:1px){main > .x.y:not(.z){display:flex}}",
        "a c d e",
    ),
    "comments and strings": (
        "@import 'a{'; /* b{display:none} */ s{content:'}';display:none}",
        "a b c",
    ),
    "the page itself stays": ("html,body{display:none}", "a b c d e"),
}
TAGS = "a b br caption dd div h1 li ol option p pre select table tbody td tr ul".split()


class BodyTextParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.text, self.in_body = "", False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.in_body |= tag == "body"
        self.text += "*" * (tag == "li")

    def handle_data(self, data):
        self.text += data * self.in_body


@pytest.mark.parametrize(("html", "text"), EXAMPLES.values(), ids=EXAMPLES)
def test_extracts_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("sheet", "text"), STYLE_SHEETS.values(), ids=STYLE_SHEETS)
def test_only_unconditional_css_rules_hide_text(sheet, text):
    assert visible_text(f"{STYLED_PAGE}<style>{sheet}</style>") == text
    assert (
        visible_text(f"<style media=print>{sheet}</style>{STYLED_PAGE}") == "a b c d e"
    )
    assert (
        visible_text(f"<template><style>{sheet}</style></template>{STYLED_PAGE}")
        == "a b c d e"
    )


@pytest.mark.parametrize(
    "piece", ["{", "}", "/*", "'", "a,", "[", "(", ":", "; ", ".x{display:none}"]
)
def test_parses_pathological_css_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        visible_text(
            f"kept<style>{piece * 30_000}{{display:block}}</style>{'<b class=x></b>' * 10_000}"
        )
        == "kept"
    )
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    words = visible_text("".join(f"{tag} w{n} " for n, tag in enumerate(tags))).split()
    assert sorted(word for word in words if word.startswith("w")) == sorted(
        f"w{n}" for n in range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<b>x</i>",
        "<table><td rowspan=99999 colspan=99999>x</table>",
    ],
)
def test_preserves_text_in_deeply_nested_html(piece):
    assert visible_text(piece * 3_000).count("x") == 3_000


@pytest.mark.parametrize(
    "piece", ["<", "<a b='", "<a ", "<!--", "<script>", "&#9", "9", " "]
)
def test_parses_unterminated_markup_in_linear_time(piece):
    start_time = time.process_time()
    visible_text("&#" + piece * 200_000)
    assert time.process_time() - start_time < 5


def test_query_preserves_visible_characters_in_order(spark, larger_dir):
    pages = read_table(spark, larger_dir, "pages").collect()
    assert {
        row.page_id: "".join(row.text.split())
        for row in page_texts(spark, larger_dir).collect()
    } == {
        page.page_id: "".join(BodyTextParser(page.html).text.split()) for page in pages
    }


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>a")] * 2,
        (3, "u", "<p>word" * 50_000),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, CORPUS_TABLES["pages"])
    ).withColumn("text", F.lit(0))
    expected = [None, "", "a", "a", "\n\n".join(["word"] * 50_000)]
    assert [(row.text, row.name) for row in extract_text(pages).collect()] == [
        (text, "own name") for text in expected
    ]
    assert extract_text(pages.limit(0)).collect() == []
    invalid_utf8_pages = spark.range(1).select(
        F.lit(b"<p>\xff").cast("string").alias("html")
    )
    assert extract_text(invalid_utf8_pages).first().text == "\N{REPLACEMENT CHARACTER}"
