"""Rendered pages against expected text; the pages are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.html_text import page_text, visible_text

CASES = {
    "<p>One<p>Two <b>bold</b>text<br>next": "One\n\nTwo boldtext\nnext",
    "<title>no</title><script>if(a<b){'<p>x'}</script><style>p{}</style><div>a</div><div>b</div>": "a\nb",
    "<div hidden>x</div><p style='color:red; display: none'>y</p><span style=\"visibility:hidden\">z</span>seen": "seen",
    "<ul><li>a<li>b<ul><li>c</ul><li>d</ul>after": "- a\n- b\n  - c\n- d\n\nafter",
    "<ol start=3><li>x</li><li>y</li></ol>": "3. x\n4. y",
    "<table><caption>T</caption><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b<td>22</table>end": "T\nName       N\nlong name  1\nb          22\n\nend",
    "<table><tr><td>a<table><tr><td>in<td>ner</table><td>b</table>": "a in ner  b",
    "<table><colgroup><col><col><tr><td>a<td>b<tr><td>c</table>": "a  b\nc",
    "<table><colgroup><col><thead><tr><th>h<tbody><tr><td>a</table>": "h\na",
    "<table><tbody><td>a<td>b</tbody><td>c</table>": "a  b\nc",
    "<table><tr><td>a<tbody><tr><td>b</table>": "a\nb",
    "<table><tr><form><td>a<td>b</form><tr><td>c</table>": "a  b\nc",
    "<table><tbody>one<tr>two<b>three</b><td>a</table>": "onetwothree\na",
    "<table><tr hidden>no<td>no<tr><span>x<td>a</table>": "x\na",
    "<head><title>t</title><body>plain": "plain",
    "<head><meta charset=x>plain<b>bold</b>": "plainbold",
    "<head>\n<title>t</title>\n<style>p{}</style></head><body>x": "x",
    "a<textarea>b &amp; <i></textarea>c": "a b & <i> c",
    "<select><option>a<option selected>b<option>c</select>d": "b d",
    "<select><option disabled>a<optgroup><option>b<option>c</select>d": "b d",
    "<select multiple><option>a<option>b</select>": "a b",
    "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>": "x=2",
    "<svg>no<title>no</title><defs/><g><path d=''/><text>one</text><text>two</text></g></svg>end": "one two end",
    "<pre>a  b\n  c</pre>": "a  b\n  c",
    "a &lt;b&gt; &amp; &eacute; <!-- no --> 1 < 2": "a <b> & é 1 < 2",
    "<p>x</div></p></b>y": "x\n\ny",
    "<head><meta charset=x><p>body starts": "body starts",
    "": "",
    "<script>never closed": "",
    "<a title='>'>q</a>": "q",
}


@pytest.mark.parametrize("page", CASES)
def test_page(page):
    assert page_text(page.encode()) == CASES[page]


def test_deep_and_long_pages():
    assert page_text(b"<div>" * 50_000 + b"deep") == "deep"
    assert page_text(b"<p>w " * 20_000).count("w") == 20_000
    assert page_text(b"<a " * 30_000).startswith("<a")


def test_null_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>é")], "page_id long, html string")
    assert dict(pages.select("page_id", visible_text(F.col("html"))).collect()) == {1: "", 2: "é"}
