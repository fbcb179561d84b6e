"""Pages whose visible text is known. All pages are made up for the tests."""

import time

import pytest

from positra.llm.html_text import render, rendered


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div hidden><div>a</div>secret</div>shown", "shown"),
        ("<blockquote>a<blockquote>b</blockquote>c</blockquote>", "    a\n\n        b\n\n    c"),
        ("<table><tr><td>a<td>b<td>c<tr><td colspan=2>d<td>e</table>", "a  b  c\nd     e"),
        ("<table><tr><td>long<td>x<tr><td>a<td>y</table>", "long  x\na     y"),
        (f"<table><tr><td>{'w' * 50}<td>x<tr><td>a<td>y</table>", f"{'w' * 50}\n   x\na  y"),
        ("<table><tr><td>a<br>b<td>x</table>", "a\nb\nx"),
        ('<a href="x>a</a> <b>c</b>', "a c"),
        ('<p title="a > b">c', "c"),
        ("a < b <c", "a < b"),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>", "  - a\n  - b\n      - c"),
        ("<p>a<div>b</div>c</p>d", "a\n\nb\nc\n\nd"),
        (None, None),
        ("", ""),
    ],
)
def test_visible_text(html, text):
    assert render(html) == text


@pytest.mark.parametrize(
    "part, end",
    [
        ("<a ", '"'), ("<a x='", ""), ("<a ", ""), ("<", ""), ("</title", ""), ("<b>x", ""), ("<b>x</i>", ""), ("<ul><li>x", ""), ("<p><button><b>x<div>", ""),
        ("<table><tr><td>x", ""), ("<blockquote>x", ""), ("<!--", ""), ("<td colspan=1000>x", ""), ("<title>", ""), ("&", ""), ("a = ", ""),
    ],
)
def test_time_and_output_grow_with_the_page(part, end):
    def run(size):
        page = "<table><tr>" + part * (size // len(part)) + end
        start = time.process_time()
        text = render(page)
        return time.process_time() - start, len(text)

    run(10_000)
    (short, few), (long, many) = run(50_000), run(400_000)
    assert many <= 12 * few + 400_000 and long <= 40 * short + 0.5


def test_wide_cells_do_not_widen_other_rows():
    page = "<table>" + "<tr><td>x<td>y" * 4000 + f"<tr><td>{'w' * 60_000}<td>z</table>"
    assert len(render(page)) < 2 * len(page)


def test_odd_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, None, "old", 5), (1, "<p>a", "old", 5), (1, "<p>a", "old", 5)], "page_id int, html string, text string, `a.b` int")
    found = rendered(pages)
    assert found.columns == ["page_id", "a.b", "text"] and sorted(map(str, (r["text"] for r in found.collect()))) == ["None", "a", "a"]
    assert rendered(pages.limit(0)).collect() == []
