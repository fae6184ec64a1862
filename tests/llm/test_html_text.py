"""Main text of invented pages."""

import pytest
from pyspark.sql import functions as F

from kirana.llm.html_text import extract_text, main_text

LONG = "The ferry leaves the old harbour at seven and crosses the bay in about forty minutes when the wind is kind."
MENU = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Contact us today")) + "</ul>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain words only", "plain words only"),
    (f"<nav>{MENU}</nav><div class='ad'>{LONG}</div><article><h1>Ferry &amp;  bay</h1><p>{LONG}<p>Short.</article><footer>(c) us</footer>", f"Ferry & bay\n{LONG}\nShort."),
    (f"<div>{MENU}</div><div><h1>Ferry</h1><p>{LONG}</p><p>{LONG}</p></div><div>{MENU}</div>", f"Ferry\n{LONG}\n{LONG}"),
    (f"<article><header><h1>Title</h1></header><p>a\n\tb<br>c<b>d</b></p><script>if (a < b) '</p>'</script><ul><li>{LONG}<li>two words</ul>"
     f"<form><p>{LONG}</p></form><div id='user-comments'><p>{LONG}</p></div><p>{LONG}</article>", f"Title\na b cd\n{LONG}\ntwo words\n{LONG}"),
    (f"<header><p>{LONG}</p></header><div role='banner'>{LONG}</div><main><p>One &lt;tag&gt; &#233;</main><div>{LONG}</div>", "One <tag> é"),
    (f"<nav>{MENU}</nav><article><h1>Bay</h1><p><b>Too short.<br><p>Short.<blockquote>So it is.</blockquote><table><tr><td>1<td>22</table>{MENU}</article>", "Bay\nToo short.\nShort.\nSo it is.\n1\n22"),
    (f"<article class='page notice'><p>{LONG}</p></article>", LONG),
    (f"<p>{LONG}</b></div></article><p>{LONG}", f"{LONG}\n{LONG}"),
])
def test_keeps_the_article_alone(html, text):
    assert extract_text(html) == text


def test_takes_whole_long_pages_and_any_columns(spark):
    page = f"<nav>{MENU * 50}</nav><article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    deep = "<div>" * 50_000 + LONG
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, deep, None)], "page_id long, html string, text string")
    got = {r.page_id: r.out for r in rows.select("page_id", main_text(F.col("html")).alias("out")).collect()}
    assert got == {1: "\n".join([LONG] * 20_000), 2: "", 3: LONG}
    assert rows.limit(0).select(main_text(F.col("html"))).count() == 0
