import random
import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from staycast.llm.html_extraction import extract_text, html_to_text
from staycast.llm.queries import page_texts
from tests.comparison import assert_same_rows
from tests.llm.corpus import stored, table

# Synthetic HTML pages, many deliberately malformed, mapped to their expected rendered text.
EXPECTED_TEXT_BY_HTML = {
    "": "",
    "a \n\t b<b>c</b> <i> d</i>": "a bc d",
    "<h1>T</h1><p>one<p>two<div>three</div><div>four</div>": "T\n\none\n\ntwo\n\nthree\nfour",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p><b>bold<br><p>next": "bold\n\nnext",
    "1 < 2 &amp; 3&nbsp;&gt; 2 &copy &#x41;&#66; &bogus;": "1 < 2 & 3 > 2 © AB &bogus;",
    "<!DOCTYPE html><head><title>T</title><meta charset=x>shown<!-- <p>no -->": "shown",
    '<script>x = "</p><p>";</script><STYLE>p {}</style ><template><p>no</template>yes': "yes",
    "<a title='a > b' href=x>link</a><img alt=picture><a href=\"cut": "link",
    "<p hidden>no<p>yes<span style='color: red; DISPLAY : none'>no</span>": "yes",
    '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>': "yes",
    '<div style="display:inline">a</div><span style="display:block">b</span>': "a\nb",
    "<details><summary>S</summary>no</details><details open><summary>T</summary>yes": "S\nT\nyes",
    "<dialog>no</dialog><input type=hidden value=no><input value=Go><noscript>no</noscript>": "Go",
    "<svg><title>no</title><path/><text>yes</text></svg><svg hidden><p>after": "yes\n\nafter",
    "x<pre>\n  a\n\n   b</pre>y": "x\n\n  a\n\n   b\n\ny",
    "<ul><li>a<li><p>b<ul><li>c<br>d</ul><li hidden>no<li>e": "- a\n\n- b\n\n  - c\n    d\n- e",
    "<ol start=9><li>a<li>b<br>c<li value=1>d<li><li><ul><li>e": "9. a\n10. b\n    c\n1. d\n3. - e",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>q": "term\n  meaning\nnext\n\n  q",
    "<table><caption>C<tr><th>Name<th>N<tr><td>a<td>100<td>x": "C\nName | N\na    | 100 | x",
    "<table><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c": "wide cell | z\na | b     | c",
    "<table><tr><td rowspan=2>ab<td>1<tr><td>2<tr hidden><td>no": "ab | 1\n   | 2",
    "<table><tr><td>a<br>bcd<td>e<tr><td>漢<td>f": "a   | e\nbcd\n漢  | f",
    "<table>stray<tr><td>a<td><table><td>b<td>c</table></table><td>d": "stray\n\na | b | c\n\nd",
    "<div><span hidden>no</div>yes</span></section>": "yes",
}


@pytest.mark.parametrize(("html", "text"), EXPECTED_TEXT_BY_HTML.items())
def test_renders_expected_layout(html, text):
    assert html_to_text(html) == text


def test_malformed_html_parses_without_losing_words():
    rng = random.Random(0)
    names = "p div b a ul ol li dl dd table caption tbody tr td th pre h1 h2 br svg select option"
    tags = [f"<{slash}{name}>" for name in names.split() for slash in ("", "/")]
    tags += ["<colgroup>", "<col>", "<head>", "<td colspan=3 rowspan=2>"]
    for _ in range(3000):
        parts = [
            rng.choice(tags) if rng.random() < 0.7 else f" w{n} " for n in range(30)
        ]
        html = "".join(parts)
        assert sorted(re.findall(r"w\d+", html_to_text(html))) == sorted(
            re.findall(r"w\d+", html)
        )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td>x<br>x",
        "<tr><td rowspan=99999>x",
        "<b>x</p>",
    ]
    + ["<a b='", "<!--", "<a ", "&#1", "1"],
)
def test_large_and_deeply_nested_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    assert html_to_text("<table>&#" + unit * 20_000).count("x") == 20_000 * unit.count(
        "x"
    )
    assert time.process_time() - start_time < 5


def test_extract_text_preserves_rows_and_columns(spark):
    rows = [(1, None), (2, "<p>a"), (2, "<p>a"), (None, "<p hidden>a")]
    pages_df = table(spark, rows, "page_id long, html string").withColumn(
        "text", F.lit("old")
    )
    expected = [(*row, text) for row, text in zip(rows, [None, "a", "a", ""])]
    assert_same_rows(extract_text(pages_df), expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_query_output_matches_body_words(spark, medium_dir):
    text_by_id = {
        row.page_id: row.text for row in page_texts(spark, medium_dir).collect()
    }
    for page_id, html in stored(medium_dir, "pages", "page_id", "html"):
        body = re.sub(
            "<[^>]*>", " ", html.partition("<body>")[2].replace("<li>", " - ")
        )
        assert text_by_id[page_id].split() == unescape(body).split()
