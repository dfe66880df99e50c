"""Extracts the visible text from raw HTML pages in a single projection, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.html_layout import render
from staycast.llm.html_tree import parse


def html_to_text(html: str) -> str:
    """Return a page's visible text, preserving block spacing, lists and table columns.

    Content hidden by the default style sheet, a `hidden` attribute or an inline style is omitted.
    Style sheets and scripts are not evaluated. Navigation and footers are visible, so they are kept.
    """
    return render(parse(html))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the `text` column by applying `html_to_text` to each full `html` value.

    Null HTML gives null, and a page without visible text gives an empty string. Malformed or
    truncated markup never raises an error. All rows and other columns are preserved, so empty input
    gives empty output.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = (
            html_to_text(html.as_py()) if html.is_valid else None for html in html_batch
        )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract("html"))
