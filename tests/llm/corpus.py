"""Small test corpora and related helpers. All text defined here is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from staycast.sources.scratch import create_small_dataframe
from tests.comparison import assert_same_rows

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two  words\n",
    "12 345 !!! ...",
    "ÉCOLE école\xa0naïve\u2003 ß\x85 \u3000 it's\n\n  we'll ",
    "漢字だけで空白のない文章。" * 40,
    "🌲 a\0b <|endoftext|> 🌲",
    "x" * 70_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at the given positions with placeholders that start with `prefix`."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], *colliding_names: str
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    extra_columns = {name: F.lit("extra") for name in (*colliding_names, "odd.name")}
    return table(spark, rows, "doc_id long, text string").withColumns(extra_columns)


def stored(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        expected = conn.sql(query).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the full text in a single tokenizer call and append the EOS token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
