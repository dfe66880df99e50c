import random

import numpy as np
import pytest

import corpus_pipeline
from staycast.sources.scratch import materialize
from tests.llm.corpus import replace_words, reference_token_ids, stored, table

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, spans string"
)
NULL, DIGITS, COPY, NEAR_COPY, QUOTING, ONLY_QUOTE, LEAKING, UNLABELLED = range(
    1000, 1008
)


@pytest.fixture(scope="module")
def planted(small_dir) -> dict[int, tuple]:
    """Generate clean documents from the corpus vocabulary, plus one case per filtering rule."""
    rng, words_by_lang = random.Random(0), {}
    for text, lang in stored(small_dir, "documents", "text", "lang"):
        words_by_lang.setdefault(lang, []).extend(filter(str.isalpha, text.split()))

    def make_text(lang: str, n_words: int = 300) -> str:
        return " ".join(rng.choices(words_by_lang[lang], k=n_words))

    rows = {
        n: (make_text(lang), lang)
        for n, lang in enumerate(["en"] + sorted(words_by_lang) * 15)
    }
    rows[99], first_text = (make_text("en", 9000), "en"), rows[0][0]
    passage, (benchmark_text,) = (
        make_text("en", 70),
        stored(small_dir, "benchmark", "text")[0],
    )
    rows[98] = (f"{make_text('en')}\n{passage}", "en")
    cases = {
        NULL: None,
        DIGITS: "12 34",
        COPY: first_text,
        NEAR_COPY: replace_words(first_text, [50, 200], "the"),
        QUOTING: f"{passage}\n{make_text('en')}",
        ONLY_QUOTE: passage,
        LEAKING: f"{make_text('en', 900)} {benchmark_text}",
    }
    return (
        rows
        | {n: (text, "en") for n, text in cases.items()}
        | {UNLABELLED: (make_text("en"), None)}
    )


@pytest.fixture(scope="module")
def outputs(spark, small_dir, planted) -> dict[str, list]:
    records = [
        (n, text, lang, None, len(text or ""), "x")
        for n, (text, lang) in planted.items()
    ]
    docs_df = table(spark, records, SCHEMA)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table(spark, [], SCHEMA).dtypes
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_each_stage_drops_only_expected_documents(planted, outputs):
    dropped_ids_by_stage = {
        "language_id": {NULL, DIGITS},
        "near_dedup": {COPY, NEAR_COPY},
        "substring_dedup": {ONLY_QUOTE},
        "decontamination": {LEAKING},
    }
    remaining_ids = set(planted)
    for name, dropped_ids in dropped_ids_by_stage.items():
        remaining_ids -= dropped_ids
        assert sorted(row.doc_id for row in outputs[name]) == sorted(remaining_ids)


def test_only_duplicate_passage_is_removed(planted, outputs):
    for row in outputs["decontamination"]:
        text, lang = planted[row.doc_id]
        text = text.partition("\n")[2] if row.doc_id == QUOTING else text
        assert row[1:] == (text, lang, None, len(text), "x")


def test_packed_sequences_reconstruct_remaining_documents(outputs):
    pieces = []
    for sequence in outputs["packing"]:
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        pieces += zip(sequence.doc_ids, sequence.starts, map(np.ndarray.tolist, parts))
    remaining_docs = sorted(outputs["decontamination"])
    expected = [
        token for row in remaining_docs for token in reference_token_ids(row.text, 1)
    ]
    assert [token for *_, ids in sorted(pieces) for token in ids] == expected


def test_empty_corpus_passes_through_all_stages(spark, folder):
    (folder / "documents.parquet").write_table(table(spark, [], SCHEMA))
    (folder / "benchmark.parquet").write_table(
        table(spark, [], "item_id long, text string")
    )
    assert corpus_pipeline.run(spark, folder.uri).isEmpty()
