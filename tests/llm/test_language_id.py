import random
import zlib

import numpy as np
import pytest

from staycast.llm.language_id import LanguageModel, filter_by_language_score
from staycast.llm.linear_svm import fit_svm
from staycast.llm.queries import document_languages
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_documents_df, stored, table

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "north-a": "ka ri sto vel un dra øk".split(),
    "north-b": "ka ri sto vel un dra åp".split(),
    "north-c": "ka ri sto vel un dra yx".split(),
    "south-a": "lo mi za que ba ne ção".split(),
    "south-b": "lo mi za que ba ne ñi".split(),
    "island": "жи ла ко ну".split(),
}
FAMILIES = {lang: lang.partition("-")[0] for lang in SYLLABLES if "-" in lang}


def _generate_text(rng: random.Random, lang: str, n_words: int = 40) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def _create_labelled_df(spark, seed: int, n_per_language: int, *extra_rows):
    rng = random.Random(seed)
    rows = [
        (_generate_text(rng, lang), lang)
        for lang in SYLLABLES
        for _ in range(n_per_language)
    ]
    return table(spark, [*rows, *extra_rows], "text string, lang string")


@pytest.fixture(scope="module")
def train(spark):
    edge_cases = [
        (None, "ghost"),
        ("123", "ghost"),
        ("unlabelled", None),
        *[("kari øk", "north-a")] * 300,
    ]
    return _create_labelled_df(spark, 0, 60, *edge_cases)


@pytest.fixture(scope="module")
def model(train):
    return LanguageModel.fit(train, FAMILIES, examples_per_language=50)


def test_svm_weights_match_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(200, 5)).astype(np.float32) / 3
    labels = np.sign(samples @ [3, -2, 0, 1, 0] + rng.normal(size=200) / 2)
    weights = fit_svm(
        [(np.arange(5), sample) for sample in samples], labels, width=5, cost=1.0
    )
    expected_weights = np.zeros(5)
    for _ in range(5000):
        slack = np.maximum(1 - labels * (samples @ expected_weights), 0)
        expected_weights -= 0.005 * (expected_weights - 2 * (slack * labels) @ samples)
    assert weights == pytest.approx(expected_weights, abs=0.03)


def test_model_has_family_and_language_level_classifiers(model):
    assert model.families.classes == ["north", "only island", "south"]
    svm_counts = {
        family: len(classifier.weights)
        for family, classifier in model.languages.items()
    }
    assert svm_counts == {"north": 3, "south": 1, "only island": 0}


def test_distinguishes_similar_languages_on_unseen_texts(spark, model):
    predictions = model.predict(_create_labelled_df(spark, 1, 50)).collect()
    assert (
        np.mean([row.lang_pred == row.lang and row.score > 0.5 for row in predictions])
        > 0.99
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{_generate_text(rng, 'south-a', 3000)} {_generate_text(rng, 'north-b', 90_000).upper()}"
    assert (
        model.predict(create_documents_df(spark, [(1, text)])).first().lang_pred
        == "north-b"
    )


def test_fit_is_independent_of_row_order(train, model):
    refitted = LanguageModel.fit(
        train.repartition(5), FAMILIES, examples_per_language=50
    )
    assert np.array_equal(refitted.families.weights, model.families.weights)
    assert np.array_equal(
        refitted.languages["north"].weights, model.languages["north"].weights
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    valid_row = (None, _generate_text(random.Random(3), "island"))
    docs_df = create_documents_df(
        spark, [*enumerate([None, "", "12 + 3", "🌲 ½"]), valid_row, valid_row], "score"
    )
    predictions_df = (
        model.predict(docs_df).filter("doc_id IS NOT NULL").select("lang_pred", "score")
    )
    assert_same_rows(predictions_df, [("und", 0.0)] * 4)
    assert_same_rows(
        filter_by_language_score(docs_df, model), [(*valid_row, "extra", "extra")] * 2
    )


def test_handles_single_language_and_empty_input(spark, train):
    docs_df = create_documents_df(spark, [(1, "word")])
    single_language_model = LanguageModel.fit(train.filter("lang = 'island'"))
    assert single_language_model.predict(docs_df).first()[-2:] == ("island", 1.0)
    assert LanguageModel.fit(train.limit(0)).predict(docs_df).first()[-2:] == (
        "und",
        0.0,
    )
    assert single_language_model.predict(docs_df.limit(0)).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    lang_by_id = dict(stored(medium_dir, "documents", "doc_id", "lang"))
    rows = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
