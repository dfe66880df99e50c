"""Identifies a text's language in two steps: first its family, then the language within it.

Both steps are votes among one-versus-one linear support vector machines over hashed byte n-grams.
A machine for two related languages is trained on those two alone, so it can lean on small
differences that a single classifier for all languages would drown. Each machine is fitted in a
task of its own, on a bounded sample. Prediction is a projection over whole texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.llm.arrays import concat_texts, iter_batch_slices
from staycast.llm.frames import broadcast_with_code, with_struct_fields
from staycast.llm.linear_svm import SparseRow, fit_svm
from staycast.llm.words import make_translation_table
from staycast.sources.scratch import create_small_dataframe

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000

# ISO 639-1 codes by language family. Any other language is a family of its own.
_LANGUAGES_BY_FAMILY = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILIES = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_NGRAM_SIZES = (2, 3, 4)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"
_LETTER_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)

# Every example is also shown as a snippet of a few words, so that short texts are learned too.
_SNIPPET_WORDS = 6
# Turns a margin into a score: 0.5 on the boundary and 0.98 at the machine's unit margin.
_SHARPNESS = 4.0
# The name of the vote among families, which no family can have.
_ROOT_GROUP = ""


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the hashed n-grams' shares (text x feature). Each row has unit length."""
    data, offsets = concat_texts(pc.utf8_lower(texts), b"   ")
    grams = np.ndarray(
        len(data), "<u4", b" " + data.translate(_LETTER_TRANSLATION) + b"  ", strides=1
    )
    grams = grams.copy()
    first_cell = np.arange(len(texts)) * _N_FEATURES
    first_cells = np.repeat(first_cell, np.diff(offsets))
    # Runs of digits, signs and spaces say nothing about a language and go to a spare row.
    first_cells[grams & 0xFFFF == int.from_bytes(b"  ")] = len(texts) * _N_FEATURES
    counts = np.zeros((len(texts) + 1) * _N_FEATURES, np.float32)
    for size in _NGRAM_SIZES:
        features = (grams & np.uint32((1 << 8 * size) - 1)) * _FIBONACCI_MULTIPLIER >> (
            32 - _FEATURE_BITS
        )
        counts += np.bincount(first_cells + features, minlength=len(counts)).astype(
            np.float32
        )
    counts = counts.reshape(-1, _N_FEATURES)[:-1]
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One machine per pair of classes, in the order of `combinations`. Positive is the first."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's class number, and a score from the narrowest of that class's duels.

        Most wins decide, then the wider narrowest margin, then the order of the classes.
        """
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        first, second = np.triu_indices(len(self.classes), 1)
        margins[:, first, second] = np.einsum("tf,mf->tm", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        scores = 0.5 + 0.5 * np.tanh(margins.min(axis=2) * _SHARPNESS / 2)
        winners = ((margins > 0).sum(axis=2) + scores / 2).argmax(axis=1)
        return winners, scores[np.arange(len(features)), winners]


@dataclass(frozen=True)
class LanguageModel:
    """The vote among families and each family's own. It takes 32 kB per machine."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        families: Mapping[str, str] = FAMILIES,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        cost: float = 1.0,
    ) -> "LanguageModel":
        """Learn from `text` and `lang`, by a sample of about `examples_per_language` texts each.

        No machine sees more than that many per side. The distinct texts with the lowest hashes are
        taken, so row order does not matter. Rows without a letter or a language are ignored. With
        none left, every text is undetermined.
        """
        examples = labelled.select(
            F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
        ).filter(F.col("text").rlike(_LETTER) & (F.col("lang") != UNDETERMINED))
        limits = _sampling_thresholds(examples, examples_per_language)
        family_of = {
            lang: families.get(lang, f"only {lang}") for lang in sorted(limits)
        }
        classes = {_ROOT_GROUP: sorted(set(family_of.values()))}
        for lang, family in family_of.items():
            classes.setdefault(family, []).append(lang)
        duels = [
            (vote, *pair) for vote in classes for pair in combinations(classes[vote], 2)
        ]
        sample = examples.filter(
            F.col("draw") <= _map_column_values("lang", limits)
        ).distinct()
        weights = _fit_pairwise_svms(
            sample, duels, family_of, examples_per_language, cost
        )
        votes = {
            vote: OneVsOneClassifier(
                names, weights[[duel[0] == vote for duel in duels]]
            )
            for vote, names in classes.items()
        }
        return cls(votes.pop(_ROOT_GROUP), votes)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add, or replace, `lang_pred` and a `score` from 0 to 1, both from the whole `text` alone.

        A text that is null or has no letter is `UNDETERMINED` with score 0. Every row comes back,
        also a repeated one, with its other columns. No documents give no rows.
        """
        shared = broadcast_with_code(
            documents.sparkSession, (self.families, self.languages)
        )

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            parts = [
                _predict_languages(texts[run], *shared.value)
                for run in _iter_small_batches(texts)
            ]
            return pa.concat_arrays(parts)

        # Marked so, the function is not evaluated a second time for a filter on its result.
        return with_struct_fields(documents, identify.asNondeterministic()("text"))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """The documents, with their own columns, whose language is told with at least that score."""
    wrapped = documents.select("text", F.struct("*").alias("document"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return model.predict(wrapped).filter(is_identified).select("document.*")


def _iter_small_batches(texts: pa.Array) -> Iterator[slice]:
    return iter_batch_slices(texts, max_bytes=1 << 16, max_rows=32)


def _predict_languages(
    texts: pa.Array,
    families: OneVsOneClassifier,
    languages: Mapping[str, OneVsOneClassifier],
) -> pa.Array:
    names = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
    if families.classes:
        features = ngram_features(texts)
        family, family_scores = families.decide(features)
        for number in np.unique(family[has_letter]):
            rows = np.flatnonzero((family == number) & has_letter)
            vote = languages[families.classes[number]]
            language, language_scores = vote.decide(features[rows])
            names[rows] = np.array(vote.classes, object)[language]
            scores[rows] = family_scores[rows] * language_scores
    return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])


def _map_column_values(column: str, values: Mapping) -> Column:
    pairs = [F.lit(each) for pair in values.items() for each in pair]
    return (
        F.try_element_at(F.create_map(*pairs), F.col(column)) if values else F.lit(None)
    )


def _sampling_thresholds(examples: DataFrame, per_language: int) -> dict[str, int]:
    """Per language, the draw up to which about that many of its distinct texts lie."""
    counts = (
        examples.select("lang", "draw").distinct().groupBy("lang").count().collect()
    )
    return {lang: (2**64 - 1) * min(per_language, n) // n - 2**63 for lang, n in counts}


def _fit_pairwise_svms(
    sample: DataFrame,
    duels: list[tuple],
    family_of: Mapping[str, str],
    per_side: int,
    cost: float,
) -> np.ndarray:
    """The weights for each duel of a vote's two classes (duel x feature)."""

    def fit(examples: pa.Table) -> pa.Table:
        number = examples["duel"][0].as_py()
        examples = examples.sort_by("draw")
        rows = []
        signs = []
        for sign in (1, -1):
            side = examples.filter(pc.equal(examples["sign"], sign))[:per_side]
            side_rows = list(_sparse_examples(side["text"].to_pylist()))
            rows = rows + side_rows
            signs = signs + [sign] * len(side_rows)
        fitted = fit_svm(rows, np.array(signs), _N_FEATURES, cost)
        return pa.table(
            {"duel": pa.array([number], pa.int32()), "weights": [fitted.tobytes()]}
        )

    sides = [
        {"lang": lang, "duel": number, "sign": sign}
        for number, (vote, *pair) in enumerate(duels)
        for sign, name in zip((1, -1), pair)
        for lang, family in family_of.items()
        if name == (family if vote == _ROOT_GROUP else lang)
    ]
    weights = np.zeros((len(duels), _N_FEATURES), np.float32)
    if duels:
        schema = StructType.fromDDL("lang string, duel int, sign int")
        examples = sample.join(
            create_small_dataframe(sample.sparkSession, sides, schema), "lang"
        )
        for row in (
            examples.groupBy("duel")
            .applyInArrow(fit, "duel int, weights binary")
            .collect()
        ):
            weights[row.duel] = np.frombuffer(row.weights, np.float32)
    return weights


def _sparse_examples(texts: list[str]) -> Iterator[SparseRow]:
    snippets = []
    for number, words in enumerate(map(str.split, texts)):
        middle = len(words) // 2
        snippets.append(" ".join(words[middle : middle + 1 + number % _SNIPPET_WORDS]))
    both = pa.array(texts + snippets, pa.large_string())
    for run in _iter_small_batches(both):
        for row in ngram_features(both[run]):
            features = np.flatnonzero(row)
            yield features.astype(np.int16), row[features]
