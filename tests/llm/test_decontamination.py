import random
import re

import numpy as np
import pytest

from staycast.llm import hash_filter
from staycast.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
)
from staycast.llm.hash_filter import HashFilter
from staycast.llm.queries import benchmark_overlap
from staycast.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from tests.comparison import assert_same_rows
from tests.conditions import override_conf
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_matches_corpus_sql,
    create_documents_df,
    replace_words,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(-1, 25)


def _create_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def _split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _sliding_window_reference(rows, items, config: OverlapConfig) -> list[tuple]:
    """Detect contamination by brute force, testing each benchmark window at every document offset."""
    windows = []
    for item_id, text in items:
        words = _split_words(text) if item_id is not None else []
        window_size = min(len(words), config.window_words)
        windows += [
            (item_id, words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
    report = []
    for doc_id, text in rows:
        words, matched_positions, matched_ids = _split_words(text), set(), set()
        for item_id, window in (entry for entry in windows if entry[1]):
            shingle_size = min(len(window), config.shingle_words)
            offsets = range(len(window) - shingle_size + 1)
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    words[start + n :][:shingle_size] == window[n : n + shingle_size]
                    for n in offsets
                )
                if n_matches >= config.containment * len(offsets):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_ids),
                bool(matched_positions),
            )
        )
    return report


def _assert_matches_reference(spark, rows, items, config=OverlapConfig()):
    corpus_df = create_documents_df(spark, rows, "token", "words", "n_words", "row_key")
    actual = detect_contamination(
        corpus_df, _create_benchmark_df(spark, items), config
    ).collect()
    expected = _sliding_window_reference(rows, items, config)
    assert sorted(map(repr, map(tuple, actual))) == sorted(map(repr, expected))
    return expected


def test_detects_ten_word_overlap_ignoring_case_and_punctuation(spark):
    words = BENCHMARK_ITEM.split()
    texts = [
        f"{generate_text(2, 30)} {BENCHMARK_ITEM} {generate_text(3, 5)}",
        ",\n".join(words[3:13]).upper().replace("É", "é"),
        " ".join(words[3:12]),
        replace_words(BENCHMARK_ITEM, [8, 16], "other"),
        " ".join(reversed(words)),
    ]
    expected = _assert_matches_reference(
        spark, list(enumerate(texts)), [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM)]
    )
    assert [row[-1] for row in expected] == [True, True, False, False, False]


def test_handles_edge_case_texts_ids_and_benchmark_items(spark):
    rows = [
        *enumerate(ODD_TEXTS),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (50, BENCHMARK_ITEM),
        (50, BENCHMARK_ITEM),
        (50, "b"),
    ]
    items = [
        *enumerate(ODD_TEXTS),
        (None, "clean"),
        (70, BENCHMARK_ITEM),
        (70, BENCHMARK_ITEM),
        (70, "words"),
    ]
    _assert_matches_reference(spark, rows, items)


def test_drops_long_document_contaminated_at_the_end(spark):
    long_text = generate_text(5, 120_000)
    corpus_df = create_documents_df(
        spark,
        [
            (1, f"{long_text} {BENCHMARK_ITEM}"),
            (2, long_text),
            (3, None),
            (None, BENCHMARK_ITEM),
        ],
    )
    clean_df = drop_contaminated(
        corpus_df, _create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == corpus_df.columns
    assert_same_rows(clean_df.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize(
    "limit", ["10m", "-1"], ids=["few leaks", "too many to broadcast"]
)
def test_shuffles_corpus_only_when_matches_exceed_broadcast_threshold(spark, limit):
    corpus_df = create_documents_df(
        spark, [(1, BENCHMARK_ITEM), (2, "clean"), (None, BENCHMARK_ITEM)]
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        clean_df = drop_contaminated(
            corpus_df, _create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        )
        plan = clean_df._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange hashpartitioning" in plan) == (limit == "-1")
        assert_same_rows(clean_df.select("doc_id"), [(2,)])


def test_handles_empty_corpus_or_benchmark(spark):
    _assert_matches_reference(spark, [(1, BENCHMARK_ITEM)], [])
    _assert_matches_reference(spark, [], [(1, BENCHMARK_ITEM)])


@pytest.mark.parametrize("max_words", [64, 1 << 23], ids=["overfull", "roomy"])
def test_hash_filter_has_no_false_negatives(spark, monkeypatch, max_words):
    monkeypatch.setattr(hash_filter, "_MAX_WORDS", max_words)
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    candidate_indices = HashFilter.of(
        table(spark, zip(keys[:1000].tolist()), "key long")
    ).passing(keys)
    assert candidate_indices[:1000].tolist() == list(range(1000))
    assert max_words == 64 or len(candidate_indices) < 1020


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_corpus_sql(
        benchmark_overlap(spark, medium_dir), medium_dir, BENCHMARK_OVERLAP_SQL
    )
