import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from staycast.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
    parity_bitmaps,
)
from staycast.llm.queries import near_duplicate_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    reference_connected_components,
    stored,
)


def _shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def _brute_force_deduplicate(
    rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {doc_id: _shingles(text, shingle_size) for doc_id, text in rows}

    def is_near_duplicate(left: set, right: set) -> bool:
        if (
            not 0
            < threshold_pct * max(len(left), len(right))
            <= 100 * min(len(left), len(right))
        ):
            return False
        n_shared = len(left & right)
        return 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared)

    roots = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize("n_words", [6, 40, 1000])
def test_signatures_estimate_jaccard_similarity_including_sparse_sets(n_words):
    minhash = MinHash(shingle_words=1)
    texts = [generate_text(n, n_words) for n in range(200)]
    edited = [replace_words(text, range(n_words // 2), "new") for text in texts]
    left, right = (
        minhash.signatures(minhash.shingle_sets(pa.array(t))) for t in (texts, edited)
    )
    assert (left == right).mean() == pytest.approx(1 / 3, abs=0.02)


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    texts = [
        replace_words(generate_text(0, 3000), range(0, 3000, step), "new")
        for step in (7, 50, 400, 3000)
    ]
    sets = MinHash().shingle_sets(pa.array(texts))
    for (left, left_bits), (right, right_bits) in combinations(
        zip(sets, parity_bitmaps(sets)), 2
    ):
        assert (
            0
            < np.bitwise_count(left_bits ^ right_bits).sum()
            <= len(np.setxor1d(left, right))
        )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 22).split()
    rows = [(n, " ".join(words[:n])) for n in (22, 19)] + [(30, " ".join(words[4:]))]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(shingle_words=3, threshold=0.85)
    )
    assert_same_rows(
        result_df, [(22, 20, 19, False), (19, 17, 19, True), (30, 16, 30, True)]
    )


def test_duplicated_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(3, 60_000)
    rows = list(
        enumerate(
            [
                *ODD_TEXTS,
                *ODD_TEXTS,
                long_text,
                replace_words(long_text, [59_999], "end"),
            ],
            -3,
        )
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows, "centre", "root", "kept", "bucket")
    )
    assert_same_rows(result_df, _brute_force_deduplicate(rows, 5, 80))


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(4, 80)
    rows = [(None, text), (None, text), (1, text), (1, text), (3, None), (4, None)]
    uppercase_row = (2, text.upper().replace("É", "é"))
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, uppercase_row], "kept")
    )
    assert_same_rows(deduped_df, [(*row, "extra", "extra") for row in rows])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = _brute_force_deduplicate(
        stored(medium_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert_same_rows(near_duplicate_documents(spark, medium_dir), expected)
