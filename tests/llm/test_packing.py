import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from staycast.llm.packing import (
    tokenize_into_pieces,
    partition_by_differencing,
    pack_into_bins,
    pack_sequences,
    assign_pieces_to_sequences,
)
from staycast.llm.queries import packed_pieces
from staycast.llm.tokenization import Encoder
from tests.comparison import assert_same_rows, to_multiset
from tests.llm.corpus import (
    ODD_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    stored,
    tokenizer_path,
)

CAPACITY = 128
ROWS = [
    *enumerate([*ODD_TEXTS, *(generate_text(n, n % 70) for n in range(200))]),
    *[(None, "no id"), (900, "the same row"), (900, "the same row")],
]


@pytest.fixture(scope="module")
def cut(spark):
    encoder = Encoder(tokenizer_path(), end_id=1)
    return lambda rows: tokenize_into_pieces(
        create_documents_df(spark, rows, "start", "offset"), encoder, CAPACITY
    )


def _reference_window_loads(lengths: list[int], n_windows: int) -> list[int]:
    partials = [[length] + [0] * (n_windows - 1) for length in lengths]
    while len(partials) > 1:
        partials.sort(key=lambda loads: max(loads) - min(loads))
        ascending, descending = sorted(partials.pop()), sorted(
            partials.pop(), reverse=True
        )
        partials.append([low + high for low, high in zip(ascending, descending)])
    return sorted(partials[0])


def _split_into_chunks(rows, capacity):
    tokenized_docs = [(doc_id, reference_token_ids(text, 1)) for doc_id, text in rows]
    return [
        (
            doc_id,
            start,
            np.array(tokens[start : start + capacity], "<u4").tobytes(),
            len(tokens),
        )
        for doc_id, tokens in tokenized_docs
        for start in range(0, len(tokens), capacity)
    ]


def _loads(assignments) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = []
    rows = sorted(assignments, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*[(piece.offset, piece.length) for piece in pieces])
        *expected_offsets, n_tokens = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
        token_counts.append(n_tokens)
    return token_counts


@pytest.mark.parametrize("n_windows", [1, 2, 3, 11])
def test_differencing_matches_karmarkar_karp_reference(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**9), 60)
    windows = partition_by_differencing(list(zip(lengths, range(60))), n_windows)
    assert sorted(load for load, _ in windows) == _reference_window_loads(
        lengths, n_windows
    )
    assert all(load == sum(lengths[item] for item in items) for load, items in windows)


def test_bin_count_increases_until_all_items_fit():
    assert sorted(map(len, pack_into_bins([4] * 5, 10))) == [1, 2, 2]
    assert pack_into_bins([], 10) == [] and pack_into_bins([10, 10], 10) == [[0], [1]]
    with pytest.raises(ValueError, match="1 to 10"):
        pack_into_bins([11], 10)


def test_sequences_contain_every_token_once_and_are_padded(cut):
    unpacked = []
    for sequence in pack_sequences(
        cut(ROWS), CAPACITY, pad_id=9, pieces_per_batch=150
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        *parts, padding = np.split(ids, list(accumulate(sequence.lengths)))
        assert len(ids) == CAPACITY and padding.tolist() == [9] * (
            CAPACITY - sequence.n_tokens
        )
        unpacked += zip(
            sequence.doc_ids, sequence.starts, map(np.ndarray.tobytes, parts)
        )
    assert_same_rows(
        unpacked, [piece[:3] for piece in _split_into_chunks(ROWS, CAPACITY)]
    )


def test_assignments_are_independent_of_row_order(cut):
    first = assign_pieces_to_sequences(
        cut(ROWS), CAPACITY, pieces_per_batch=150
    ).collect()
    second = assign_pieces_to_sequences(
        cut(ROWS[::-1]), CAPACITY, pieces_per_batch=150
    ).collect()
    assert to_multiset(first) == to_multiset(second) and max(_loads(first)) <= CAPACITY


def test_duplicate_rows_do_not_skew_batches(cut):
    pieces_df = cut([(None, "again and again")] * 1000).selectExpr(
        "*", "7 AS draw", "8 AS piece"
    )
    assignments = assign_pieces_to_sequences(
        pieces_df, CAPACITY, pieces_per_batch=100
    ).collect()
    batch_sizes = Counter(row.sequence_id % 10 for row in assignments)
    assert len(assignments) == 1000 and max(batch_sizes.values()) < 150
    assert max(_loads(assignments)) <= CAPACITY
    assert {(row.draw, row.piece) for row in assignments} == {(7, 8)}


def test_empty_input_returns_no_sequences(cut):
    assert assign_pieces_to_sequences(cut([]), CAPACITY).isEmpty()
    assert pack_sequences(cut([]), CAPACITY, pad_id=0).isEmpty()


def test_query_packs_all_documents_with_little_padding(spark, medium_dir):
    assignments = packed_pieces(spark, medium_dir).collect()
    pieces = _split_into_chunks(stored(medium_dir, "documents", "doc_id", "text"), 2048)
    expected = [
        (doc_id, pos, len(ids) // 4, zlib.crc32(ids), n)
        for doc_id, pos, ids, n in pieces
    ]
    assert_same_rows([row[:5] for row in assignments], expected)
    token_counts = _loads(assignments)
    assert max(token_counts) <= 2048 and sum(token_counts) > 0.98 * 2048 * len(
        token_counts
    )
