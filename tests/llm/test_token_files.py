import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest

from staycast.llm.addressable_codes import AddressableCodes
from staycast.llm.queries import addressable_tokens
from staycast.llm.token_files import TokenFiles
from staycast.llm.tokenization import Encoder
from tests.comparison import assert_same_rows, to_comparable_tuples
from tests.conditions import override_conf
from tests.llm.corpus import (
    ODD_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    stored,
    table,
    tokenizer_path,
)

ROWS = list(
    enumerate(
        [*ODD_TEXTS, *(generate_text(n, 150) for n in range(60)), "same", "same"], -5
    )
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_path(), end_id=2)


@pytest.fixture
def files(spark, folder, encoder):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reversed_df = create_documents_df(spark, ROWS[::-1], "start", "part", "file")
        return TokenFiles(folder).write(reversed_df, encoder, segment_tokens=1000)


def _expected_documents(rows):
    doc_ids, texts = zip(*sorted(rows))
    token_ids = [np.array(reference_token_ids(text, 2), "<u4") for text in texts]
    offsets = accumulate(map(len, token_ids), initial=0)
    return list(
        zip(doc_ids, offsets, map(len, token_ids), map(np.ndarray.tobytes, token_ids))
    )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 257, 300_001])
@pytest.mark.parametrize("n_symbols", [1, 17, 256, 100_000])
def test_codes_round_trip_and_support_random_access(length, n_symbols):
    rng = np.random.default_rng(length)
    ids = rng.integers(0, n_symbols, length).astype("<u4") * 3
    codes = AddressableCodes.encode(ids)
    positions = rng.permutation(length)
    assert np.array_equal(codes.decode(), ids)
    assert np.array_equal(codes.at(positions), ids[positions])
    with pytest.raises(IndexError):
        codes.at([length])


def test_frequent_ids_are_encoded_compactly():
    ids = (50_000 - np.random.default_rng(0).zipf(1.3, 400_000) % 50_000).astype("<u4")
    levels = AddressableCodes.encode(ids).levels
    assert sum(array.nbytes for level in levels for array in level) * 8 / len(ids) < 9


def test_documents_round_trip_as_one_ordered_stream(files):
    assert files.manifest().count() > 8
    assert_same_rows(files.read(), _expected_documents(ROWS))


def test_tokens_are_fetched_by_position(spark, files):
    stream = [token for _, text in ROWS for token in reference_token_ids(text, 2)]
    in_bounds = [*range(0, len(stream), 7), len(stream) - 1]
    lookup_df = table(
        spark,
        [(pos,) for pos in [*in_bounds, 0, -1, len(stream), None]],
        "position long",
    )
    assert dict(to_comparable_tuples(files.tokens_at(lookup_df))) == {
        pos: stream[pos] for pos in in_bounds
    }


def test_orphan_files_from_failed_tasks_are_ignored(files, tmp_path):
    segment = next((tmp_path / "segments").glob("*.dac"))
    shutil.copy(segment, segment.with_name("left-behind.dac"))
    assert files.read().count() == len(ROWS)


def test_write_fails_if_corpus_exists(spark, files, encoder):
    with pytest.raises(FileExistsError):
        files.write(create_documents_df(spark, ROWS), encoder)


def test_drops_null_doc_ids_and_keeps_duplicates(spark, folder, encoder):
    docs_df = create_documents_df(spark, [(None, "lost"), (4, "twice"), (4, "twice")])
    assert_same_rows(
        TokenFiles(folder).write(docs_df, encoder).read(),
        _expected_documents([(4, "twice")] * 2),
    )


def test_empty_input_returns_no_rows(spark, folder, encoder):
    assert (
        TokenFiles(folder)
        .write(create_documents_df(spark, []), encoder)
        .read()
        .isEmpty()
    )


def test_query_reports_document_offsets_and_checksums(spark, small_dir):
    documents = _expected_documents(stored(small_dir, "documents", "doc_id", "text"))
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in documents]
    assert_same_rows(addressable_tokens(spark, small_dir), expected)
