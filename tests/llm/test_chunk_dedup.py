import numpy as np
import pyarrow as pa

from staycast.llm import chunk_dedup
from staycast.llm.chunk_dedup import Chunks, gear_hashes, deduplicate_passages
from staycast.llm.queries import repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_text, stored

PASSAGE = generate_text(-1, 60)


def _chunk_digests(*texts: str) -> list[int]:
    return Chunks.of(pa.array(texts), radius=16).digests.tolist()


def _run_chunk_dedup(spark, texts) -> dict:
    documents_df = create_documents_df(
        spark, enumerate(texts), "digest", "spans", "owner", "removed_bytes"
    )
    return {row.doc_id: row for row in deduplicate_passages(documents_df).collect()}


def test_gear_hashes_match_sequential_rolling_hash():
    data = PASSAGE.encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(chunk_dedup._GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    before = _chunk_digests(text)
    after = _chunk_digests(f"!{text[:5000]} inserted {text[5000:]}")
    assert len(before) > 300 and len(set(before) - set(after)) <= 5


def test_chunks_do_not_depend_on_neighbouring_texts_or_lines():
    texts = [generate_text(n, n) for n in range(40)]
    per_text_digests = [digest for text in texts for digest in _chunk_digests(text)]
    assert (
        _chunk_digests(*texts) == per_text_digests == _chunk_digests("\n".join(texts))
    )


def test_removes_duplicate_lines_and_keeps_first_occurrence(spark):
    unique_parts = [
        (generate_text(2 * n + 10, 30), generate_text(2 * n + 11, 30))
        for n in range(30)
    ]
    deduped = _run_chunk_dedup(
        spark, [f"{head}\n{PASSAGE}\n{tail}" for head, tail in unique_parts]
    )
    assert PASSAGE in deduped[0].text and deduped[0].digest == "extra"
    assert [deduped[n].text for n in range(1, 30)] == [
        "\n".join(pair) for pair in unique_parts[1:]
    ]


def test_keeps_short_duplicate_lines(spark):
    boilerplate = "All rights reserved by the authors of this page.\nSign up for our weekly letter "
    texts = [
        f"{boilerplate}to hear about new articles first.\n{generate_text(n, 40)}"
        for n in range(9)
    ]
    assert [
        row.text for _, row in sorted(_run_chunk_dedup(spark, texts).items())
    ] == texts


def test_removes_duplicates_within_a_document(spark):
    assert (
        _run_chunk_dedup(spark, [f"{PASSAGE}\n{PASSAGE}\nend"])[0].text
        == f"{PASSAGE}\nend"
    )
    assert 0 < len(_run_chunk_dedup(spark, ["of " * 500])[0].text) < 80


def test_handles_duplicated_edge_case_texts(spark):
    deduped = _run_chunk_dedup(spark, ODD_TEXTS * 2)
    for doc_id, text in enumerate(ODD_TEXTS):
        first = deduped[doc_id].text
        duplicate = deduped[doc_id + len(ODD_TEXTS)].text
        if len(text or "") < 100:
            assert first == duplicate == text
        else:
            assert first and text.startswith(first[:10]) and duplicate == ""


def test_rows_with_null_or_equal_ids_are_not_deduplicated_against_each_other(spark):
    rows = [(None, PASSAGE), (None, PASSAGE), (1, PASSAGE), (1, PASSAGE)]
    deduped_df = deduplicate_passages(create_documents_df(spark, [*rows, (2, PASSAGE)]))
    assert_same_rows(deduped_df.select("doc_id", "text"), [*rows, (2, "")])
    assert deduplicate_passages(create_documents_df(spark, [])).isEmpty()


def test_query_removes_only_previously_seen_chunks(spark, medium_dir):
    deduped = {
        row.doc_id: row for row in repeated_passages(spark, medium_dir).collect()
    }
    seen_lines, seen_chunks = set(), set()
    for doc_id, text in sorted(stored(medium_dir, "documents", "doc_id", "text")):
        data, row = text.encode(), deduped[doc_id]
        is_removed = np.zeros(len(data) + 1, bool)
        for start, stop in row.spans:
            is_removed[start:stop] = True
        assert (
            np.frombuffer(data, np.uint8)[~is_removed[:-1]].tobytes().decode()
            == row.text
        )
        boundaries = Chunks.of(pa.array([text]), radius=16).cuts.tolist()
        for start, stop in zip(boundaries, boundaries[1:]):
            chunk = (data + b"\n")[start:stop]
            assert chunk in seen_chunks or not is_removed[start:stop].any()
            seen_chunks.add(chunk)
        assert (
            not {line for line in row.text.split("\n") if len(line) >= 160} & seen_lines
        )
        seen_lines.update(text.split("\n"))
    assert 0 < sum(row.has_repeats for row in deduped.values()) < len(deduped) / 2
