import random

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm import tokenization
from staycast.llm.tokenization import Encoder
from tests.llm.corpus import (
    ODD_TEXTS,
    reference_token_ids,
    generate_text,
    tokenizer_path,
)

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    "\u200b",
]


def _encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    return [
        doc_tokens.tolist()
        for _, ids, counts in encoder.encode(pa.array(texts, pa.string()))
        for doc_tokens in np.split(ids, counts.cumsum()[:-1])
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        *WHITESPACE_CHARS,
        *" " * 12,
        *"\n" * 6,
        *"a Word é ß 🌲 7 's 'll ' ! _".split() * 3,
    ]
    texts = ODD_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)
    ]
    expected = [reference_token_ids(text, 2, name) for text in texts]
    assert _encode_texts(Encoder(tokenizer_path(name), end_id=2), texts) == expected


def test_cache_is_bounded_and_does_not_affect_output(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 6000)
    monkeypatch.setattr(tokenization, "_RUN_BYTES", 1000)
    encoder = Encoder(tokenizer_path(), end_id=1)
    texts = [generate_text(n % 9, 100) for n in range(30)]
    assert _encode_texts(encoder, texts) == [
        reference_token_ids(text, 1) for text in texts
    ]
    assert len(encoder._remembered) <= 300


def test_batch_of_empty_texts_returns_only_eos_tokens():
    assert _encode_texts(Encoder(tokenizer_path(), end_id=7), [None, ""]) == [[7], [7]]
