"""Check shared-prefix encoding and round-trip decoding against SentencePiece for BPE and unigram models."""

import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rulewatch.llm import jobs
from rulewatch.llm.sentence_pieces import (
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from rulewatch.llm.tokenization import get_vocabulary_path
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_mixed_texts


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(*extra_pieces: tuple[str, float, int]) -> bytes:
    """Return a small serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(3)
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "abc",
        "▁ab",
        "ca",
        "cab",
        "bb",
        "▁▁",
    ]
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(text, -rng.randint(64, 512) / 64, NORMAL) for text in texts] + list(
        extra_pieces
    )
    entries = (
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    return b"".join(
        encode_protobuf_field(1, entry) for entry in entries
    ) + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))


@cache
def both(kind: str) -> tuple[SentencePieceModel, SentencePieceProcessor]:
    model_proto = (
        make_unigram_model()
        if kind == "unigram"
        else Path(get_vocabulary_path(jobs.PIECE_MODEL)).read_bytes()
    )
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text("aabbcc  ") | st.text("aabcthesi   \n▁1é🜁") | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(kind, texts):
    model, reference = both(kind)
    ids, offsets = model.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference.encode(text) for text in texts
    ]
    assert model.decode(ids, offsets).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1, max_size=8)
)
@example(ids=[197, 1, 131])
def test_decode_matches_reference_for_arbitrary_ids(ids):
    model, reference = both("bpe")
    assert model.decode(np.array(ids), np.array([0, len(ids)])).to_pylist() == [
        reference.decode(ids)
    ]


def test_common_prefix_is_scored_once(monkeypatch):
    model = SentencePieceModel(make_unigram_model())
    scored_chars = []
    original_extend = model._extend_by_scores
    monkeypatch.setattr(
        model,
        "_extend_by_scores",
        lambda path, character: scored_chars.append(character)
        or original_extend(path, character),
    )
    model.encode_words(pa.array(["▁abca", "▁b", "▁ab", "▁abcb"]))
    assert "".join(scored_chars) == "▁abcabb"


def test_rejects_models_with_user_defined_or_cross_word_pieces():
    for piece in (("<sep>", 0, USER_DEFINED), ("a▁b", -1, NORMAL)):
        with pytest.raises(ValueError, match="only unigram and BPE"):
            SentencePieceModel(make_unigram_model(piece))


def test_documents_round_trip(spark):
    path = get_vocabulary_path(jobs.PIECE_MODEL)
    reference = both("bpe")[1]
    rows = [*enumerate(make_mixed_texts()), (4, "one"), (None, "a▁mark")]
    encoded_df = encode_pieces(documents(spark, rows), path)
    assert_rows(
        encoded_df,
        [
            (doc_id, reference.encode(text or ""), doc_id is not None)
            for doc_id, text in rows
        ],
    )
    assert_rows(
        decode_pieces(encoded_df, path),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_empty_input_and_null_token_ids(spark):
    path = get_vocabulary_path(jobs.PIECE_MODEL)
    assert_rows(encode_pieces(documents(spark, []), path), [])
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [1, None, 272, 2])], "doc_id long, ids array<int>"
    ).coalesce(1)
    assert_rows(decode_pieces(encoded_df, path), [(1, ""), (2, "the")])
