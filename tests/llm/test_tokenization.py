"""Check token IDs and counts against the Hugging Face tokenizer applied to unsplit texts."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rulewatch.llm import jobs, tokenization
from rulewatch.llm.batches import slice_text_batches
from rulewatch.llm.token_counts import count_tokens
from rulewatch.llm.tokenization import LibraryEncoder, get_vocabulary_path
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_mixed_texts

VOCABULARIES = [jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY]
FRAGMENTS = [
    *"aZsté×İΣЖ19.,'<|>=_ \n\t\r\u00a0\u0085\u2003\u0301\u0338\x1c日🙂",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@cache
def both(name: str) -> tuple[LibraryEncoder, Tokenizer]:
    tokenizer_json = Path(get_vocabulary_path(name)).read_text("utf-8")
    return LibraryEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(
    encoder: LibraryEncoder, reference: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_ids_match_reference_for_edge_cases_and_long_texts(name):
    assert_same_ids(*both(name), [text or "" for text in make_mixed_texts()])


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_ids_match_reference_for_arbitrary_text(name, texts):
    assert_same_ids(*both(name), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splits_text_into_pre_tokens_for_known_vocabularies(name):
    pre_tokens = both(name)[0].split(pa.array(["to be, to be.\nOr 42"]))
    assert pre_tokens.distinct.take(pre_tokens.codes).to_pylist() == [
        "to",
        " be",
        ",",
        " to",
        " be",
        ".",
        "\n",
        "Or",
        " 42",
    ]


def test_unknown_pre_tokenizer_falls_back_to_library():
    config = json.loads(
        Path(get_vocabulary_path(jobs.BYTE_VOCABULARY)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    assert_same_ids(
        LibraryEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["to be, or not.\nTo be", ""],
    )


def test_full_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "MEMORY_BYTES", 10)
    for texts in (["one two three"], ["three four", "one"]):
        assert_same_ids(*both(jobs.BYTE_VOCABULARY), texts)


def test_batch_slicing_does_not_split_rows():
    batch = pa.record_batch({"text": ["aaaa", "", "bb", "c" * 20, "d"]})
    assert [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch, batch[:0]], 5)
    ] == [["aaaa", "", "bb"], ["c" * 20], ["d"]]


@pytest.mark.parametrize("n_common", [0, 50, 1_000_000])
def test_counts_are_independent_of_broadcast_size(spark, n_common):
    rows = list(enumerate([*make_mixed_texts(), "0 1 2"]))
    reference = both(jobs.BYTE_VOCABULARY)[1]
    counts_df = count_tokens(
        documents(spark, rows + rows[5:15]),
        get_vocabulary_path(jobs.BYTE_VOCABULARY),
        n_common,
    )
    expected_counts = [
        (len((text or "").encode()), len(reference.encode(text or "").ids))
        for _, text in rows
    ]
    assert_rows(
        counts_df, [(doc_id, *counts) for doc_id, counts in enumerate(expected_counts)]
    )


def test_counts_with_empty_input_and_duplicate_doc_ids(spark):
    path = get_vocabulary_path(jobs.BYTE_VOCABULARY)
    assert_rows(count_tokens(documents(spark, []), path), [])
    assert_rows(
        count_tokens(documents(spark, [(None, "a b"), (1, "a"), (1, "a b c")]), path),
        [(None, 3, 2), (1, 5, 3)],
    )
