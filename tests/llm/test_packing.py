"""Check that packing places every token exactly once, in balanced bins that never exceed capacity."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulewatch.llm import jobs
from rulewatch.llm.packing import (
    assemble_sequences,
    balance_bins,
    chunk_documents,
    assign_bins,
    pack_documents,
    pack_pieces,
)
from rulewatch.llm.tokenization import get_vocabulary_path
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_mixed_texts


def test_balance_bins_on_worked_example():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance_bins(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(balance_bins(lengths, 3), lengths)) == [8, 11, 11]


def test_bin_count_increases_until_all_pieces_fit():
    lengths = np.array([8, 7, 6, 5, 4])
    assert [
        len(set(assign_bins(lengths, capacity))) for capacity in (30, 16, 15, 10, 8)
    ] == [1, 2, 3, 4, 5]
    assert len(set(assign_bins(np.full(300, 14), 40))) == 150
    with pytest.raises(ValueError, match="cannot fit"):
        assign_bins(lengths, 7)


@settings(deadline=None)
@given(lengths=st.lists(st.integers(1, 64), min_size=1, max_size=80))
def test_bins_are_non_empty_and_within_capacity(lengths):
    loads = np.bincount(assign_bins(np.array(lengths), 64), lengths)
    assert 0 < loads.min() and loads.max() <= 64


def test_sequences_contain_every_token_exactly_once(spark):
    path = get_vocabulary_path(jobs.WORD_VOCABULARY)
    capacity = 500
    rows = list(enumerate(make_mixed_texts()))
    tokenizer = Tokenizer.from_file(path)
    packed_df = pack_pieces(
        chunk_documents(documents(spark, rows), path, capacity, 2), capacity, 3
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, capacity, 7).collect()
    }

    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    for sequence_id, size in sequence_lengths.items():
        assert sequences[sequence_id][size:].tolist() == (
            [] if size.bit_count() == 1 else [7] * (capacity - size)
        )


def test_empty_input_duplicates_and_nulls(spark):
    path = get_vocabulary_path(jobs.WORD_VOCABULARY)
    assert_rows(pack_documents(documents(spark, []), path, 8, 2), [])
    packed_df = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), path, 8, 2
    )
    assert_rows(
        packed_df.select("doc_id", "length", "sequence_id", "offset"),
        [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)],
    )


def test_packing_efficiency_on_sample_data(spark, larger_sample_data):
    pieces_df = jobs.packed_pieces(spark, larger_sample_data)
    n_tokens, n_sequences = pieces_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert n_tokens > 0.985 * n_sequences * jobs.SEQUENCE_LENGTH
