"""Count tokens per document without materializing each document's token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.batches import (
    ID_TYPE,
    select_id_and_text,
    to_list_array,
    offsets_to_segment_ids,
    slice_text_batches,
)
from rulewatch.llm.tokenization import broadcast_encoder
from rulewatch.sources.scratch import materialize

# Limits for the broadcast lookup table: number of pre-tokens and bytes per pre-token.
MAX_COMMON_PRE_TOKENS = 500_000
MAX_COMMON_PRE_TOKEN_BYTES = 48


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, using the ``tokenizers`` vocabulary at ``tokenizer_path``.

    Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to the
    per-document pre-token frequencies, and the products are summed. Up to ``max_common`` of the most
    frequent pre-tokens, which cover the hot keys, use a map-side join; only the rest need a shuffle join.

    Null and empty texts have 0 tokens. The result has one row per ``doc_id``, including null: duplicate
    rows are counted once, and if different texts share an id, the longest is used.
    """
    texts = select_id_and_text(documents)
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    vocabulary = materialize(count_pieces(texts, encoder))
    common_pre_tokens = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_pre_tokens(vocabulary, max_common)
    )

    exploded = _count_pre_tokens_per_row(texts, encoder, common_pre_tokens).select(
        "*", F.posexplode_outer("rare").alias("position", "entry")
    )
    frequencies = exploded.select(
        "doc_id",
        "n_bytes",
        "origin",
        # Keep n_common only on each document's first row so it is summed once. Documents without rare
        # pre-tokens have a null frequency and get a unique join key to avoid skew on the null key.
        F.when(F.coalesce("position", F.lit(0)) == 0, F.col("n_common")).alias(
            "n_common"
        ),
        F.coalesce("entry.pre_token", F.col("origin").cast("string")).alias(
            "pre_token"
        ),
        "entry.frequency",
    )
    n_rare = F.coalesce(F.sum(F.col("frequency") * F.col("n_pieces")), F.lit(0))
    totals = (
        frequencies.join(
            vocabulary.select("pre_token", "n_pieces"), "pre_token", "left"
        )
        .groupBy("doc_id", "n_bytes", "origin")
        .agg((F.sum("n_common") + n_rare).alias("n_tokens"))
    )
    return (
        totals.groupBy("doc_id")
        .agg(F.max(F.struct("n_bytes", "n_tokens")).alias("size"))
        .select("doc_id", "size.*")
    )


def count_pieces(texts: DataFrame, encoder: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` in the texts with its ``occurrences`` and ``n_pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = encoder.value.split(batch["text"])
            yield pa.record_batch(
                {"pre_token": words.distinct, "occurrences": np.bincount(words.codes)}
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_lengths = pc.binary_length(
                encoder.value.encode_words(batch["pre_token"])
            )
            yield batch.append_column(
                "n_pieces", pc.divide(byte_lengths, ID_TYPE.itemsize)
            )

    partial_counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token string, occurrences long"
    )
    totals = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return totals.mapInArrow(
        add_piece_counts, "pre_token string, occurrences long, n_pieces long"
    )


def _collect_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short, repeated pre-tokens, selected using a log2 frequency histogram of at most 63 rows."""
    candidates = vocabulary.filter(
        (F.octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES)
        & (F.col("occurrences") > 1)
    )
    frequency_bucket = F.floor(F.log2("occurrences")).alias("level")
    histogram = sorted(
        candidates.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    selected_buckets = [
        row.level for row, count in zip(histogram, cumulative_counts) if count <= limit
    ]
    return (
        candidates.filter(frequency_bucket.isin(selected_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens_per_row(
    texts: DataFrame, encoder: Broadcast, common_pre_tokens: Broadcast
) -> DataFrame:
    """Return each row's token count from common pre-tokens (``n_common``) and its ``rare`` pre-token frequencies."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = encoder.value.split(batch["text"])
            lookup_indices = pc.index_in(
                words.distinct, common_pre_tokens.value["pre_token"]
            )
            piece_counts = (
                common_pre_tokens.value["n_pieces"]
                .take(lookup_indices)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            row_indices = offsets_to_segment_ids(words.offsets)
            is_rare = piece_counts < 0
            row_word_keys, frequency = np.unique(
                row_indices[is_rare] << 32 | words.codes[is_rare], return_counts=True
            )
            rare_counts = pa.record_batch(
                {
                    "pre_token": words.distinct.take(row_word_keys & 0xFFFFFFFF),
                    "frequency": frequency,
                }
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_common": np.bincount(
                        row_indices, piece_counts.clip(0), len(batch)
                    ).astype(np.int64),
                    "rare": to_list_array(
                        rare_counts.to_struct_array(),
                        np.searchsorted(row_word_keys >> 32, np.arange(len(batch) + 1)),
                    ),
                }
            )

    schema = "doc_id long, n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: long>>"
    return texts.mapInArrow(count_pre_tokens, schema).withColumn(
        "origin", F.monotonically_increasing_id()
    )
