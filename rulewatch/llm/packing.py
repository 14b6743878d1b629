"""Pack documents into training sequences using the Karmarkar-Karp differencing method."""

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rulewatch.llm.batches import (
    ID_TYPE,
    to_binary_array,
    select_id_and_text,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_text_batches,
)
from rulewatch.llm.tokenization import broadcast_encoder

# Approximate chunks per shard. Larger shards would save little, as each wastes only about half a sequence.
SHARD_PIECES = 2_000


def chunk_documents(
    documents: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns one row per chunk with ``doc_id``, its ``start`` and ``length`` in tokens, ``doc_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token.
    Each input row is treated as a separate document, even if it is a duplicate or has a null id.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, offsets = encoder.value.encode(batch["text"], eos_id)
            doc_lengths = np.diff(offsets)
            chunk_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_segment_ids(chunk_offsets)
            starts = (
                np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            ) * capacity
            boundaries = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(boundaries),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, boundaries).cast(pa.binary()),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def estimate_shard_count(
    documents: DataFrame, capacity: int, chunks_per_shard: int = SHARD_PIECES
) -> int:
    """Estimate the shard count assuming the worst case of one token per byte, to avoid tokenizing twice."""
    max_chunks = (
        select_id_and_text(documents)
        .agg(F.sum(F.floor(F.octet_length("text") / capacity) + 1))
        .first()[0]
    )
    return ceil((max_chunks or 1) / chunks_per_shard)


def pack_pieces(chunks: DataFrame, capacity: int, n_shards: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Chunks are hash-partitioned into shards, so each shard has a similar length distribution regardless
    of source, and shards are packed independently. Other columns pass through. Sequence ids are not
    consecutive. Ties are broken by ``doc_id`` and ``start``, so packing is deterministic across retries.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = StructType(
        [
            *chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        lengths = shard["length"].to_numpy()
        bin_ids = assign_bins(lengths, capacity)
        order = np.argsort(bin_ids, kind="stable")
        offsets = np.empty(len(lengths), np.int64)
        prefix_sums = sizes_to_offsets(lengths[order])
        offsets[order] = (
            prefix_sums[:-1]
            - prefix_sums[np.searchsorted(bin_ids[order], bin_ids[order])]
        )
        sequence_ids = shard["sequence_id"].to_numpy() << 32 | bin_ids
        return pa.table([*shard.columns[:-1], sequence_ids, offsets], schema.names)

    shard_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards))
    return (
        chunks.withColumn("sequence_id", shard_id)
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign the chunks to sequences with ``pack_pieces``."""
    chunks = chunk_documents(documents, tokenizer, capacity, eos_id)
    return pack_pieces(chunks, capacity, estimate_shard_count(documents, capacity))


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, chunk start ``offsets`` and concatenated ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    target_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        token_ids, target_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack chunks into bins of size ``capacity`` and return each chunk's zero-based bin index.

    Chunks are balanced across the fewest bins that could hold them. Bins within capacity are final.
    Chunks in overflowing bins are rebalanced, and the overflow guarantees that they get more bins.
    """
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens cannot fit into {capacity}"
        )
    bin_ids = np.arange(len(lengths))
    pending = np.flatnonzero(lengths < capacity)
    while len(pending):
        sizes = lengths[pending]
        assignments = balance_bins(
            sizes,
            max(1, ceil(sizes.sum() / capacity), int((2 * sizes > capacity).sum())),
        )
        bin_ids[pending] = bin_ids.max() + 1 + assignments
        pending = pending[np.bincount(assignments, sizes)[assignments] > capacity]
    return np.unique(bin_ids, return_inverse=True)[1]


def balance_bins(lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Distribute chunks across ``n_bins`` bins of nearly equal load and return each chunk's bin index.

    Each chunk starts as its own partition. The two partitions with the largest load spread are merged,
    pairing the fullest bin of one with the emptiest of the other, until one remains. A partition stores
    only its non-empty bins, fullest first, each as its load and a root chunk that represents the bin.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, index, np.array([length]), np.array([index]))
        for index, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, loads, roots = heapq.heappop(heap)
        _, _, other_loads, other_roots = heap[0]
        if (n_merged := len(loads) + len(other_loads) - n_bins) > 0:
            loads[-n_merged:] += other_loads[: -n_merged - 1 : -1]
            parents[other_roots[: -n_merged - 1 : -1]] = roots[-n_merged:]
            other_loads = other_loads[:-n_merged]
            other_roots = other_roots[:-n_merged]
        loads = np.concatenate([loads, other_loads])
        roots = np.concatenate([roots, other_roots])
        order = (-loads).argsort(kind="stable")
        loads, roots = loads[order], roots[order]
        spread = loads[0] - (loads[-1] if len(loads) == n_bins else 0)
        heapq.heapreplace(heap, (-int(spread), tiebreaker, loads, roots))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]
