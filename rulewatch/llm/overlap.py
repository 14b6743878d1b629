"""Verify candidate pairs on their full shingle sets without shuffling two sets per pair.

Each document is assigned to one bounded-size *block* along with its likely duplicates. To verify a
candidate, a document *probes* the candidate's block and is compared with all of its members. Its
shingle set is therefore shuffled once per block rather than once per pair.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.batches import sizes_to_offsets, slice_text_batches
from rulewatch.llm.joins import skew_aware_join, broadcast_if_small
from rulewatch.llm.shingles import build_shingle_sets
from rulewatch.sources.scratch import materialize

BLOCK_SHINGLES = 100_000


def assign_blocks(documents: DataFrame, seed_pairs: DataFrame) -> DataFrame:
    """Add each document's ``block`` and ``crowd``, the total shingle count of documents sharing its seed ``head``."""
    heads = broadcast_if_small(
        seed_pairs.groupBy("doc_id").agg(F.min("head").alias("head"))
    )
    with_heads = documents.join(heads, "doc_id", "left").withColumn(
        "head", F.coalesce("head", "doc_id")
    )
    group_sizes = materialize(
        with_heads.groupBy("head").agg(F.sum("n_shingles").alias("crowd"))
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("crowd") / BLOCK_SHINGLES))
    return (
        skew_aware_join(with_heads, group_sizes, "head", "crowd")
        .withColumn("block", F.xxhash64("head", salt))
        .drop("head")
    )


def verify_candidate_pairs(
    texts: DataFrame,
    doc_blocks: DataFrame,
    probes: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting each probe (``doc_id``, ``block``) to all similar block members.

    Edges implied by those already found in the block are omitted, which keeps the edge count linear.
    """
    probes = materialize(probes.distinct())
    members = doc_blocks.select("doc_id", "block").join(
        probes.select("block").distinct(), "block"
    )
    assignments = broadcast_if_small(
        members.withColumn("visits", F.lit(False)).unionByName(
            probes.withColumn("visits", F.lit(True))
        )
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 << 20):
            shingle_sets = [
                shingles.tobytes()
                for shingles in build_shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_sets}
            ).filter(list(map(bool, shingle_sets)))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        edges = []
        for (_, is_probe), group_rows in groupby(rows, itemgetter(0, 1)):
            shingle_sets = (
                (doc_id, np.frombuffer(shingles, np.uint64))
                for _, _, doc_id, shingles in group_rows
            )
            if not is_probe:
                block_index = _BlockIndex(shingle_sets, percent)
                continue
            for doc_id, shingles in shingle_sets:
                edges += [
                    (doc_id, member_id) for member_id in block_index.admit(shingles)
                ]
                if len(edges) >= 10_000:
                    yield _links_to_batch(edges)
                    edges = []
        yield _links_to_batch(edges)

    candidate_texts = texts.join(assignments, "doc_id", "left_semi")
    partitioned = (
        candidate_texts.mapInArrow(shingle_batches, "doc_id long, shingles binary")
        .join(assignments, "doc_id")
        .repartition("block")
    )
    ordered = partitioned.sortWithinPartitions("block", "visits").select(
        "block", "visits", "doc_id", "shingles"
    )
    return ordered.mapInArrow(verify_batches, "src long, dst long")


def _links_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
    )


class _BlockIndex:
    """Dictionary-encoded shingle sets of a block's members, with the connected components found so far."""

    def __init__(self, members: Iterable[tuple[int, np.ndarray]], percent: int) -> None:
        doc_ids, shingle_sets = zip(*members)
        self._leaders = np.array(doc_ids)
        self._percent = percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._vocabulary, self._codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

    def admit(self, shingles: np.ndarray) -> list[int]:
        """Return one id from each component with a member similar to ``shingles``, and merge those components."""
        positions = np.searchsorted(self._vocabulary, shingles).clip(
            max=len(self._vocabulary) - 1
        )
        is_present = np.zeros(len(self._vocabulary), bool)
        is_present[positions[self._vocabulary[positions] == shingles]] = True
        n_shared = np.add.reduceat(
            is_present[self._codes], self._starts, dtype=np.int64
        )
        component_ids = np.unique(
            self._leaders[
                100 * n_shared
                >= self._percent * (self._sizes + len(shingles) - n_shared)
            ]
        )
        if len(component_ids) > 1:
            self._leaders[np.isin(self._leaders, component_ids)] = component_ids[0]
        return component_ids.tolist()
