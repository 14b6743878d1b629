"""Near-duplicate document detection using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by every coordinate-value pair, or *entry*, of its signature. Two
   documents are candidates if they collide in at least a calibrated number of posting lists.
3. *Prefix filtering.* A candidate pair must share one of both documents' shortest posting lists, so
   only those are merged. Collisions in the longer lists are counted directly from the signatures.
4. *Seed clustering.* Documents are first compared with the heads of their posting lists. This takes
   linear time and connects most of each duplicate cluster. Connected pairs are then skipped.
5. Candidates are verified on their full shingle sets (see ``overlap``), and the connected components
   of the resulting edges form the final clusters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    to_list_array,
    offsets_to_segment_ids,
    slice_text_batches,
)
from rulewatch.llm.joins import skew_aware_join
from rulewatch.llm.linking import (
    replicate_to_tiles,
    min_collision_count,
    assign_component_ids,
)
from rulewatch.llm.overlap import assign_blocks, verify_candidate_pairs
from rulewatch.llm.shingles import build_shingle_sets, compute_minhash_signatures
from rulewatch.operators.joins import lookup_join
from rulewatch.sources.scratch import materialize

# Approximate documents per chunk. Long posting lists are processed in tiles of two chunks.
CHUNK_DOCUMENTS = 500
# Maximum number of posting list heads a document is compared with during seed clustering.
SEED_HEADS = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching documents whose ``width``-word shingles have Jaccard similarity of at least ``percent``.

    ``miss`` bounds the false negative rate for pairs exactly at the threshold. More similar pairs are
    missed far less often.
    """

    width: int = 5
    percent: int = 80
    coordinates: int = 80
    miss: float = 1e-6

    @property
    def least_matches(self) -> int:
        return min_collision_count(self.coordinates, self.percent / 100, self.miss)


def find_near_duplicate_documents(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the cluster. Text that is null or has no words never matches.
    The result has one row per ``doc_id``: rows sharing an id are treated as one document with the
    matches of all its texts, and rows with a null id are dropped.
    """
    texts = select_id_and_text(documents).dropna(subset="doc_id")
    sketches = materialize(_compute_sketches(texts, config))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "entries", "digest")
    ]
    representatives = materialize(
        non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    exact_matches = lookup_join(
        *[df.select("fingerprint", "doc_id") for df in (non_empty, representatives)],
        "fingerprint",
    )

    prefixes = materialize(build_prefixes(representatives, config))
    seed_pairs = materialize(_find_seed_pairs(prefixes, config))
    doc_blocks = materialize(assign_blocks(prefixes, seed_pairs))
    seed_probes = seed_pairs.join(doc_blocks, "doc_id").select(
        F.col("head").alias("doc_id"), "block"
    )
    seed_edges = verify_candidate_pairs(
        texts, doc_blocks, seed_probes, config.width, config.percent
    )
    seed_clusters = materialize(assign_component_ids(seed_edges, "doc_id"))

    probes = generate_candidate_pairs(
        doc_blocks, seed_clusters, config, chunk_documents
    )
    edges = verify_candidate_pairs(
        texts, doc_blocks, probes, config.width, config.percent
    )
    clusters = assign_component_ids(
        edges.union(seed_clusters).union(exact_matches.drop("fingerprint")), "doc_id"
    )

    component_id = F.coalesce("component_id", "doc_id")
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return shingle_counts.join(clusters, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each shingle set's size, 128-bit ``fingerprint``, signature ``entries`` and ``digest`` (one byte per entry)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 << 20):
            shingle_sets = build_shingle_sets(batch["text"], config.width)
            entries = compute_minhash_signatures(
                shingle_sets, config.coordinates
            ).ravel()
            offsets = np.arange(len(shingle_sets) + 1) * config.coordinates
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "entries": to_list_array(entries, offsets),
                    "digest": to_binary_array(
                        (entries >> 8).astype(np.uint8), offsets
                    ).cast(pa.binary()),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, entries array<long>, digest binary",
    )


def build_prefixes(representatives: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build each document's ``prefix``: its shared entries, rarest first, excluding the last ``least_matches - 1``.

    Documents with an empty prefix are dropped. Entries are ordered globally, so the rarest entry
    shared by a candidate pair appears in both prefixes.
    """
    postings = representatives.select("doc_id", F.explode("entries").alias("entry"))
    posting_counts = materialize(
        postings.groupBy("entry")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    shared_entries = (
        skew_aware_join(postings, posting_counts, "entry", "length")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("length", "entry")).alias("shared"))
        .withColumn("n_prefix", F.size("shared") - (config.least_matches - 1))
        .filter(F.col("n_prefix") > 0)
    )
    prefix = F.slice(F.sort_array("shared")["entry"], F.lit(1), F.col("n_prefix"))
    return shared_entries.select("doc_id", prefix.alias("prefix")).join(
        representatives.drop("fingerprint", "entries"), "doc_id"
    )


def _find_seed_pairs(prefixes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Pair each ``doc_id`` with every ``head`` that is the smallest id in enough of its prefix posting lists."""
    postings = prefixes.select("doc_id", F.explode("prefix").alias("entry"))
    heads = postings.groupBy("entry").agg(F.min("doc_id").alias("head"))
    head_pairs = lookup_join(postings, heads, "entry").filter(
        F.col("doc_id") != F.col("head")
    )
    collisions = head_pairs.groupBy("doc_id", "head").count()
    max_prefix_length = config.coordinates - config.least_matches + 1
    return collisions.filter(F.col("count") * SEED_HEADS >= max_prefix_length).drop(
        "count"
    )


def generate_candidate_pairs(
    doc_blocks: DataFrame,
    seed_clusters: DataFrame,
    config: MinHashConfig,
    chunk_documents: int,
) -> DataFrame:
    """Return candidate pairs across seed clusters as one document's ``doc_id`` and the other's ``block``.

    Posting lists containing a single cluster are skipped. In a long list, the largest cluster gets
    dedicated chunks that are never compared with each other. Many candidates share a block, so the
    output does not need a row per pair.
    """
    cluster_id = F.coalesce("component_id", "doc_id").alias("family")
    postings = doc_blocks.join(seed_clusters, "doc_id", "left").select(
        F.explode("prefix").alias("entry"), "doc_id", cluster_id
    )
    multi_cluster_entries = materialize(
        postings.groupBy("entry", "family")
        .count()
        .groupBy("entry")
        .agg(
            F.sum("count").alias("length"),
            F.max("count").alias("n_main"),
            F.max_by("family", "count").alias("main"),
        )
        .filter(F.col("length") > F.col("n_main"))
    )
    candidate_postings = skew_aware_join(
        postings, multi_cluster_entries, "entry", "length"
    ).join(doc_blocks, "doc_id")

    n_resolved = F.when(F.col("length") > chunk_documents, F.col("n_main")).otherwise(0)
    n_active_chunks, n_resolved_chunks = (
        F.ceil(n / chunk_documents) for n in (F.col("length") - n_resolved, n_resolved)
    )
    is_resolved = (n_resolved > 0) & (F.col("family") == F.col("main"))
    chunk = F.when(
        is_resolved, n_active_chunks + F.pmod(F.xxhash64("doc_id"), n_resolved_chunks)
    )
    chunk = chunk.otherwise(F.pmod(F.xxhash64("doc_id"), n_active_chunks))
    tiles = (
        replicate_to_tiles(
            candidate_postings,
            "entry",
            chunk,
            n_active_chunks + n_resolved_chunks,
            n_active_chunks,
        )
        .withColumn(
            "rarer",
            F.slice(
                "prefix",
                F.lit(1),
                (F.array_position("prefix", F.col("entry")) - 1).cast("int"),
            ),
        )
        .select(
            "tile",
            "side",
            "family",
            "doc_id",
            "n_shingles",
            "digest",
            "rarer",
            "crowd",
            "block",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "crowd", "block")
    )
    min_matches = config.least_matches

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _count_collisions(batch, min_matches, config.percent)

    return tiles.mapInArrow(find_candidates, "doc_id long, block long")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches. The input must be sorted by tile."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _count_collisions(
    batch: pa.RecordBatch, min_matches: int, percent: int
) -> pa.RecordBatch:
    """Find candidates in all tiles at once by comparing each row with the rows 1, 2, ... positions after it.

    Counting equal digest bytes never undercounts collisions. Each pair is emitted only for its
    shortest shared posting list. The earlier row belongs to the smaller seed group (by ``crowd``), so
    an isolated document is shuffled to a large cluster's block rather than the reverse.
    """
    tile, side, cluster_id, n_shingles = (
        batch[name].to_numpy() for name in ("tile", "side", "family", "n_shingles")
    )
    block_ids, block_codes = np.unique(batch["block"].to_numpy(), return_inverse=True)
    digests = flatten_bytes(batch["digest"])[0].reshape(len(batch), -1)
    rarer_entries = np.zeros(digests.shape, np.int64)
    flat_entries = batch["rarer"].flatten().to_numpy()
    rarer_entries[
        offsets_to_segment_ids(batch["rarer"].offsets.to_numpy()), flat_entries & 0xFF
    ] = flat_entries
    tile_ends = np.searchsorted(tile, tile, side="right")
    active = np.arange(len(batch))
    last_matched_block = np.full(len(batch), -1)
    encoded_pairs = [np.empty(0, np.int64)]
    distance = 1
    while len(active := active[active + distance < tile_ends[active]]):
        other = active + distance
        is_eligible = (cluster_id[active] != cluster_id[other]) & (
            side[active] * side[other] <= 0
        )
        is_eligible &= last_matched_block[active] != block_codes[other]
        is_eligible &= 100 * np.minimum(
            n_shingles[active], n_shingles[other]
        ) >= percent * np.maximum(n_shingles[active], n_shingles[other])
        eligible = active[is_eligible]
        matched = eligible[
            np.count_nonzero(digests[eligible] == digests[eligible + distance], axis=1)
            >= min_matches
        ]
        matched = matched[
            ~(
                (rarer_entries[matched] == rarer_entries[matched + distance])
                & (rarer_entries[matched] != 0)
            ).any(axis=1)
        ]
        last_matched_block[matched] = block_codes[matched + distance]
        encoded_pairs.append(matched * len(block_ids) + last_matched_block[matched])
        distance += 1
    probe_rows, target_block_codes = np.divmod(
        np.unique(np.concatenate(encoded_pairs)), len(block_ids)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(probe_rows),
            "block": block_ids[target_block_codes],
        }
    )
