"""Near-duplicate vector detection by collision counting in query-centred windows on sorted projections.

Collision counting follows query-aware LSH (Huang et al., 2015): unit vectors are sorted along many
random directions, and a pair collides in a direction if either lies in a window around the other.
Candidate pairs that reach a calibrated collision count are verified by cosine similarity.

A window covers a fixed fraction of all vectors, so this alone is quadratic. Vectors are therefore
first hashed into cells (LSH buckets) by the signs of further projections, in several independent
rounds called *sweeps*. Cell size stays constant as the data grows, and sweeps are added to maintain
recall. Each sweep shuffles every vector, so only a few run per pass, and their shuffle files are
cleaned up before the next pass starts.
"""

from dataclasses import dataclass
from functools import reduce
from math import acos, ceil, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.llm.batches import to_list_array
from rulewatch.llm.joins import skew_aware_join
from rulewatch.llm.linking import (
    replicate_to_tiles,
    min_collision_count,
    assign_component_ids,
)
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.kernels import smallest_connected
from rulewatch.session import session_options
from rulewatch.sources.scratch import materialize

# Window half-width, in standard deviations of the projected difference between two vectors at the threshold.
WINDOW_DEVIATIONS = 2.0
QUERIES_PER_STEP = 128
# Fractional bits used to quantize vectors and hyperplanes before computing projection signs.
VECTOR_BITS, PLANE_BITS = 20, 10
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Pairs at the cosine ``threshold`` are found with probability ``recall``, higher if closer.

    The average cell size is at most ``cell_vectors``. Cells over twice that size are split into tiles.
    Lowering ``sweeps_per_pass`` uses less disk but scans the vectors more often, with identical results.
    """

    threshold: float = 0.95
    recall: float = 0.999
    projections: int = 32
    cell_vectors: int = 2048
    seed: int = 0
    sweeps_per_pass: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def half_window(self) -> float:
        return WINDOW_DEVIATIONS * sqrt(2 - 2 * self.threshold)

    @property
    def least_count(self) -> int:
        """Minimum collision count. It uses 10% of the false-negative budget, and cell hashing uses the rest."""
        return min_collision_count(
            self.projections, erf(WINDOW_DEVIATIONS / sqrt(2)), (1 - self.recall) / 10
        )

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of sweeps and the number of sign bits per cell id."""
        n_bits = ceil(log2(max(2, n_vectors / self.cell_vectors)))
        same_cell_prob = (1 - acos(self.threshold) / pi) ** n_bits
        return ceil(log(0.9 * (1 - self.recall)) / log(1 - same_cell_prob)), n_bits


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Pairs with a double-precision cosine similarity below the threshold are never linked. Identical
    vectors are searched once and weighted by their count. Null, empty and zero vectors, and those with
    null or non-finite elements, have no links. Vectors of different dimensions are never linked.
    The result has one row per ``vec_id``: duplicate ids use one valid vector, and null ids are dropped.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    hashes = [F.xxhash64(F.lit(salt), vector).alias(salt) for salt in ("high", "low")]
    fingerprint = F.when(
        is_finite & F.exists(vector, lambda x: x != 0), F.struct(*hashes)
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), vector, fingerprint.alias("fingerprint")
    )
    vectors = vectors.dropna(subset="vec_id")

    fingerprints = materialize(
        vectors.groupBy("vec_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    exact_groups = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    distinct_vectors = (
        vectors.drop("vec_id")
        .dropna()
        .dropDuplicates(["fingerprint"])
        .join(exact_groups, "fingerprint")
    )
    matches = _run_sweeps(distinct_vectors, config, exact_groups.count())

    degrees = matches.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    components = assign_component_ids(
        matches.select(F.col("node").alias("src"), F.col("leader").alias("dst")), "node"
    )
    group_results = exact_groups.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    component = F.coalesce("component_id", "node", "vec_id")
    return lookup_join(fingerprints, group_results, "fingerprint", "left").select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0))
            + F.coalesce("neighbours", F.lit(0))
        ).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension into a float64 matrix, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_to_cells(
    matrix: np.ndarray, seed: int, n_sweeps: int, n_bits: int
) -> np.ndarray:
    """Compute each row's cell id, from its dimension and sign bits, for each of the first ``n_sweeps`` sweeps.

    The dot products are integer-valued and exact, so cell ids are deterministic across machines.
    A task can therefore recompute the ids from earlier sweeps, which avoids shuffling them with the vector.
    """
    n_vectors, dim = matrix.shape
    planes = np.random.default_rng([seed, dim]).standard_normal(
        (n_sweeps * n_bits, dim)
    )
    signs = (
        np.rint(np.ldexp(matrix, VECTOR_BITS)) @ np.rint(np.ldexp(planes, PLANE_BITS)).T
        > 0
    )
    return dim << n_bits | signs.reshape(n_vectors, n_sweeps, n_bits) @ (
        1 << np.arange(n_bits)
    )


def _run_sweeps(vectors: DataFrame, config: SearchConfig, n_vectors: int) -> DataFrame:
    """Union the matches from all sweeps, materializing each pass so that executor loss recomputes at most one."""
    n_sweeps, n_bits = config.layout(n_vectors)
    with session_options(vectors.sparkSession, SHUFFLE_CLEANUP_CONF):
        hashed = _assign_cells(vectors, config, n_sweeps, n_bits)
        starts = range(0, n_sweeps, config.sweeps_per_pass)
        return reduce(
            DataFrame.union,
            [
                materialize(_search_cells(hashed, config, start, n_bits))
                for start in starts
            ],
        )


def _assign_cells(
    distinct_vectors: DataFrame, config: SearchConfig, n_sweeps: int, n_bits: int
) -> DataFrame:
    """Materialize the vectors with a ``cells`` array containing one cell id per sweep."""

    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        cells = np.empty((len(vectors), n_sweeps), np.int64)
        for dim in np.unique(dims).tolist():
            mask = dims == dim
            cells[mask] = _hash_to_cells(
                _to_scaled_matrix(vectors.filter(mask)), config.seed, n_sweeps, n_bits
            )
        return to_list_array(cells.ravel(), np.arange(len(vectors) + 1) * n_sweeps)

    return materialize(
        distinct_vectors.select(
            "node", "copies", "embedding", hash_vectors("embedding").alias("cells")
        )
    )


def _search_cells(
    hashed: DataFrame, config: SearchConfig, first_sweep: int, n_bits: int
) -> DataFrame:
    """Run one pass, returning each linked ``node`` per tile with its ``neighbours`` count and root (``leader``)."""
    exploded = hashed.select("*", F.posexplode("cells").alias("sweep", "signs"))
    exploded = exploded.filter(
        F.col("sweep").between(first_sweep, first_sweep + config.sweeps_per_pass - 1)
    )
    exploded = exploded.withColumn("cell", F.xxhash64("sweep", "signs"))
    with_counts = skew_aware_join(
        exploded, materialize(exploded.groupBy("cell").count()), "cell", "count"
    )
    n_chunks = F.ceil(F.col("count") / (2 * config.cell_vectors))
    tiles = replicate_to_tiles(
        with_counts, "cell", F.pmod(F.xxhash64("node"), n_chunks), n_chunks, n_chunks
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile.sort_by([("side", "ascending"), ("node", "ascending")]), config, n_bits
        )

    grouped = tiles.select(
        "sweep", "tile", "side", "node", "copies", "embedding"
    ).groupBy("sweep", "tile")
    return grouped.applyInArrow(search_tile, "node long, neighbours long, leader long")


def _compute_rank_windows(
    unit_vectors: np.ndarray, config: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rank, window start rank and window width in ranks for each projection and vector."""
    dim = unit_vectors.shape[1]
    directions = np.random.default_rng([config.seed, dim, 1]).standard_normal(
        (config.projections, dim)
    )
    ranks, starts, widths = np.empty(
        (3, config.projections, len(unit_vectors)),
        np.min_scalar_type(2 * len(unit_vectors)),
    )
    for values, rank, window_start, width in zip(
        directions @ unit_vectors.T, ranks, starts, widths
    ):
        order = np.argsort(values)
        sorted_values = values[order]
        lower_bounds = np.searchsorted(
            sorted_values, sorted_values - config.half_window
        )
        rank[order], window_start[order] = np.arange(len(order)), lower_bounds
        width[order] = (
            np.searchsorted(
                sorted_values, sorted_values + config.half_window, side="right"
            )
            - lower_bounds
        )
    return ranks, starts, widths


def _search_tile(tile: pa.Table, config: SearchConfig, n_bits: int) -> pa.Table:
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    previous_cells = _hash_to_cells(
        vectors, config.seed, tile["sweep"][0].as_py(), n_bits
    ).T
    norms = np.linalg.norm(vectors, axis=1)
    ranks, window_starts, widths = _compute_rank_windows(
        vectors / norms[:, None], config
    )
    neighbours = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    min_collisions = config.least_count

    # In a two-sided tile, the first side queries the second. Otherwise, each row is compared with the rows after it.
    n_first_side = int((sides < 0).sum())
    for start in range(0, n_first_side if sides.any() else len(tile), QUERIES_PER_STEP):
        queries = np.arange(
            start, min(start + QUERIES_PER_STEP, n_first_side or len(tile))
        )
        targets = np.arange(n_first_side or start, len(tile))
        collisions = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(config.projections)
        )
        for rank, window_start, width in zip(ranks, window_starts, widths):
            # Unsigned subtraction wraps around, so ranks before the window also fail the width check.
            collisions += (
                rank[targets] - window_start[queries, None] < width[queries, None]
            ).view(np.uint8)
        is_candidate = (collisions >= min_collisions) & (queries[:, None] < targets)

        query_mask = is_candidate.any(axis=1)
        target_mask = is_candidate.any(axis=0)
        queries = queries[query_mask]
        targets = targets[target_mask]
        edges = is_candidate[query_mask][:, target_mask]
        # To avoid double counting, only count a pair in the first sweep where it shares a cell.
        for cells in previous_cells:
            edges &= cells[queries, None] != cells[targets]
        if edges.any():
            edges &= (
                vectors[queries]
                @ vectors[targets].T
                / (norms[queries, None] * norms[targets])
                >= config.threshold
            )
            neighbours[queries] += edges @ copies[targets]
            neighbours[targets] += copies[queries] @ edges
            rows, columns = np.nonzero(edges)
            roots = smallest_connected(
                len(tile), roots[queries[rows]], roots[targets[columns]]
            )[roots]
    return pa.table(
        {"node": nodes, "neighbours": neighbours, "leader": nodes[roots]}
    ).filter(neighbours > 0)
