"""Shared helpers for near-duplicate detection: collision thresholds, bounded-size tiles and connected components."""

from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.operators.components import connected_components
from rulewatch.operators.joins import lookup_join
from rulewatch.sources.scratch import materialize


def min_collision_count(
    trials: int, collision_prob: float, max_miss_rate: float
) -> int:
    """Return the largest ``k`` with ``P(X < k) <= max_miss_rate``, where ``X ~ Binomial(trials, collision_prob)``."""
    pmf = (
        comb(trials, k) * collision_prob**k * (1 - collision_prob) ** (trials - k)
        for k in range(trials)
    )
    threshold = sum(
        cumulative_prob <= max_miss_rate for cumulative_prob in accumulate(pmf)
    )
    if threshold < 1:
        raise ValueError(
            f"{trials} tries are too few to miss no more than {max_miss_rate:g} of the pairs"
        )
    return threshold


def replicate_to_tiles(
    df: DataFrame,
    group_col: str,
    chunk: Column,
    n_chunks: Column,
    n_active_chunks: Column,
) -> DataFrame:
    """Replicate each row to the tiles that pair its ``chunk`` with itself and with the group's other chunks.

    Chunks at index ``n_active_chunks`` or above need no comparisons among themselves, so they are
    paired only with chunks below that index. Adds ``tile`` and the row's ``side`` within it: 0 when
    a chunk is paired with itself, otherwise 1 or -1.
    """
    last_chunk = (
        F.when(chunk < n_active_chunks, n_chunks).otherwise(n_active_chunks) - 1
    )
    replicated = df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), last_chunk.cast("int")))
    )
    tile = F.xxhash64(
        group_col,
        F.least(chunk, "other").cast("int"),
        F.greatest(chunk, "other").cast("int"),
    )
    return replicated.withColumns(
        {"tile": tile, "side": F.signum(F.col("other") - chunk).cast("int")}
    ).drop("other")


def assign_component_ids(edges: DataFrame, id_col: str) -> DataFrame:
    """Label each node in ``edges`` (``src``, ``dst``) with the smallest id in its connected component.

    Returns the node as ``id_col`` and its label as ``component_id``.
    """
    labels = materialize(connected_components(edges))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, component_ids, "component").select(
        F.col("node").alias(id_col), "component_id"
    )
