"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.operators import kernels
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.ordering import MAX_ROWS_PER_TASK
from rulewatch.sources.scratch import materialize


def connected_components(
    edges: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` linked to another by an edge (``src``, ``dst``) with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    neighbour with the lowest hash, which shrinks any graph by a constant factor on average, so even
    long chains take O(log n) iterations. High-degree nodes are safe because each iteration only
    aggregates and joins. Each iteration is materialized, so a lost executor costs at most one. Once
    at most ``task_rows`` edges remain, a single task labels them. With ``task_rows=0``, contraction
    runs to completion and no Python runs on the executors.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    for seed in count():
        if (n_edges := remaining_edges.count()) <= task_rows:
            break
        leader_mappings.append(materialize(_leaders(remaining_edges, seed)))
        remaining_edges = materialize(
            _normalize_edges(_contract_edges(remaining_edges, leader_mappings[-1]))
        )

    labels = remaining_edges.toDF("node", "component")
    if n_edges:
        labels = remaining_edges.coalesce(1).mapInPandas(
            kernels.label_components, labels.schema
        )
    for leaders in reversed(leader_mappings):
        labelled = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = materialize(
            labelled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("src") != F.col("dst"))
    return non_loop_edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``: itself or a neighbour, whichever has the lowest hash for this seed."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("node"))
        for name in ("src", "dst")
    ]
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(edges, leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges
