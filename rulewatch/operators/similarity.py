"""Similarity matching and grouping of rules, tables and owners.

For pairwise comparisons, each group is split into blocks, and each pair of blocks forms a *tile* that
one task compares using matrix multiplication. Every candidate pair is covered regardless of group
size, no task holds more than two blocks, and tasks emit only the matches.
"""

from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rulewatch.functions.text import split_recipients
from rulewatch.operators import kernels
from rulewatch.operators.components import connected_components
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import (
    collect_time_series,
    compute_daily_rates,
    filter_valid_rates,
)
from rulewatch.sources.scratch import materialize

BLOCK_SIZE = 1_000
# Window frame bounds must be integers, so the natural log of a size ratio is scaled by this factor.
LOG_STEPS = 1_000_000

# Minimum number of overlapping days, and correlation over those days, for two rules to be redundant.
MIN_SHARED_DAYS = 20
MIN_CORRELATION = 0.9

# A table has a bad day when an invalid percentage exceeds BAD_DAY_PERCENT. Two tables are linked if their
# bad days meet both the minimum overlap and the minimum Jaccard similarity below.
BAD_DAY_PERCENT = 50
MIN_SHARED_BAD_DAYS = 3
MIN_SHARED_BAD_SHARE = 0.25

TABLE_KEYS = ["db_name", "src_tbl"]


def _get_distinct_table_rules(catalog: DataFrame) -> DataFrame:
    return catalog.select("rule_id", *TABLE_KEYS).dropna().distinct()


def _replicate_to_tiles(
    members: DataFrame, group_keys: list[str], member_col: str, block_size: int
) -> DataFrame:
    """Replicate each member to every tile that includes its ``block``. Single-member groups are dropped."""
    block_counts = (
        members.groupBy(*group_keys)
        .count()
        .filter(F.col("count") > 1)
        .select(*group_keys, F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    with_blocks = lookup_join(members, block_counts, group_keys).withColumn(
        "block", F.pmod(F.xxhash64(member_col), "blocks")
    )
    return _explode_block_pairs(with_blocks, F.lit(0), F.col("blocks") - 1).drop(
        "blocks"
    )


def replicate_to_tiles_by_size(
    nodes: DataFrame, min_jaccard: float, block_size: int
) -> DataFrame:
    """Replicate each ``node`` only to the tiles of its ``db_name`` that could contain a match for its ``days``.

    Two sets cannot reach a Jaccard similarity of ``min_jaccard`` if their size ratio is below it.
    Blocks are therefore assigned in size order, and a node is paired only with blocks of compatible sizes.
    The windows run over a database's distinct sizes, so they are bounded by the number of calendar days.
    """
    with_sizes = nodes.withColumn("size", F.size("days"))
    size_window = Window.partitionBy("db_name").orderBy(
        F.floor(F.log("size") * LOG_STEPS)
    )
    max_log_ratio = ceil(-log(min_jaccard) * LOG_STEPS) + 1
    candidate_window = size_window.rangeBetween(-max_log_ratio, max_log_ratio)
    candidate_ranges = (
        with_sizes.groupBy("db_name", "size")
        .count()
        .withColumn(
            "end", F.sum("count").over(Window.partitionBy("db_name").orderBy("size"))
        )
        .withColumn("start", F.col("end") - F.col("count"))
        .withColumns(
            {
                "first": F.min("start").over(candidate_window),
                "last": F.max("end").over(candidate_window) - 1,
            }
        )
        .filter(F.col("first") < F.col("last"))
    )
    position = F.col("start") + F.pmod(F.xxhash64("node"), "count")
    block, first_block, last_block = (
        F.floor(offset / block_size)
        for offset in (position, F.col("first"), F.col("last"))
    )
    with_blocks = lookup_join(
        with_sizes, candidate_ranges, ["db_name", "size"]
    ).withColumn("block", block)
    return _explode_block_pairs(with_blocks, first_block, last_block).select(
        *nodes.columns, "block", "low_block", "high_block"
    )


def _explode_block_pairs(
    df: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Emit each row once per tile that pairs its ``block`` with a block from ``first_block`` to ``last_block``."""
    return (
        df.withColumn("other", F.explode(F.sequence(first_block, last_block)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("other")
    )


def _group_by_tile(tiled: DataFrame, group_keys: list[str]) -> GroupedData:
    return tiled.groupBy(*group_keys, "low_block", "high_block")


def redundant_pairs(
    results: DataFrame, catalog: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find pairs of rules on the same table whose daily peak percentages are highly correlated."""
    series = (
        collect_time_series(compute_daily_rates(results), "rule_id", "peak_pct")
        .withColumnRenamed("dates", "days")
        .filter(
            (F.size("days") >= MIN_SHARED_DAYS)
            & (F.array_min("values") < F.array_max("values"))
        )
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        return kernels.find_correlated_pairs(tile, MIN_SHARED_DAYS, MIN_CORRELATION)

    tiled = lookup_join(
        _replicate_to_tiles(
            _get_distinct_table_rules(catalog), TABLE_KEYS, "rule_id", block_size
        ),
        series,
        "rule_id",
    )
    id_type = dict(results.dtypes)["rule_id"]
    schema = f"rule_a {id_type}, rule_b {id_type}, shared_days long, correlation double"
    pairs = _group_by_tile(tiled, TABLE_KEYS).applyInArrow(correlate_tile, schema)
    # Deduplicate pairs, which are emitted once for each table the two rules share.
    return pairs.groupBy("rule_a", "rule_b", "shared_days").agg(
        F.max("correlation").alias("correlation")
    )


def co_failing_groups(
    results: DataFrame, catalog: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find connected components of tables in the same database, linked by shared bad days."""
    bad_runs = filter_valid_rates(results).filter(
        F.col("col_invld_pct") > BAD_DAY_PERCENT
    )
    # Tables with identical bad days are always linked, so they are collapsed into one node for comparison.
    tables = materialize(
        lookup_join(
            bad_runs.select("rule_id", "run_date").distinct(),
            _get_distinct_table_rules(catalog),
            "rule_id",
        )
        .groupBy(*TABLE_KEYS)
        .agg(F.sort_array(F.collect_set("run_date")).alias("days"))
        .filter(F.size("days") >= MIN_SHARED_BAD_DAYS)
        .withColumn("node", F.sha2(F.to_json(F.struct("db_name", "days")), 256))
    )

    def build_edges(tile: pa.Table) -> pa.Table:
        return kernels.build_overlap_forest(
            tile, MIN_SHARED_BAD_DAYS, MIN_SHARED_BAD_SHARE
        )

    tiled = replicate_to_tiles_by_size(
        tables.drop("src_tbl").distinct(), MIN_SHARED_BAD_SHARE, block_size
    )
    components = connected_components(
        _group_by_tile(tiled, ["db_name"]).applyInArrow(
            build_edges, "src string, dst string"
        )
    )
    members = materialize(
        lookup_join(tables, components, "node", "left").select(
            *TABLE_KEYS,
            F.size("days").cast("long").alias("bad_days"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("src_tbl").alias("group_table"), F.count("*").alias("group_size")
    )
    return lookup_join(
        members, groups.filter(F.col("group_size") > 1), "component"
    ).drop("component")


def find_contact_groups(owners: DataFrame) -> DataFrame:
    """Find connected components of tables linked by shared recipients. An isolated table forms its own group."""
    contacts = owners.dropna(subset="table_name").select(
        "table_name",
        F.explode(split_recipients(F.col("tech_owner_email"))).alias("recipient"),
    )
    # Linking a recipient's tables to one anchor table yields the same components as linking all pairs.
    anchors = contacts.groupBy("recipient").agg(F.min("table_name").alias("anchor"))
    edges = (
        lookup_join(contacts, anchors, "recipient")
        .select("table_name", "anchor")
        .toDF("src", "dst")
    )
    recipient_counts = anchors.groupBy(F.col("anchor").alias("table_name")).agg(
        F.count("*").alias("recipients")
    )
    members = materialize(
        owners.select("table_name")
        .dropna()
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "table_name"),
            "table_name",
            "left",
        )
        .join(recipient_counts, "table_name", "left")
        .withColumn("component", F.coalesce("component", "table_name"))
    )
    groups = members.groupBy("component").agg(
        F.min("table_name").alias("group_table"),
        F.count("*").alias("group_tables"),
        F.coalesce(F.sum("recipients"), F.lit(0)).alias("group_recipients"),
    )
    return lookup_join(members.drop("recipients"), groups, "component").drop(
        "component"
    )
