"""Exercise the code paths for large or skewed data on small inputs, and check the physical plans."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rulewatch.operators import digest, rate, robust, similarity, volume
from rulewatch.operators.components import connected_components
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.ordering import with_row_number, range_partition
from rulewatch.plain_sql import load_statement
from rulewatch.plans import audits, history, insights, reports
from rulewatch.session import session_options
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.inputs import read_catalog, read_results
from rulewatch.streaming.jobs import stream_digest_findings
from tests import tables
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def like_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing, and lower the AQE skew threshold to 1 KB."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with session_options(spark, options):
        yield


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, like_a_cluster, capsys
):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "hash(id) AS value"
    )
    joined = lookup_join(
        facts, facts.groupBy("key").agg(F.max("value").alias("top")), "key"
    )
    below_max = joined.groupBy("key").agg(
        F.count_if(F.col("value") < F.col("top")).alias("rows")
    )
    counts = dict(below_max.collect())
    assert sum(counts.values()) == 60_000 - len(counts)
    assert "skew=true" in capture_plan(below_max, capsys)


def test_skew_join_applies_in_streaming_query(
    spark, like_a_cluster, tmp_path, monkeypatch, capsys
):
    queries = []
    original_start = DataStreamWriter.start

    def spy_start(writer, *args, **kwargs):
        queries.append(original_start(writer, *args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    runs = [
        tables.make_result(i % 500 if i % 3 else 0, "2000-03-13", percent=1 + i / 997)
        for i in range(30_000)
    ]
    source = tables.write(
        tmp_path, rule_catalog=[tables.entry(rule_id) for rule_id in range(500)]
    )
    results = spark.read.parquet(
        f"{tables.write(tmp_path / 'whole', rule_results=runs)}/rule_results.parquet"
    )
    # Spark splits a skewed partition at map output boundaries, so a batch needs several files.
    results.repartition(24).write.parquet(f"{source}/rule_results.parquet")
    assert stream_digest_findings(spark, source).count() == len(runs)
    queries[-1].explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        reports.rate_spike_report,
        reports.volume_trend_report,
        reports.volume_report_for_table,
        audits.uncatalogued_rules,
        history.failure_episodes,
        insights.smoothed_volume_baselines,
    ],
)
def test_results_are_partially_aggregated_before_first_shuffle(
    spark, messy_data, like_a_cluster, capsys, job
):
    job(spark, messy_data).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "rule_run_dt" in line
    ]
    assert scan_indices
    for scan_index in scan_indices:
        shuffle_index = max(i for i in range(scan_index) if "Exchange" in plan_lines[i])
        assert "partial_" in plan_lines[shuffle_index + 1]


def test_range_partition_distributes_duplicate_rows(spark, like_a_cluster):
    duplicates = spark.range(8_000, numPartitions=8).select(
        (F.col("id") < 0).alias("same")
    )
    assert (
        range_partition(duplicates, ["same"])
        .groupBy("_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 2_000
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_range_partitioned_row_number_matches_window_function(
    spark, like_a_cluster, group
):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS key", "nullif(hash(id) % 40, 0) AS value"
    )
    order_by = [F.desc_nulls_last("value"), F.asc("key")]
    window = Window.partitionBy(*group)
    expected = df.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_rows(
        with_row_number(df, group, order_by, "number", task_rows=10), expected.collect()
    )


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (robust.outliers, "robust_rate_outliers"),
        (robust.clipped_baselines, "clipped_rate_baselines"),
    ],
)
def test_rules_exceeding_task_row_limit_match_sql(
    spark, messy_data, like_a_cluster, operator, name
):
    actual = operator(read_results(spark, messy_data), DEFAULT_AS_OF, task_rows=5)
    assert not actual.isEmpty()
    assert_matches_sql(actual, messy_data, load_statement(name))


@pytest.mark.parametrize(
    ("operator", "name"),
    [
        (similarity.redundant_pairs, "redundant_rule_pairs"),
        (similarity.co_failing_groups, "co_failing_table_groups"),
    ],
)
def test_tiled_comparison_finds_all_pairs(spark, larger_sample_data, operator, name):
    actual = operator(
        read_results(spark, larger_sample_data),
        read_catalog(spark, larger_sample_data),
        block_size=2,
    )
    assert not actual.isEmpty()
    assert_matches_sql(actual, larger_sample_data, load_statement(name))


def test_candidate_pairs_are_exactly_sets_within_4x_size_ratio(spark):
    sizes = [3, 12, 13, 48, 49, 52, 53, 400]
    nodes = spark.createDataFrame(
        [("erp", size, list(range(size))) for size in sizes],
        "db_name string, node int, days array<int>",
    )
    tiles = defaultdict(list)
    for row in similarity.replicate_to_tiles_by_size(
        nodes, 0.25, block_size=1
    ).collect():
        tiles[row.low_block, row.high_block].append(row.node)
    candidate_pairs = sorted(
        tuple(sorted(members)) for (low, high), members in tiles.items() if low != high
    )
    assert candidate_pairs == [
        (small, large) for small, large in combinations(sizes, 2) if large <= 4 * small
    ]
    assert not any(400 in members for members in tiles.values())


@pytest.mark.parametrize("task_rows", [0, 40, 10_000])
def test_connected_components_finds_chains_stars_and_pairs(spark, task_rows):
    nodes = random.Random(5).sample(range(1_000), 240)
    chain = nodes[:120]
    star = nodes[120:220]
    paired_nodes = nodes[220:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2]))
    edges = [*zip(chain, chain[1:]), *[(star[0], dst) for dst in star], *pairs, *pairs]
    members = defaultdict(list)
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["src", "dst"]))
    for node, component in connected_components(edges_df, task_rows).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.mark.parametrize(
    "report", [digest.daily_digest, rate.spike_report, volume.trend_report]
)
def test_daily_reports_push_down_date_filters_and_avoid_python_udfs(
    spark, edge_data, capsys, report
):
    plan = capture_plan(
        report(
            read_results(spark, edge_data),
            read_catalog(spark, edge_data),
            DEFAULT_AS_OF,
        ),
        capsys,
    )
    scans = [block for block in plan.split("\n\n") if "rule_results.parquet" in block]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(rule_run_dt" in scan and "loaded_at" not in scan
    assert not any(
        keyword in plan
        for keyword in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, edge_data, capsys):
    assert "10, Partial" in capture_plan(
        reports.worst_rules_per_domain(spark, edge_data), capsys
    )
