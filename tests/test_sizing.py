"""Test that larger inputs increase task count rather than task size, without changing results."""

import pytest
from pyspark.sql import DataFrameWriter

from rulewatch.operators import joins, profiling, replay, rules, sizing, volume
from rulewatch.plain_sql import load_job_statement
from rulewatch.plans import alerts, audits, history, insights, learning, monitoring
from rulewatch.session import session_options
from rulewatch.sources.inputs import (
    read_catalog,
    read_owners,
    read_results,
    read_stored,
)
from tests.compare import assert_matches_sql, assert_rows

TASK_ROWS = 250


@pytest.fixture
def tasks(spark, messy_data, monkeypatch):
    """Yield the minimum task count for the messy results. By default, AQE would coalesce each shuffle to one task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    num_tasks = read_results(spark, messy_data).count() // TASK_ROWS
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": num_tasks + 1,
    }
    with session_options(spark, options):
        yield num_tasks


def assert_distributed_and_correct(spark, source, job, min_partitions):
    actual = job(spark, source)
    assert actual.rdd.getNumPartitions() >= min_partitions > 1
    assert_matches_sql(actual, source, load_job_statement(job))


def test_restatement_partitions_scale_with_history_size(spark, messy_data, tasks):
    assert_distributed_and_correct(
        spark, messy_data, history.rate_spike_restatements, tasks
    )


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(joins.FILTER_WORDS, 110), (1, 2_000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    unmatched, candidates = (
        part.collect()
        for part in joins.split_by_bloom_filter(
            df, spark.range(0, 1_000, 20).toDF("key")
        )
    )
    assert_rows(df, unmatched + candidates)
    assert all(row.key is None or row.key % 20 for row in unmatched)
    assert len(candidates) <= most_suspects


def test_delivery_audit_partitions_scale_with_history_size(spark, messy_data, tasks):
    assert_distributed_and_correct(
        spark, messy_data, alerts.alert_delivery_audit, tasks
    )


def test_volume_replay_preserves_parallelism_through_windows_and_joins(
    spark, messy_data, tasks, monkeypatch
):
    step_outputs = []

    def spy_on(func):
        def wrapper(*args):
            step_outputs.append(func(*args))
            return step_outputs[-1]

        return wrapper

    for name in ("weigh_rules", "pool_rules"):
        monkeypatch.setattr(volume, name, spy_on(getattr(volume, name)))
    job = history.volume_spike_backfill
    assert_matches_sql(job(spark, messy_data), messy_data, load_job_statement(job))
    assert [df.rdd.getNumPartitions() >= tasks for df in step_outputs] == [True, True]


def replay_volumes(spark, source):
    return replay.volume_breach_history(
        *[read(spark, source) for read in (read_results, read_catalog, read_owners)]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_volume_replay_uses_shuffled_hash_join_for_catalog(
    spark, messy_data, tasks, monkeypatch, capsys, broadcast_limit
):
    monkeypatch.setattr(replay, "materialize", lambda df: df)
    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        replay_volumes(spark, messy_data).explain()
    rule_id_joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join [rule_id" in line
    ]
    assert ["ShuffledHashJoin" in line for line in rule_id_joins] == [True, True]


def test_volume_replay_scan_partitions_scale_with_history_size(
    spark, messy_data, tasks, monkeypatch
):
    partition_counts = []

    def record_scan_partitions(df):
        partition_counts.append(read_results(spark, messy_data).rdd.getNumPartitions())
        return df

    monkeypatch.setattr(replay, "materialize", record_scan_partitions)
    # Allow even tiny files to be split, without letting the core count drive the number of splits.
    with session_options(
        spark,
        {"spark.sql.files.openCostInBytes": 1, "spark.sql.files.minPartitionNum": 1},
    ):
        replay_volumes(spark, messy_data)
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "1"
    assert partition_counts[0] >= tasks


def test_volume_breach_partitions_scale_with_history_size(spark, messy_data, tasks):
    actual = replay_volumes(spark, messy_data)
    assert actual.rdd.getNumPartitions() >= tasks
    assert_matches_sql(
        actual, messy_data, load_job_statement(history.volume_spike_backfill)
    )


def test_row_count_disagreement_partitions_scale_with_history_size(
    spark, messy_data, tasks
):
    assert_distributed_and_correct(
        spark, messy_data, audits.row_count_disagreements, tasks
    )


def test_smoothed_baseline_partitions_scale_with_history_size(spark, messy_data, tasks):
    assert_distributed_and_correct(
        spark, messy_data, insights.smoothed_volume_baselines, tasks
    )


def test_suggested_threshold_partitions_scale_with_history_size(
    spark, messy_data, tasks
):
    assert_distributed_and_correct(
        spark, messy_data, insights.suggest_volume_thresholds, tasks
    )


def test_repartitioning_does_not_change_forecasts(
    spark, messy_data, tasks, monkeypatch
):
    actual = learning.volume_forecast(spark, messy_data)
    assert actual.rdd.getNumPartitions() >= tasks
    monkeypatch.undo()
    expected = learning.volume_forecast(spark, messy_data).collect()
    assert expected
    assert_rows(actual, expected)


def test_failure_episode_partitions_scale_with_history_size(spark, messy_data, tasks):
    assert_distributed_and_correct(spark, messy_data, history.failure_episodes, tasks)


def test_skewed_rule_is_aggregated_by_day_before_repartitioning(
    spark, messy_data, tasks, monkeypatch
):
    repartition_inputs = []
    original_spread = sizing.Sizing.spread

    def spy_spread(self, df, *keys):
        repartition_inputs.append(df)
        return original_spread(self, df, *keys)

    monkeypatch.setattr(sizing.Sizing, "spread", spy_spread)
    history.failure_episodes(spark, messy_data)
    days = [
        row.run_date for row in repartition_inputs[0].filter("rule_id = 1").collect()
    ]
    assert (
        0
        < len(days)
        == len(set(days))
        < read_results(spark, messy_data).filter("rule_id = 1").count()
    )


@pytest.mark.parametrize(
    ("job", "operator"),
    [
        (monitoring.rule_recommendation_sheet, profiling),
        (monitoring.run_quality_rules, rules),
        (monitoring.capture_invalid_records, rules),
    ],
)
def test_rule_evaluation_partitions_scale_with_table_size(
    spark, messy_data, monkeypatch, job, operator
):
    captured = []
    original_flag_failures = rules.flag_failures

    def spy_flag_failures(*args):
        flagged = original_flag_failures(*args)
        captured.append(flagged)
        return flagged

    def spy_write(writer, *args):
        captured.append(captured.pop().rdd.getNumPartitions())
        original_write(writer, *args)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(operator, "flag_failures", spy_flag_failures)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # Coalesce partitions by target size only, regardless of the core count or how small the table is.
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with session_options(spark, options):
        expected = job(spark, messy_data).collect()
        monkeypatch.setattr(
            sizing,
            "ROWS_PER_TASK",
            read_stored(spark, messy_data, "lineitem").count() // 20,
        )
        assert_rows(job(spark, messy_data), expected)
    assert captured[0] == 1
    assert captured[1] >= 10
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
