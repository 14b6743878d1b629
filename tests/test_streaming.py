"""Tests that streaming jobs produce the same output regardless of micro-batch boundaries or restarts."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from rulewatch.plain_sql import load_statement, load_job_statement
from rulewatch.session import session_options
from rulewatch.sources.files import Files
from rulewatch.sources.schemas import SchemaError
from rulewatch.sources.versioned import read_versioned
from rulewatch.streaming import jobs
from tests import tables
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import at, entry, write_landing_files, make_result

STREAMED_TABLES = ["rule_results", "result_feed", "result_corrections"]
THIS_WEEK = datetime(2000, 3, 12)
FIXED_BASELINE_JOBS = [jobs.stream_rate_spikes, jobs.stream_volume_breaches]
OTHER_JOBS = [
    jobs.stream_ingest_feed,
    jobs.stream_digest_findings,
    jobs.stream_daily_rule_totals,
    jobs.stream_rule_status,
    jobs.stream_failure_bursts,
    jobs.stream_sliding_domain_rate,
    jobs.stream_finding_retractions,
]


def simulate_crash_before_checkpoint_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after the sink commits but before Spark does."""
    (commits_dir,) = output_dir.glob("streams/**/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", [*FIXED_BASELINE_JOBS, *OTHER_JOBS])
def test_restart_replays_batch_idempotently_and_processes_late_files(
    spark, tmp_path, job
):
    messy_tables = tables.make_messy_tables(seed=11)
    output_dir = tmp_path / "out"
    first_load = {table: messy_tables[table][::2] for table in STREAMED_TABLES}
    second_load = {table: messy_tables[table][1::2] for table in STREAMED_TABLES}
    if job in FIXED_BASELINE_JOBS:
        first_load["rule_results"] += [
            row for row in second_load["rule_results"] if row[1] and row[1] < THIS_WEEK
        ]
        second_load["rule_results"] = [
            row for row in second_load["rule_results"] if row[1] and row[1] >= THIS_WEEK
        ]
    source = tables.write(
        tmp_path,
        rule_catalog=messy_tables["rule_catalog"],
        data_owners=messy_tables["data_owners"],
    )

    job(
        spark,
        write_landing_files(tmp_path, "first", **first_load),
        output=str(output_dir),
    )
    simulate_crash_before_checkpoint_commit(output_dir)
    assert_matches_sql(
        job(
            spark,
            write_landing_files(tmp_path, "second", **second_load),
            output=str(output_dir),
        ),
        source,
        load_job_statement(job),
    )


def test_recovers_from_crash_between_table_commits_in_one_batch(
    spark, messy_data, tmp_path, monkeypatch
):
    job = jobs.stream_ingest_feed
    original_publish_json = Files.publish_json

    def fail_on_second_batch(files, path, content):
        if path.endswith("quarantine/commits/0000000002.json"):
            raise InterruptedError
        original_publish_json(files, path, content)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "publish_json", fail_on_second_batch)
        job(spark, messy_data, output=str(tmp_path))
    assert_matches_sql(
        job(spark, messy_data, output=str(tmp_path)),
        messy_data,
        load_job_statement(job),
    )
    stream_dir = tmp_path / "streams/csv_feed"
    assert len(list(stream_dir.glob("checkpoint/commits/[0-9]*"))) == 3
    rejected_sql = f"SELECT line_id, status AS reason FROM ({load_statement('ingest_result_csv')}) WHERE status <> 'ok'"
    assert_matches_sql(
        read_versioned(spark, f"{stream_dir}/quarantine").select("line_id", "reason"),
        messy_data,
        rejected_sql,
    )


def test_late_run_merges_two_bursts_across_month_boundary(spark, tmp_path):
    def run_bursts_job(file_name, *run_times):
        source = write_landing_files(
            tmp_path,
            file_name,
            rule_results=[
                make_result(1, run_time, percent=60) for run_time in run_times
            ],
        )
        return jobs.stream_failure_bursts(spark, source, output=str(tmp_path / "out"))

    tables.write(tmp_path, rule_catalog=[entry(1)])
    assert (
        run_bursts_job(
            "first", "2000-01-31 23:00", "2000-02-01 03:00", "2000-02-01 05:00:01"
        ).count()
        == 3
    )
    assert_rows(
        run_bursts_job("second", "2000-02-01 01:00").select(
            "first_run_at", "last_run_at", "runs"
        ),
        [
            (at("2000-01-31 23:00"), at("2000-02-01 03:00"), 3),
            (*[at("2000-02-01 05:00:01")] * 2, 1),
        ],
    )


def test_baselines_stay_fixed_when_history_arrives_late(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.stream_rate_spikes(
        spark,
        write_landing_files(
            tmp_path, "first", rule_results=[make_result(1, "2000-03-06")]
        ),
        output=output_dir,
    )
    late_results = [
        make_result(1, day, percent=90)
        for day in ("2000-02-10", "2000-03-07", "2000-03-13")
    ]
    spikes_df = jobs.stream_rate_spikes(
        spark,
        write_landing_files(tmp_path, "second", rule_results=late_results),
        output=output_dir,
    )
    assert_rows(spikes_df, [(1, at("2000-03-13"), 90, 90)])


def test_next_week_results_are_evaluated_even_if_they_arrive_early(spark, tmp_path):
    source = write_landing_files(
        tmp_path,
        "first",
        rule_results=[
            make_result(1, day, percent=90) for day in ("2000-03-18", "2000-03-19")
        ],
    )
    for day in (18, 19):
        spikes_df = jobs.stream_rate_spikes(
            spark, source, as_of=date(2000, 3, day), output=str(tmp_path / "out")
        )
        assert_rows(spikes_df.selectExpr("day(rule_run_dt)"), [(day,)])


def test_stream_starts_with_empty_source_and_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "rule_results.parquet").mkdir()
    assert jobs.stream_daily_rule_totals(spark, str(tmp_path)).isEmpty()
    tables.write_file(
        tmp_path / "rule_results.parquet/stray.parquet", "rule_catalog", [entry(1)]
    )
    with pytest.raises(SchemaError):
        jobs.stream_daily_rule_totals(spark, str(tmp_path))


def test_negative_count_breaches_lower_threshold(spark, tmp_path):
    owners = [
        ("Sales", "orders", "low@example.com", "-2"),
        ("Sales", "orders", "equal@example.com", "-1"),
    ]
    tables.write(tmp_path, rule_catalog=[entry(1)], data_owners=owners)
    breaches_df = jobs.stream_volume_breaches(
        spark,
        write_landing_files(
            tmp_path, "first", rule_results=[make_result(1, "2000-03-13", -1)]
        ),
    )
    assert_rows(breaches_df, [("orders", date(2000, 3, 13), "low@example.com")])


def test_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    jobs.stream_daily_rule_totals(
        spark,
        write_landing_files(
            tmp_path, "new", rule_results=[make_result(1, "2000-03-13")]
        ),
        output=output_dir,
    )
    source = write_landing_files(
        tmp_path, "restored", rule_results=[make_result(2, "2000-01-01")]
    )
    os.utime(
        tmp_path / "rule_results.parquet/restored.parquet", (THIS_WEEK.timestamp(),) * 2
    )
    assert jobs.stream_daily_rule_totals(spark, source, output=output_dir).count() == 2


def test_skewed_join_key_matches_all_its_catalog_rows_without_broadcast(
    spark, tmp_path
):
    skewed_results = [
        make_result(rule_id if rule_id % 3 else 0, "2000-03-13")
        for rule_id in range(3000)
    ]
    tables.write(tmp_path, rule_catalog=[entry(0, "a"), entry(0, "b"), entry(1)])
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    }
    with session_options(spark, options):
        findings_df = jobs.stream_digest_findings(
            spark, write_landing_files(tmp_path, "first", rule_results=skewed_results)
        )
    assert_rows(
        findings_df.groupBy("table_name").count(),
        [("a", 1000), ("b", 1000), ("orders", 1)],
    )
