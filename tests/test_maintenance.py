"""Test idempotency and failure recovery for jobs that modify stored tables."""

from contextlib import contextmanager
from datetime import date

import pytest

from rulewatch import Inputs
from rulewatch.plain_sql import load_job_statement
from rulewatch.plans import history, maintenance, reports, tracing
from rulewatch.sources import versioned
from rulewatch.sources.files import Files
from rulewatch.sources.inputs import read_results
from rulewatch.sources.versioned import read_versioned
from tests import tables
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import entry, make_result


@contextmanager
def stopped_before(commit):
    """Inject and expect an InterruptedError just before publishing the file whose path ends with `commit`."""
    original_publish = Files.publish_json

    def publish_or_interrupt(files, path, content):
        if path.endswith(commit):
            raise InterruptedError
        original_publish(files, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "publish_json", publish_or_interrupt)
        yield


@pytest.mark.parametrize(
    ("job", "table", "stored_as"),
    [
        (maintenance.merge_result_corrections, "rule_results", "corrected_results"),
        (maintenance.merge_catalog_changes, "rule_catalog", "current_catalog"),
    ],
)
def test_merge_is_atomic_and_idempotent(
    spark, messy_data, tmp_path, job, table, stored_as
):
    with stopped_before("0000000002.json"):
        job(spark, messy_data, output=str(tmp_path))
    original_rows = spark.read.parquet(f"{messy_data}/{table}.parquet").collect()
    assert_rows(
        read_versioned(spark, f"{tmp_path}/{stored_as}").drop("origin", "run_date"),
        original_rows,
    )
    for _ in range(2):
        assert_matches_sql(
            job(spark, messy_data, output=str(tmp_path)),
            messy_data,
            load_job_statement(job),
        )
    assert not spark.read.parquet(f"{tmp_path}/quarantine/*/*").isEmpty()


@pytest.mark.parametrize(
    ("table", "version"), [("archived_results", 1), ("live_results", 2)]
)
def test_archiving_keeps_each_row_once_when_cutoff_changes_on_retry(
    spark, messy_data, tmp_path, table, version
):
    with stopped_before(f"{table}/commits/{version:010d}.json"):
        maintenance.archive_expired_results(
            spark, messy_data, as_of=date(2000, 2, 29), output=str(tmp_path)
        )
    for _ in range(2):
        maintenance.archive_expired_results(spark, messy_data, output=str(tmp_path))
    results = read_results(spark, messy_data).drop("run_date")
    expired = "rule_run_dt < '1999-09-01'"
    archived = read_versioned(spark, f"{tmp_path}/archived_results").drop("month_start")
    assert_rows(archived, results.filter(expired).collect())
    assert_rows(
        read_versioned(spark, f"{tmp_path}/live_results"),
        results.filter(f"({expired}) IS NOT TRUE").collect(),
    )


def test_incremental_baselines_count_each_load_once_and_support_any_as_of_date(
    spark, messy_data, tmp_path
):
    job = maintenance.incremental_rate_baselines
    totals_path = str(tmp_path / "totals")
    with stopped_before("0000000002.json"):
        job(spark, messy_data, as_of=date(2000, 2, 29), output=totals_path)
    assert_matches_sql(
        job(spark, messy_data, output=totals_path), messy_data, load_job_statement(job)
    )

    earlier_date = date(2000, 1, 2)
    late_source = tables.write(
        tmp_path,
        rule_results=[
            make_result(500, "1999-12-31", percent=30),
            make_result(500, "1999-10-01"),
        ],
    )
    for _ in range(2):
        baselines = job(spark, late_source, as_of=earlier_date, output=totals_path)
    expected = [
        *tracing.rate_baselines(spark, messy_data, as_of=earlier_date).collect(),
        (500, 30, 30, 20, 20),
    ]
    assert_rows(baselines.dropna(thresh=2), expected)


def test_republishing_overwrites_only_incoming_date_partitions(spark, tmp_path):
    def publish(name, runs):
        source = tables.write(tmp_path / name, rule_results=runs)
        published = maintenance.publish_results_by_day(
            spark, source, output=str(tmp_path / "out")
        )
        return {row.run_date.day: row.rows_checked for row in published.collect()}

    first_batch = [
        make_result(1, "2000-03-01", 5),
        make_result(1, "2000-03-02", 6),
        make_result(None, None),
    ]
    assert publish("first", first_batch) == {1: 5, 2: 6}
    assert (
        spark.read.parquet(str(tmp_path / "out/quarantine/unkeyed_results")).count()
        == 1
    )
    assert publish("second", [make_result(2, "2000-03-02", 7)] * 2) == {1: 5, 2: 7}


def test_reports_prune_partitions_of_published_results(spark, edge_data, tmp_path):
    maintenance.publish_results_by_day(spark, edge_data, output=str(tmp_path))
    # Corrupt a date partition that the volume job should prune.
    for path in (tmp_path / "published_results" / "run_date=1999-12-14").glob(
        "*.parquet"
    ):
        path.write_bytes(b"not Parquet")
    published = Inputs(edge_data, {"rule_results": str(tmp_path / "published_results")})
    assert_rows(
        reports.volume_trend_report(spark, published),
        reports.volume_trend_report(spark, edge_data).collect(),
    )


def test_backfill_clears_replayed_dates_without_spikes(spark, tmp_path):
    runs = [
        make_result(1, "2000-03-06", percent=60),
        make_result(1, "2000-03-07", percent=90),
    ]
    source = tables.write(tmp_path, rule_results=runs, rule_catalog=[entry(1)])
    output = str(tmp_path / "out")
    assert history.rate_spike_backfill(spark, source, output=output).count() == 2
    remaining_spikes = history.rate_spike_backfill(
        spark, source, threshold=80, output=output
    )
    assert_rows(
        remaining_spikes.select("run_date", "largest_distance"),
        [(date(2000, 3, 7), 90)],
    )


def test_result_store_initial_load_uses_one_commit_after_interruption(
    spark, messy_data, tmp_path
):
    job = maintenance.maintain_result_store
    with stopped_before("result_store/commits/0000000001.json"):
        job(spark, messy_data, output=str(tmp_path))
    assert_matches_sql(
        job(spark, messy_data, output=str(tmp_path)),
        messy_data,
        load_job_statement(job),
    )
    assert len(list(tmp_path.glob("result_store/commits/*.json"))) == 1


@pytest.mark.parametrize(("full_file", "shuffled_rows"), [(100, 2), (101, 100)])
def test_stored_rows_are_shuffled_only_for_small_file_compaction(
    spark, tmp_path, monkeypatch, full_file, shuffled_rows
):
    shuffled_counts = []
    original_write = versioned.write_by_date
    day = tables.at("2000-03-01")

    def spy_write(df, *args):
        shuffled_counts.append(df.count())
        original_write(df, *args)

    def load_batch(name, rule_ids, corrections):
        runs = [make_result(rule_id, day) for rule_id in rule_ids]
        source = tables.write(
            tmp_path / name, rule_results=runs, result_corrections=corrections
        )
        maintenance.maintain_result_store(spark, source, output=str(tmp_path))

    load_batch("first", range(100), [])
    monkeypatch.setattr(versioned, "MIN_ROWS_PER_FILE", full_file)
    monkeypatch.setattr(versioned, "write_by_date", spy_write)
    load_batch(
        "second",
        [100],
        [(1, 0, day, "D", None, None, None, day), (2, 1, day, "U", 7, 0, 0.0, day)],
    )
    assert shuffled_counts[-1] == shuffled_rows
    stored = read_versioned(spark, f"{tmp_path}/result_store").select(
        "rule_id", "col_tot_cnt", "origin"
    )
    assert_rows(
        stored,
        [(1, 7, "updated"), *[(rule_id, 100, "kept") for rule_id in range(2, 101)]],
    )
