"""Test that incremental runs pick up new data and rewrite only the affected output."""

from datetime import date

import pytest

from rulewatch import Inputs
from rulewatch.operators.rules import RowRule, RuleSet
from rulewatch.plain_sql import load_job_statement
from rulewatch.plans import ingestion, maintenance, monitoring, reports
from rulewatch.sources.arrivals import Arrivals, SourceChangedError
from rulewatch.sources.versioned import open_versioned
from rulewatch.streaming import jobs
from tests import tables
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import at, entry, write_landing_files, make_result


def make_correction(
    correction_id, rule_id, operation, corrected_at, total=None, run_date="2000-03-01"
):
    return (
        correction_id,
        rule_id,
        at(run_date),
        operation,
        total,
        None,
        None,
        at(corrected_at),
    )


def folders(spark, root) -> set[str]:
    return set(open_versioned(spark, str(root)).folders())


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_result_corrections,
        maintenance.merge_catalog_changes,
        maintenance.incremental_rate_baselines,
        maintenance.archive_expired_results,
    ],
)
def test_incremental_runs_match_full_load(spark, tmp_path, job):
    data = tables.make_messy_tables(seed=5)
    table_names = [
        "rule_results",
        "result_corrections",
        "rule_catalog",
        "catalog_changes",
    ]
    for half in (0, 1):
        source = write_landing_files(
            tmp_path / "a folder",
            f"half {half}",
            **{table: data[table][half::2] for table in table_names},
        )
        stored = job(spark, source, output=str(tmp_path / "out"))
    assert_matches_sql(stored, source, load_job_statement(job))


def test_stale_corrections_and_late_results_do_not_overwrite_newer_corrections(
    spark, tmp_path
):
    def merge_batch(name, results, corrections):
        source = tables.write(
            tmp_path / name, rule_results=results, result_corrections=corrections
        )
        merged = maintenance.merge_result_corrections(
            spark, source, output=str(tmp_path)
        )
        return merged.select("rule_id", "col_tot_cnt", "origin")

    newer_corrections = [
        make_correction(1, 1, "U", "2000-03-09", 9),
        make_correction(2, 2, "D", "2000-03-09"),
    ]
    newer_corrections += [
        make_correction(3, 3, "U", "2000-03-09", 9),
        make_correction(4, 4, "D", "2000-03-09"),
    ]
    merge_batch(
        "first",
        [
            *(make_result(rule_id, "2000-03-01") for rule_id in (1, 2, 4)),
            make_result(5, "2000-03-02"),
        ],
        newer_corrections,
    )
    folders_before = folders(spark, tmp_path / "corrected_results")
    stale_corrections = [
        make_correction(5, 1, "D", "2000-03-08"),
        make_correction(6, 2, "U", "2000-03-08", 8),
    ]
    late_results = [make_result(rule_id, "2000-03-01") for rule_id in (2, 3)]
    merged = merge_batch(
        "second",
        late_results,
        [*stale_corrections, make_correction(7, 4, "U", "2000-03-10", 10)],
    )
    assert_rows(
        merged,
        [(1, 9, "updated"), (3, 9, "updated"), (4, 10, "updated"), (5, 100, "kept")],
    )
    assert {
        name[-10:]
        for name in folders(spark, tmp_path / "corrected_results") ^ folders_before
    } == {"2000-03-01"}


def test_corrections_rewrite_only_affected_date_partitions(spark, tmp_path):
    def merge_batch(batch_id, results, run_dates):
        corrected_at = f"2000-03-{10 + batch_id}"
        corrections = [
            make_correction(10 * batch_id + i, 1, "U", corrected_at, batch_id, day)
            for i, day in enumerate(run_dates)
        ]
        source = tables.write(
            tmp_path / str(batch_id),
            rule_results=results,
            result_corrections=corrections,
        )
        merged = maintenance.merge_result_corrections(
            spark, source, output=str(tmp_path)
        )
        return merged.selectExpr("string(date(rule_run_dt))", "col_tot_cnt", "origin")

    merge_batch(
        1,
        [make_result(1, "2000-03-01"), make_result(1, None)],
        ["2000-02-29", "2000-03-01", "2000-03-02"],
    )
    folders_before = folders(spark, tmp_path / "corrected_results")
    merged = merge_batch(2, [], ["2000-03-02", "2000-03-03"])
    unchanged_rows = [
        (None, 100, "kept"),
        ("2000-02-29", 1, "inserted"),
        ("2000-03-01", 1, "updated"),
    ]
    assert_rows(
        merged,
        [*unchanged_rows, ("2000-03-02", 2, "inserted"), ("2000-03-03", 2, "inserted")],
    )
    rewritten_folders = folders(spark, tmp_path / "corrected_results") ^ folders_before
    assert {name[-10:] for name in rewritten_folders} == {"2000-03-02", "2000-03-03"}


def test_daily_reports_prune_result_store_partitions_and_match_flat_source(
    spark, tmp_path
):
    with_duplicates = tables.EDGE_CASE_TABLES | {
        "rule_results": tables.EDGE_CASE_TABLES["rule_results"]
        + tables.EDGE_CASE_TABLES["rule_results"][::2]
    }
    flat_source = tables.write(tmp_path, **with_duplicates, result_corrections=[])
    maintenance.maintain_result_store(spark, flat_source, output=str(tmp_path))
    partitioned_source = Inputs(
        flat_source, {"rule_results": str(tmp_path / "result_store")}
    )
    latest_pruned_dates = {
        reports.rate_trend_report: "1999-08-31",
        reports.volume_trend_report: "1999-12-14",
        reports.invalid_digest: "2000-03-12",
    }
    for report, day in latest_pruned_dates.items():
        (path,) = tmp_path.glob(f"result_store/data/*/day={day}/*.parquet")
        # Corrupt a date partition that the report should prune.
        path.write_bytes(b"not Parquet")
        assert_rows(
            report(spark, partitioned_source), report(spark, flat_source).collect()
        )


@pytest.mark.parametrize(
    "job", [maintenance.incremental_rate_baselines, jobs.stream_daily_rule_totals]
)
def test_overwritten_source_raises_source_changed_error(spark, tmp_path, job):
    job(
        spark,
        tables.write(tmp_path, rule_results=[make_result(1, "2000-03-06")]),
        output=str(tmp_path),
    )
    tables.write(
        tmp_path,
        rule_results=[make_result(1, "2000-03-06"), make_result(1, "2000-03-07")],
    )
    with pytest.raises(SourceChangedError):
        job(spark, str(tmp_path), output=str(tmp_path))


def test_stream_reads_rule_log_in_place_and_fails_when_result_is_replaced(
    spark, tmp_path
):
    def run_rules_and_stream_totals(name, day):
        lineitem_source = tables.write(
            tmp_path / name, lineitem=[(1, 1, 1.0, 0.0, 0.1, "N", at(day))]
        )
        rule_set = RuleSet("lineitem", "l_shipdate", [RowRule(1, "true")])
        monitoring.run_quality_rules(
            spark, lineitem_source, rule_set=rule_set, output=str(tmp_path)
        )
        log_source = Inputs(locations={"rule_results": str(tmp_path / "rule_results")})
        return jobs.stream_daily_rule_totals(
            spark, log_source, output=str(tmp_path)
        ).select("run_date", "runs")

    run_rules_and_stream_totals("first", "2000-03-12")
    assert_rows(
        run_rules_and_stream_totals("second", "2000-03-13"),
        [(date(2000, 3, 12), 1), (date(2000, 3, 13), 1)],
    )
    assert not list(tmp_path.glob("streams/*/landing"))
    with pytest.raises(SourceChangedError):
        run_rules_and_stream_totals("rerun", "2000-03-13")


@pytest.mark.parametrize(
    ("job", "table", "n_written"),
    [
        (jobs.stream_daily_rule_totals, "daily_rule_totals/totals", 2),
        (jobs.stream_rule_status, "rule_status/status", 1),
        (jobs.stream_failure_bursts, "failure_bursts/bursts", 1),
    ],
)
def test_late_result_does_not_rewrite_other_dates(
    spark, tmp_path, job, table, n_written
):
    tables.write(tmp_path, rule_catalog=[entry(1)])
    history = [
        make_result(rule_id, f"2000-03-0{day} 06:00", percent=60)
        for rule_id in (1, 2)
        for day in (1, 2, 3)
    ]
    job(
        spark,
        write_landing_files(tmp_path, "history", rule_results=history),
        output=str(tmp_path),
    )
    root = tmp_path / "streams" / table
    folders_before = folders(spark, root)
    job(
        spark,
        write_landing_files(
            tmp_path,
            "late",
            rule_results=[make_result(1, "2000-03-02 07:00", percent=70)],
        ),
        output=str(tmp_path),
    )
    assert (
        open_versioned(spark, str(root))
        .read_folders(folders(spark, root) - folders_before)
        .count()
        == n_written
    )


def test_ingestion_parses_each_file_once(spark, tmp_path, monkeypatch):
    parsed_counts, new_rows = [], Arrivals.new_rows
    monkeypatch.setattr(
        Arrivals,
        "new_rows",
        lambda self: parsed_counts.append(new_rows(self).count()) or new_rows(self),
    )
    for batch_id in (1, 2):
        line = (
            batch_id,
            "made-up.csv",
            at("2000-03-14"),
            "csv",
            "1,2000-03-13 06:00:00,10,1,10",
        )
        loaded = ingestion.ingest_result_csv(
            spark,
            write_landing_files(tmp_path, batch_id, result_feed=[line]),
            output=str(tmp_path),
        )
    assert (parsed_counts, loaded.count()) == ([1, 1], 2)


def test_scorecard_clears_month_without_valid_results(spark, tmp_path):
    for name, total in (("sound", 100), ("impossible", -1)):
        runs = [make_result(1, "2000-02-01", total), make_result(1, "2000-03-01")]
        source = tables.write(
            tmp_path / name, rule_results=runs, rule_catalog=[entry(1)]
        )
        scorecard = reports.quality_scorecard(spark, source, output=str(tmp_path))
    assert_rows(scorecard.select("month_start").distinct(), [(date(2000, 3, 1),)])
