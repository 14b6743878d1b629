"""Boundary tests for jobs that analyze rule history, with hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rulewatch.operators import replay
from rulewatch.operators.rate import SPIKE_THRESHOLD_POINTS, TABLE_KEY
from rulewatch.plans import alerts, audits, history, insights, reports
from rulewatch.sources.inputs import read_catalog, read_owners, read_results
from tests import tables
from tests.compare import assert_rows
from tests.tables import at, entry, make_result


def march(day):
    return date(2000, 3, day)


def make_daily_results(rule, percent_by_day):
    return [
        make_result(rule, f"{march(day)} 06:00", percent=percent)
        for day, percent in percent_by_day.items()
    ]


def make_edit(change_id, changed_at, operation="U", rule=1, **attributes):
    return change_id, rule, at(changed_at), operation, *entry(rule, **attributes)[1:]


@pytest.mark.parametrize(
    "run_day",
    [march(13), march(11), date(2000, 2, 29)],
    ids=["monday", "saturday", "month end"],
)
def test_replay_matches_daily_job_output(spark, tmp_path, run_day):
    messy_tables = tables.make_messy_tables(seed=7)
    as_of = run_day + timedelta(days=1)
    messy_tables["rule_results"].append(make_result(None, str(run_day), percent=60))
    source = tables.write(tmp_path, **messy_tables)
    results_df = read_results(spark, source)
    catalog_df = read_catalog(spark, source)

    spikes_df = replay.rate_spike_history(
        results_df, catalog_df, SPIKE_THRESHOLD_POINTS
    ).filter(F.col("run_date") == run_day)
    report_df = reports.rate_spike_report(spark, source, as_of=as_of)
    assert_rows(spikes_df.select(TABLE_KEY), report_df.select(TABLE_KEY).collect())

    breaches_df = replay.volume_breach_history(
        results_df, catalog_df, read_owners(spark, source)
    )
    report_df = reports.volume_threshold_breaches(spark, source, as_of=as_of)
    expected = (
        report_df.groupBy("table_name", "week_diff", "quarter_diff").count().collect()
    )
    assert_rows(
        breaches_df.filter(F.col("run_date") == run_day).drop("run_date"), expected
    )


def test_suppressed_alerts_do_not_extend_cooldown(spark, tmp_path):
    source = tables.write(
        tmp_path,
        rule_results=make_daily_results(1, dict.fromkeys([1, 2, 7, 8, 14, 20], 5)) * 2,
    )
    assert_rows(
        history.alert_cooldown(spark, source),
        [(1, march(1), 1, 2), (1, march(8), 2, 1), (1, march(20), 3, 0)],
    )


def test_failure_episode_ends_only_on_passing_day(spark, tmp_path):
    source = tables.write(
        tmp_path,
        rule_results=make_daily_results(
            1, {1: 0, 2: 5, 3: tables.NAN, 6: 9, 8: 0, 9: -1, 10: 100}
        ),
    )
    expected = [
        (1, march(2), march(6), 2, 9, march(8), 6),
        (1, march(10), march(10), 1, 100, None, None),
    ]
    assert_rows(history.failure_episodes(spark, source), expected)


def test_rule_is_overdue_only_after_exceeding_longest_gap_between_runs(spark, tmp_path):
    runs = (
        make_daily_results(1, {1: 0, 7: 0, 14: 0})
        + make_daily_results(2, {2: 0, 7: 0})
        + make_daily_results(3, {12: 0})
        + make_daily_results(4, {13: None})
    )
    source = tables.write(
        tmp_path, rule_results=runs, rule_catalog=[entry(rule) for rule in range(1, 6)]
    )
    statuses_df = audits.silent_active_rules(spark, source).select("rule_id", "status")
    assert_rows(
        statuses_df,
        [(1, "within_schedule"), (2, "overdue"), (3, "overdue"), (5, "never_ran")],
    )


def test_run_is_late_only_if_first_loaded_after_digest_start(spark, tmp_path):
    load_times = [
        (1, "06:00:00"),
        (1, "09:00:00"),
        (2, "06:00:00.000001"),
        (3, "07:59:59"),
    ]
    runs = [
        make_result(rule, "2000-03-01 23:59", loaded=f"2000-03-02 {time}")
        for rule, time in load_times
    ]
    source = tables.write(tmp_path, rule_results=[*runs, make_result(4, "2000-03-01")])
    assert_rows(
        audits.late_findings_missed(spark, source).select("rule_id", "minutes_late"),
        [(2, 0), (3, 119)],
    )
    sweep_df = audits.digest_hour_sweep(spark, source).filter(
        "digest_hour BETWEEN 5 AND 8"
    )
    assert_rows(sweep_df, [(5, 0, 3), (6, 1, 2), (7, 2, 1), (8, 3, 0)])


def test_catalog_versions_skip_noop_edits_and_valid_from_is_inclusive(spark, tmp_path):
    edits = [
        make_edit(9, "2000-03-02 06:00"),
        make_edit(8, "2000-03-03 06:00"),  # No-op update
        make_edit(
            6, "2000-03-04 06:00", domain="Lost"
        ),  # Superseded by the higher change ID at the same timestamp
        make_edit(7, "2000-03-04 06:00", "D"),
        make_edit(5, "2000-03-05 06:00", flag="N"),
    ]
    source = tables.write(
        tmp_path,
        catalog_changes=edits,
        rule_results=make_daily_results(1, dict.fromkeys(range(1, 8), 5)),
    )
    versions_df = history.catalog_version_history(spark, source)
    assert_rows(
        versions_df.selectExpr("version_no", "day(valid_from)", "day(valid_to)"),
        [(1, 2, 4), (2, 5, None)],
    )
    findings_df = history.findings_by_catalog_version(spark, source).select(
        "rule_state", "domain", "failing_runs"
    )
    expected = [
        ("unlogged", None, 1),
        ("active", "SALES", 2),
        ("deleted", None, 1),
        ("inactive", "SALES", 3),
    ]
    assert_rows(findings_df, expected)


def test_change_impact_windows_include_start_and_exclude_end(spark, tmp_path):
    changed_at = at("2000-02-15 10:30")
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=14)
    offsets = {
        -window - epsilon: 99,
        -window: 1,
        -window / 2: 2,
        -epsilon: 6,
        epsilon * 0: 10,
        window - epsilon: 30,
        window: 99,
    }
    runs = [
        make_result(1, changed_at + offset, percent=percent)
        for offset, percent in offsets.items()
    ]
    edits = [make_edit(1, str(changed_at)), make_edit(2, str(changed_at), rule=2)]
    impact_df = history.rule_change_impact(
        spark, tables.write(tmp_path, rule_results=runs, catalog_changes=edits)
    )
    assert_rows(
        impact_df,
        [(1, 1, changed_at, 3, 3, 2, 20), (2, 2, changed_at, 0, None, 0, None)],
    )


def test_redundant_rule_pairs_are_deduplicated_across_shared_tables(spark, tmp_path):
    base_rates = {day: day % 5 for day in range(1, 21)}
    doubled_rates = {day: 2 * percent for day, percent in base_rates.items()}
    constant_in_overlap = dict.fromkeys(base_rates, 0.1) | {25: 50}
    too_short = {**base_rates, 20: None}
    series = [base_rates, doubled_rates, constant_in_overlap, too_short, base_rates]
    source = tables.write(
        tmp_path,
        rule_results=[
            run
            for rule, values in enumerate(series, 1)
            for run in make_daily_results(rule, values)
        ],
        rule_catalog=[entry(rule, table) for rule in (1, 2, 3, 4) for table in "ab"]
        + [entry(5, "a", db="other")],
    )
    assert_rows(insights.redundant_rule_pairs(spark, source), [(1, 2, 20, 1)])


def test_unreachable_recipients_counts_only_failures_since_last_delivery(
    spark, tmp_path
):
    outcomes = {
        "gone": ["sent", "bounced", None],
        "never": ["bounced", "bounced"],
        "back": ["bounced", "bounced", "sent", "deferred"],
        "unlisted": ["bounced", "bounced"],
    }
    attempts = [
        (user, day, outcome)
        for user, daily in outcomes.items()
        for day, outcome in enumerate(daily, 1)
    ]
    delivery_log = [
        (
            attempt_id,
            "digest",
            march(day),
            "SALES",
            user,
            at("2000-03-09"),
            outcome,
            None,
        )
        for attempt_id, (user, day, outcome) in enumerate(attempts)
    ]
    owners = [("SALES", "a", "gone, never,back,gone", "0"), (None, None, "gone", None)]
    actual_df = alerts.unreachable_recipients(
        spark, tables.write(tmp_path, delivery_log=delivery_log, data_owners=owners)
    )
    assert_rows(
        actual_df, [("gone", march(1), march(2), 2, 2), ("never", None, march(1), 2, 1)]
    )
