"""Test the daily reports against hand-calculated expected values."""

from datetime import date

import pytest

from rulewatch.plans import history, reports, tracing
from tests import tables
from tests.compare import assert_rows
from tests.tables import entry, make_result

RUN_DAY = date(2000, 3, 13)


def make_row_without_history(db, table, domain, percent, total):
    return (db, table, domain, RUN_DAY, percent, total, *[None] * 4, *[percent] * 4)


LEADS = make_row_without_history("crm", "leads", None, 60, 20)
STOCK = make_row_without_history("wms", "stock", "Supply", 100, 50)
UNKNOWN = make_row_without_history(None, None, None, 70, 10)


def test_digest_includes_inactive_rules_in_active_domains_and_excludes_total_failures(
    spark, edge_data
):
    digest = reports.invalid_digest(spark, edge_data).select(
        "domain", "severity_rank", "rule_id", "invalid_percent"
    )
    assert_rows(
        digest,
        [
            ("FINANCE", *row)
            for row in [(1, 901, 80), (2, 902, 60), (3, 902, 10), (4, 903, 5)]
        ],
    )


@pytest.mark.parametrize(
    ("domain", "findings"), [("finance", 4), ("FINANCE ", 0), ("x' OR '1'='1", 0)]
)
def test_domain_filter_is_treated_as_literal(spark, edge_data, domain, findings):
    assert (
        reports.invalid_digest_for_domain(spark, edge_data, domain=domain).count()
        == findings
    )


def test_rate_baselines_respect_period_boundaries(spark, edge_data):
    expected = [
        (901, 15, 20, 20, 24),
        (902, 70, 70, 70, 70),
        (907, 1, None, None, None),
    ]
    assert_rows(tracing.rate_baselines(spark, edge_data), expected)


def test_rate_report_sums_runs_and_sorts_rows(spark, edge_data):
    assert [
        tuple(row) for row in reports.rate_trend_report(spark, edge_data).collect()
    ] == [
        UNKNOWN,
        LEADS,
        (
            "erp",
            "invoices",
            "Finance",
            RUN_DAY,
            150,
            2500,
            155,
            160,
            160,
            164,
            -5,
            -10,
            -10,
            -14,
        ),
        make_row_without_history("erp", "refunds", "FINANCE", 5, 40),
        make_row_without_history("wms", "bins", "Legacy", 50, 10),
        make_row_without_history("wms", "picks", "Supply", None, 0),
        STOCK,
    ]


def test_rate_report_filters_by_domain(spark, edge_data):
    filtered = reports.rate_trend_report(spark, edge_data, domain="finance")
    assert_rows(filtered.select("table_name"), [("invoices",), ("refunds",)])


def test_opposite_deviations_cancel_only_in_table_level_report(spark, edge_data):
    invoices = (
        "erp",
        "invoices",
        "Finance",
        RUN_DAY,
        90,
        1500,
        85,
        90,
        90,
        94,
        5,
        0,
        0,
        -4,
    )
    assert_rows(
        reports.rate_spike_report(spark, edge_data), [invoices, LEADS, STOCK, UNKNOWN]
    )
    assert_rows(
        reports.rate_spike_report_by_table(spark, edge_data), [LEADS, STOCK, UNKNOWN]
    )
    assert_rows(reports.rate_spike_report(spark, edge_data, threshold=70), [STOCK])


def test_rerun_doubles_rule_weight_in_volume_baselines(spark, edge_data):
    expected = [
        ("invoices", 1000, 375, 625, 200, 800),
        ("leads", 20, None, 20, None, 20),
        ("picks", 0, None, 0, None, 0),
        ("stock", 50, None, 50, None, 50),
    ]
    assert [
        tuple(row) for row in reports.volume_trend_report(spark, edge_data).collect()
    ] == expected
    assert_rows(
        reports.volume_growth_report(spark, edge_data, threshold=20),
        [expected[0], expected[3]],
    )
    assert_rows(
        reports.volume_report_for_table(spark, edge_data, table="invoices"),
        expected[:1],
    )


def test_growth_uses_unrounded_values_and_thresholds_use_rounded_values(
    spark, tmp_path
):
    baseline_runs = [
        make_result(1, day, total)
        for day in ("2000-02-10", "2000-03-08")
        for total in [10] * 999 + [9]
    ]
    source = tables.write(
        tmp_path,
        rule_results=[*baseline_runs, make_result(1, "2000-03-13", 11)],
        rule_catalog=[entry(1)],
        data_owners=[("Sales", "orders", "a@example.com", "1")],
    )
    assert_rows(
        reports.volume_growth_report(spark, source), [("orders", 11, 10, 1, 10, 1)]
    )
    assert reports.volume_threshold_breaches(spark, source).isEmpty()
    assert (
        history.volume_spike_backfill(spark, source)
        .filter("run_date = '2000-03-13'")
        .isEmpty()
    )


def test_volume_sums_exceed_int64_without_overflow(spark, tmp_path):
    runs = [
        make_result(1, day, 2**62) for day in ("2000-03-06", "2000-03-07", "2000-03-13")
    ] * 3
    source = tables.write(tmp_path, rule_results=runs, rule_catalog=[entry(1)] * 2)
    assert_rows(
        reports.volume_trend_report(spark, source),
        [("orders", 2**62, 2**62, 0, None, 2**62)],
    )


@pytest.mark.parametrize(
    ("as_of", "baselines"),
    [(date(2000, 3, 12), (15, 20)), (date(2000, 3, 1), (None, 20))],
    ids=["sunday", "first of the month"],
)
def test_baseline_period_can_include_run_date(spark, edge_data, as_of, baselines):
    runs = reports.rate_run_deviations(spark, edge_data, as_of=as_of)
    assert_rows(
        runs.select("today_invalid_pct", "last_week_avg", "last_month_avg"),
        [(20, *baselines)],
    )
