"""Boundary tests at and around each job's thresholds, with hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rulewatch import Inputs
from rulewatch.plans import alerts, audits, history, ingestion, insights, reports
from rulewatch.sources.schemas import SchemaError
from tests import tables
from tests.compare import assert_rows
from tests.tables import at, entry, make_result

RUN_DAY = at("2000-03-13")
AS_OF = date(2000, 3, 14)


def days_ago(days: int):
    return RUN_DAY - timedelta(days=days)


def test_row_count_at_exactly_90_percent_is_not_flagged(spark, tmp_path):
    counts = {0: (1000, 900, 899), 1: (1000, 900, 1000)}
    runs = [
        make_result(rule, days_ago(age), total)
        for age, totals in counts.items()
        for rule, total in enumerate(totals)
    ]
    source = tables.write(
        tmp_path, rule_results=runs, rule_catalog=map(entry, range(3))
    )
    assert_rows(
        audits.row_count_disagreements(spark, source),
        [("orders", RUN_DAY.date(), 3, 1, 899, 1000)],
    )


def test_volume_at_exactly_half_of_baseline_is_not_flagged(spark, tmp_path):
    counts = {
        "half": [50, 90, 100, 500],
        "under": [49, 90, 100, 500],
        "young": [1, 100, 100],
    }
    runs = [
        make_result(rule, days_ago(7 * weeks), total)
        for rule, totals in enumerate(counts.values())
        for weeks, total in enumerate(totals)
    ]
    source = tables.write(
        tmp_path,
        rule_results=runs,
        rule_catalog=[entry(*args) for args in enumerate(counts)],
    )
    assert_rows(audits.volume_drop_report(spark, source), [("under", 49, 100, 3, 51)])


def test_suggested_threshold_allows_breaches_on_exactly_2_percent_of_days(
    spark, tmp_path
):
    # Both series start on a Sunday and are constant until their last day.
    runs = [
        make_result(
            rule,
            at("2000-01-02") + timedelta(days=day),
            170 if day == 6 + n_days else 100,
        )
        for rule, n_days in enumerate((50, 49))
        for day in range(7 + n_days)
    ]
    source = tables.write(
        tmp_path, rule_results=runs, rule_catalog=[entry(0, "fifty"), entry(1, "fewer")]
    )
    assert_rows(
        insights.suggest_volume_thresholds(spark, source),
        [("fifty", 50, 0, 1), ("fewer", 49, 70, 0)],
    )


def test_disjoint_contact_groups_are_not_merged(spark, tmp_path):
    contacts = {
        "a": "p",
        "b": "p, q",
        "c": "q,r",
        "d": "P",
        "e": "s",
        "f": " s,t",
        "g": None,
    }
    source = tables.write(
        tmp_path,
        data_owners=[
            ("Sales", table, emails, "0") for table, emails in contacts.items()
        ],
    )
    groups = {"abc": 3, "d": 1, "ef": 2, "g": 0}
    expected = [
        (table, names[0], len(names), n_contacts)
        for names, n_contacts in groups.items()
        for table in names
    ]
    assert_rows(insights.owner_contact_groups(spark, source), expected)


def test_co_failing_tables_are_grouped_at_exactly_25_percent_overlap(spark, tmp_path):
    failing_days = {
        ("x", "a"): 3,
        ("x", "b"): 12,
        ("y", "a"): 3,
        ("y", "b"): 13,
        ("z", "a"): 2,
        ("z", "b"): 2,
    }
    runs = [
        make_result(rule, days_ago(age), percent=51)
        for rule, n in enumerate(failing_days.values())
        for age in range(n)
    ]
    catalog = [
        entry(rule, table, db=db) for rule, (db, table) in enumerate(failing_days)
    ]
    groups_df = insights.co_failing_table_groups(
        spark, tables.write(tmp_path, rule_results=runs, rule_catalog=catalog)
    )
    assert_rows(groups_df, [("x", "a", 3, "a", 2), ("x", "b", 12, "a", 2)])


def test_scorecard_counts_each_valid_result_once_per_grain(spark, tmp_path):
    valid_runs = [
        make_result(1, RUN_DAY, 100, 0),
        make_result(1, RUN_DAY, 100, 0),
        make_result(1, RUN_DAY, 50, 50),
    ]
    valid_runs += [make_result(9, RUN_DAY, 150, 30)]
    invalid_runs = [
        make_result(1, RUN_DAY, 0, 0),
        make_result(1, RUN_DAY, 50, 51),
        make_result(1, RUN_DAY, 50, -1),
        make_result(1, None),
    ]
    catalog = [entry(1, domain="Sales"), entry(1, domain="billing", flag="N")]
    source = tables.write(
        tmp_path, rule_results=valid_runs + invalid_runs, rule_catalog=catalog
    )
    matched_metrics = (3, 2, 250, 50, 20)
    unmatched_metrics = (1, 0, 150, 30, 20)
    labels = {
        "domain_pillar": ("BILLING", "VALIDITY"),
        "domain": ("BILLING", None),
        "pillar": (None, "VALIDITY"),
    }
    expected = [(grain, *names, *matched_metrics) for grain, names in labels.items()]
    expected += [(grain, None, None, *unmatched_metrics) for grain in labels] + [
        ("all", None, None, 4, 2, 400, 80, 20)
    ]
    assert_rows(
        reports.quality_scorecard(spark, source),
        [(date(2000, 3, 1), *row) for row in expected],
    )


def test_same_day_change_of_exactly_50_points_is_not_a_spike(spark, tmp_path):
    rates = {"level": (10, 60), "rise": (10, 60.5), "fall": (70, 19.5)}
    runs = [
        make_result(rule, day, percent=percent)
        for rule, percents in enumerate(rates.values())
        for day, percent in [
            ("2000-02-10", percents[0]),
            ("2000-03-08", percents[0]),
            ("2000-03-14", percents[1]),
        ]
    ]
    runs += [make_result(0, RUN_DAY, percent=99)]
    source = tables.write(
        tmp_path,
        rule_results=runs,
        rule_catalog=[entry(*args) for args in enumerate(rates)],
    )
    expected = [
        ("erp", "rise", "Sales", AS_OF, 60.5, 100, *[10] * 4, *[50.5] * 4),
        ("erp", "fall", "Sales", AS_OF, 19.5, 100, *[70] * 4, *[-50.5] * 4),
    ]
    assert_rows(reports.same_day_rate_spikes(spark, source), expected)


def test_health_overview_includes_every_signal(spark, tmp_path):
    runs = [
        make_result(1, day, 100, percent=10) for day in ("2000-02-10", "2000-03-08")
    ]
    runs += [
        make_result(1, RUN_DAY, 130, percent=20),
        make_result(2, RUN_DAY, 7, 7, 100),
        make_result(3, days_ago(1)),
    ]
    catalog = [entry(1, "steady"), entry(2, "broken"), entry(3, "silent")]
    overview_df = reports.table_health_overview(
        spark, tables.write(tmp_path, rule_results=runs, rule_catalog=catalog)
    )
    assert_rows(
        overview_df,
        [("steady", 1, 20, False, 130, 30, 30), ("broken", 0, None, True, 7, 7, 7)],
    )


def test_total_failure_report_uses_first_matching_reason(spark, tmp_path):
    cases = [
        (0, None, "empty_table"),
        (0, 100, "empty_table"),
        (None, 100, "unreadable"),
    ]
    cases += [
        (5, -0.01, "unreadable"),
        (5, 100, "total_failure"),
        (5, 100, "total_failure"),
    ]
    runs = [
        make_result(1, RUN_DAY, total, percent=percent) for total, percent, _ in cases
    ]
    runs += [
        make_result(1, RUN_DAY, 5, percent=percent)
        for percent in (0, 99.99, tables.INFINITY)
    ]
    runs += [make_result(1, days_ago(1), 0), make_result(2, RUN_DAY, 0)]
    catalog = [entry(1), entry(1, description="is still set"), entry(2, flag="y")]
    report_df = audits.total_failure_report(
        spark, tables.write(tmp_path, rule_results=runs, rule_catalog=catalog)
    )
    assert_rows(
        report_df,
        [
            (1, RUN_DAY, "erp", "orders", "Sales", *row)
            for row in [*cases, (5, None, "unreadable")]
        ],
    )


def test_digest_rows_render_exact_html(spark, tmp_path):
    runs = [
        make_result(1, RUN_DAY, 8, None, 1.005),
        make_result(1, RUN_DAY, 8, 3, 1.005),
        make_result(1, RUN_DAY, 9, 1, 20),
    ]
    source = tables.write(
        tmp_path,
        rule_results=runs,
        rule_catalog=[entry(1, description="a<b & \"c\" 'd'")],
    )
    prefix = "<tr><td>1</td><td>2000-03-13</td><td>orders</td><td>amount</td><td>Validity</td>"
    prefix += "<td>a&lt;b &amp; &quot;c&quot; &#x27;d&#x27;</td>"
    suffixes = [
        "<td>9</td><td>1</td><td>20.00</td>",
        "<td>8</td><td>3</td><td>1.01</td>",
        "<td>8</td><td></td><td>1.01</td>",
    ]
    assert_rows(
        alerts.render_digest_tables(spark, source),
        [("SALES", 3, "".join(f"{prefix}{suffix}</tr>" for suffix in suffixes))],
    )


def test_domain_recipient_and_alert_bundle_counts(spark, edge_data):
    counts_df = alerts.domain_recipients(spark, edge_data).drop("to_header")
    assert_rows(counts_df, [("FINANCE", 3), ("Finance", 2), ("Supply", 1)])
    bundles = {
        "a": (1, 1, 1),
        "b": (1, 0, 1),
        "c": (1, 0, 0),
        "d": (0, 1, 0),
        "e": (0, 1, 1),
    }
    expected = [
        (f"{user}@example.com", *alerts_by_job)
        for user, alerts_by_job in bundles.items()
    ]
    assert_rows(
        alerts.recipient_alert_bundles(spark, edge_data).drop("subjects"), expected
    )


def test_delivery_outcomes_counts_each_category(spark, tmp_path):
    attempts = [
        ("a", "sent"),
        ("a", "sent"),
        ("b", None),
        ("b", "sent"),
        ("c", "bounced"),
    ]
    delivery_log = [
        (n, "rate", AS_OF, "Sales", user, RUN_DAY, outcome, None)
        for n, (user, outcome) in enumerate(attempts)
    ]
    outcomes_df = alerts.delivery_outcomes(
        spark, tables.write(tmp_path, delivery_log=delivery_log)
    )
    assert_rows(outcomes_df, [("rate", AS_OF, 5, 3, 1, 1, 1, 1)])


def test_day_over_day_counts_new_ongoing_and_resolved_failures(spark, tmp_path):
    runs = [make_result(1, days_ago(age)) for age in (3, 2, 2, 0)]
    actual_df = history.digest_day_over_day(
        spark, tables.write(tmp_path, rule_results=runs, rule_catalog=[entry(1)])
    )
    expected_by_age = {
        3: (1, 1, 0, 0),
        2: (2, 0, 1, 0),
        1: (0, 0, 0, 1),
        0: (1, 1, 0, 0),
    }
    assert_rows(
        actual_df,
        [
            ("SALES", days_ago(age).date(), *counts)
            for age, counts in expected_by_age.items()
        ],
    )


def test_rolling_averages_and_latest_result_per_rule(spark, tmp_path):
    percents = [(0, 10), (0, 20), (6, 30), (7, 60), (29, 80), (30, 99)]
    source = tables.write(
        tmp_path,
        rule_results=[
            make_result(1, days_ago(age), percent=value) for age, value in percents
        ],
    )
    trend_df = history.rolling_rate_trend(spark, source).filter(
        F.col("run_date") == RUN_DAY.date()
    )
    assert_rows(trend_df, [(1, RUN_DAY.date(), 2, 15, 20, 40)])
    assert_rows(
        audits.latest_result_per_rule(spark, source), [(1, RUN_DAY, 100, 10, 20, 1)]
    )


def test_rate_at_exactly_five_deviations_is_not_an_outlier(spark, tmp_path):
    runs = [
        make_result(1, days_ago(age), percent=18 + 4 * (age % 2))
        for age in range(81, 92)
    ]
    runs += [make_result(1, RUN_DAY, percent=value) for value in (30, 30.5, 10, 9)]
    outliers_df = insights.robust_rate_outliers(
        spark, tables.write(tmp_path, rule_results=runs)
    )
    assert_rows(outliers_df, [(1, RUN_DAY, value, 10, 20, 2) for value in (30.5, 9)])


def test_deviation_equal_to_sweep_threshold_is_not_a_spike(spark, tmp_path):
    source = tables.write(
        tmp_path,
        rule_results=[make_result(1, RUN_DAY, percent=value) for value in (20, 30)],
    )
    assert_rows(
        history.rate_threshold_sweep(spark, source, thresholds=[10, 20, 30]),
        [(10, 2, 1, 1), (20, 1, 1, 1), (30, 0, 0, 0)],
    )


def test_reports_catalog_issues_and_owner_coverage_gaps(spark, tmp_path):
    catalog = [
        entry(1),
        entry(1),
        entry(2, " ", " Sales", "y"),
        entry(None, None, None, "N"),
    ]
    source = tables.write(
        tmp_path,
        rule_catalog=catalog,
        data_owners=[("SALES", "orders", "a@example.com", "1.5")],
    )
    expected_issues = [
        (1, "repeated", 2),
        (2, "bad_flag", 1),
        (2, "no_table", 1),
        (2, "padded_domain", 1),
        (None, "null_id", 1),
    ]
    assert_rows(ingestion.validate_rule_catalog(spark, source), expected_issues)
    assert_rows(
        audits.owner_coverage_gaps(spark, source),
        [("orders", "Sales", 1, True, False, False)],
    )


def test_growth_reports_filter_by_domain_and_table(spark, edge_data):
    assert_rows(
        reports.rate_growth_report(spark, edge_data, domain="supply").select(
            "table_name"
        ),
        [("stock",)],
    )
    assert_rows(
        reports.rate_growth_report(spark, edge_data, domain="supply", threshold=100), []
    )
    assert_rows(
        reports.volume_growth_report(spark, edge_data, table="invoices"),
        [("invoices", 1000, 375, 625, 200, 800)],
    )


def test_catalog_change_preview_shows_added_removed_and_changed_alerts(spark, tmp_path):
    edits = [
        (1, 903, RUN_DAY, "D", *[None] * 7),
        (2, 904, RUN_DAY, "U", *entry(904, "other", "FINANCE")[1:]),
    ]
    preview_df = alerts.catalog_change_preview(
        spark, tables.write(tmp_path, **tables.EDGE_CASE_TABLES, catalog_changes=edits)
    )
    expected = [
        ("digest", "FINANCE", "changed", 4, 3, "", ""),
        (
            "rate",
            "FINANCE",
            "added",
            0,
            1,
            "a@example.com, b@example.com, c@example.com",
            "",
        ),
        ("rate", "Supply", "removed", 1, 0, "", "e@example.com"),
        ("volume", "stock", "removed", 1, 0, "", "e@example.com"),
    ]
    assert_rows(preview_df, expected)


def test_string_ids_are_preserved_and_loaded_at_is_required_only_where_used(
    spark, tmp_path
):
    runs = [
        make_result(0, RUN_DAY),
        make_result(1, RUN_DAY),
        make_result(2, RUN_DAY, percent=0),
    ]
    source = tables.write(
        tmp_path,
        rule_results=runs,
        rule_catalog=map(entry, range(3)),
        data_owners=[("SALES", "x", "a@example.com", "0")],
    )
    locations = {
        table: str(tmp_path / f"text_{table}")
        for table in ("rule_results", "rule_catalog")
    }
    for table, location in locations.items():
        df = spark.read.parquet(f"{source}/{table}.parquet").drop("loaded_at")
        df.withColumn(
            "rule_id", F.lit(["R-17", "017", "17"])[F.col("rule_id")]
        ).write.parquet(location)
    alert_rules_df = alerts.rules_behind_alerts(spark, Inputs(source, locations)).drop(
        "subject"
    )
    assert_rows(
        alert_rules_df, [("digest", "SALES", rule, 2) for rule in ("R-17", "017")]
    )
    coerced_df = reports.invalid_digest(spark, Inputs(source, locations, coerce=True))
    assert_rows(coerced_df.select("rule_id"), [("R-17",), ("017",)])
    with pytest.raises(SchemaError, match="loaded_at is missing"):
        audits.late_findings_missed(spark, Inputs(source, locations))
