"""Test rule recommendation, rule execution and result digests for a monitored table."""

import json
from dataclasses import replace
from datetime import date

import pytest

from rulewatch import Inputs
from rulewatch.operators.rules import ParentRule, RowRule, RuleSet, rule_set_from_json
from rulewatch.plans import monitoring, reports
from rulewatch.sources.versioned import open_versioned
from tests import tables
from tests.compare import assert_rows


def make_order_line(quantity, ship_date):
    return 1, 1, quantity, 0.0, 0.1, "N", ship_date and tables.at(ship_date)


def test_recommended_rules_run_unmodified_and_match_reported_counts(spark, messy_data):
    recommendations = monitoring.rule_recommendation_sheet(spark, messy_data).collect()
    assert len({row.dq_pillar for row in recommendations}) == 6
    rules = [json.loads(row.definition) for row in recommendations]
    rule_config = {"table": "lineitem", "date_column": "l_shipdate", "rules": rules}
    results = monitoring.run_quality_rules(
        spark, messy_data, rule_set=rule_set_from_json(json.dumps(rule_config))
    )
    totals = results.groupBy("rule_id").sum("col_tot_cnt", "col_invld_cnt")
    assert_rows(
        totals,
        [(row.rule_id, row.rows_checked, row.rows_failing) for row in recommendations],
    )


def test_recommended_rules_detect_rare_violations(spark, tmp_path):
    ship_date = tables.at("2000-01-02")
    lines = [
        (key, 1, 1.0 + key % 50, 0.05, 0.1, ["A", "it's"][key % 2], ship_date)
        for key in range(1000)
    ]
    invalid_lines = [(5, 2, 9000.0, None, 0.1, "?", tables.at("1999-01-01"))]
    orders = [(key, tables.at("2000-01-01")) for key in range(1000)]
    recommendations = monitoring.rule_recommendation_sheet(
        spark, tables.write(tmp_path, lineitem=lines + invalid_lines, orders=orders)
    )
    violations = {
        "l_quantity": "Accuracy",
        "l_discount": "Completeness",
        "l_returnflag": "Validity",
        "l_shipdate": "Timeliness",
    }
    actual = recommendations.filter("rows_failing > 0").select(
        "src_col", "dq_pillar", "rows_failing", "advice"
    )
    duplicate_key_row = ("l_orderkey", "Uniqueness", 2, "adopt")
    assert_rows(
        actual,
        [
            duplicate_key_row,
            *[(*violation, 1, "adopt") for violation in violations.items()],
        ],
    )


def test_rerun_shuffles_and_compacts_only_affected_months(spark, tmp_path, capsys):
    rule_set = RuleSet("lineitem", "l_shipdate", [RowRule(1, "true")])
    for name, days in {
        "first": ["2000-01-31", "2000-02-01", "2000-02-02"],
        "second": ["2000-02-02"] * 2,
    }.items():
        source = tables.write(
            tmp_path / name, lineitem=[make_order_line(1, day) for day in days]
        )
        monitoring.run_quality_rules(
            spark, source, rule_set=rule_set, output=str(tmp_path)
        )
    log = open_versioned(spark, f"{tmp_path}/rule_results")
    january_folders = log.folders({"2000-01-01"})
    log.read_folders(january_folders).explain()
    assert january_folders and "Exchange" not in capsys.readouterr().out
    log.compact()
    assert log.folders({"2000-01-01"}) == january_folders and len(log.folders()) == 2
    assert_rows(
        log.read().selectExpr("day(run_date)", "col_tot_cnt"), [(31, 1), (1, 1), (2, 2)]
    )


def test_rerun_upserts_by_rule_and_date_and_output_is_readable_by_digest(
    spark, tmp_path
):
    output = str(tmp_path / "out")

    def run_rules(name, lines, *rules):
        source = tables.write(tmp_path / name, lineitem=lines)
        rule_set = RuleSet("lineitem", "l_shipdate", rules)
        stored = monitoring.run_quality_rules(
            spark, source, rule_set=rule_set, output=output
        )
        return stored.selectExpr("rule_id", "day(rule_run_dt)", "col_tot_cnt")

    quantity_rule = RowRule(1, "l_quantity > 40")
    run_rules(
        "first",
        [make_order_line(1, day) for day in ("2000-03-12", "2000-03-13", None)],
        quantity_rule,
        RowRule(2, "false"),
    )
    stored = run_rules(
        "second",
        [make_order_line(qty, day) for qty in (1, 50) for day in ("2000-03-13", None)],
        quantity_rule,
    )
    assert_rows(
        stored,
        [(1, 12, 1), (1, 13, 2), (1, None, 2), (2, 12, 1), (2, 13, 1), (2, None, 1)],
    )

    source = Inputs(
        tables.write(tmp_path, rule_catalog=[tables.entry(1)]),
        {"rule_results": f"{output}/rule_results"},
    )
    digest = reports.invalid_digest(spark, source, as_of=date(2000, 3, 14))
    assert_rows(digest.select("rule_id", "invalid_percent"), [(1, 50)])


def test_capture_writes_full_records_and_overwrites_previous_output(
    spark, messy_data, tmp_path
):
    monitoring.capture_invalid_records(spark, messy_data, output=str(tmp_path))
    returns_rule_set = replace(
        monitoring.ORDER_LINE_RULES, rules=[RowRule(10, "l_returnflag = 'R'")]
    )
    monitoring.capture_invalid_records(
        spark, messy_data, rule_set=returns_rule_set, output=str(tmp_path)
    )
    returns = (
        spark.read.parquet(f"{messy_data}/lineitem.parquet")
        .filter("l_returnflag = 'R'")
        .selectExpr("*", "'10'")
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/invalid_records/table=lineitem"),
        returns.collect(),
    )


def test_duplicate_parent_keys_do_not_cause_join_fanout(spark, tmp_path):
    orders = [(1, tables.at("2000-01-01"))] * 2
    source = tables.write(
        tmp_path, lineitem=[make_order_line(1, "2000-03-13")], orders=orders
    )
    rule_set = RuleSet(
        "lineitem", "l_shipdate", [ParentRule(1, "l_orderkey", "orders", "o_orderkey")]
    )
    counts = monitoring.run_quality_rules(spark, source, rule_set=rule_set).select(
        "col_tot_cnt", "col_invld_cnt"
    )
    assert_rows(counts, [(1, 0)])
    with pytest.raises(Exception, match="orders repeats the key 1"):
        monitoring.run_quality_rules(spark, source)


def test_rule_ids_must_be_unique():
    with pytest.raises(ValueError, match="its own id"):
        RuleSet("lineitem", "l_shipdate", [RowRule(1, "true"), RowRule(1, "false")])
