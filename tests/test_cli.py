"""Tests for the command-line interface."""

import json
from datetime import UTC, date, datetime

import pytest

from rulewatch import cli
from tests.compare import assert_rows


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    assert abs((parse(["invalid_digest"]).as_of - datetime.now(UTC).date()).days) <= 1
    assert parse(["rate_threshold_sweep", "--thresholds", "5", "15"]).thresholds == [
        5,
        15,
    ]
    assert parse(["triage_failing_rules", "--no-refit"]).refit is False
    assert parse(
        ["digest_outbox_catch_up", "--first-as-of", "2000-03-01"]
    ).first_as_of == date(2000, 3, 1)
    with pytest.raises(SystemExit):
        parse(["volume_forecast"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_environment_options_override_shared_options(spark, edge_data, tmp_path):
    (tmp_path / "shared.args").write_text(
        f"--source={edge_data}\n--environment=DEV\n--sender=dq@example.com\n"
    )
    (tmp_path / "qa.args").write_text(f"--environment=QA\n--output={tmp_path}\n")
    cli.main(
        [
            "invalid_digest_alerts",
            f"@{tmp_path}/shared.args",
            f"@{tmp_path}/qa.args",
            "--as-of",
            "2000-03-14",
        ]
    )
    outbox_df = spark.read.parquet(f"{tmp_path}/outbox").select(
        "job", "sender", "subject"
    )
    assert_rows(
        outbox_df,
        [
            (
                "digest",
                "dq@example.com",
                "<QA> DQ Invalid Records - 14 March 2000 - FINANCE",
            )
        ],
    )


def test_save_option_writes_report(spark, edge_data, tmp_path):
    owners_input = f"data_owners={edge_data}/data_owners.parquet"
    cli.main(
        ["domain_recipients", "--input", owners_input, "--save", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_loads_rule_set_from_file(spark, messy_data, tmp_path):
    rules = [{"kind": "unique", "rule_id": 7, "columns": ["o_orderkey"]}]
    (tmp_path / "rules.json").write_text(
        json.dumps({"table": "orders", "date_column": "o_orderdate", "rules": rules})
    )
    options = [
        "--source",
        messy_data,
        "--rule-set",
        f"{tmp_path}/rules.json",
        "--save",
        f"{tmp_path}/out",
    ]
    cli.main(["run_quality_rules", *options])
    totals_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .groupBy("rule_id")
        .sum("col_tot_cnt", "col_invld_cnt")
    )
    assert_rows(totals_df, [(7, 30, 0)])
