"""Tests for alert messages, routing, and outbox state across reruns and interruptions."""

from datetime import date
from xml.etree import ElementTree

import pytest

from rulewatch import Inputs, MailSettings
from rulewatch.operators import messages
from rulewatch.plans import alerts, tracing
from rulewatch.sources.files import Files
from rulewatch.sources.inputs import read_catalog, read_owners, read_results
from rulewatch.sources.outbox import Outbox
from rulewatch.sources.schemas import SchemaError
from tests import tables
from tests.compare import assert_rows
from tests.tables import entry, make_result

AS_OF = date(2000, 3, 14)
OWNER = [("SALES", "orders", "a@example.com", "0")]


def parse_table_cells(body):
    """Return the cell text of each table row in an HTML body. Raises if the body is not well formed."""
    return [
        [cell.text or "" for cell in row]
        for row in ElementTree.fromstring(body).findall(".//tbody/tr")
    ]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_fill_outbox_builds_expected_messages(spark, edge_data):
    mail = MailSettings("PROD", "alerts@example.com", 'https://example.com/?a=1&b="2"')
    outbox_rows = alerts.fill_outbox(spark, edge_data, mail=mail).collect()
    assert {
        row.subject: [address[0] for address in row.recipients] for row in outbox_rows
    } == {
        "<PROD> DQ Invalid Records - 14 March 2000 - FINANCE": ["a", "b", "c"],
        "<PROD> Spike Alert - Finance - 14 March 2000": ["a", "d"],
        "<PROD> Spike Alert - Supply - 14 March 2000": ["e"],
        "<PROD> Spike Alert - invoices - 14 March 2000": ["a", "b"],
        "<PROD> Spike Alert - stock - 14 March 2000": ["e"],
    }
    for row in outbox_rows:
        assert (row.sender, row.to_header) == (mail.sender, ", ".join(row.recipients))
        assert (
            ElementTree.fromstring(row.body_html).find(".//a").get("href")
            == mail.dashboard_url
        )
    cells = {row.alert_key: parse_table_cells(row.body_html) for row in outbox_rows}
    assert [row[-1] for row in cells["FINANCE"]] == ["80.00", "60.00", "10.00", "5.00"]
    assert cells["Supply"] == [
        [
            "wms",
            "stock",
            "Supply",
            "2000-03-13",
            "100.00",
            "50",
            *[""] * 4,
            *["100.00"] * 4,
        ]
    ]
    assert cells["invoices"] == [
        ["invoices", "1000", "375.00", "625.00", "200.00", "800.00"]
    ]


@pytest.mark.parametrize(
    ("preview", "width"),
    [(tracing.digest_bodies, 9), (tracing.rate_bodies, 14), (tracing.volume_bodies, 6)],
)
def test_bodies_are_well_formed_when_data_contains_markup(
    spark, messy_data, preview, width
):
    rows = [
        row
        for message in preview(spark, messy_data).collect()
        for row in parse_table_cells(message.body_html)
    ]
    assert rows and {len(row) for row in rows} == {width}


def test_routing_status_reports_skip_reasons(spark, edge_data):
    expected = {
        "digest": {
            "FINANCE": "ready",
            "SALES": "no_findings",
            "SUPPLY": "no_findings",
            None: "no_key",
        },
        "rate": {"Finance": "ready", "Supply": "ready", None: "no_key"},
        "volume": {
            "invoices": "ready",
            "stock": "ready",
            "leads": "no_owner",
            "picks": "bad_threshold",
        },
    }
    rows = [
        (job, *status)
        for job, statuses in expected.items()
        for status in statuses.items()
    ]
    assert_rows(alerts.routing_status(spark, edge_data), rows)


def test_alert_over_one_million_rows_produces_single_message(spark, tmp_path):
    runs = [make_result(1, "2000-03-13")] * 1001
    catalog = [entry(1, "", description="")] * 1000
    source = tables.write(
        tmp_path, rule_results=runs, rule_catalog=catalog, data_owners=OWNER
    )
    input_dfs = [
        read(spark, source) for read in (read_results, read_catalog, read_owners)
    ]
    messages_df = messages.digest_messages(*input_dfs, AS_OF, MailSettings()).select(
        "row_count", "subject"
    )
    assert_rows(
        messages_df, [(1_001_000, "<DEV> DQ Invalid Records - 14 March 2000 - SALES")]
    )


def test_oversized_alert_raises_error_with_alert_key(spark, edge_data):
    with pytest.raises(
        Exception, match=r"the alert for 2000-03-14 FINANCE needs \d+ bytes, over 300"
    ):
        alerts.invalid_digest_alerts(
            spark, edge_data, mail=MailSettings(max_body_bytes=300)
        )


def test_rerun_without_findings_clears_previous_messages(spark, edge_data, tmp_path):
    output = str(tmp_path)
    outbox_path = str(tmp_path / "outbox")
    assert alerts.invalid_digest_alerts(spark, edge_data, output=output).count() == 1
    no_results_source = tables.write(
        tmp_path, **tables.EDGE_CASE_TABLES | {"rule_results": []}
    )
    assert alerts.invalid_digest_alerts(
        spark, no_results_source, output=output
    ).isEmpty()
    assert spark.read.parquet(outbox_path).isEmpty()
    assert Outbox(spark, outbox_path).message_count("digest", AS_OF) == 0


def test_restart_reruns_only_incomplete_jobs(spark, edge_data, tmp_path, monkeypatch):
    original_publish = Files.publish_json

    def fail_on_rate_receipt(files, path, content):
        if "job=rate" in path:
            raise InterruptedError
        original_publish(files, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "publish_json", fail_on_rate_receipt)
        alerts.daily_alert_run(spark, edge_data, output=str(tmp_path))
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    digest_mtimes = get_file_mtimes(tmp_path / "outbox/job=digest")
    assert (
        outbox.message_count("digest", AS_OF),
        outbox.message_count("rate", AS_OF),
    ) == (1, None)

    assert alerts.daily_alert_run(spark, edge_data, output=str(tmp_path)).count() == 5
    assert [outbox.message_count(job, AS_OF) for job in alerts.DAILY_JOBS] == [1, 2, 2]
    assert get_file_mtimes(tmp_path / "outbox/job=digest") == digest_mtimes

    completed_mtimes = get_file_mtimes(tmp_path)
    assert alerts.daily_alert_run(spark, edge_data, output=str(tmp_path)).count() == 5
    assert get_file_mtimes(tmp_path) == completed_mtimes


def test_writes_nothing_when_any_input_schema_is_invalid(spark, edge_data, tmp_path):
    invalid_inputs = Inputs(
        edge_data, {"data_owners": f"{edge_data}/rule_catalog.parquet"}
    )
    with pytest.raises(SchemaError, match="tech_owner_email is missing"):
        alerts.daily_alert_run(spark, invalid_inputs, output=str(tmp_path))
    assert not get_file_mtimes(tmp_path)


def test_backfill_overwrites_only_digest_partitions_in_range(spark, tmp_path):
    def run_backfill(start_day, end_day, *failing_days):
        runs = [make_result(1, f"2000-03-{day:02}") for day in failing_days]
        source = tables.write(
            tmp_path / f"in{start_day}",
            rule_results=runs,
            rule_catalog=[entry(1)],
            data_owners=OWNER,
        )
        date_range = {
            "first_as_of": date(2000, 3, start_day),
            "as_of": date(2000, 3, end_day),
        }
        backfilled_df = alerts.digest_outbox_catch_up(
            spark, source, **date_range, output=str(tmp_path)
        )
        return source, sorted(row.as_of.day for row in backfilled_df.collect())

    source, days = run_backfill(1, 9, 1, 3, 4, 8)
    assert days == [2, 4, 5, 9]
    alerts.volume_spike_alerts(
        spark, source, as_of=date(2000, 3, 4), output=str(tmp_path)
    )
    assert run_backfill(3, 6, 4, 5, 7)[1] == [5, 6]
    outbox_df = spark.read.parquet(f"{tmp_path}/outbox").selectExpr("job", "day(as_of)")
    assert_rows(
        outbox_df,
        [("digest", 2), ("digest", 5), ("digest", 6), ("digest", 9), ("volume", 4)],
    )


def test_queue_contains_only_pending_recipients(spark, tmp_path):
    def get_pending_recipients(*attempts):
        delivery_log = [
            (
                attempt_id,
                "digest",
                AS_OF,
                "FINANCE",
                f"{user}@example.com",
                tables.at("2000-03-14"),
                outcome,
                None,
            )
            for attempt_id, (user, outcome) in enumerate(attempts)
        ]
        source = tables.write(
            tmp_path / f"in{len(delivery_log)}",
            **tables.EDGE_CASE_TABLES,
            delivery_log=delivery_log,
        )
        pending_rows = alerts.resume_unsent_alerts(
            spark, source, output=str(tmp_path)
        ).collect()
        return {row.recipient[0]: row.earlier_attempts for row in pending_rows}

    assert get_pending_recipients(("a", "sent"), ("b", "deferred"), ("b", None)) == {
        "b": 2,
        "c": 0,
    }
    assert get_pending_recipients(("a", "sent"), ("b", "sent")) == {"c": 0}
