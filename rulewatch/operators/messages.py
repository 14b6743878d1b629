"""Build ready-to-send messages for the three daily jobs. Alerts without recipients are skipped."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.periods import Period, days_before
from rulewatch.functions.text import alert_subject, to_header
from rulewatch.operators import digest, rate, rendering, replay, routing, volume
from rulewatch.operators.catalog import get_active_rules
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    filter_to_period,
    filter_to_run_day,
    filter_partial_failures,
)
from rulewatch.operators.sizing import Sizing
from rulewatch.settings import MailSettings


def _alerts_to_messages(
    alerts: DataFrame,
    job: str,
    key: str,
    layout: rendering.MessageLayout,
    mail: MailSettings,
) -> DataFrame:
    """Convert rendered alerts with ``as_of`` and ``recipients`` columns into messages."""
    return alerts.withColumns(
        {
            "alert_key": F.col(key),
            "sender": F.lit(mail.sender),
            "to_header": to_header(F.col("recipients")),
            "subject": alert_subject(job, mail.environment, F.col(key), F.col("as_of")),
            "body_html": rendering.body_html(layout, mail),
        }
    ).drop(key, "rows_html")


def _build_domain_messages(
    report: DataFrame,
    owners: DataFrame,
    job: str,
    layout: rendering.MessageLayout,
    mail: MailSettings,
) -> DataFrame:
    """Build one message per ``as_of`` and ``domain`` in the report."""
    routable = lookup_join(
        report, routing.get_domains_with_recipients(owners), "domain", "left_semi"
    )
    alerts = rendering.render_rows_by_key(
        routable, ["as_of", "domain"], layout, mail.max_body_bytes
    )
    # Every remaining alert has a mailing list. The left join prevents Spark from broadcasting the message bodies.
    routed_alerts = lookup_join(
        alerts, routing.build_mailing_lists(owners, "domain"), "domain", "left"
    )
    return _alerts_to_messages(routed_alerts, job, "domain", layout, mail)


def digest_messages(
    results: DataFrame,
    catalog: DataFrame,
    owners: DataFrame,
    as_of: date,
    mail: MailSettings,
    last_as_of: date | None = None,
) -> DataFrame:
    """Build one message per domain with findings, for ``as_of`` or each day from ``as_of`` to ``last_as_of``."""
    run_period = Period(days_before(as_of, 1), days_before(last_as_of or as_of, 1))
    findings = digest.get_findings(
        filter_to_period(results, run_period), catalog
    ).withColumn("as_of", F.date_add("run_date", 1))
    report = digest.select_digest_columns(findings, "as_of", "domain")
    return _build_domain_messages(
        report, owners, "digest", rendering.DIGEST_LAYOUT, mail
    )


def rate_messages(
    results: DataFrame,
    catalog: DataFrame,
    owners: DataFrame,
    as_of: date,
    mail: MailSettings,
    threshold: float = rate.SPIKE_THRESHOLD_POINTS,
) -> DataFrame:
    """Build one message per domain whose tables have rate spikes. Catalog domain names are not normalized."""
    report = rate.spike_report(results, catalog, as_of, threshold).withColumn(
        "as_of", F.lit(as_of)
    )
    return _build_domain_messages(
        report, owners, "rate", rendering.build_rate_layout(threshold), mail
    )


def volume_messages(
    results: DataFrame,
    catalog: DataFrame,
    owners: DataFrame,
    as_of: date,
    mail: MailSettings,
) -> DataFrame:
    """Build one message per table, addressed to the owners whose individual threshold is breached."""
    report = volume.trend_report(results, catalog, as_of)
    layout = rendering.VOLUME_LAYOUT
    breaches = routing.find_threshold_breaches(report, owners).withColumn(
        "table_row", F.struct(*report.columns)
    )
    tables = routing.build_mailing_lists(breaches, "table_row").select(
        "table_row.*", "recipients"
    )
    row_count = F.lit(1).cast("long")
    alerts = tables.withColumns(
        {
            "as_of": F.lit(as_of),
            "row_count": row_count,
            "rows_html": rendering.render_report_row(report, layout),
        }
    )
    return _alerts_to_messages(alerts, "volume", "table_name", layout, mail)


# Message builders for the daily jobs, in execution order.
MESSAGE_BUILDERS = {
    "digest": digest_messages,
    "rate": rate_messages,
    "volume": volume_messages,
}


def union_by_job(dfs_by_job: Mapping[str, DataFrame], *col_names: str) -> DataFrame:
    """Union per-job DataFrames by position, prepending a ``job`` column and renaming the rest to ``col_names``."""
    return reduce(
        DataFrame.union,
        [
            df.select(F.lit(job), "*").toDF("job", *col_names)
            for job, df in dfs_by_job.items()
        ],
    )


def plan_deliveries(
    results: DataFrame, catalog: DataFrame, owners: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per message and ``recipient`` for the day, with its ``row_count``, without rendering bodies."""

    def plan_domain_deliveries(report: DataFrame) -> DataFrame:
        return lookup_join(
            routing.get_distinct_recipients(owners, "domain"),
            routing.count_rows(report, "domain"),
            "domain",
        )

    breaches = routing.find_threshold_breaches(
        volume.trend_report(results, catalog, as_of), owners
    )
    deliveries_by_job = {
        "digest": plan_domain_deliveries(digest.daily_digest(results, catalog, as_of)),
        "rate": plan_domain_deliveries(rate.spike_report(results, catalog, as_of)),
        "volume": routing.get_distinct_recipients(breaches, "table_name").withColumn(
            "row_count", F.lit(1)
        ),
    }
    return union_by_job(deliveries_by_job, "alert_key", "recipient", "row_count")


def summarize_by_recipient(
    results: DataFrame,
    catalog: DataFrame,
    owners: DataFrame,
    as_of: date,
    environment: str,
) -> DataFrame:
    """Return each recipient's alert count per job and the subjects of all their alerts."""
    subjects = [
        F.when(
            F.col("job") == job,
            alert_subject(job, environment, F.col("alert_key"), as_of),
        )
        for job in MESSAGE_BUILDERS
    ]
    return (
        plan_deliveries(results, catalog, owners, as_of)
        .groupBy("recipient")
        .agg(
            *[
                F.count_if(F.col("job") == job).alias(f"{job}_alerts")
                for job in MESSAGE_BUILDERS
            ],
            F.array_join(
                F.sort_array(F.collect_list(F.coalesce(*subjects))), "\n"
            ).alias("subjects"),
        )
    )


def diff_messages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return messages that differ between two ``plan_deliveries`` outputs, with their added and removed recipients."""
    combined = before.withColumnRenamed("row_count", "rows_before").unionByName(
        after.withColumnRenamed("row_count", "rows_after"), allowMissingColumns=True
    )
    counts = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    ]
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")

    def collect_missing_recipients(row_count: Column) -> Column:
        return to_header(
            F.sort_array(F.collect_list(F.when(row_count == 0, F.col("recipient"))))
        )

    change_type = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("changed")
        .alias("effect")
    )
    return (
        combined.groupBy("job", "alert_key", "recipient")
        .agg(*counts)
        .groupBy("job", "alert_key")
        .agg(
            *counts,
            collect_missing_recipients(rows_before).alias("recipients_gained"),
            collect_missing_recipients(rows_after).alias("recipients_lost"),
        )
        .filter(
            (rows_before != rows_after)
            | (F.concat("recipients_gained", "recipients_lost") != "")
        )
        .select(
            "job",
            "alert_key",
            change_type,
            rows_before,
            rows_after,
            "recipients_gained",
            "recipients_lost",
        )
    )


def get_alerting_rules(
    results: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return each ``rule_id`` that would contribute to the day's alert for a ``job`` and ``alert_key``."""
    daily_runs = filter_to_run_day(results, as_of)
    spikes = rate.filter_spikes(
        rate.compute_grouped_deviations(results, as_of), rate.RULE_DIFFS
    )
    inputs_by_job = {
        "digest": (
            filter_partial_failures(daily_runs),
            digest.filter_active_domains(catalog),
            "domain",
        ),
        "rate": (spikes, catalog, "data_dmn"),
        "volume": (daily_runs, get_active_rules(catalog), "src_tbl"),
    }
    rules_by_job = {
        job: lookup_join(
            catalog_rows, runs.select("rule_id").distinct(), "rule_id"
        ).select(key, "rule_id")
        for job, (runs, catalog_rows, key) in inputs_by_job.items()
    }
    return union_by_job(rules_by_job, "alert_key", "rule_id").distinct()


def plan_historical_deliveries(
    results: DataFrame, catalog: DataFrame, owners: DataFrame, sizing: Sizing
) -> DataFrame:
    """Replay the current tables to get one expected row per ``job``, ``as_of``, ``alert_key`` and ``recipient``."""
    output_cols = [F.date_add("run_date", 1), "alert_key", "recipient"]

    def plan_domain_deliveries(
        runs: DataFrame, catalog_rows: DataFrame, key: str
    ) -> DataFrame:
        joined = lookup_join(
            runs.select(*RULE_DAY_KEYS).distinct(),
            catalog_rows.select("rule_id", key).distinct(),
            "rule_id",
        )
        alert_days = joined.select("run_date", F.col(key).alias("alert_key")).distinct()
        recipients = routing.get_distinct_recipients(
            owners, "domain"
        ).withColumnRenamed("domain", "alert_key")
        return lookup_join(recipients, alert_days, "alert_key").select(*output_cols)

    recipient_thresholds = routing.explode_recipients(
        routing.with_threshold(owners), "table_name", "threshold"
    )
    min_thresholds = recipient_thresholds.groupBy("table_name", "recipient").agg(
        F.min("threshold").alias("threshold")
    )
    deliveries_by_job = {
        "digest": plan_domain_deliveries(
            filter_partial_failures(results),
            digest.filter_active_domains(catalog),
            "domain",
        ),
        "rate": plan_domain_deliveries(
            replay.get_spiking_rule_runs(results, rate.SPIKE_THRESHOLD_POINTS),
            catalog,
            "data_dmn",
        ),
        "volume": replay.find_daily_volume_breaches(
            results, catalog, min_thresholds, sizing
        )
        .withColumnRenamed("table_name", "alert_key")
        .select(*output_cols),
    }
    return union_by_job(deliveries_by_job, "as_of", "alert_key", "recipient")
