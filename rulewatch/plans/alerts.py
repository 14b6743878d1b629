"""Daily alert jobs, and jobs that track alert routing and delivery."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.functions.text import to_header
from rulewatch.operators import (
    changes,
    delivery,
    digest,
    messages,
    rate,
    rendering,
    routing,
    volume,
)
from rulewatch.operators.catalog import get_active_domains
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.sizing import Sizing
from rulewatch.settings import DEFAULT_AS_OF, DEFAULT_MAIL, MailSettings
from rulewatch.sources.inputs import (
    Source,
    read_catalog,
    read_owners,
    read_results,
    read_table,
)
from rulewatch.sources.outbox import Outbox
from rulewatch.sources.scratch import output_folder, scratch_folder
from rulewatch.sources.sinks import replace_table, run_folder

_log = logging.getLogger(__name__)

DAILY_JOBS = tuple(messages.MESSAGE_BUILDERS)


def _inputs(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_results(spark, source),
        read_catalog(spark, source),
        read_owners(spark, source),
    )


def _open_outbox(spark: SparkSession, output: str | None) -> Outbox:
    return Outbox(spark, output_folder(spark, output, "outbox"))


def _write_run_partition(
    df: DataFrame, output: str | None, table: str, job: str, as_of: date
) -> DataFrame:
    return replace_table(
        df, run_folder(output_folder(df.sparkSession, output, table), job, as_of)
    )


def invalid_digest_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Write the day's digest messages to the ``outbox``, one per domain that has findings and recipients.

    Each message contains all of the domain's ``invalid_digest`` rows and is addressed to the owners listed under
    the uppercase domain name. A rerun overwrites the run's messages, even if the new result is empty.
    """
    alerts = messages.digest_messages(*_inputs(spark, source), as_of, mail)
    stored_alerts = _open_outbox(spark, output).write(alerts, "digest", as_of)
    return stored_alerts.select(
        "alert_key", "row_count", "to_header", "subject", "body_html"
    )


def rate_spike_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = rate.SPIKE_THRESHOLD_POINTS,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Write the day's rate messages to the ``outbox``, one per domain that has spikes and recipients.

    Each message contains the domain's ``rate_spike_report`` rows and is addressed to the owners whose domain
    exactly matches the catalog value. A rerun overwrites the run's messages, even if the new result is empty.
    """
    alerts = messages.rate_messages(*_inputs(spark, source), as_of, mail, threshold)
    stored_alerts = _open_outbox(spark, output).write(alerts, "rate", as_of)
    return stored_alerts.select(
        "alert_key", "row_count", "to_header", "subject", "body_html"
    )


def volume_spike_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Write the day's volume messages to the ``outbox``, one per table whose growth exceeds an owner's threshold.

    Each owner row has its own threshold and is notified only if the table exceeds both baselines by more than
    that threshold. A rerun overwrites the run's messages, even if the new result is empty.
    """
    alerts = messages.volume_messages(*_inputs(spark, source), as_of, mail)
    stored_alerts = _open_outbox(spark, output).write(alerts, "volume", as_of)
    return stored_alerts.select(
        "alert_key", "week_diff", "quarter_diff", "to_header", "subject", "body_html"
    )


def fill_outbox(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    jobs: Sequence[str] = DAILY_JOBS,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Run any of ``jobs`` with no completion marker in the outbox, and return the stored messages of all ``jobs``.

    All three inputs are validated before anything is written. An interrupted job has no completion
    marker, so it is rerun and its partial output is overwritten.
    """
    if not jobs or not set(jobs) <= set(DAILY_JOBS):
        raise ValueError(f"jobs must be some of {', '.join(DAILY_JOBS)}")
    inputs = _inputs(spark, source)
    outbox = _open_outbox(spark, output)
    selected_jobs = [job for job in DAILY_JOBS if job in jobs]
    for job in selected_jobs:
        if outbox.message_count(job, as_of) is None:
            outbox.write(
                messages.MESSAGE_BUILDERS[job](*inputs, as_of, mail), job, as_of
            )
        _log.info(
            "%s is finished for %s with %d messages",
            job,
            as_of,
            outbox.message_count(job, as_of),
        )
    return reduce(
        DataFrame.unionByName, [outbox.read(job, as_of) for job in selected_jobs]
    )


def daily_alert_run(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Run the digest, rate and volume jobs, writing to one ``outbox``. This is the scheduled entry point.

    The first pass runs only the digest, which needs just one day of results. The second resumes from
    the outbox's completion markers and runs the remaining jobs, exactly as a restart after a crash would.
    The job is idempotent: rerunning a completed day changes nothing.
    """
    output = output or scratch_folder(spark, "output")
    fill_outbox(spark, source, as_of=as_of, jobs=["digest"], mail=mail, output=output)
    stored_alerts = fill_outbox(spark, source, as_of=as_of, mail=mail, output=output)
    return stored_alerts.select(
        "job", "as_of", "alert_key", "row_count", "to_header", "subject"
    )


def rules_behind_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Run any incomplete daily jobs and list the rules that contributed to each message in the ``outbox``.

    These are the domain's rules with findings for a digest, the domain's rules with spikes for a rate
    alert, and the active rules that ran on the table for a volume alert.
    """
    stored_alerts = fill_outbox(spark, source, as_of=as_of, mail=mail, output=output)
    rules = messages.get_alerting_rules(
        read_results(spark, source), read_catalog(spark, source), as_of
    )
    return lookup_join(
        rules,
        stored_alerts.select("job", "alert_key", "row_count", "subject"),
        ["job", "alert_key"],
    )


def catalog_change_preview(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Preview how approved rule edits would affect the three daily jobs before merging. Nothing is written.

    Returns one row per message that the edits would add or remove, or whose rows or recipients would change.
    """
    results, catalog, owners = _inputs(spark, source)
    latest_edits = changes.CATALOG_EDITS.latest(
        read_table(spark, source, "catalog_changes")
    )
    catalog_versions = catalog, changes.CATALOG_EDITS.apply(catalog, latest_edits)
    return messages.diff_messages(
        *[
            messages.plan_deliveries(results, version, owners, as_of)
            for version in catalog_versions
        ]
    )


def digest_outbox_catch_up(
    spark: SparkSession,
    source: Source,
    *,
    first_as_of: date | None = None,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
    output: str | None = None,
) -> DataFrame:
    """Backfill the digests from ``first_as_of`` to ``as_of`` (one week by default) in a single pass after an outage.

    Existing outbox messages for those digests are overwritten. Other dates and jobs are unaffected.
    """
    start_date = first_as_of or as_of - timedelta(days=6)
    if start_date > as_of:
        raise ValueError(f"the first day, {start_date}, is after the last, {as_of}")
    alerts = messages.digest_messages(
        *_inputs(spark, source), start_date, mail, last_as_of=as_of
    )
    stored_alerts = _open_outbox(spark, output).write_days(
        alerts, "digest", start_date, as_of
    )
    return stored_alerts.select(
        "as_of", "alert_key", "row_count", "to_header", "subject"
    )


def resume_unsent_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Queue the day's undelivered digests so that an interrupted send can resume without duplicates.

    Returns one row per domain and recipient with no successful attempt in the delivery log, with the number
    of attempts so far. The result overwrites the run's ``queue`` partition.
    """
    results, catalog, owners = _inputs(spark, source)
    row_counts = routing.count_rows(
        digest.daily_digest(results, catalog, as_of), "domain"
    )
    expected_deliveries = lookup_join(
        routing.get_distinct_recipients(owners, "domain"), row_counts, "domain"
    ).withColumnRenamed("domain", "alert_key")
    queue = delivery.find_unsent(
        expected_deliveries, read_table(spark, source, "delivery_log"), "digest", as_of
    )
    return _write_run_partition(queue, output, "queue", "digest", as_of)


def recipient_alert_bundles(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    environment: str = DEFAULT_MAIL.environment,
) -> DataFrame:
    """Group the day's alerts by recipient, for owners who prefer a single summary.

    Returns one row per recipient, with their digest, rate and volume alert counts and newline-separated subjects.
    """
    return messages.summarize_by_recipient(*_inputs(spark, source), as_of, environment)


def digest_routing_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Compute the digest's routing statuses and write them to ``routing``.

    Returns one row per active domain, with status ``ready``, ``no_key`` (null domain), ``no_findings`` or
    ``no_owner``.
    """
    results, catalog, owners = _inputs(spark, source)
    row_counts = routing.count_rows(
        digest.daily_digest(results, catalog, as_of), "domain"
    )
    statuses = routing.get_domain_routing_status(
        get_active_domains(catalog).join(row_counts, "domain", "left"), owners
    )
    return _write_run_partition(statuses, output, "routing", "digest", as_of)


def rate_routing_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Compute the rate job's routing statuses and write them to ``routing``.

    Returns one row per domain with spikes, with status ``ready``, ``no_key`` (null domain) or ``no_owner``.
    """
    results, catalog, owners = _inputs(spark, source)
    row_counts = routing.count_rows(
        rate.spike_report(results, catalog, as_of), "domain"
    )
    return _write_run_partition(
        routing.get_domain_routing_status(row_counts, owners),
        output,
        "routing",
        "rate",
        as_of,
    )


def volume_routing_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Compute the volume job's routing statuses and write them to ``routing``.

    Returns one row per reported table, with status ``ready``, ``no_key`` (null table name), ``bad_threshold``
    (no parseable threshold), ``below_threshold`` (for every owner) or ``no_owner`` (no owner with an address).
    """
    results, catalog, owners = _inputs(spark, source)
    statuses = routing.get_table_routing_status(
        volume.trend_report(results, catalog, as_of), owners
    )
    return _write_run_partition(statuses, output, "routing", "volume", as_of)


def routing_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the routing statuses of all three daily jobs to ``routing``."""
    output = output or scratch_folder(spark, "output")
    jobs = {
        "digest": digest_routing_status,
        "rate": rate_routing_status,
        "volume": volume_routing_status,
    }
    statuses = [
        write_statuses(spark, source, as_of=as_of, output=output).select(
            F.lit(job).alias("job"), "alert_key", "status"
        )
        for job, write_statuses in jobs.items()
    ]
    return reduce(DataFrame.unionByName, statuses)


def domain_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """List the recipients of each domain, using the unnormalized domain names from the owner rows.

    Returns one row per domain with at least one recipient, with the ``To`` header of its messages.
    """
    return routing.build_mailing_lists(read_owners(spark, source), "domain").select(
        "domain",
        F.size("recipients").cast("long").alias("recipient_count"),
        to_header(F.col("recipients")).alias("to_header"),
    )


def render_digest_tables(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Render the digest as HTML fragments for embedding in a page or another message.

    Returns one row per domain with findings, whether or not it has an owner. ``rows_html`` holds one escaped
    table row per finding, worst first.
    """
    report = digest.daily_digest(
        read_results(spark, source), read_catalog(spark, source), as_of
    )
    return rendering.render_rows_by_key(
        report, ["domain"], rendering.DIGEST_LAYOUT, DEFAULT_MAIL.max_body_bytes
    )


def delivery_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivery outcomes to measure the mail relay's reliability.

    Returns one row per job and day. A delivery is one message to one recipient, and is classified as sent on the
    first attempt, sent after a retry or never sent. Duplicate deliveries are also counted.
    """
    return delivery.count_delivery_outcomes(read_table(spark, source, "delivery_log"))


def alert_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the expected deliveries of all three jobs with the delivery log, up to the last logged day.

    Returns one row per expected or logged message. Expected recipients are classified as reached, failed or never
    attempted, and anyone else who received it as wrongly reached. Expected deliveries are derived from the
    current state of the input tables.
    """
    results, catalog, owners = _inputs(spark, source)
    sizing = Sizing.of(results)
    expected_deliveries = messages.plan_historical_deliveries(
        results, catalog, owners, sizing
    )
    return delivery.audit_deliveries(
        expected_deliveries, read_table(spark, source, "delivery_log"), sizing
    )


def unreachable_recipients(
    spark: SparkSession, source: Source, *, min_days: int = 2
) -> DataFrame:
    """Find owner addresses with repeated delivery failures so that the owner lists can be corrected.

    Returns one row per address with failed attempts on at least ``min_days`` days since its last successful delivery.
    """
    return delivery.find_unreachable_recipients(
        read_table(spark, source, "delivery_log"), read_owners(spark, source), min_days
    )
