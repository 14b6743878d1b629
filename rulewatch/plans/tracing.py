"""Intermediate steps of the daily jobs, exposed for debugging why an alert was or was not sent.

Each trace applies the same operator or expression as the job to its full input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.functions import numbers, periods, text
from rulewatch.operators import (
    catalog,
    digest,
    rate,
    rendering,
    results,
    routing,
    volume,
)
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.ordering import with_row_number
from rulewatch.settings import DEFAULT_AS_OF, DEFAULT_MAIL, MailSettings
from rulewatch.sources.inputs import Source, read_catalog, read_owners, read_results
from rulewatch.sources.schemas import RUN_KEY

# Date calculations: each run date in the results is treated as a job's ``as_of`` date.


def run_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Count results per run date, including null dates."""
    return (
        read_results(spark, source).groupBy("run_date").agg(F.count("*").alias("runs"))
    )


def reported_days(
    spark: SparkSession, source: Source, *, lag_days: int = 1
) -> DataFrame:
    """Return the reporting date for a job running on each date."""
    return run_dates(spark, source).withColumn(
        "reported_day", periods.days_before(F.col("run_date"), lag_days)
    )


def week_baseline_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start (Sunday) and end (Saturday) of each date's weekly baseline period."""
    return run_dates(spark, source).withColumns(
        periods.previous_week(F.col("run_date"))._asdict()
    )


def month_baseline_bounds(
    spark: SparkSession, source: Source, *, months: int = 3
) -> DataFrame:
    """Return the start and end of each date's baseline period of full calendar months."""
    return run_dates(spark, source).withColumns(
        periods.previous_months(F.col("run_date"), months)._asdict()
    )


def lookback_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exclusive lower bound of each date's volume lookback window."""
    cutoff = periods.months_before(F.col("run_date"), periods.VOLUME_LOOKBACK_MONTHS)
    return run_dates(spark, source).withColumn("cutoff", cutoff)


def report_date_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format each run date for reports."""
    return run_dates(spark, source).withColumn(
        "label", periods.format_iso_date(F.col("run_date"))
    )


def subject_date_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Format each run date for email subjects."""
    return run_dates(spark, source).withColumn(
        "label", periods.format_long_date(F.col("run_date"))
    )


# Inputs.


def run_day_results(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the results that the jobs evaluate for ``as_of``."""
    return results.filter_to_run_day(read_results(spark, source), as_of)


def partly_failed_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return the partial failures, which are eligible for a digest."""
    return results.filter_partial_failures(read_results(spark, source))


def lookback_results(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the results in the volume job's lookback window."""
    return results.filter_to_lookback(read_results(spark, source), as_of)


def usable_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each result's invalid percentage as used in baseline calculations."""
    return read_results(spark, source).select(
        *RUN_KEY, numbers.read_percent(F.col("col_invld_pct")).alias("percent")
    )


def active_catalog_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active catalog rows."""
    return catalog.get_active_rules(read_catalog(spark, source))


def domain_catalog_rows(
    spark: SparkSession, source: Source, *, domain: str = "BILLING"
) -> DataFrame:
    """Return the catalog rows for ``domain``."""
    return catalog.filter_by_domain(read_catalog(spark, source), domain)


def domain_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Map each distinct domain value in the catalog to the normalized name used in the digest."""
    return digest.with_domain(read_catalog(spark, source).select("data_dmn").distinct())


def active_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the domains eligible for a digest."""
    return catalog.get_active_domains(read_catalog(spark, source))


def distinct_rule_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tables and domains that the rate job maps each rule to."""
    return catalog.get_rule_details(read_catalog(spark, source))


# Digest job.


def catalogued_runs(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join each run-day result to all catalog rows for its rule."""
    return digest.join_catalog(
        run_day_results(spark, source, as_of=as_of), read_catalog(spark, source)
    )


def displayed_runs(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Select the digest columns for all catalogued run-day results, whether or not they failed."""
    return digest.select_digest_columns(
        digest.with_domain(catalogued_runs(spark, source, as_of=as_of)), "domain"
    )


def active_domain_findings(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the run day's partial failures in domains with an active rule."""
    return digest.daily_digest(
        read_results(spark, source), read_catalog(spark, source), as_of
    )


def finding_counts(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count digest findings per domain."""
    return routing.count_rows(
        active_domain_findings(spark, source, as_of=as_of), "domain"
    )


def digest_message_rows(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Render each domain's findings as HTML table rows for its message."""
    findings = active_domain_findings(spark, source, as_of=as_of)
    return rendering.render_rows_by_key(
        findings, ["domain"], rendering.DIGEST_LAYOUT, mail.max_body_bytes
    )


def digest_bodies(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Preview each domain's digest, including domains without an owner."""
    body = rendering.body_html(rendering.DIGEST_LAYOUT, mail)
    return digest_message_rows(spark, source, as_of=as_of, mail=mail).select(
        "domain", body.alias("body_html")
    )


def digest_addressees(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each domain that has findings, with its mailing list if one exists."""
    mailing_lists = routing.build_mailing_lists(read_owners(spark, source), "domain")
    joined = lookup_join(
        finding_counts(spark, source, as_of=as_of), mailing_lists, "domain", "left"
    )
    return joined.select(
        "domain", "row_count", text.to_header(F.col("recipients")).alias("to_header")
    )


# Rate job.


def week_baseline_inputs(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the percentage each result contributes to its rule's weekly baseline, or null if excluded."""
    week_percent = periods.value_in_period(
        numbers.finite_or_null(F.col("col_invld_pct")), periods.previous_week(as_of)
    )
    return read_results(spark, source).select(
        *RUN_KEY, week_percent.alias("week_percent")
    )


def rate_baselines(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the four baselines for each rule with a percentage in the last six months."""
    return rate.compute_rule_baselines(read_results(spark, source), as_of)


def runs_with_baselines(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join run-day results to their rules' baselines."""
    history = read_results(spark, source)
    return rate.with_baselines(
        rate.get_runs_to_evaluate(history, as_of), history, as_of
    )


def runs_with_tables(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join run-day results to their table details, which are null for rules missing from the catalog."""
    return rate.with_table_details(
        run_day_results(spark, source, as_of=as_of), read_catalog(spark, source)
    )


def rate_deviations(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each run-day result's deviation from all four baselines."""
    return rate.compute_run_deviations(read_results(spark, source), as_of)


def weekly_rate_moves(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare run-day results with the weekly baseline only."""
    runs = rate_deviations(spark, source, as_of=as_of)
    return runs.select(
        "rule_id", "today_invalid_pct", "last_week_avg", "diff_from_last_week"
    )


def weekly_spike_verdicts(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag spikes in the run-day results using the weekly baseline only."""
    is_spike = numbers.abs_exceeds(
        F.col("diff_from_last_week"), rate.SPIKE_THRESHOLD_POINTS
    )
    return weekly_rate_moves(spark, source, as_of=as_of).withColumn(
        "is_spike", is_spike
    )


def spiking_runs(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the run-day results that exceed the spike threshold for any baseline."""
    return rate.filter_spikes(
        rate_deviations(spark, source, as_of=as_of), rate.RULE_DIFFS
    )


def rate_table_sums(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum run-day deviations per table."""
    return rate.aggregate_by_table(
        rate.compute_grouped_deviations(read_results(spark, source), as_of),
        read_catalog(spark, source),
    )


def rate_report_positions(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each table's row number in the rate report."""
    tables = rate_table_sums(spark, source, as_of=as_of).select(
        "run_date", *rate.TABLE_KEY
    )
    return with_row_number(tables, [], rate.report_order(), "position").drop(
        "row_count"
    )


def spike_severity_ranks(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank tables with spikes by severity within each domain's message."""
    report = rate.spike_report(
        read_results(spark, source), read_catalog(spark, source), as_of
    )
    return digest.rank_by_severity(
        report.select(*rate.TABLE_KEY, "invalid_percent"), "domain"
    )


def rate_bodies(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Preview each domain's rate alert, including domains without an owner."""
    report = rate.spike_report(
        read_results(spark, source), read_catalog(spark, source), as_of
    )
    layout = rendering.build_rate_layout(rate.SPIKE_THRESHOLD_POINTS)
    rendered = rendering.render_rows_by_key(
        report, ["domain"], layout, mail.max_body_bytes
    )
    return rendered.select(
        "domain", rendering.body_html(layout, mail).alias("body_html")
    )


# Volume job.


def volume_weights(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the (historical, run-day) row pairs that each rule contributes to its tables' baselines."""
    weighted_rules = volume.weigh_rules(
        volume.compute_rule_volumes(read_results(spark, source), as_of),
        read_catalog(spark, source),
    )
    pair_counts = [
        (F.col(f"{period}_runs") * F.col("weight"))
        .cast("long")
        .alias(f"{period}_pairs")
        for period in volume.AVERAGE_COLUMNS
    ]
    return weighted_rules.select(
        "rule_id", "table_name", "today_total_count", *pair_counts
    )


def volume_baselines(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each table's run-day count and its two unrounded baselines."""
    baseline_totals = volume.compute_run_day_baselines(
        read_results(spark, source), read_catalog(spark, source), as_of
    )
    means = [
        F.try_divide(F.col(f"{period}_sum").cast("double"), f"{period}_runs").alias(
            name
        )
        for period, name in volume.AVERAGE_COLUMNS.items()
    ]
    return baseline_totals.select("table_name", "today_total_count", *means)


def volume_deviations(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each table's growth relative to its two baselines, as used in threshold checks."""
    return volume.trend_report(
        read_results(spark, source), read_catalog(spark, source), as_of
    )


def rounded_rule_volumes(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute a separate weekly baseline for each run-day rule, with the same rounding as reports."""
    mean = numbers.round_ratio(F.col("week_sum"), F.col("week_runs"))
    return volume.compute_rule_volumes(read_results(spark, source), as_of).select(
        "rule_id", mean.alias("last_week_avg")
    )


def volume_report_positions(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each table's row number in the volume report."""
    tables = volume_deviations(spark, source, as_of=as_of).select("table_name")
    return with_row_number(tables, [], [F.asc("table_name")], "position").drop(
        "row_count"
    )


def table_owner_pairs(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join each table's growth to its owner rows, whether or not a threshold is breached."""
    return routing.join_table_owners(
        volume_deviations(spark, source, as_of=as_of), read_owners(spark, source)
    )


def breach_recipients(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distinct recipients of each table's volume alert."""
    breaches = routing.find_threshold_breaches(
        volume_deviations(spark, source, as_of=as_of), read_owners(spark, source)
    )
    return routing.get_distinct_recipients(breaches, "table_name")


def volume_bodies(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    mail: MailSettings = DEFAULT_MAIL,
) -> DataFrame:
    """Preview each table's volume alert, whether or not a threshold is breached."""
    report = volume_deviations(spark, source, as_of=as_of).dropna(subset="table_name")
    layout = rendering.VOLUME_LAYOUT
    rendered = report.withColumn(
        "rows_html", rendering.render_report_row(report, layout)
    )
    return rendered.select(
        "table_name", rendering.body_html(layout, mail).alias("body_html")
    )


# Owners.


def distinct_owner_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate owner rows by address list, domain and table, ignoring thresholds."""
    return (
        read_owners(spark, source)
        .select("tech_owner_email", "domain", "table_name")
        .distinct()
    )


def owner_thresholds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each owner row with its parsed threshold."""
    return routing.with_threshold(read_owners(spark, source))


def owner_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per domain and recipient."""
    return routing.get_distinct_recipients(read_owners(spark, source), "domain")


def table_mailing_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Build the To header for each table's alert, assuming every owner's threshold is breached."""
    mailing_lists = routing.build_mailing_lists(
        read_owners(spark, source), "table_name"
    )
    return mailing_lists.select(
        "table_name", text.to_header(F.col("recipients")).alias("to_header")
    )


def possible_subjects(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    environment: str = DEFAULT_MAIL.environment,
) -> DataFrame:
    """Build the digest, rate and volume email subjects for each catalog row."""
    key_by_job = {"digest": "domain", "rate": "data_dmn", "volume": "src_tbl"}
    subjects = [
        F.when(
            F.col(key).isNotNull(),
            text.alert_subject(job, environment, F.col(key), as_of),
        ).alias(f"{job}_subject")
        for job, key in key_by_job.items()
    ]
    return digest.with_domain(read_catalog(spark, source)).select("rule_id", *subjects)
