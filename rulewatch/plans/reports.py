"""Daily reports that feed the alerts. Each evaluates the day before ``as_of`` unless stated otherwise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulewatch.operators import digest, rate, routing, scorecards, volume
from rulewatch.operators.catalog import TABLE_DETAIL_COLUMNS, filter_by_domain
from rulewatch.operators.retention import with_month_start
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.inputs import Source, read_catalog, read_owners, read_results
from rulewatch.sources.scratch import output_folder
from rulewatch.sources.sinks import DatePartitionedTable


def _inputs(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    return read_results(spark, source), read_catalog(spark, source)


def invalid_digest(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank yesterday's partial failures (runs where some but not all rows failed) within each domain.

    Returns one row per run and matching catalog row, for every domain with an active rule, ranked by
    descending invalid percentage. Runs where every row failed are covered by ``total_failure_report``.
    """
    return digest.build_ranked_digest(*_inputs(spark, source), as_of)


def invalid_digest_for_domain(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    domain: str = "BILLING"
) -> DataFrame:
    """Return ``invalid_digest`` for a single domain. Matching is case-insensitive but does not trim whitespace."""
    results, catalog = _inputs(spark, source)
    return digest.build_ranked_digest(results, filter_by_domain(catalog, domain), as_of)


def rate_trend_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    domain: str | None = None
) -> DataFrame:
    """Report the deviation of yesterday's invalid percentages from their baselines, per table.

    Returns one row per database, table and domain, sorted in that order and optionally filtered to ``domain``.
    Each run is compared with its rule's mean over last week and the last 1, 3 and 6 full months, and the
    values are summed across runs.
    """
    report = rate.build_trend_report(*_inputs(spark, source), as_of)
    return (
        report if domain is None else filter_by_domain(report, domain, "domain")
    ).orderBy(*rate.report_order())


def rate_spike_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = rate.SPIKE_THRESHOLD_POINTS
) -> DataFrame:
    """Report tables where an individual run spiked yesterday. This is the input to the rate alerts.

    A run spikes if it is more than ``threshold`` percentage points above or below any of its baselines.
    The columns match ``rate_trend_report`` but are summed over the spiking runs only.
    """
    return rate.spike_report(*_inputs(spark, source), as_of, threshold)


def rate_spike_report_by_table(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = rate.SPIKE_THRESHOLD_POINTS
) -> DataFrame:
    """Report table-level spikes, including those caused by many small deviations combined.

    Returns the rows of ``rate_trend_report`` with a summed difference beyond ``threshold`` in either direction.
    """
    return rate.filter_spikes(
        rate.build_trend_report(*_inputs(spark, source), as_of),
        rate.TABLE_DIFFS,
        threshold,
    )


def rate_growth_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = 1,
    domain: str | None = None
) -> DataFrame:
    """Report tables with rising invalid rates as an early warning before they spike.

    Returns the rows of ``rate_trend_report`` with a summed difference above ``threshold``, optionally
    filtered to ``domain``.
    """
    report = rate.filter_rate_increases(
        rate.build_trend_report(*_inputs(spark, source), as_of), threshold
    )
    return report if domain is None else filter_by_domain(report, domain, "domain")


def same_day_rate_spikes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = rate.SPIKE_THRESHOLD_POINTS
) -> DataFrame:
    """Run ``rate_spike_report`` on the results for ``as_of`` itself to detect spikes a day earlier."""
    return rate.spike_report(*_inputs(spark, source), as_of, threshold, lag_days=0)


def rate_run_deviations(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down the table-level rate reports by run.

    Returns one row per run from yesterday and table mapped to its rule, with the rule's four baselines and
    the run's deviations from them. A run whose rule is not in the catalog appears once, with a null table.
    """
    results, catalog = _inputs(spark, source)
    runs = rate.with_table_details(rate.compute_run_deviations(results, as_of), catalog)
    return rate.snap_columns_to_zero(runs, rate.RULE_DIFFS).select(
        "rule_id",
        "run_date",
        "today_invalid_pct",
        "total_count",
        *TABLE_DETAIL_COLUMNS,
        *rate.RULE_AVERAGES,
        *rate.RULE_DIFFS
    )


def volume_trend_report(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the deviation of yesterday's row counts from their baselines, sorted by table name.

    Returns one row per table with an active rule that ran. The count is the maximum number of rows checked
    by any rule, and the baselines are those rules' mean counts over last week and the last quarter.
    """
    return volume.trend_report(*_inputs(spark, source), as_of).orderBy("table_name")


def volume_growth_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = 1,
    table: str | None = None
) -> DataFrame:
    """Report tables whose row counts grew, regardless of owner thresholds.

    Returns the rows of ``volume_trend_report`` that exceed either baseline by more than ``threshold``
    rows before rounding, optionally filtered to ``table``.
    """
    baselines = volume.compute_run_day_baselines(*_inputs(spark, source), as_of)
    report = volume.compute_deviations(
        volume.filter_growing_tables(baselines, threshold)
    )
    return (report if table is None else volume.filter_to_table(report, table)).orderBy(
        "table_name"
    )


def owner_growth_watchlist(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report rate and volume growth for each owner's tables, including growth below the owner's threshold.

    Returns one row per recipient, uppercased domain and table that appears in either growth report.
    """
    growth_reports = [
        report_fn(spark, source, as_of=as_of)
        for report_fn in (rate_growth_report, volume_growth_report)
    ]
    return scorecards.build_watchlist(read_owners(spark, source), *growth_reports)


def volume_report_for_table(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    table: str = "usage_events"
) -> DataFrame:
    """Return the ``volume_trend_report`` row for a single table, or no rows if none of its rules ran."""
    return volume.build_table_report(*_inputs(spark, source), as_of, table)


def volume_threshold_breaches(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the threshold breaches that trigger volume alerts.

    Returns one row per owner row whose threshold is below both of its table's rounded differences, whether
    or not it has an email address.
    """
    report = volume.trend_report(*_inputs(spark, source), as_of)
    return routing.find_threshold_breaches(report, read_owners(spark, source)).select(
        "table_name",
        "domain",
        "tech_owner_email",
        "threshold",
        "week_diff",
        "quarter_diff",
    )


def table_health_overview(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the health of each table.

    Returns one row per table name in the digest, rate spike report or volume report, with its findings,
    worst finding, spike status and volume growth.
    """
    return scorecards.summarize_table_health(*_inputs(spark, source), as_of)


def worst_rules_per_domain(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 30,
    top: int = 10
) -> DataFrame:
    """Rank each domain's rules by invalid row count to help prioritize data fixes.

    Returns the ``top`` active rules per domain over the ``days`` days before ``as_of``. Ties are broken by
    ascending rule id.
    """
    return scorecards.rank_rules_by_invalid_rows(
        *_inputs(spark, source), as_of, days, top
    )


def quality_scorecard(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard's ``scorecard`` table, partitioned by month.

    Counts runs, passes, checked rows and invalid rows per month at four grains: by domain and pillar, by each
    alone, and overall. Both labels are uppercased. Results with invalid counts are excluded. A rerun
    overwrites every month that has results in ``source``, even if none of them are valid.
    """
    scorecard = scorecards.build_monthly_scorecard(*_inputs(spark, source))
    table = DatePartitionedTable(
        spark,
        output_folder(spark, output, "scorecard"),
        scorecard.schema,
        "month_start",
    )
    results = with_month_start(read_results(spark, source))
    table.replace_dates(
        scorecard, covered=table.dates_of(results) if table.dates() else ()
    )
    return table.read()
