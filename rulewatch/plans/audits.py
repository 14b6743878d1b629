"""Audit jobs that detect problems the daily alerts do not cover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulewatch.operators import blind_spots
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.inputs import (
    Source,
    read_catalog,
    read_owners,
    read_results,
    read_results_with_load_times,
)


def silent_active_rules(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find active rules that have stopped running. They produce no findings, so the daily jobs miss them.

    Returns one row per active rule with no result yesterday. The status is ``never_ran``, ``within_schedule``
    if the rule has had a gap this long before, or ``overdue`` otherwise.
    """
    return blind_spots.find_silent_rules(
        read_results(spark, source), read_catalog(spark, source), as_of
    )


def total_failure_report(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report the total failures and unusable results that the digest excludes.

    Returns one row per run and table for yesterday's runs of active rules that are classified as
    ``empty_table``, ``unreadable`` or ``total_failure``.
    """
    return blind_spots.find_total_failures(
        read_results(spark, source), read_catalog(spark, source), as_of
    )


def volume_drop_report(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Detect row count drops that suggest missing loads, since volume alerts only trigger on growth.

    Returns one row per table whose row count yesterday was below half its median for the same weekday over the
    previous eight weeks. At least three of those weeks must have a count.
    """
    return blind_spots.find_volume_drops(
        read_results(spark, source), read_catalog(spark, source), as_of
    )


def uncatalogued_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find rules that are missing from the catalog, whose results cannot be routed to an owner.

    Returns one row per rule, with its run count, failing run count and when it was first and last seen. Results
    with a null rule ID are grouped into one row.
    """
    return blind_spots.find_uncatalogued_rules(
        read_results(spark, source), read_catalog(spark, source)
    )


def owner_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in the owner list that would leave an alert without recipients.

    Returns one row per actively monitored table and domain for which the digest, rate or volume job
    would find no recipient, with a flag for each job.
    """
    return blind_spots.find_coverage_gaps(
        read_catalog(spark, source), read_owners(spark, source)
    )


def row_count_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Find row count mismatches between rules on the same table, which can cause false volume alerts.

    A rule that checks only part of a table lowers the table's baselines. Returns one row per table and date
    where one active rule's row count was below 90% of another's.
    """
    return blind_spots.find_row_count_mismatches(
        read_results(spark, source), read_catalog(spark, source)
    )


def late_findings_missed(
    spark: SparkSession, source: Source, *, digest_hour: int = 6
) -> DataFrame:
    """List late-arriving findings that never appeared in a digest.

    Returns one row per partially failed run first loaded after ``digest_hour`` on the following day, with the
    minutes by which it missed the cutoff. Reloads of a run are deduplicated.
    """
    return blind_spots.get_late_findings(
        read_results_with_load_times(spark, source), digest_hour
    )


def digest_hour_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compare candidate start hours to help schedule the digest.

    Returns one row per hour of the day, counting the partially failed runs that a digest starting at that hour
    would have reported and missed over the full history.
    """
    return blind_spots.count_missed_by_start_hour(
        read_results_with_load_times(spark, source)
    )


def latest_result_per_rule(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Take a snapshot of every rule's last known state, including rules that run weekly or monthly.

    Returns one row per rule, with its latest result before ``as_of`` and that result's age in days.
    """
    return blind_spots.get_latest_results(read_results(spark, source), as_of)
