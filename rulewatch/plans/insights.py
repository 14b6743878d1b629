"""Jobs for tuning the monitoring: robust baselines, threshold suggestions, and rule and table similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulewatch.operators import growth, robust, similarity, sketches
from rulewatch.operators.results import daily_table_counts
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.inputs import Source, read_catalog, read_owners, read_results
from rulewatch.sources.scratch import output_folder
from rulewatch.sources.sinks import replace_table


def robust_rate_outliers(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Detect rate changes that are small in absolute terms but are outliers for a stable rule.

    Returns one row per run from yesterday that is more than one percentage point and more than five median
    absolute deviations from its rule's median over the previous 90 days. Requires ten prior runs of the rule.
    """
    return robust.outliers(read_results(spark, source), as_of)


def clipped_rate_baselines(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each rule's baseline with outliers removed by sigma clipping.

    Returns one row per rule, with the count and mean over its last six full months before and after clipping.
    Values beyond three standard deviations are removed iteratively until no outliers remain.
    """
    return robust.clipped_baselines(read_results(spark, source), as_of)


def rate_change_points(spark: SparkSession, source: Source) -> DataFrame:
    """Detect change points to separate sustained shifts from transient spikes and identify stale baselines.

    Returns one row per segment of a rule's daily peak percentages. A split requires 14 values on each side,
    with means more than ten percentage points apart.
    """
    return robust.change_points(read_results(spark, source))


def smoothed_volume_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume baselines that account for steady table growth.

    Returns one row per table, with the Holt-smoothed level of its daily counts and the one-step-ahead
    forecast from level and trend.
    """
    return growth.compute_smoothed_levels(
        daily_table_counts(read_results(spark, source), read_catalog(spark, source))
    )


def suggest_volume_thresholds(
    spark: SparkSession, source: Source, *, percent_of_days: int = 2
) -> DataFrame:
    """Suggest volume thresholds that avoid alerting owners on normal days.

    Growth is measured against the previous week's mean. Returns one row per table with 30 days of growth
    values: the lowest integer threshold exceeded on at most ``percent_of_days`` percent of those days.
    """
    daily_counts = daily_table_counts(
        read_results(spark, source), read_catalog(spark, source)
    )
    return growth.suggest_thresholds(daily_counts, percent_of_days)


def redundant_rule_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find highly correlated rule pairs in which one rule could be retired.

    Returns one row per pair of rules on the same table whose daily peak percentages have a correlation of
    at least 0.9 over at least 20 shared days.
    """
    return similarity.redundant_pairs(
        read_results(spark, source), read_catalog(spark, source)
    )


def co_failing_table_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group tables that fail on the same days to help identify a shared root cause.

    Two tables in a database are linked if both exceed 50% on at least three days, and on at least a quarter
    of the days on which either does. Returns one row per linked table, with its connected component.
    """
    return similarity.co_failing_groups(
        read_results(spark, source), read_catalog(spark, source)
    )


def owner_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group tables by shared owner contacts.

    Tables are linked if they share a recipient. Returns one row per table, with its connected component
    and that component's table and recipient counts.
    """
    return similarity.find_contact_groups(read_owners(spark, source))


def approx_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate invalid rate quantiles per domain to show the typical and extreme values that a mean hides.

    Returns one row per domain and month, with the exact run count and the approximate 50th, 90th and 99th
    percentiles of the invalid percentage.
    """
    return sketches.estimate_rate_quantiles(
        read_results(spark, source), read_catalog(spark, source)
    )


def approx_failing_rule_counts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None
) -> DataFrame:
    """Estimate how many distinct rules account for each domain's failures.

    Returns one row per domain and baseline period, with the exact partial failure count and the approximate
    distinct rule count. Both are computed from ``failure_sketches``, which is stored per domain and day.
    """
    daily_sketches = sketches.build_daily_failure_sketches(
        read_results(spark, source), read_catalog(spark, source)
    )
    stored_sketches = replace_table(
        daily_sketches, output_folder(spark, output, "failure_sketches")
    )
    return sketches.estimate_failing_rules_by_period(stored_sketches, as_of)
