"""Backfill and analysis jobs that run over the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulewatch.operators import changes, digest, replay, reviews, timelines, versions
from rulewatch.operators.joins import split_by_bloom_filter
from rulewatch.operators.rate import SPIKE_THRESHOLD_POINTS
from rulewatch.sources.inputs import (
    Source,
    read_catalog,
    read_owners,
    read_results,
    read_results_with_load_times,
    read_table,
)
from rulewatch.sources.scratch import materialize, output_folder
from rulewatch.sources.sinks import DatePartitionedTable, replace_table

SWEEP_THRESHOLDS = tuple(range(10, 100, 10))


def _overwrite_replayed_dates(
    history: DataFrame, results: DataFrame, output: str | None, name: str
) -> DataFrame:
    """Overwrite every replayed date partition, even those that no longer have alerts, and return the stored history."""
    spark = history.sparkSession
    table = DatePartitionedTable(
        spark, output_folder(spark, output, name), history.schema
    )
    table.replace_dates(
        history, covered=table.dates_of(results) if table.dates() else ()
    )
    return table.read()


def rate_spike_backfill(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = SPIKE_THRESHOLD_POINTS,
    output: str | None = None
) -> DataFrame:
    """Backfill ``rate_spike_history`` by replaying the rate job for each past day.

    Returns one row per run date, database, table and domain with spikes, with the number of spiking runs and the
    largest deviation from a baseline. A rerun overwrites the date partitions that ``source`` covers.
    """
    results = read_results(spark, source)
    history = replay.rate_spike_history(results, read_catalog(spark, source), threshold)
    return _overwrite_replayed_dates(history, results, output, "rate_spike_history")


def volume_spike_backfill(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Backfill ``volume_breach_history`` by applying the current owner thresholds to each past day.

    Returns one row per run date and table with a breach, with the growth over that day's baselines and the number
    of owner rows whose threshold was exceeded. A rerun overwrites the date partitions that ``source`` covers.
    """
    results = read_results(spark, source)
    history = replay.volume_breach_history(
        results, read_catalog(spark, source), read_owners(spark, source)
    )
    return _overwrite_replayed_dates(history, results, output, "volume_breach_history")


def rate_spike_restatements(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = SPIKE_THRESHOLD_POINTS,
    hour: int = 6
) -> DataFrame:
    """Find past rate job outcomes that changed because of late-arriving results or corrections.

    Returns one row per rule and date whose spike was ``missed`` or is ``withdrawn``, with its deviation from the
    baselines both as of ``hour`` on the next day and as of now, with all corrections applied.
    """
    results = read_results_with_load_times(spark, source)
    latest_corrections = changes.CORRECTIONS.latest(
        changes.with_run_date(read_table(spark, source, "result_corrections"))
    )
    unaffected, candidates = split_by_bloom_filter(
        results, latest_corrections.select(*changes.CORRECTIONS.keys)
    )
    # Materialize the candidates, or Spark pushes their join below the Bloom filter and shuffles every result.
    corrected = unaffected.unionByName(
        changes.CORRECTIONS.apply(materialize(candidates), latest_corrections)
    )
    return replay.find_restated_spikes(results, corrected, threshold, hour)


def alert_accuracy_by_domain(
    spark: SparkSession, source: Source, *, threshold: float = SPIKE_THRESHOLD_POINTS
) -> DataFrame:
    """Evaluate the accuracy of the digest and rate jobs per domain, using owner reviews as ground truth.

    Returns one row per job and domain with reviewed days: true positives, false negatives, false positives,
    true negatives, precision and recall. The latest conclusive verdict for each day is used.
    """
    run_reviews = read_table(spark, source, "run_reviews")
    return reviews.compute_accuracy_by_domain(
        run_reviews, read_results(spark, source), read_catalog(spark, source), threshold
    )


def rate_threshold_sweep(
    spark: SparkSession, source: Source, *, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Backtest candidate spike thresholds to compare how noisy each would have been.

    Returns one row per threshold, counting the runs, rule-days and rules that exceeded it over the full history.
    """
    return replay.count_spikes_by_threshold(read_results(spark, source), thresholds)


def digest_day_over_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each domain's findings day over day to show whether failures are being resolved.

    Returns one row per domain and date, with its findings and the number of rules that started, continued or
    stopped failing since the previous calendar day.
    """
    return digest.compare_day_over_day(
        read_results(spark, source), read_catalog(spark, source)
    )


def alert_cooldown(spark: SparkSession, source: Source, *, days: int = 7) -> DataFrame:
    """Compute a notification schedule with a cooldown to throttle alerts for repeatedly failing rules.

    Returns one row per notification. A rule triggers one on its first date with a partial failure, and the next on
    the first such date at least ``days`` later. Each row counts the failing dates suppressed by its cooldown.
    """
    return timelines.compute_cooldown_notices(read_results(spark, source), days)


def failure_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group each rule's consecutive failing dates into episodes to measure how long failures last.

    Returns one row per episode, with its peak and the passing date that ended it, if any.
    Days on which the rule did not run neither end nor extend an episode.
    """
    return timelines.find_failure_episodes(read_results(spark, source))


def rolling_rate_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and rolling invalid rates for trend charts.

    Returns one row per rule and date with results, with the mean invalid percentage for that day and across all
    runs in the 7 and 30 calendar days ending on that date.
    """
    return timelines.compute_rolling_rates(read_results(spark, source))


def catalog_version_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rebuild the catalog's SCD Type 2 history and write it to ``catalog_versions``.

    Returns one row per rule version, valid from its edit until the next attribute change or delete. The current
    version has a null ``valid_to``.
    """
    history = versions.build_version_history(
        read_table(spark, source, "catalog_changes")
    )
    return replace_table(history, output_folder(spark, output, "catalog_versions"))


def findings_by_catalog_version(spark: SparkSession, source: Source) -> DataFrame:
    """Report failures against the point-in-time catalog, so that reassigning a rule does not change past counts.

    Returns one row per month, domain and rule state at the time of the run: ``active``, ``inactive``, ``deleted``,
    or ``unlogged`` for runs before the rule's first edit.
    """
    return versions.count_failures_by_version(
        read_results(spark, source), read_table(spark, source, "catalog_changes")
    )


def rule_change_impact(
    spark: SparkSession, source: Source, *, days: int = 14
) -> DataFrame:
    """Compare invalid rates before and after each rule edit to distinguish rule changes from data changes.

    Returns one row per edit, with the rule's run count and mean invalid percentage for the ``days`` before the edit
    and the ``days`` starting at the edit.
    """
    return versions.compute_change_impact(
        read_results(spark, source), read_table(spark, source, "catalog_changes"), days
    )
