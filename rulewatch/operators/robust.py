"""Rate baselines that are robust to past incidents.

Medians and outlier removal need a rule's full distribution, which is first aggregated into distinct
percentages and their counts. Nearly every rule then fits easily in a single task. Oversized rules
use a distributed implementation that produces the same exact result.
"""

from collections.abc import Callable
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.periods import days_before, previous_days, previous_months
from rulewatch.operators import kernels
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.ordering import (
    MAX_ROWS_PER_TASK,
    find_oversized_groups,
    range_partition,
    with_window_columns,
)
from rulewatch.operators.results import (
    collect_time_series,
    compute_daily_rates,
    filter_to_period,
    filter_valid_rates,
    filter_to_run_day,
)
from rulewatch.sources.scratch import materialize

# An outlier deviates from its rule's recent median by more than both the absolute and the MAD-based threshold.
OUTLIER_HISTORY_DAYS = 90
MIN_HISTORY_RUNS = 10
MIN_OUTLIER_POINTS = 1
OUTLIER_DEVIATIONS = 5

# Sigma clipping removes values more than CLIP_SIGMAS standard deviations plus CLIP_TOLERANCE from the mean.
CLIP_MONTHS = 6
CLIP_SIGMAS = 3
CLIP_TOLERANCE = 1e-6

# A change point requires MIN_SEGMENT_DAYS on each side and a mean shift greater than MIN_SHIFT_POINTS.
MIN_SEGMENT_DAYS = 14
MIN_SHIFT_POINTS = 10.000001

SummaryFunction = Callable[[DataFrame], DataFrame]


def _summarize_by_rule_size(
    results: DataFrame,
    in_task_fn: SummaryFunction,
    distributed_fn: SummaryFunction,
    task_rows: int,
) -> DataFrame:
    """Count ``runs`` per rule and ``value``, then apply ``distributed_fn`` to oversized rules and ``in_task_fn`` to the rest."""
    counts = results.groupBy("rule_id", F.col("col_invld_pct").alias("value")).agg(
        F.count("*").alias("runs")
    )
    counts = materialize(counts)
    oversized_rules = find_oversized_groups(counts, ["rule_id"], task_rows)
    if oversized_rules.isEmpty():
        return in_task_fn(counts)
    oversized_rules = materialize(oversized_rules)
    oversized_counts = materialize(
        lookup_join(counts, oversized_rules, "rule_id", "left_semi")
    )
    return in_task_fn(
        lookup_join(counts, oversized_rules, "rule_id", "left_anti")
    ).unionByName(distributed_fn(oversized_counts))


def _middle_value(value_col: str, cumulative_runs: Column) -> Column:
    """Return ``value_col`` for the one or two rows at the midpoint of ``history_runs``. Their mean is the median."""
    doubled = cumulative_runs * 2
    return F.when(
        F.col("history_runs").between(doubled - F.col("runs") * 2, doubled),
        F.col(value_col),
    )


def _compute_mad_in_task(counts: DataFrame) -> DataFrame:
    rule_window = Window.partitionBy("rule_id")

    def get_middle_value(value_col: str) -> Column:
        cumulative_window = rule_window.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return _middle_value(value_col, F.sum("runs").over(cumulative_window))

    return (
        counts.withColumn("history_runs", F.sum("runs").over(rule_window))
        .withColumn("middle", get_middle_value("value"))
        .withColumn("median_pct", F.avg("middle").over(rule_window))
        .withColumn("distance", F.abs(F.col("value") - F.col("median_pct")))
        .withColumn("middle", get_middle_value("distance"))
        .groupBy("rule_id", "history_runs")
        .agg(F.max("median_pct").alias("median_pct"), F.avg("middle").alias("mad_pct"))
    )


def _compute_mad_distributed(counts: DataFrame) -> DataFrame:
    run_totals = counts.groupBy("rule_id").agg(F.sum("runs").alias("history_runs"))

    def compute_median(value_counts: DataFrame, output_col: str) -> DataFrame:
        partitioned = range_partition(value_counts, ["rule_id", "value"])
        ranked = with_window_columns(
            partitioned,
            "rule_id",
            "_position",
            F.col("_slice"),
            running={"so_far": F.col("runs")},
        )
        middle_value = _middle_value("value", F.col("so_far"))
        return (
            lookup_join(ranked, run_totals, "rule_id")
            .groupBy("rule_id")
            .agg(F.avg(middle_value).alias(output_col))
        )

    medians = materialize(compute_median(counts, "median_pct"))
    abs_deviations = lookup_join(counts, medians, "rule_id").withColumn(
        "value", F.abs(F.col("value") - F.col("median_pct"))
    )
    return run_totals.join(medians, "rule_id").join(
        compute_median(abs_deviations, "mad_pct"), "rule_id"
    )


def outliers(
    results: DataFrame, as_of: date, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the run day's outliers, based on each rule's median and median absolute deviation (MAD)."""
    history = filter_to_period(
        filter_valid_rates(results),
        previous_days(days_before(as_of, 1), OUTLIER_HISTORY_DAYS),
    )
    mad_stats = _summarize_by_rule_size(
        history, _compute_mad_in_task, _compute_mad_distributed, task_rows
    )
    runs = filter_to_run_day(filter_valid_rates(results), as_of).select(
        "rule_id", "rule_run_dt", "col_invld_pct"
    )
    abs_deviation = F.round(F.abs(F.col("col_invld_pct") - F.col("median_pct")), 6)
    threshold = F.greatest(
        F.lit(MIN_OUTLIER_POINTS), F.round(F.col("mad_pct") * OUTLIER_DEVIATIONS, 6)
    )
    return lookup_join(
        runs, mad_stats.where(F.col("history_runs") >= MIN_HISTORY_RUNS), "rule_id"
    ).where(abs_deviation > threshold)


def _weighted_mean() -> Column:
    return F.sum(F.col("value") * F.col("runs")) / F.sum("runs")


def _sigma_clip_in_task(counts: DataFrame) -> DataFrame:
    @F.pandas_udf("kept_runs long, clipped_avg double, clipped_stddev double")
    def sigma_clip(values: pd.Series, runs: pd.Series) -> pd.DataFrame:
        clipped_stats = [
            kernels.clip_outliers(*histogram, CLIP_SIGMAS, CLIP_TOLERANCE)
            for histogram in zip(values, runs)
        ]
        return pd.DataFrame(
            clipped_stats, columns=["kept_runs", "clipped_avg", "clipped_stddev"]
        )

    return (
        counts.groupBy("rule_id")
        .agg(
            F.sum("runs").alias("runs"),
            _weighted_mean().alias("plain_avg"),
            F.collect_list(F.struct("value", "runs")).alias("counts"),
        )
        .withColumn("kept", sigma_clip("counts.value", "counts.runs"))
        .select("rule_id", "runs", "plain_avg", "kept.*")
    )


def _sigma_clip_distributed(counts: DataFrame) -> DataFrame:
    """Sigma-clip with one aggregation per iteration. Retained values form a range, so only its bounds need narrowing."""
    unclipped_stats = materialize(
        counts.groupBy("rule_id").agg(
            F.sum("runs").alias("runs"), _weighted_mean().alias("plain_avg")
        )
    )
    bounds = unclipped_stats.select(
        "rule_id", F.col("plain_avg").alias("centre")
    ).withColumns(
        {
            "low": F.lit(float("-inf")),
            "high": F.lit(float("inf")),
            "runs_before": F.lit(0),
        }
    )
    # Center on the previous mean before squaring to avoid losing precision.
    mean_square = F.sum(
        F.pow(F.col("value") - F.col("centre"), 2) * F.col("runs")
    ) / F.sum("runs")
    stddev = F.sqrt(
        F.greatest(mean_square - F.pow(_weighted_mean() - F.col("centre"), 2), F.lit(0))
    )
    mean = F.col("clipped_avg")
    max_deviation = F.col("clipped_stddev") * CLIP_SIGMAS + CLIP_TOLERANCE
    while True:
        clipped_stats = materialize(
            lookup_join(counts, bounds, "rule_id")
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(*bounds.columns)
            .agg(
                F.sum("runs").alias("kept_runs"),
                _weighted_mean().alias("clipped_avg"),
                stddev.alias("clipped_stddev"),
            )
        )
        if clipped_stats.where(F.col("kept_runs") != F.col("runs_before")).isEmpty():
            return unclipped_stats.join(
                clipped_stats.select(
                    "rule_id", "kept_runs", "clipped_avg", "clipped_stddev"
                ),
                "rule_id",
            )
        bounds = clipped_stats.select(
            "rule_id",
            mean.alias("centre"),
            F.greatest("low", mean - max_deviation).alias("low"),
            F.least("high", mean + max_deviation).alias("high"),
            F.col("kept_runs").alias("runs_before"),
        )


def clipped_baselines(
    results: DataFrame, as_of: date, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each rule's six-month mean before and after sigma clipping, iterated until no outliers remain."""
    history = filter_to_period(
        filter_valid_rates(results), previous_months(as_of, CLIP_MONTHS)
    )
    stddev = F.col("clipped_stddev")
    clipped_stats = _summarize_by_rule_size(
        history, _sigma_clip_in_task, _sigma_clip_distributed, task_rows
    )
    return clipped_stats.withColumn(
        "clipped_stddev", F.when(stddev < CLIP_TOLERANCE, 0.0).otherwise(stddev)
    )


def change_points(results: DataFrame) -> DataFrame:
    """Split each rule's daily peak percentages into segments at sustained level shifts."""

    @F.pandas_udf("array<struct<start: int, size: int, mean: double>>")
    def detect_segments(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: kernels.detect_change_points(
                values, MIN_SEGMENT_DAYS, MIN_SHIFT_POINTS
            )
        )

    return (
        collect_time_series(compute_daily_rates(results), "rule_id", "peak_pct")
        .select("rule_id", "dates", F.inline(detect_segments("values")))
        .select(
            "rule_id",
            F.get("dates", "start").alias("first_date"),
            F.get("dates", F.col("start") + F.col("size") - 1).alias("last_date"),
            F.col("size").cast("long").alias("days_seen"),
            F.col("mean").alias("mean_pct"),
        )
    )
