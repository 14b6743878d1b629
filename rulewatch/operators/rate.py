"""Compare invalid percentages with their calendar baselines.

A rule's baselines are its unweighted mean percentage over the previous week and the previous one, three
and six full months. Table-level metrics are *sums* over the table's runs, so they can exceed 100.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import abs_exceeds, diff_from_baseline, snap_to_zero
from rulewatch.functions.periods import (
    DateLike,
    Period,
    previous_months,
    previous_week,
    value_in_period,
)
from rulewatch.operators.catalog import get_rule_details
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    filter_to_period,
    filter_valid_rates,
    filter_to_run_day,
    with_finite_percent,
)

# A run is a spike if it deviates from a baseline by more than this many percentage points.
SPIKE_THRESHOLD_POINTS = 50.0


class Baseline(NamedTuple):
    """A baseline period (``months`` is 0 for the weekly one) and its rule-level and table-level column names."""

    name: str
    months: int
    rule_avg: str
    rule_diff: str
    table_avg: str
    table_diff: str

    def period(self, as_of: DateLike) -> Period:
        return (
            previous_months(as_of, self.months) if self.months else previous_week(as_of)
        )


BASELINES = (
    Baseline(
        "week", 0, "last_week_avg", "diff_from_last_week", "week_avg", "weekly_diff"
    ),
    Baseline(
        "month",
        1,
        "last_month_avg",
        "diff_from_last_month",
        "month_avg",
        "monthly_diff",
    ),
    Baseline(
        "quarter",
        3,
        "last_3_months_avg",
        "diff_from_last_3_months",
        "quarter_avg",
        "quarterly_diff",
    ),
    Baseline(
        "biannual",
        6,
        "last_6_months_avg",
        "diff_from_last_6_months",
        "biannual_avg",
        "biannual_diff",
    ),
)
RULE_AVERAGES = [baseline.rule_avg for baseline in BASELINES]
RULE_DIFFS = [baseline.rule_diff for baseline in BASELINES]
TABLE_AVERAGES = [baseline.table_avg for baseline in BASELINES]
TABLE_DIFFS = [baseline.table_diff for baseline in BASELINES]
TABLE_KEY = ["db_name", "table_name", "domain"]


def baseline_span(as_of: DateLike) -> Period:
    """Return the date range covering all baselines. Spark cannot push down a filter from conditional aggregates."""
    start_dates, end_dates = zip(*[baseline.period(as_of) for baseline in BASELINES])
    return Period(F.least(*start_dates), F.greatest(*end_dates))


def compute_rule_baselines(results: DataFrame, as_of: date) -> DataFrame:
    """Compute each rule's four baselines. Runs are weighted equally, and a period with no runs yields null."""
    percent = F.col("col_invld_pct")
    means = [
        F.avg(value_in_period(percent, baseline.period(as_of))).alias(baseline.rule_avg)
        for baseline in BASELINES
    ]
    return (
        filter_to_period(filter_valid_rates(results), baseline_span(as_of))
        .groupBy("rule_id")
        .agg(*means)
    )


def largest_distance(percent: Column) -> Column:
    """Return the largest absolute deviation of ``percent`` from the row's four baselines."""
    return F.greatest(
        *[F.abs(diff_from_baseline(percent, F.col(name))) for name in RULE_AVERAGES]
    )


def get_runs_to_evaluate(
    results: DataFrame, as_of: date, lag_days: int = 1
) -> DataFrame:
    """Return all runs on the run day, with non-finite percentages set to null."""
    return with_finite_percent(filter_to_run_day(results, as_of, lag_days)).select(
        *RULE_DAY_KEYS,
        F.col("col_invld_pct").alias("today_invalid_pct"),
        F.col("col_tot_cnt").alias("total_count")
    )


def with_baselines(runs: DataFrame, results: DataFrame, as_of: date) -> DataFrame:
    return lookup_join(runs, compute_rule_baselines(results, as_of), "rule_id", "left")


def with_deviations(runs: DataFrame, results: DataFrame, as_of: date) -> DataFrame:
    """Add each run's four baselines, and its signed difference from each."""
    percent = F.col("today_invalid_pct")
    diffs = {
        baseline.rule_diff: diff_from_baseline(percent, F.col(baseline.rule_avg))
        for baseline in BASELINES
    }
    return with_baselines(runs, results, as_of).withColumns(diffs)


def compute_run_deviations(results: DataFrame, as_of: date) -> DataFrame:
    """Compute baseline deviations for each run on the run day."""
    return with_deviations(get_runs_to_evaluate(results, as_of), results, as_of)


def compute_grouped_deviations(
    results: DataFrame, as_of: date, lag_days: int = 1
) -> DataFrame:
    """Compute baseline deviations per rule and distinct percentage on the run day.

    Runs in a group have identical deviations, so they collapse to one row with their count in ``runs``.
    """
    grouped = get_runs_to_evaluate(results, as_of, lag_days).groupBy(
        *RULE_DAY_KEYS, "today_invalid_pct"
    )
    run_counts = grouped.agg(
        F.count("*").alias("runs"), F.sum("total_count").alias("total_count")
    )
    return with_deviations(run_counts, results, as_of)


def snap_columns_to_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: snap_to_zero(F.col(name)) for name in columns})


def with_table_details(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join table details, repeating each row per distinct table of its rule. Unmatched rules get nulls."""
    return lookup_join(df, get_rule_details(catalog), "rule_id", "left")


def filter_spikes(
    df: DataFrame, diff_cols: Sequence[str], threshold: float = SPIKE_THRESHOLD_POINTS
) -> DataFrame:
    """Keep rows where any of ``diff_cols`` exceeds the threshold in absolute value."""
    return df.filter(
        reduce(
            operator.or_, [abs_exceeds(F.col(name), threshold) for name in diff_cols]
        )
    )


def filter_rate_increases(report: DataFrame, threshold: float) -> DataFrame:
    """Keep tables whose summed percentage exceeds any baseline by more than the threshold."""
    return report.filter(F.greatest(*TABLE_DIFFS) > threshold)


def aggregate_by_table(deviations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum grouped deviations per database, table and domain, pre-aggregating by rule to keep the join small."""
    run_count = F.col("runs")
    percent, *baseline_metrics = (
        F.col(name) * run_count
        for name in ("today_invalid_pct", *RULE_AVERAGES, *RULE_DIFFS)
    )
    table_columns = ["invalid_percent", "total_count", *TABLE_AVERAGES, *TABLE_DIFFS]
    per_rule = deviations.groupBy(*RULE_DAY_KEYS).agg(
        *[
            F.sum(value).alias(name)
            for value, name in zip(
                [percent, "total_count", *baseline_metrics], table_columns
            )
        ]
    )
    per_table = (
        per_rule.join(get_rule_details(catalog), "rule_id", "left")
        .groupBy(
            "db_name",
            F.col("src_tbl").alias("table_name"),
            F.col("data_dmn").alias("domain"),
            "run_date",
        )
        .agg(*[F.sum(name).alias(name) for name in table_columns])
    )
    return snap_columns_to_zero(
        per_table, ["invalid_percent", *TABLE_AVERAGES, *TABLE_DIFFS]
    )


def build_trend_report(
    results: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Compare every table that had a run on the run day with its baselines."""
    return aggregate_by_table(compute_grouped_deviations(results, as_of), catalog)


def spike_report(
    results: DataFrame,
    catalog: DataFrame,
    as_of: date,
    threshold: float = SPIKE_THRESHOLD_POINTS,
    lag_days: int = 1,
) -> DataFrame:
    """Sum spiking runs per table. Runs are filtered first, so offsetting increases and decreases cannot hide a spike."""
    return aggregate_by_table(
        filter_spikes(
            compute_grouped_deviations(results, as_of, lag_days), RULE_DIFFS, threshold
        ),
        catalog,
    )


def report_order() -> list[Column]:
    return [F.asc(name) for name in ("run_date", *TABLE_KEY)]
