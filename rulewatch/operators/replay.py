"""Replay the rate and volume jobs for all historical dates at once.

Each date is treated as a run day with ``as_of`` set to the next day, so a Saturday or month end is
included in its own baseline. Baselines are computed with window frames over each rule's partial sums
(at most one per date), so the history is aggregated once rather than once per date.
"""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.numbers import to_decimal, finite_or_null, snap_to_zero
from rulewatch.functions.periods import (
    VOLUME_LOOKBACK_MONTHS,
    at_hour,
    month_index,
    months_before,
    week_number,
)
from rulewatch.operators import rate, routing, volume
from rulewatch.operators.catalog import get_active_rules, get_rule_tables
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    compute_daily_rates,
    drop_null_keys,
    filter_valid_rates,
    aggregate_by_rule_day,
)
from rulewatch.operators.sizing import Sizing, tune_partitions_for
from rulewatch.sources.scratch import materialize

# A segment groups a rule's run days whose ``as_of`` falls in the same week and month. They share baselines.
SEGMENT_KEY = ["rule_id", "week", "month"]
BASELINE_PARTS = list(product(rate.BASELINES, ("sum", "runs")))

# Possible lengths of three calendar months, in days.
LOOKBACK_DAYS = range(89, 93)


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the ``week`` and ``month`` index of each run day's ``as_of``, and flag run days that end a week or month."""
    run_date = F.col("run_date")
    as_of = F.date_add("run_date", 1)
    week = week_number(as_of)
    month = month_index(as_of)
    return df.withColumns(
        {
            "week": week,
            "month": month,
            "ends_week": week > week_number(run_date),
            "ends_month": month > month_index(run_date),
        }
    )


def _rule_window_sum(value_col: str, order_col: str, first: int, last: int) -> Column:
    """Sum ``value_col`` per rule over the range frame from ``first`` to ``last`` on ``order_col``; 0 if empty."""
    window = Window.partitionBy("rule_id").orderBy(order_col).rangeBetween(first, last)
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def _aggregate_segments(runs: DataFrame) -> DataFrame:
    """Return one row per segment, with its min and max percentage and each baseline's sum and run count."""
    percent = F.col("col_invld_pct")
    agg_exprs = [F.min(percent).alias("low_pct"), F.max(percent).alias("peak_pct")]
    for unit in ("week", "month"):
        for part, condition in (
            ("ending", F.col(f"ends_{unit}")),
            ("own", ~F.col(f"ends_{unit}")),
        ):
            value = F.when(condition, percent)
            agg_exprs += [
                F.sum(value).alias(f"{unit}_{part}_sum"),
                F.count(value).alias(f"{unit}_{part}_runs"),
            ]

    def sum_over_baseline(baseline: rate.Baseline, metric: str) -> Column:
        unit, length = _period_length(baseline)
        # A period's last day is indexed under the next period, so its window frame is shifted forward by one.
        in_period_col = f"{unit}_own_{metric}"
        period_end_col = f"{unit}_ending_{metric}"
        return (
            _rule_window_sum(in_period_col, unit, -length, -1)
            + _rule_window_sum(period_end_col, unit, 1 - length, 0)
        ).alias(f"{baseline.name}_{metric}")

    return (
        runs.groupBy(*SEGMENT_KEY)
        .agg(*agg_exprs)
        .select(
            *SEGMENT_KEY,
            "low_pct",
            "peak_pct",
            *starmap(sum_over_baseline, BASELINE_PARTS),
        )
    )


def _period_length(baseline: rate.Baseline) -> tuple[str, int]:
    return ("month", baseline.months) if baseline.months else ("week", 1)


def _sums_to_baselines(sums: DataFrame) -> DataFrame:
    means = {
        baseline.rule_avg: F.try_divide(f"{baseline.name}_sum", f"{baseline.name}_runs")
        for baseline in rate.BASELINES
    }
    return sums.withColumns(means).drop(
        *[f"{baseline.name}_{metric}" for baseline, metric in BASELINE_PARTS]
    )


def _max_segment_deviation() -> Column:
    return F.greatest(
        rate.largest_distance(F.col("low_pct")),
        rate.largest_distance(F.col("peak_pct")),
    )


def _round_distance(deviation: Column) -> Column:
    """Round to six decimals so that floating-point error cannot push a deviation equal to the threshold above it."""
    return F.rint(deviation * 1e6) / 1e6


def _filter_spikes(runs: DataFrame, deviation: Column, threshold: float) -> DataFrame:
    rounded = _round_distance(deviation).alias("rounded_distance")
    return runs.select(*RULE_DAY_KEYS, deviation.alias("distance"), rounded).filter(
        F.col("rounded_distance") > threshold
    )


def get_spiking_rule_runs(results: DataFrame, threshold: float) -> DataFrame:
    """Return every spiking rule run in the history, with its largest baseline deviation as ``distance``.

    A segment's largest deviation occurs at its min or max percentage, so individual runs are only
    evaluated in segments where one of those two is a spike.
    """
    runs = _with_calendar_columns(filter_valid_rates(results))
    candidates = materialize(
        _sums_to_baselines(_aggregate_segments(runs))
        .filter(_max_segment_deviation() > threshold)
        .drop("low_pct", "peak_pct")
    )
    return _filter_spikes(
        lookup_join(runs, candidates, SEGMENT_KEY),
        rate.largest_distance(F.col("col_invld_pct")),
        threshold,
    )


def _find_null_rule_spikes(results: DataFrame, threshold: float) -> DataFrame:
    """Find spikes with a null ``rule_id``. These have no baseline and are compared with zero, as in the daily job."""
    null_rule_runs = results.filter(
        F.col("rule_id").isNull() & F.col("run_date").isNotNull()
    )
    return _filter_spikes(
        null_rule_runs, F.abs(finite_or_null(F.col("col_invld_pct"))), threshold
    )


def rate_spike_history(
    results: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Return the number of spiking runs and the largest deviation for each date and table with spikes."""
    per_rule = (
        get_spiking_rule_runs(results, threshold)
        .unionByName(_find_null_rule_spikes(results, threshold))
        .groupBy(*RULE_DAY_KEYS)
        .agg(F.count("*").alias("runs"), F.max("distance").alias("distance"))
    )
    return (
        rate.with_table_details(per_rule, catalog)
        .groupBy(
            "run_date",
            "db_name",
            F.col("src_tbl").alias("table_name"),
            F.col("data_dmn").alias("domain"),
        )
        .agg(
            F.sum("runs").alias("spike_runs"),
            F.max("distance").alias("largest_distance"),
        )
    )


def _aggregate_daily_rates(results: DataFrame, sizing: Sizing) -> DataFrame:
    """Return the min and max percentage and each baseline's sum and run count, per rule and day."""
    segments = _aggregate_segments(
        _with_calendar_columns(filter_valid_rates(results))
    ).drop("low_pct", "peak_pct")
    daily_rates = _with_calendar_columns(compute_daily_rates(results, sizing)).select(
        "run_date", *SEGMENT_KEY, "low_pct", "peak_pct"
    )
    return sizing.spread(daily_rates, *SEGMENT_KEY).join(
        sizing.spread(segments, *SEGMENT_KEY), SEGMENT_KEY
    )


def _aggregate_point_in_time_rates(
    results: DataFrame, cutoff_hour: int, sizing: Sizing
) -> DataFrame:
    """Compute ``_aggregate_daily_rates`` using only results loaded by ``cutoff_hour`` on each day's ``as_of``.

    On-time results are visible to all later days. Late-arriving results are excluded from their own
    run day and only count toward the baselines of days evaluated after they were loaded.
    """
    cutoff = at_hour(F.date_add("run_date", 1), cutoff_hour)
    is_late = F.coalesce(F.col("loaded_at") > cutoff, F.lit(False))
    load_date = F.to_date("loaded_at")
    available_date = F.date_add(
        load_date, (F.col("loaded_at") > at_hour(load_date, cutoff_hour)).cast("int")
    )
    run_date = F.col("run_date")
    late_sums = (
        filter_valid_rates(results.filter(is_late))
        .groupBy(
            "rule_id", week_number(run_date), month_index(run_date), available_date
        )
        .agg(F.sum("col_invld_pct"), F.count("*"))
        .toDF(
            "late_rule", "late_week", "late_month", "known_on", "late_sum", "late_runs"
        )
    )

    def add_late_arrivals(baseline: rate.Baseline, metric: str) -> Column:
        (unit, length), column = _period_length(baseline), f"{baseline.name}_{metric}"
        late_value = F.when(
            (F.col(unit) - F.col(f"late_{unit}")).between(1, length),
            F.col(f"late_{metric}"),
        ).otherwise(0)
        return (F.any_value(column) + F.sum(late_value)).alias(column)

    is_available = (F.col("rule_id") == F.col("late_rule")) & (
        F.col("known_on") <= F.date_add(run_date, 1)
    )
    in_lookback = F.col("month") - F.col("late_month") <= max(
        baseline.months for baseline in rate.BASELINES
    )
    on_time_rates = sizing.spread(
        _aggregate_daily_rates(results.filter(~is_late), sizing), "rule_id"
    )
    joined = on_time_rates.join(
        sizing.spread(late_sums, "late_rule"), is_available & in_lookback, "left"
    )
    min_max_exprs = [F.any_value(name).alias(name) for name in ("low_pct", "peak_pct")]
    return joined.groupBy(*RULE_DAY_KEYS).agg(
        *min_max_exprs, *starmap(add_late_arrivals, BASELINE_PARTS)
    )


def find_restated_spikes(
    results: DataFrame, corrected: DataFrame, threshold: float, cutoff_hour: int
) -> DataFrame:
    """Find rule days whose spike status differs between the next-day point-in-time view and the corrected data."""
    deviation = snap_to_zero(_max_segment_deviation())
    sizing = Sizing.of(results)

    def compute_max_deviations(sums: DataFrame, output_col: str) -> DataFrame:
        return sizing.spread(
            _sums_to_baselines(sums).select(
                *RULE_DAY_KEYS, deviation.alias(output_col)
            ),
            *RULE_DAY_KEYS,
        )

    point_in_time = compute_max_deviations(
        _aggregate_point_in_time_rates(results, cutoff_hour, sizing), "distance_then"
    )
    current = compute_max_deviations(
        _aggregate_daily_rates(corrected, sizing), "distance_now"
    )
    was_spike, is_spike = (
        F.coalesce(_round_distance(F.col(f"distance_{view}")) > threshold, F.lit(False))
        for view in ("then", "now")
    )
    changed = point_in_time.join(current, RULE_DAY_KEYS, "full").filter(
        was_spike != is_spike
    )
    return changed.withColumn(
        "restatement", F.when(is_spike, "missed").otherwise("withdrawn")
    )


def count_spikes_by_threshold(
    results: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count the runs, rule days and rules that would spike at each threshold, including thresholds with no spikes."""
    daily_aggs, rule_aggs, stack_args = [], [], []
    for index, threshold in enumerate(thresholds):
        runs_col = f"runs_{index}"
        days_col = f"days_{index}"
        daily_aggs.append(
            F.sum(F.when(F.col("rounded_distance") > threshold, 1)).alias(runs_col)
        )
        rule_aggs += [
            F.sum(runs_col).alias(runs_col),
            F.count(runs_col).alias(days_col),
        ]
        stack_args += [
            F.lit(threshold),
            F.sum(runs_col),
            F.sum(days_col),
            F.count(runs_col),
        ]
    stacked_counts = F.stack(F.lit(len(thresholds)), *stack_args).alias(
        "threshold", "spike_runs", "spike_rule_days", "spike_rules"
    )
    spikes = get_spiking_rule_runs(results, min(thresholds))
    return (
        spikes.groupBy(*RULE_DAY_KEYS)
        .agg(*daily_aggs)
        .groupBy("rule_id")
        .agg(*rule_aggs)
        .agg(stacked_counts)
        .fillna(0)
    )


def compute_daily_rule_volumes(
    results: DataFrame, rules: DataFrame, sizing: Sizing
) -> DataFrame:
    """Compute the equivalent of ``volume.compute_rule_volumes`` for every ``run_date`` of the given rules."""
    row_count = F.col("col_tot_cnt")
    daily = aggregate_by_rule_day(
        drop_null_keys(results),
        sizing,
        runs_today=(F.sum, F.lit(1)),
        today_total_count=(F.max, row_count),
        sum=(F.sum, to_decimal(row_count)),
        runs=(F.sum, row_count.isNotNull().cast("int")),
    )
    # Avoid a semi-join: Spark would push it below the aggregation and shuffle a hot rule's raw results to one task.
    daily = daily.join(sizing.spread_dimension(rules.distinct(), "rule_id"), "rule_id")
    run_date = F.col("run_date")
    as_of = F.date_add("run_date", 1)
    lookback_days = F.datediff(as_of, months_before(as_of, VOLUME_LOOKBACK_MONTHS))

    def sum_over_week(metric: str) -> Column:
        current, previous = (
            _rule_window_sum(metric, "own_week", offset, offset) for offset in (0, -1)
        )
        return (
            F.when(F.col("ends_week"), current)
            .otherwise(previous)
            .alias(f"week_{metric}")
        )

    def sum_over_quarter(metric: str) -> Column:
        def cumulative_sum(order_col: str, offset: int) -> Column:
            return _rule_window_sum(
                metric, order_col, Window.unboundedPreceding, offset
            )

        full_months_sum = F.when(
            F.col("ends_month"), cumulative_sum("own_month", 0)
        ).otherwise(cumulative_sum("own_month", -1))
        # Window frame bounds must be constant, so build one frame per possible lookback length.
        before_lookback_sum = F.coalesce(
            *[
                F.when(lookback_days == days, cumulative_sum("own_day", 1 - days))
                for days in LOOKBACK_DAYS
            ]
        )
        return (full_months_sum - before_lookback_sum).alias(f"quarter_{metric}")

    baseline_totals = [
        sum_fn(metric)
        for sum_fn in (sum_over_week, sum_over_quarter)
        for metric in ("sum", "runs")
    ]
    return (
        _with_calendar_columns(daily)
        .withColumns(
            {
                "own_day": F.unix_date(run_date),
                "own_week": week_number(run_date),
                "own_month": month_index(run_date),
            }
        )
        .select(*RULE_DAY_KEYS, "runs_today", "today_total_count", *baseline_totals)
    )


def find_daily_volume_breaches(
    results: DataFrame, catalog: DataFrame, thresholds: DataFrame, sizing: Sizing
) -> DataFrame:
    """Join each date's volume report to the rows of ``thresholds`` (``table_name``, ``threshold``) that it breaches."""
    threshold = F.col("threshold")
    # Only tables with a threshold can breach, so filter out other rules before the window functions.
    monitored_rules = lookup_join(
        get_rule_tables(get_active_rules(catalog)),
        thresholds.select("table_name").distinct(),
        "table_name",
    )
    volumes = compute_daily_rule_volumes(
        results, monitored_rules.select("rule_id"), sizing
    )
    weighted = volume.weigh_rules(volumes, catalog, sizing)
    baselines = volume.pool_rules(
        sizing.spread(weighted, "run_date", "table_name"), "run_date"
    )
    # Rounding cannot push growth above an integer threshold, so pre-filter on the unrounded values.
    candidates = lookup_join(baselines, thresholds, "table_name").filter(
        volume.exceeds_both_baselines(threshold)
    )
    with tune_partitions_for(results):
        return materialize(volume.compute_deviations(candidates)).filter(
            routing.is_breached(threshold)
        )


def volume_breach_history(
    results: DataFrame, catalog: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return the growth per date and table, and the number of current owner rows whose threshold it would breach."""
    valid_owners = routing.with_threshold(owners).dropna(subset="threshold")
    thresholds = valid_owners.groupBy("table_name", "threshold").agg(
        F.count("*").alias("rows")
    )
    sizing = Sizing.of(results)
    breaches = sizing.spread(
        find_daily_volume_breaches(results, catalog, thresholds, sizing),
        "run_date",
        "table_name",
    )
    per_table = breaches.groupBy("run_date", "table_name", "week_diff", "quarter_diff")
    return per_table.agg(F.sum("rows").alias("breached_rows"))
