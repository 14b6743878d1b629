"""Filters and daily aggregates of rule results.

A rule can run many times a day but has only one aggregate row per date. Jobs that track a rule or
table over time aggregate first, so their windows and arrays are bounded by the number of dates.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import finite_or_null, is_finite
from rulewatch.functions.periods import (
    VOLUME_LOOKBACK_MONTHS,
    Period,
    days_before,
    months_before,
)
from rulewatch.functions.predicates import has_run_key, is_partial_failure
from rulewatch.operators.catalog import get_active_rules, get_rule_tables
from rulewatch.operators.sizing import Sizing

RULE_DAY_KEYS = ["rule_id", "run_date"]


def filter_to_run_day(results: DataFrame, as_of: date, lag_days: int = 1) -> DataFrame:
    """Keep all results for the run day, including reruns."""
    return results.filter(F.col("run_date") == days_before(as_of, lag_days))


def filter_to_period(results: DataFrame, period: Period) -> DataFrame:
    return results.filter(period.contains(F.col("run_date")))


def filter_to_lookback(
    results: DataFrame, as_of: date, months: int = VOLUME_LOOKBACK_MONTHS
) -> DataFrame:
    """Keep results dated strictly after ``as_of`` minus ``months``."""
    return results.filter(F.col("run_date") > months_before(as_of, months))


def filter_partial_failures(results: DataFrame) -> DataFrame:
    """Keep dated runs where only some rows failed. The total failure report covers runs where all rows failed."""
    return results.filter(is_partial_failure() & F.col("rule_run_dt").isNotNull())


def with_finite_percent(results: DataFrame) -> DataFrame:
    return results.withColumn("col_invld_pct", finite_or_null(F.col("col_invld_pct")))


def drop_null_keys(results: DataFrame) -> DataFrame:
    """Drop results with a null rule ID or run date."""
    return results.filter(has_run_key())


def filter_valid_rates(results: DataFrame) -> DataFrame:
    """Keep results with a rule ID, a run date and a finite percentage."""
    return drop_null_keys(results).filter(is_finite(F.col("col_invld_pct")))


def aggregate_by_rule_day(
    results: DataFrame,
    sizing: Sizing,
    **aggregations: tuple[Callable[[str], Column], Column]
) -> DataFrame:
    """Aggregate results with non-null keys per rule and date. Each aggregation pairs sum, min or max with its input.

    Most rules run once a day, so map-side aggregation would hold a whole input split in memory without
    reducing the shuffle. For large histories, only hot rules are pre-aggregated and the output is partitioned by rule.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*RULE_DAY_KEYS).agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()]
        )

    agg_inputs = results.select(
        *RULE_DAY_KEYS,
        *[value.alias(name) for name, (_, value) in aggregations.items()]
    )
    if sizing.busy_rules:
        is_hot_rule = F.col("rule_id").isin(*sizing.busy_rules)
        agg_inputs = agg_inputs.filter(~is_hot_rule).unionByName(
            aggregate(agg_inputs.filter(is_hot_rule))
        )
    return aggregate(sizing.spread(agg_inputs, "rule_id"))


def compute_daily_rates(results: DataFrame, sizing: Sizing | None = None) -> DataFrame:
    """Compute the count, sum, min and max of finite percentages per rule and date."""
    percent = F.col("col_invld_pct")
    return aggregate_by_rule_day(
        filter_valid_rates(results),
        sizing or Sizing.of(results),
        runs=(F.sum, F.lit(1)),
        pct_sum=(F.sum, percent),
        low_pct=(F.min, percent),
        peak_pct=(F.max, percent),
    )


def compute_daily_rule_counts(
    results: DataFrame, catalog: DataFrame, sizing: Sizing | None = None
) -> DataFrame:
    """Compute the maximum rows checked (``rule_count``) per active rule and date, repeated for each of its tables."""
    sizing = sizing or Sizing.of(results)
    valid_results = drop_null_keys(results).filter(F.col("col_tot_cnt") >= 0)
    per_rule = aggregate_by_rule_day(
        valid_results, sizing, rule_count=(F.max, F.col("col_tot_cnt"))
    )
    return sizing.spread(
        per_rule.join(get_rule_tables(get_active_rules(catalog)), "rule_id"),
        "table_name",
        "run_date",
    )


def daily_table_counts(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each table's daily row count (``daily_count``) as the maximum checked by any of its active rules."""
    sizing = Sizing.of(results)
    per_table = compute_daily_rule_counts(results, catalog, sizing).groupBy(
        "table_name", "run_date"
    )
    return sizing.spread(
        per_table.agg(F.max("rule_count").alias("daily_count")), "table_name"
    )


def collect_time_series(daily: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Collect daily rows into one row per key, with ``dates`` and ``values`` arrays sorted by date."""
    series = daily.groupBy(key_col).agg(
        F.sort_array(F.collect_list(F.struct("run_date", value_col))).alias("days")
    )
    return series.select(
        key_col,
        F.col("days.run_date").alias("dates"),
        F.col("days")[value_col].alias("values"),
    )
