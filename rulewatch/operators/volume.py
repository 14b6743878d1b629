"""Compare the row counts of monitored tables with their weekly and quarterly baselines.

A table's baseline is defined by a many-to-many join: results are joined to their rule's active catalog
rows, and the historical rows are then joined to the run-day rows of the same rule. A rule that ran twice
therefore has double the weight, and one that did not run is excluded. The join is never computed, since
a continuously running rule would produce billions of rows. Instead, each rule is aggregated once and
weighted by its join fan-out. Means are kept as exact fractions (``<period>_sum`` / ``<period>_runs``)
until they are rounded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import to_decimal, exact_sum, round_ratio
from rulewatch.functions.periods import (
    DateLike,
    Period,
    days_before,
    previous_week,
    value_in_period,
    volume_baseline_period,
)
from rulewatch.operators.catalog import get_active_rules
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import filter_to_lookback
from rulewatch.operators.sizing import Sizing

# Maps each baseline period to the report column that holds its mean.
AVERAGE_COLUMNS = {"week": "last_week_avg", "quarter": "last_3_months_avg"}
FRACTION_COLUMNS = [
    f"{period}_{suffix}" for period in AVERAGE_COLUMNS for suffix in ("sum", "runs")
]

MAX_BROADCAST_RULES = 100_000


def get_baseline_periods(as_of: DateLike) -> dict[str, Period]:
    return {"week": previous_week(as_of), "quarter": volume_baseline_period(as_of)}


def build_baseline_aggregates(as_of: date) -> list[Column]:
    """Build the sum and count aggregates over the row counts in each baseline period."""
    aggregates = []
    for name, period in get_baseline_periods(as_of).items():
        row_count = value_in_period(F.col("col_tot_cnt"), period)
        aggregates += [
            exact_sum(row_count).alias(f"{name}_sum"),
            F.count(row_count).alias(f"{name}_runs"),
        ]
    return aggregates


def compute_rule_volumes(results: DataFrame, as_of: date) -> DataFrame:
    """Aggregate row counts for each rule that ran on the run day, in a single pass over three months of results."""
    is_run_day = F.col("run_date") == days_before(as_of, 1)
    return (
        filter_to_lookback(results, as_of)
        .groupBy("rule_id")
        .agg(
            F.count_if(is_run_day).alias("runs_today"),
            F.max(F.when(is_run_day, F.col("col_tot_cnt"))).alias("today_total_count"),
            *build_baseline_aggregates(as_of),
        )
        .filter(F.col("runs_today") > 0)
    )


def weigh_rules(
    volumes: DataFrame, catalog: DataFrame, sizing: Sizing | None = None
) -> DataFrame:
    """Return one row per rule and table, with the join fan-out of each historical result as ``weight``."""
    active_rules = get_active_rules(catalog)
    table_counts = active_rules.groupBy(
        "rule_id", F.col("src_tbl").alias("table_name")
    ).agg(F.count("*").alias("_table_rows"))
    rule_counts = active_rules.groupBy("rule_id").agg(F.count("*").alias("_rule_rows"))
    # Co-partition the catalog counts with the volumes so that their join needs no extra shuffle.
    catalog_counts = (sizing or Sizing()).spread_dimension(
        lookup_join(table_counts, rule_counts, "rule_id"), "rule_id"
    )
    weight = (
        to_decimal(F.col("runs_today")) * F.col("_rule_rows") * F.col("_table_rows")
    )
    weighted_volumes = catalog_counts.join(volumes, "rule_id").withColumn(
        "weight", weight
    )
    return weighted_volumes.drop("_rule_rows", "_table_rows")


def compute_table_baselines(
    volumes: DataFrame, catalog: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate rule volumes by table name, regardless of database, and by any additional grouping ``keys``."""
    return pool_rules(weigh_rules(volumes, catalog), *keys)


def pool_rules(weighted_volumes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate already weighted rule volumes into table baselines. See ``compute_table_baselines``."""
    return weighted_volumes.groupBy(*keys, "table_name").agg(
        F.max("today_total_count").alias("today_total_count"),
        *[
            F.sum(F.col(name) * F.col("weight")).alias(name)
            for name in FRACTION_COLUMNS
        ],
    )


def growth(period: str) -> tuple[Column, Column]:
    """Return ``today_total_count`` minus a baseline as (numerator, denominator). A missing baseline counts as 0."""
    run_count = F.greatest(F.col(f"{period}_runs"), F.lit(1))
    return (
        to_decimal(F.col("today_total_count")) * run_count
        - F.coalesce(F.col(f"{period}_sum"), F.lit(0)),
        run_count,
    )


def growth_exceeds_threshold(period: str, threshold: Column) -> Column:
    """Check whether the unrounded growth over a baseline exceeds the threshold."""
    numerator, denominator = growth(period)
    return numerator > denominator.cast("decimal(38, 0)") * threshold


def exceeds_both_baselines(threshold: Column) -> Column:
    return growth_exceeds_threshold("week", threshold) & growth_exceeds_threshold(
        "quarter", threshold
    )


def filter_growing_tables(baselines: DataFrame, threshold: float) -> DataFrame:
    """Return the tables that exceed either baseline by more than ``threshold`` rows, before rounding."""
    return baselines.filter(
        growth_exceeds_threshold("week", F.lit(threshold))
        | growth_exceeds_threshold("quarter", F.lit(threshold))
    )


def compute_deviations(baselines: DataFrame) -> DataFrame:
    """Replace the fraction columns with each baseline mean and the deviation from it, rounded to two decimals."""
    rounded_columns = {}
    for period, average_column in AVERAGE_COLUMNS.items():
        rounded_columns[average_column] = round_ratio(
            F.col(f"{period}_sum"), F.col(f"{period}_runs")
        )
        rounded_columns[f"{period}_diff"] = round_ratio(*growth(period))
    return baselines.withColumns(rounded_columns).drop(*FRACTION_COLUMNS)


def compute_run_day_baselines(
    results: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    return compute_table_baselines(compute_rule_volumes(results, as_of), catalog)


def trend_report(results: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Report the deviation from both baselines for every table with an active rule that ran on the run day."""
    return compute_deviations(compute_run_day_baselines(results, catalog, as_of))


def build_table_report(
    results: DataFrame, catalog: DataFrame, as_of: date, table: str
) -> DataFrame:
    """Build the trend report for one table. Its rules' other catalog rows are kept because they affect the weights."""
    rule_ids = (
        get_active_rules(catalog).filter(F.col("src_tbl") == table).select("rule_id")
    )
    # Pre-filter only if the IDs can be broadcast: aggregating other rules' results is cheaper than shuffling them.
    if rule_ids.count() <= MAX_BROADCAST_RULES:
        results = results.join(F.broadcast(rule_ids), "rule_id", "left_semi")
    return filter_to_table(trend_report(results, catalog, as_of), table)


def filter_to_table(report: DataFrame, table: str) -> DataFrame:
    return report.filter(F.col("table_name") == table)
