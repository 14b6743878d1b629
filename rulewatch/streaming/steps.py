"""Transformations used by the streaming jobs. None depends on how results are ordered or batched."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rulewatch.functions.periods import current_week
from rulewatch.functions.predicates import has_run_key
from rulewatch.operators import rate, routing, volume
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    filter_to_period,
    filter_valid_rates,
    filter_partial_failures,
    filter_to_lookback,
)
from rulewatch.sources.schemas import RUN_KEY

# A run above this percentage is a severe failure. It extends the table's current burst unless the gap exceeds BURST_GAP.
BURST_PERCENT = 50
BURST_GAP = timedelta(hours=2)

# Maximum time between a run and a correction that retracts its finding.
RETRACTION_WINDOW = timedelta(hours=72)


def detect_rate_spikes(
    results: DataFrame, baselines: DataFrame, as_of: date, threshold: float
) -> DataFrame:
    """Return results in the week of ``as_of`` that deviate from any baseline by more than ``threshold`` points."""
    deviation = rate.largest_distance(F.col("col_invld_pct"))
    return (
        lookup_join(
            filter_to_period(filter_valid_rates(results), current_week(as_of)),
            baselines,
            "rule_id",
            "left",
        )
        .select(*RUN_KEY, "col_invld_pct", deviation.alias("largest_distance"))
        .filter(F.col("largest_distance") > threshold)
    )


def compute_unweighted_volume_baselines(
    results: DataFrame, rule_tables: DataFrame, as_of: date
) -> DataFrame:
    """Compute each table's two baselines as fractions, unweighted because the day's runs are not known yet."""
    per_rule = (
        filter_to_lookback(results, as_of)
        .groupBy("rule_id")
        .agg(*volume.build_baseline_aggregates(as_of))
    )
    per_table = lookup_join(per_rule, rule_tables, "rule_id").groupBy("table_name")
    return per_table.agg(*[F.sum(name).alias(name) for name in volume.FRACTION_COLUMNS])


def build_volume_notices(
    results: DataFrame, rule_tables: DataFrame, baselines: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return one row per table, date and recipient whose threshold the daily max count exceeds against both baselines."""
    per_rule = results.groupBy(*RULE_DAY_KEYS).agg(
        F.max("col_tot_cnt").alias("largest")
    )
    daily_volumes = (
        lookup_join(per_rule, rule_tables, "rule_id")
        .groupBy("table_name", "run_date")
        .agg(F.max("largest").alias("today_total_count"))
        .join(baselines, "table_name", "left")
    )
    breaches = routing.join_table_owners(daily_volumes, owners).filter(
        volume.exceeds_both_baselines(F.col("threshold"))
    )
    return routing.get_distinct_recipients(breaches, "table_name", "run_date")


def compute_rule_status(results: DataFrame) -> DataFrame:
    """Return each rule's latest result and last fail and pass times, by run time so late data cannot override them."""
    run_time = F.col("rule_run_dt")
    is_failure = F.col("col_invld_pct") > 0
    latest = F.max(F.struct(run_time, "col_invld_pct"))
    return (
        filter_valid_rates(results)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("runs"),
            latest["rule_run_dt"].alias("last_run_at"),
            latest["col_invld_pct"].alias("last_pct"),
            F.when(latest["col_invld_pct"] > 0, "failing")
            .otherwise("passing")
            .alias("status"),
            F.max(F.when(is_failure, run_time)).alias("last_fail_at"),
            F.max(F.when(~is_failure, run_time)).alias("last_pass_at"),
        )
    )


def build_single_run_bursts(results: DataFrame) -> DataFrame:
    """Convert each run above ``BURST_PERCENT`` into a single-run burst."""
    return (
        filter_valid_rates(results)
        .filter(F.col("col_invld_pct") > BURST_PERCENT)
        .select(
            "rule_id",
            F.col("rule_run_dt").alias("first_run_at"),
            F.col("rule_run_dt").alias("last_run_at"),
            F.lit(1).cast("long").alias("runs"),
            F.col("col_invld_pct").alias("peak_pct"),
        )
    )


def _aggregate_bursts(bursts: GroupedData) -> DataFrame:
    return bursts.agg(
        F.min("first_run_at").alias("first_run_at"),
        F.max("last_run_at").alias("last_run_at"),
        F.sum("runs").alias("runs"),
        F.max("peak_pct").alias("peak_pct"),
    )


def _merge_within_time_buckets(bursts: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate bursts that start in the same tumbling window of length ``BURST_GAP``.

    Such bursts always belong together, and merging them leaves at most 12 rows per key and day.
    """
    time_bucket = F.window("first_run_at", f"{BURST_GAP.total_seconds():.0f} seconds")
    return _aggregate_bursts(bursts.groupBy(key, time_bucket)).drop("window")


def join_bursts_to_tables(rule_bursts: DataFrame, rule_tables: DataFrame) -> DataFrame:
    """Join each rule's bursts to every table that the rule checks."""
    table_bursts = lookup_join(
        _merge_within_time_buckets(rule_bursts, "rule_id"), rule_tables, "rule_id"
    )
    return table_bursts.select(
        "table_name", "first_run_at", "last_run_at", "runs", "peak_pct"
    )


def explode_burst_days(bursts: DataFrame) -> DataFrame:
    """Return one row per table, burst start date and day (``reached``) covered by the burst plus ``BURST_GAP``."""
    start_date = F.to_date("first_run_at")
    end_date = F.to_date(F.col("last_run_at") + BURST_GAP)
    covered_date = F.explode(F.sequence(start_date, end_date)).alias("reached")
    return bursts.select(
        covered_date, "table_name", start_date.alias("first_run_at")
    ).distinct()


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge a table's bursts that overlap or are at most ``BURST_GAP`` apart."""
    table_window = Window.partitionBy("table_name").orderBy("first_run_at")
    merge_cutoff = (
        F.max("last_run_at").over(
            table_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + BURST_GAP
    )
    sessionized = (
        _merge_within_time_buckets(bursts, "table_name")
        .withColumn("starts_anew", F.col("first_run_at") > merge_cutoff)
        .withColumn("burst_no", F.count_if("starts_anew").over(table_window))
    )
    return _aggregate_bursts(sessionized.groupBy("table_name", "burst_no")).drop(
        "burst_no"
    )


def select_reported_findings(results: DataFrame) -> DataFrame:
    return (
        filter_partial_failures(results)
        .filter(has_run_key())
        .select(*RUN_KEY, F.col("col_invld_pct").alias("reported_pct"))
    )


def filter_retracting_corrections(corrections: DataFrame) -> DataFrame:
    """Keep corrections that delete a run or set its percentage to zero within ``RETRACTION_WINDOW``."""
    change_type = F.col("change_type")
    run_time = F.col("rule_run_dt")
    is_retraction = (change_type == "D") | (
        (change_type == "U") & (F.col("col_invld_pct") == 0)
    )
    in_window = F.col("corrected_at").between(run_time, run_time + RETRACTION_WINDOW)
    return corrections.filter(has_run_key() & is_retraction & in_window).select(
        "correction_id", *RUN_KEY, change_type, "corrected_at"
    )


def match_retractions(findings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Match each retracting correction with each distinct percentage that was reported for its run."""
    matched = lookup_join(findings, corrections, list(RUN_KEY))
    return matched.select(
        "correction_id", "reported_pct", *RUN_KEY, "change_type", "corrected_at"
    ).distinct()
