"""Approximate aggregates from bounded-size sketches that are built per task and then merged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.periods import month_start
from rulewatch.operators.catalog import rule_domains
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.rate import BASELINES, baseline_span
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    filter_to_period,
    filter_valid_rates,
    filter_partial_failures,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A HyperLogLog sketch with 2^14 buckets takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_rate_quantiles(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the exact run count and the approximate p50, p90 and p99 invalid percentages per domain and month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "col_invld_pct", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(filter_valid_rates(results), rule_domains(catalog), "rule_id")
        .groupBy("domain", month_start(F.col("run_date")).alias("month_start"))
        .agg(
            F.count("*").alias("runs"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def build_daily_failure_sketches(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the partial failure count and a HyperLogLog sketch of the affected rules per domain and date."""
    failure_counts = (
        filter_partial_failures(results)
        .groupBy(*RULE_DAY_KEYS)
        .agg(F.count("*").alias("runs"))
    )
    return (
        lookup_join(failure_counts, rule_domains(catalog), "rule_id")
        .groupBy("domain", "run_date")
        .agg(
            F.sum("runs").alias("failing_runs"),
            F.hll_sketch_agg("rule_id", SKETCH_BITS).alias("rules_sketch"),
        )
    )


def estimate_failing_rules_by_period(sketches: DataFrame, as_of: date) -> DataFrame:
    """Merge daily sketches into the four baseline periods. A rule that failed on multiple days is counted once."""
    period_names = [
        F.when(baseline.period(as_of).contains(F.col("run_date")), baseline.name)
        for baseline in BASELINES
    ]
    return (
        filter_to_period(sketches, baseline_span(as_of))
        .withColumn("period_name", F.explode(F.array(*period_names)))
        .dropna(subset="period_name")
        .groupBy("domain", "period_name")
        .agg(
            F.sum("failing_runs").alias("failing_runs"),
            F.hll_sketch_estimate(F.hll_union_agg("rules_sketch")).alias(
                "failing_rules"
            ),
        )
    )
