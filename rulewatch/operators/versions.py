"""Catalog version history and point-in-time analysis, derived from the catalog change log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.periods import epoch_seconds, month_start
from rulewatch.functions.predicates import is_active
from rulewatch.functions.text import normalize_domain
from rulewatch.operators.changes import get_latest_changes
from rulewatch.operators.joins import lookup_join, point_in_time_join
from rulewatch.operators.ordering import with_window_columns
from rulewatch.operators.results import filter_valid_rates, filter_partial_failures
from rulewatch.sources.schemas import CATALOG_ATTRIBUTES
from rulewatch.sources.scratch import materialize


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Keep one edit per rule and timestamp (``valid_from``), breaking ties by the highest ``change_id``."""
    return get_latest_changes(
        edits, ["rule_id", "changed_at"], ["change_id"]
    ).withColumnRenamed("changed_at", "valid_from")


def _scan(timeline: DataFrame, **window_columns: dict[str, Column]) -> DataFrame:
    return with_window_columns(
        timeline, "rule_id", "valid_from", F.to_date("valid_from"), **window_columns
    )


def build_version_history(edits: DataFrame) -> DataFrame:
    """Build each rule's SCD Type 2 history. No-op edits are skipped, and a delete only closes the current version."""
    entry = F.col("entry")
    entries = _deduplicate_edits(edits).select(
        "rule_id",
        "valid_from",
        F.when(F.col("change_type") == "U", F.struct(*CATALOG_ATTRIBUTES)).alias(
            "entry"
        ),
    )
    changed_entries = (
        _scan(entries, previous={"before": entry})
        .filter(~entry.eqNullSafe(F.col("before")))
        .drop("before")
    )
    versions = _scan(
        materialize(changed_entries),
        following={"valid_to": F.col("valid_from")},
        running={"version_no": entry.isNotNull().cast("long")},
    )
    return versions.filter(entry.isNotNull()).select(
        "rule_id", "version_no", "valid_from", "valid_to", "entry.*"
    )


def count_failures_by_version(results: DataFrame, edits: DataFrame) -> DataFrame:
    """Count partial failures by month and by the rule's domain and state at the time of the run."""
    is_upsert = F.col("change_type") == "U"
    states = _deduplicate_edits(edits).select(
        "rule_id",
        "valid_from",
        F.when(is_upsert, normalize_domain(F.col("data_dmn"))).alias("domain"),
        F.when(~is_upsert, "deleted")
        .when(is_active(), "active")
        .otherwise("inactive")
        .alias("rule_state"),
    )
    state_intervals = materialize(
        _scan(states, following={"valid_to": F.col("valid_from")})
    )
    return (
        point_in_time_join(
            filter_partial_failures(results), state_intervals, "rule_id", "rule_run_dt"
        )
        .fillna("unlogged", ["rule_state"])
        .groupBy(
            month_start(F.col("run_date")).alias("month_start"), "domain", "rule_state"
        )
        .agg(
            F.count("*").alias("failing_runs"),
            F.count_distinct("rule_id").alias("rule_count"),
        )
    )


def _epoch_hour(timestamp: Column) -> Column:
    return F.floor(epoch_seconds(timestamp) / 3600)


def compute_change_impact(results: DataFrame, edits: DataFrame, days: int) -> DataFrame:
    """Compute the rule's run count and mean invalid percentage for the ``days`` before and after each edit.

    Each period, [start, end), is split into a leading partial hour, whole hours and a trailing partial hour.
    Each segment is aggregated once and shared across edits, which avoids joining individual results to edits.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    edit_keys = ["change_id", "rule_id", "changed_at"]
    changed_at = F.col("changed_at")
    interval = F.lit(timedelta(days=days))
    period_bounds = F.stack(
        F.lit(2),
        F.lit("before"),
        changed_at - interval,
        changed_at,
        F.lit("after"),
        changed_at,
        changed_at + interval,
    )
    periods = edits.filter(
        (F.col("change_type") == "U") & F.col("rule_id").isNotNull()
    ).select(*edit_keys, period_bounds.alias("side", "start", "end"))
    runs = filter_valid_rates(results).select(
        "rule_id", F.col("rule_run_dt").alias("time"), "col_invld_pct"
    )
    runs = runs.withColumn("hour", _epoch_hour(F.col("time")))
    segment_sums = _sum_whole_hours(runs, periods, days * 24).unionByName(
        _sum_partial_hours(runs, periods)
    )

    aggregates = []
    for side in ("before", "after"):
        run_count, pct_sum = (
            F.sum(F.when(F.col("side") == side, F.col(name)))
            for name in ("runs", "pct_sum")
        )
        aggregates += [
            F.coalesce(run_count, F.lit(0)).alias(f"runs_{side}"),
            (pct_sum / run_count).alias(f"mean_{side}"),
        ]
    return segment_sums.groupBy(*edit_keys).agg(*aggregates)


def _sum_runs(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy(*keys).agg(
        F.count("*").alias("runs"), F.sum("col_invld_pct").alias("pct_sum")
    )


def _sum_whole_hours(
    runs: DataFrame, periods: DataFrame, period_hours: int
) -> DataFrame:
    """Range join each period to the hourly sums strictly inside it. Bins are one period long, so a period spans two."""

    def get_bin_index(hour_column: str) -> Column:
        return F.floor(F.col(hour_column) / period_hours)

    hourly_sums = _sum_runs(runs, "rule_id", "hour").withColumn(
        "block", get_bin_index("hour")
    )
    binned_periods = periods.withColumns(
        {
            "first_hour": _epoch_hour(F.col("start")),
            "last_hour": _epoch_hour(F.col("end")),
        }
    )
    binned_periods = binned_periods.withColumn(
        "block",
        F.explode(F.sequence(get_bin_index("first_hour"), get_bin_index("last_hour"))),
    )
    return (
        lookup_join(binned_periods, hourly_sums, ["rule_id", "block"])
        .filter(
            (F.col("hour") > F.col("first_hour")) & (F.col("hour") < F.col("last_hour"))
        )
        .select(*periods.columns, "runs", "pct_sum")
    )


def _sum_partial_hours(runs: DataFrame, periods: DataFrame) -> DataFrame:
    """Return two rows per period, with the sums for its leading and trailing partial hours."""
    partition_keys = ["hour", "rule_id"]
    stacked_bounds = F.stack(F.lit(2), F.lit(True), "start", F.lit(False), "end").alias(
        "is_start", "time"
    )
    boundaries = periods.select("*", stacked_bounds).withColumn(
        "hour", _epoch_hour(F.col("time"))
    )
    boundary_runs = _sum_runs(
        lookup_join(
            runs,
            boundaries.select(*partition_keys).distinct(),
            partition_keys,
            "left_semi",
        ),
        *partition_keys,
        "time",
    )
    # Boundary rows have null ``runs`` and sort before runs at the same timestamp, so periods are [start, end).
    ascending_window = Window.partitionBy(*partition_keys).orderBy(
        "time", F.asc_nulls_first("runs")
    )
    descending_window = Window.partitionBy(*partition_keys).orderBy(F.desc("time"))
    running_sums = [
        F.when(F.col("is_start"), F.sum(name).over(descending_window))
        .otherwise(F.sum(name).over(ascending_window))
        .alias(name)
        for name in ("runs", "pct_sum")
    ]
    combined = boundaries.unionByName(boundary_runs, allowMissingColumns=True)
    return combined.select(*periods.columns, *running_sums).filter(
        F.col("side").isNotNull()
    )
