"""Checks for issues that the three daily jobs do not report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.numbers import finite_or_null, percent_of
from rulewatch.functions.periods import at_hour, days_before, seconds_between
from rulewatch.functions.text import has_recipient, normalize_domain
from rulewatch.operators.catalog import (
    TABLE_DETAIL_COLUMNS,
    get_active_rules,
    get_rule_details,
)
from rulewatch.operators.joins import with_membership_flag, lookup_join
from rulewatch.operators.results import (
    compute_daily_rule_counts,
    daily_table_counts,
    drop_null_keys,
    filter_to_run_day,
    filter_partial_failures,
    with_finite_percent,
)
from rulewatch.operators.retention import deduplicate_runs
from rulewatch.operators.routing import with_threshold
from rulewatch.sources.schemas import RUN_COLUMNS, RUN_VALUES

# A table's baseline is its median row count on the same weekday over this many prior weeks, if enough have data.
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 3


def find_silent_rules(results: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Find active rules with no result on the run day and classify each against its longest gap between runs."""
    run_day = days_before(as_of, 1)
    run_dates = (
        results.filter(F.col("run_date") <= run_day)
        .groupBy("rule_id")
        .agg(F.sort_array(F.collect_set("run_date")).alias("dates"))
    )
    gaps = F.transform(
        "dates", lambda day, position: F.datediff(day, F.get("dates", position - 1))
    )
    silent_rules = (
        get_active_rules(catalog)
        .select("rule_id")
        .dropna()
        .distinct()
        .join(run_dates, "rule_id", "left")
        .withColumns(
            {"last_run_date": F.array_max("dates"), "longest_gap": F.array_max(gaps)}
        )
        .filter(~F.col("last_run_date").eqNullSafe(run_day))
    )
    days_silent = F.datediff(run_day, "last_run_date")
    status = (
        F.when(F.col("last_run_date").isNull(), "never_ran")
        .when(days_silent <= F.col("longest_gap"), "within_schedule")
        .otherwise("overdue")
    )
    return silent_rules.select(
        "rule_id",
        "last_run_date",
        days_silent.alias("days_silent"),
        "longest_gap",
        status.alias("status"),
    )


def find_total_failures(
    results: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Find empty tables, unreadable results and total failures on the run day, per active rule and table."""
    total_count = F.col("col_tot_cnt")
    invalid_pct = F.col("col_invld_pct")
    reason = (
        F.when(total_count == 0, "empty_table")
        .when(
            total_count.isNull() | invalid_pct.isNull() | (invalid_pct < 0),
            "unreadable",
        )
        .when(invalid_pct >= 100, "total_failure")
    )
    runs = (
        with_finite_percent(filter_to_run_day(results, as_of))
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    return lookup_join(
        runs, get_rule_details(get_active_rules(catalog)), "rule_id"
    ).select(
        "rule_id",
        "rule_run_dt",
        *TABLE_DETAIL_COLUMNS,
        total_count,
        invalid_pct,
        "reason"
    )


def find_volume_drops(results: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Find tables whose row count on the run day is below half of their baseline for that weekday."""
    run_day = as_of - timedelta(days=1)
    same_weekday_dates = [
        run_day - timedelta(weeks=weeks) for weeks in range(BASELINE_WEEKS + 1)
    ]
    prior_count = F.when(F.col("run_date") < run_day, F.col("daily_count"))
    current_count = F.col("today_count")
    baseline_count = F.col("usual_count")
    return (
        daily_table_counts(
            results.filter(F.col("run_date").isin(same_weekday_dates)), catalog
        )
        .groupBy("table_name")
        .agg(
            F.max(F.when(F.col("run_date") == run_day, F.col("daily_count"))).alias(
                "today_count"
            ),
            F.median(prior_count).alias("usual_count"),
            F.count(prior_count).alias("weeks_seen"),
        )
        .filter(
            (F.col("weeks_seen") >= MIN_BASELINE_WEEKS)
            & (current_count < baseline_count / 2)
        )
        .withColumn(
            "drop_pct", percent_of(baseline_count - current_count, baseline_count)
        )
    )


def find_uncatalogued_rules(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find rules that have results but no catalog row. Results with a null ``rule_id`` are reported as one group."""
    rule_stats = results.groupBy("rule_id").agg(
        F.count("*").alias("runs"),
        F.count_if(finite_or_null(F.col("col_invld_pct")) > 0).alias("failing_runs"),
        F.min("rule_run_dt").alias("first_run_at"),
        F.max("rule_run_dt").alias("last_run_at"),
    )
    return (
        with_membership_flag(
            rule_stats, F.col("rule_id"), catalog.select("rule_id"), "known"
        )
        .filter("NOT known")
        .drop("known")
    )


def find_coverage_gaps(catalog: DataFrame, owners: DataFrame) -> DataFrame:
    """Find actively monitored tables, per domain, that have no recipient for at least one daily job."""
    owners_with_email = owners.filter(has_recipient(F.col("tech_owner_email")))
    covered_domains = owners_with_email.select("domain")
    covered_tables = (
        with_threshold(owners_with_email)
        .dropna(subset="threshold")
        .select("table_name")
    )
    coverage = (
        get_active_rules(catalog)
        .groupBy("src_tbl", "data_dmn")
        .agg(F.count_distinct("rule_id").alias("active_rules"))
    )
    coverage = with_membership_flag(
        coverage, normalize_domain(F.col("data_dmn")), covered_domains, "digest_covered"
    )
    coverage = with_membership_flag(
        coverage, F.col("data_dmn"), covered_domains, "rate_covered"
    )
    coverage = with_membership_flag(
        coverage, F.col("src_tbl"), covered_tables, "volume_covered"
    )
    return coverage.filter(
        ~(F.col("digest_covered") & F.col("rate_covered") & F.col("volume_covered"))
    )


def find_row_count_mismatches(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find dates on which one of a table's active rules counted less than 90% of the rows that another did."""
    table_day_keys = ["table_name", "run_date"]
    # Most rules on a table report the same count, so grouping by count leaves far fewer rows.
    counts = (
        compute_daily_rule_counts(results, catalog)
        .groupBy(*table_day_keys, "rule_count")
        .agg(F.count("*").alias("rules"))
    )
    # 90% of the largest count, rounded up, using integer arithmetic that cannot overflow.
    min_expected_count = F.col("largest_count") - F.expr("largest_count div 10")
    day_window = Window.partitionBy(*table_day_keys)
    totals = {
        "rules_run": F.sum("rules").over(day_window),
        "largest_count": F.max("rule_count").over(day_window),
    }
    return (
        counts.withColumns(totals)
        .filter(F.col("rule_count") < min_expected_count)
        .groupBy(*table_day_keys, *totals)
        .agg(
            F.sum("rules").alias("short_rules"),
            F.min("rule_count").alias("smallest_count"),
        )
        .select(
            *table_day_keys,
            "rules_run",
            "short_rules",
            "smallest_count",
            "largest_count"
        )
    )


def get_late_findings(results: DataFrame, digest_hour: int) -> DataFrame:
    """Return partially failed runs first loaded after their digest started, at ``digest_hour`` on the next day."""
    digest_start = at_hour(F.date_add("run_date", 1), digest_hour)
    minutes_late = F.floor(seconds_between(digest_start, F.col("loaded_at")) / 60)
    return (
        deduplicate_runs(filter_partial_failures(drop_null_keys(results)))
        .filter(F.col("loaded_at") > digest_start)
        .select(
            *RUN_COLUMNS,
            F.col("loaded_at").alias("first_loaded_at"),
            minutes_late.alias("minutes_late")
        )
    )


def count_missed_by_start_hour(results: DataFrame) -> DataFrame:
    """Count the partially failed runs that a digest would have reported and missed at each possible start hour."""
    hours = range(24)
    runs = deduplicate_runs(filter_partial_failures(drop_null_keys(results))).dropna(
        subset="loaded_at"
    )
    delays = runs.select(
        (F.col("loaded_at") - at_hour(F.date_add("run_date", 1), 0)).alias("delay")
    )
    missed_counts = F.array(
        *[F.count_if(F.col("delay") > timedelta(hours=hour)) for hour in hours]
    )
    return (
        delays.agg(F.count("*").alias("runs"), missed_counts.alias("missed"))
        .select("runs", F.posexplode("missed").alias("digest_hour", "missed_runs"))
        .select(
            "digest_hour",
            (F.col("runs") - F.col("missed_runs")).alias("reported_runs"),
            "missed_runs",
        )
    )


def get_latest_results(results: DataFrame, as_of: date) -> DataFrame:
    """Return each rule's latest result before ``as_of``, breaking ties by latest load, then by greatest values."""
    latest = F.max(F.struct("rule_run_dt", "loaded_at", *RUN_VALUES))
    return (
        with_finite_percent(drop_null_keys(results).filter(F.col("run_date") < as_of))
        .groupBy("rule_id")
        .agg(latest.alias("latest"))
        .select("rule_id", "latest.*")
        .select(
            *RUN_COLUMNS,
            F.datediff(F.lit(as_of), F.to_date("rule_run_dt")).alias("age_days")
        )
    )
