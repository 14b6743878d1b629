"""Deduplication and summary statistics for the stored result history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import finite_or_null
from rulewatch.functions.periods import month_start
from rulewatch.sources.schemas import RUN_COLUMNS


def deduplicate_runs(results: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``loaded_at``, keeping the earliest load time."""
    return (
        results.groupBy(*RUN_COLUMNS, "run_date")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .select(*results.columns)
    )


def compute_daily_stats(stored_results: DataFrame) -> DataFrame:
    return stored_results.groupBy("run_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("rule_id").alias("rule_count"),
        F.sum("col_tot_cnt").alias("rows_checked"),
        F.avg("col_invld_pct").alias("mean_pct"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def compute_correction_stats(stored_results: DataFrame) -> DataFrame:
    return stored_results.groupBy("run_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("origin") != "kept").alias("corrected_rows"),
        F.sum("col_tot_cnt").alias("rows_checked"),
        F.sum("col_invld_cnt").alias("rows_invalid"),
        F.avg(finite_or_null(F.col("col_invld_pct"))).alias("mean_pct"),
    )


def with_month_start(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "month_start", month_start(F.col("rule_run_dt").cast("date"))
    )


def compute_monthly_stats(archived_results: DataFrame) -> DataFrame:
    return archived_results.groupBy("rule_id", "month_start").agg(
        F.count("*").alias("runs"),
        F.avg(finite_or_null(F.col("col_invld_pct"))).alias("mean_pct"),
        F.sum("col_invld_cnt").alias("rows_invalid"),
    )
