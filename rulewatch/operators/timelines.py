"""Daily time series of failures and rates for each rule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    compute_daily_rates,
    drop_null_keys,
    filter_partial_failures,
)


def compute_cooldown_notices(results: DataFrame, cooldown_days: int) -> DataFrame:
    """Emit notices for failing rules, suppressing repeats until ``cooldown_days`` have passed since the last notice."""
    dates = F.col("dates")

    def append_if_due(acc: Column, position: Column) -> Column:
        days_since_notice = F.datediff(dates[position], dates[F.element_at(acc, -1)])
        return F.when(
            days_since_notice >= cooldown_days, F.array_append(acc, position)
        ).otherwise(acc)

    def build_notice(position: Column, index: Column) -> Column:
        next_position = F.coalesce(F.get("positions", index + 1), F.size(dates))
        return F.struct(
            dates[position].alias("notice_date"),
            (index + 1).cast("long").alias("notice_no"),
            (next_position - position - 1).cast("long").alias("held_back_days"),
        )

    # Each notice depends on the previous one, so scan a rule's dates in order and accumulate the notice positions.
    notice_positions = F.aggregate(
        F.sequence(F.lit(0), F.size(dates) - 1), F.array(F.lit(0)), append_if_due
    )
    return (
        filter_partial_failures(drop_null_keys(results))
        .groupBy("rule_id")
        .agg(F.sort_array(F.collect_set("run_date")).alias("dates"))
        .withColumn("positions", notice_positions)
        .select("rule_id", F.inline(F.transform("positions", build_notice)))
    )


def find_failure_episodes(results: DataFrame) -> DataFrame:
    """Group failing dates with no passing date between them into episodes, each with its recovery date."""
    is_failure = F.col("peak_pct") > 0
    run_date = F.col("run_date")
    preceding_window = (
        Window.partitionBy("rule_id")
        .orderBy(run_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: an episode's failing dates and its recovery date have the same number of preceding passes.
    return (
        compute_daily_rates(results)
        .withColumn("passes", F.count_if(~is_failure).over(preceding_window))
        .groupBy("rule_id", "passes")
        .agg(
            F.min(run_date).alias("first_date"),
            F.max(F.when(is_failure, run_date)).alias("last_date"),
            F.count_if(is_failure).alias("failing_days"),
            F.max("peak_pct").alias("peak_pct"),
            F.max(F.when(~is_failure, run_date)).alias("recovered_on"),
        )
        .filter(F.col("failing_days") > 0)
        .withColumn("days_to_recover", F.datediff("recovered_on", "first_date"))
        .drop("passes")
    )


def compute_rolling_rates(results: DataFrame) -> DataFrame:
    """Return each rule's daily mean percentage and its 7-day and 30-day rolling means, weighted by run count."""
    date_window = Window.partitionBy("rule_id").orderBy(F.unix_date("run_date"))

    def compute_rolling_mean(days: int) -> Column:
        frame = date_window.rangeBetween(1 - days, 0)
        return (F.sum("pct_sum").over(frame) / F.sum("runs").over(frame)).alias(
            f"avg_{days}d"
        )

    day_avg = (F.col("pct_sum") / F.col("runs")).alias("day_avg")
    return compute_daily_rates(results).select(
        *RULE_DAY_KEYS,
        "runs",
        day_avg,
        compute_rolling_mean(7),
        compute_rolling_mean(30),
    )
