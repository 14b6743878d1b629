"""Table growth metrics computed from daily row counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.numbers import to_decimal
from rulewatch.functions.periods import week_number
from rulewatch.operators.results import collect_time_series

# Smoothing factors for the level (alpha) and trend (beta) in Holt's linear method.
LEVEL_WEIGHT = 0.3
TREND_WEIGHT = 0.1

MIN_GROWTH_DAYS = 30


def compute_smoothed_levels(daily_counts: DataFrame) -> DataFrame:
    """Compute each table's smoothed level and one-step forecast. Each observed date is one step, regardless of gaps."""

    def update_state(state: Column, count: Column) -> Column:
        level = count * LEVEL_WEIGHT + (state["level"] + state["trend"]) * (
            1 - LEVEL_WEIGHT
        )
        trend = (level - state["level"]) * TREND_WEIGHT + state["trend"] * (
            1 - TREND_WEIGHT
        )
        return F.struct(level.alias("level"), trend.alias("trend"))

    initial_state = F.struct(
        F.get("values", 0).cast("double").alias("level"), F.lit(0.0).alias("trend")
    )
    final_state = F.aggregate(
        F.slice("values", 2, F.size("values")), initial_state, update_state
    )
    return (
        collect_time_series(daily_counts, "table_name", "daily_count")
        .withColumn("final", final_state)
        .select(
            "table_name",
            F.size("values").cast("long").alias("days_seen"),
            F.element_at("dates", -1).alias("last_date"),
            F.element_at("values", -1).alias("last_count"),
            F.col("final.level").alias("smoothed_level"),
            (F.col("final.level") + F.col("final.trend")).alias("next_expected"),
        )
    )


def suggest_thresholds(daily_counts: DataFrame, percent_of_days: int) -> DataFrame:
    """Return the lowest growth threshold that each table exceeded on at most ``percent_of_days`` percent of days.

    Growth is the daily count minus the previous week's mean.
    """
    if not 0 <= percent_of_days < 100:
        raise ValueError("percent_of_days must be from 0 to 99")
    previous_week = (
        Window.partitionBy("table_name")
        .orderBy(week_number(F.col("run_date")))
        .rangeBetween(-1, -1)
    )
    # Growth exceeds an integer threshold if and only if its ceiling does, so the mean can be rounded down.
    growth = (
        daily_counts.withColumns(
            {
                "week_sum": F.sum(to_decimal(F.col("daily_count"))).over(previous_week),
                "week_days": F.count("*").over(previous_week),
            }
        )
        .filter(F.col("week_days") > 0)
        .select(
            "table_name", F.expr("daily_count - week_sum div week_days").alias("growth")
        )
    )
    max_breach_days = F.floor(F.col("days_seen") * percent_of_days / 100).cast("int")
    return (
        growth.groupBy("table_name")
        .agg(
            F.count("*").alias("days_seen"),
            F.sort_array(F.collect_list("growth"), asc=False).alias("largest_first"),
        )
        .filter(F.col("days_seen") >= MIN_GROWTH_DAYS)
        .withColumn(
            "suggested_threshold",
            F.greatest(F.get("largest_first", max_breach_days), F.lit(0)),
        )
        .withColumn(
            "above",
            F.filter(
                "largest_first", lambda value: value > F.col("suggested_threshold")
            ),
        )
        .select(
            "table_name",
            "days_seen",
            "suggested_threshold",
            F.size("above").cast("long").alias("days_above"),
        )
    )
