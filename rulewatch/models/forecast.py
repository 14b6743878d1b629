"""Daily row count forecasts based on each table's trend and weekly seasonality."""

from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.operators import kernels

MIN_TRAINING_OBSERVATIONS = 28

# Trend and seasonality are fitted on all observations, exponentially weighted with this half-life.
HALF_LIFE_DAYS = 56
# Number of most recent observations used to estimate the current level.
LEVEL_WINDOW_SIZE = 14


def forecast(daily_counts: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual counts for ``horizon_days`` from ``cutoff``, for each table with enough history."""

    @F.pandas_udf("array<double>")
    def forecast_series(offsets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                kernels.forecast_counts(
                    x, y, horizon_days, LEVEL_WINDOW_SIZE, HALF_LIFE_DAYS
                )
                for x, y in zip(offsets, counts)
            ]
        )

    observation = F.struct(
        F.datediff("run_date", F.lit(cutoff)).alias("offset"), "daily_count"
    )
    is_training = F.col("run_date") < cutoff
    return (
        daily_counts.where(F.col("run_date") < cutoff + timedelta(days=horizon_days))
        .groupBy("table_name")
        .agg(
            F.sort_array(F.collect_list(F.when(is_training, observation))).alias(
                "training"
            ),
            F.map_from_entries(F.collect_list(F.when(~is_training, observation))).alias(
                "actuals"
            ),
        )
        .where(F.size("training") >= MIN_TRAINING_OBSERVATIONS)
        .select(
            "table_name",
            "actuals",
            F.posexplode(
                forecast_series("training.offset", "training.daily_count")
            ).alias("offset", "forecast_count"),
        )
        .select(
            "table_name",
            F.date_add(F.lit(cutoff), "offset").alias("run_date"),
            F.try_element_at("actuals", "offset").alias("actual_count"),
            "forecast_count",
        )
    )
