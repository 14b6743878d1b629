"""Estimate the probability that a rule fails on its next run date.

A rule's history is summarized as a profile: its last two outcomes, its failure count over the last seven
run dates, and its long-run failure rate in 20 buckets. The model is a lookup table of how often each
profile was followed by a failure. It is fitted in one pass and has at most a few thousand rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.results import RULE_DAY_KEYS, compute_daily_rates

PROFILE_COLUMNS = [
    "last_outcome",
    "second_last_outcome",
    "recent_failures",
    "long_run_band",
]
RECENT_DAYS = 7
LONG_RUN_BANDS = 20
NO_OUTCOME = -1

# Weight of the prior, in days, used to smooth rare profiles towards the rule's own long-run rate.
PRIOR_DAYS = 10


def build_daily_profiles(results: DataFrame) -> DataFrame:
    """Return the ``failed`` flag per rule and date, with a profile computed from strictly earlier dates."""
    rule_window = Window.partitionBy("rule_id").orderBy("run_date")
    history_window = rule_window.rowsBetween(Window.unboundedPreceding, -1)
    failed = F.col("peak_pct") > 0
    return (
        compute_daily_rates(results)
        .select(
            *RULE_DAY_KEYS,
            failed.alias("failed"),
            F.lag(failed.cast("int"), 1, NO_OUTCOME)
            .over(rule_window)
            .alias("last_outcome"),
            F.lag(failed.cast("int"), 2, NO_OUTCOME)
            .over(rule_window)
            .alias("second_last_outcome"),
            F.count_if(failed)
            .over(rule_window.rowsBetween(-RECENT_DAYS, -1))
            .alias("recent_failures"),
            (
                (F.count_if(failed).over(history_window) + 0.5)
                / (F.count("*").over(history_window) + 1)
            ).alias("long_run_rate"),
        )
        .withColumn("long_run_band", F.floor(F.col("long_run_rate") * LONG_RUN_BANDS))
    )


def fit(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*PROFILE_COLUMNS).agg(
        F.count("*").alias("days"), F.count_if("failed").alias("failures")
    )


def score(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the ``risk`` per rule and date. The model has at most 3 x 3 x 8 x 20 rows, so it is safe to broadcast."""
    risk = (F.col("failures") + F.col("long_run_rate") * PRIOR_DAYS) / (
        F.col("days") + PRIOR_DAYS
    )
    return (
        profiles.join(F.broadcast(model), PROFILE_COLUMNS, "left")
        .fillna(0, ["days", "failures"])
        .select(*RULE_DAY_KEYS, "failed", risk.alias("risk"))
    )
