"""Estimate the probability that a rule's failing day is a real incident, by logistic regression on owner reviews.

An incident shows up as an invalid percentage that is high *for that rule* rather than in absolute
terms, so the features compare each day with the rule's own history.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import RULE_DAY_KEYS, filter_valid_rates

FEATURES = [
    "level",
    "rise_over_last",
    "rise_over_week",
    "rise_over_history",
    "surprise",
]

# Increases are scaled to [-1, 1] with tanh. An increase of this many percentage points maps to about 0.76.
RISE_SCALE = 25


def build_daily_features(results: DataFrame, rule_days: DataFrame) -> DataFrame:
    """Compute features for the ``rule_days`` that have results, using only results up to each date."""
    rule_window = Window.partitionBy("rule_id").orderBy("run_date")
    history_window = rule_window.rowsBetween(Window.unboundedPreceding, -1)
    invalid_pct = F.col("percent")

    def scaled_increase(baseline: Column, scale: Column | int = RISE_SCALE) -> Column:
        return F.tanh((invalid_pct - baseline) / scale)

    features = [
        invalid_pct / 100,
        scaled_increase(F.lag(invalid_pct).over(rule_window)),
        scaled_increase(F.avg(invalid_pct).over(rule_window.rowsBetween(-7, -1))),
        scaled_increase(F.avg(invalid_pct).over(history_window)),
        scaled_increase(
            F.avg(invalid_pct).over(history_window),
            (F.stddev_pop(invalid_pct).over(history_window) + 1) * 3,
        ),
    ]
    # Flag the requested days during aggregation so that features for all other days are never shuffled.
    requested_flags = rule_days.select(*RULE_DAY_KEYS, F.lit(True).alias("wanted"))
    return (
        filter_valid_rates(results)
        .select(
            *RULE_DAY_KEYS,
            F.least(F.greatest("col_invld_pct", F.lit(0)), F.lit(100)).alias("percent")
        )
        .unionByName(requested_flags, allowMissingColumns=True)
        .groupBy(*RULE_DAY_KEYS)
        .agg(F.max(invalid_pct).alias("percent"), F.max("wanted").alias("wanted"))
        .filter(invalid_pct.isNotNull())
        .select(
            *RULE_DAY_KEYS,
            "wanted",
            *[feature.alias(name) for feature, name in zip(features, FEATURES)]
        )
        .filter("wanted")
        .drop("wanted")
    )


def with_features(rule_days: DataFrame, results: DataFrame) -> DataFrame:
    """Add feature columns to rows keyed by rule and date, filling missing features with 0."""
    return lookup_join(
        rule_days, build_daily_features(results, rule_days), RULE_DAY_KEYS, "left"
    ).fillna(0.0, FEATURES)


def get_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with an ``incident`` or ``benign`` verdict, labelled with ``is_incident``."""
    labelled = reviews.filter(F.col("verdict").isin("incident", "benign"))
    return labelled.select(
        "review_id",
        *RULE_DAY_KEYS,
        (F.col("verdict") == "incident").alias("is_incident")
    )


def fit(training: DataFrame) -> dict[str, float]:
    """Fit an ``intercept`` and one weight per feature. Fall back to the base rate if either class is missing."""
    n_incidents, n_benign = training.select(
        F.count_if("is_incident"), F.count_if(~F.col("is_incident"))
    ).first()
    if not (n_incidents and n_benign):
        return {
            "intercept": math.log((n_incidents + 1) / (n_benign + 1)),
            **dict.fromkeys(FEATURES, 0.0),
        }
    labelled = training.select(
        F.col("is_incident").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def score(model: dict[str, float]) -> Column:
    log_odds = sum(
        (F.col(name) * model[name] for name in FEATURES), F.lit(model["intercept"])
    )
    return 1 / (1 + F.exp(-log_odds))
