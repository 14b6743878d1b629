"""Measure alert precision and recall against owners' review verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import percent_of
from rulewatch.operators.catalog import get_active_domains, rule_domains
from rulewatch.operators.joins import with_membership_flag, lookup_join
from rulewatch.operators.replay import get_spiking_rule_runs
from rulewatch.operators.results import RULE_DAY_KEYS, filter_partial_failures


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``is_incident`` per rule and day, based on the latest "incident" or "benign" verdict."""
    latest_is_incident = F.max_by(
        F.col("verdict") == "incident", F.struct("reviewed_at", "review_id")
    )
    return (
        reviews.filter(F.col("verdict").isin("incident", "benign"))
        .groupBy(*RULE_DAY_KEYS)
        .agg(latest_is_incident.alias("is_incident"))
    )


def compute_accuracy_by_domain(
    reviews: DataFrame, results: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per job and domain, using review verdicts as labels."""
    labeled_days = get_latest_verdicts(reviews)
    for flag_col, runs in (
        ("has_finding", filter_partial_failures(results)),
        ("has_spike", get_spiking_rule_runs(results, threshold)),
    ):
        flagged_days = runs.select(
            *RULE_DAY_KEYS, F.lit(True).alias(flag_col)
        ).distinct()
        labeled_days = labeled_days.join(flagged_days, RULE_DAY_KEYS, "left").fillna(
            False, [flag_col]
        )
    domains = with_membership_flag(
        rule_domains(catalog),
        F.col("domain"),
        get_active_domains(catalog),
        "has_digest",
    )
    flags_by_job = F.stack(
        F.lit(2),
        F.lit("digest"),
        F.col("has_finding") & F.col("has_digest"),
        F.lit("rate"),
        "has_spike",
    )
    is_incident = F.col("is_incident")
    is_flagged = F.col("flagged")
    true_positives = F.col("caught")
    return (
        lookup_join(labeled_days, domains, "rule_id")
        .select("domain", is_incident, flags_by_job.alias("job", "flagged"))
        .groupBy("job", "domain")
        .agg(
            F.count_if(is_incident & is_flagged).alias("caught"),
            F.count_if(is_incident & ~is_flagged).alias("missed"),
            F.count_if(~is_incident & is_flagged).alias("false_alarms"),
            F.count_if(~is_incident & ~is_flagged).alias("rightly_quiet"),
        )
        .withColumn(
            "precision_pct",
            percent_of(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "recall_pct", percent_of(true_positives, true_positives + F.col("missed"))
        )
    )
