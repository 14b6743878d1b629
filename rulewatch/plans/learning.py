"""Jobs that train models on historical results. Predictions from ``cutoff`` onward are returned with the actuals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.functions.periods import days_before
from rulewatch.models import clusters, forecast, risk, triage
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    daily_table_counts,
    filter_valid_rates,
    filter_to_run_day,
)
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.inputs import Source, read_catalog, read_results, read_table
from rulewatch.sources.scratch import materialize, output_folder
from rulewatch.sources.sinks import replace_table

THIS_MONTH = DEFAULT_AS_OF.replace(day=1)
LAST_MONTH = (THIS_MONTH - timedelta(days=1)).replace(day=1)


def volume_forecast(
    spark: SparkSession, source: Source, *, cutoff: date = THIS_MONTH, days: int = 14
) -> DataFrame:
    """Forecast each table's row count for ``days`` days starting at ``cutoff``, using only earlier counts.

    Returns one row per date and table with at least 28 earlier counts. The forecast uses the table's trend,
    weekly seasonality and latest level. The actual count is included where available.
    """
    daily_counts = daily_table_counts(
        read_results(spark, source), read_catalog(spark, source)
    )
    return forecast.forecast(daily_counts, cutoff, days)


def next_day_failure_risk(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = THIS_MONTH,
    refit: bool = True,
    output: str | None = None
) -> DataFrame:
    """Predict failure risk per rule and run date from ``cutoff`` onward, using only the rule's prior history.

    The model is fitted on dates before ``cutoff`` and saved to ``models/failure_risk``. For daily
    scoring, set ``refit=False`` to use the saved model.
    """
    profiles = materialize(risk.build_daily_profiles(read_results(spark, source)))
    model_path = output_folder(spark, output, "models/failure_risk")
    is_training = F.col("run_date") < cutoff
    if refit:
        replace_table(risk.fit(profiles.filter(is_training)), model_path)
    return risk.score(profiles.filter(~is_training), spark.read.parquet(model_path))


def _triage_score(
    training_examples: DataFrame, refit: bool, output: str | None
) -> Column:
    """Return the score column of the saved triage model, refitting and saving it first if ``refit`` is set."""
    spark = training_examples.sparkSession
    model_path = output_folder(spark, output, "models/triage")
    if refit:
        weights = [
            F.lit(weight).alias(name)
            for name, weight in triage.fit(training_examples).items()
        ]
        replace_table(spark.range(1, numPartitions=1).select(*weights), model_path)
    return triage.score(spark.read.parquet(model_path).first().asDict()).alias("score")


def incident_triage_scores(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = LAST_MONTH,
    refit: bool = True,
    output: str | None = None
) -> DataFrame:
    """Return the incident likelihood and review label for each reviewed rule and date from ``cutoff`` onward.

    The model is fitted on labels for earlier dates and saved to ``models/triage``. Set ``refit=False``
    to use the saved model.
    """
    labels = triage.get_labelled_reviews(read_table(spark, source, "run_reviews"))
    examples = materialize(triage.with_features(labels, read_results(spark, source)))
    is_training = F.col("run_date") < cutoff
    score = _triage_score(examples.filter(is_training), refit, output)
    return examples.filter(~is_training).select(*labels.columns, score)


def triage_failing_rules(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    refit: bool = True,
    output: str | None = None
) -> DataFrame:
    """Score yesterday's failing rules ahead of review, so likely false positives can be deprioritized.

    The model is fitted on labels for earlier dates and saved to ``models/triage``. For daily scoring,
    set ``refit=False`` to use the saved model.
    """
    results = read_results(spark, source)
    is_training = F.col("run_date") < days_before(as_of, 1)
    rule_days = (
        filter_to_run_day(filter_valid_rates(results), as_of)
        .filter(F.col("col_invld_pct") > 0)
        .select(*RULE_DAY_KEYS)
        .distinct()
    )
    if refit:
        labels = triage.get_labelled_reviews(
            read_table(spark, source, "run_reviews")
        ).filter(is_training)
        rule_days = rule_days.unionByName(labels, allowMissingColumns=True)
    examples = materialize(triage.with_features(rule_days, results))
    return examples.filter(~is_training).select(
        *RULE_DAY_KEYS, _triage_score(examples.filter(is_training), refit, output)
    )


def rule_behaviour_clusters(
    spark: SparkSession, source: Source, *, kinds: int = 6, output: str | None = None
) -> DataFrame:
    """Group rules into at most ``kinds`` clusters, so each cluster can have its own alert policy.

    Cluster centroids and sizes are saved to ``models/rule_clusters``.
    """
    assignments = clusters.assign_clusters(
        materialize(clusters.build_rule_features(read_results(spark, source))), kinds
    )
    replace_table(
        clusters.compute_centroids(assignments),
        output_folder(spark, output, "models/rule_clusters"),
    )
    return assignments
