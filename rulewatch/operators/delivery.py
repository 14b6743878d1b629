"""Delivery metrics and audits derived from the mail relay log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.operators.routing import explode_recipients
from rulewatch.operators.sizing import Sizing


def _was_sent() -> Column:
    return F.col("outcome").eqNullSafe("sent")


def summarize_deliveries(log: DataFrame) -> DataFrame:
    """Count attempts and successes per message and recipient, and flag whether the first attempt succeeded."""
    first_attempt = F.min(
        F.struct("attempted_at", "attempt_id", _was_sent().alias("sent"))
    )
    return log.groupBy("job", "as_of", "alert_key", "recipient").agg(
        F.count("*").alias("attempts"),
        F.count_if(_was_sent()).alias("successes"),
        first_attempt["sent"].alias("first_try"),
    )


def find_unsent(planned: DataFrame, log: DataFrame, job: str, as_of: date) -> DataFrame:
    """Return planned (``alert_key``, ``recipient``) pairs with no successful delivery, adding ``earlier_attempts``."""
    attempted = summarize_deliveries(
        log.filter((F.col("job") == job) & (F.col("as_of") == as_of))
    )
    return (
        planned.join(attempted, ["alert_key", "recipient"], "left")
        .fillna(0, ["attempts", "successes"])
        .filter(F.col("successes") == 0)
        .select(*planned.columns, F.col("attempts").alias("earlier_attempts"))
    )


def audit_deliveries(planned: DataFrame, log: DataFrame, sizing: Sizing) -> DataFrame:
    """Reconcile planned deliveries with the log up to its last date, counting each message's recipients by outcome."""
    expected = planned.filter(
        F.col("as_of") <= log.select(F.max("as_of")).scalar()
    ).withColumn("is_due", F.lit(True))
    attempted = log.select(*planned.columns, _was_sent().alias("sent"))
    is_due = F.col("is_due").isNotNull()
    sent = F.col("sent")
    return (
        sizing.spread(
            expected.unionByName(attempted, allowMissingColumns=True),
            "job",
            "as_of",
            "alert_key",
        )
        .groupBy(*planned.columns)
        .agg(F.bool_or("is_due").alias("is_due"), F.bool_or("sent").alias("sent"))
        .groupBy("job", "as_of", "alert_key")
        .agg(
            F.count_if(is_due).alias("due_recipients"),
            F.count_if(is_due & sent).alias("reached"),
            F.count_if(is_due & ~sent).alias("failed"),
            F.count_if(sent.isNull()).alias("never_tried"),
            F.count_if(~is_due & sent).alias("wrongly_reached"),
        )
    )


def count_delivery_outcomes(log: DataFrame) -> DataFrame:
    """Count deliveries per job and day that succeeded on the first attempt, after a retry, never, or more than once."""
    successes = F.col("successes")
    return (
        summarize_deliveries(log)
        .groupBy("job", "as_of")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count("*").alias("deliveries"),
            F.count_if("first_try").alias("sent_first_try"),
            F.count_if(~F.col("first_try") & (successes > 0)).alias("sent_after_retry"),
            F.count_if(successes == 0).alias("never_sent"),
            F.count_if(successes > 1).alias("sent_twice"),
        )
    )


def find_unreachable_recipients(
    log: DataFrame, owners: DataFrame, min_days: int
) -> DataFrame:
    """Return owner addresses with failed deliveries on at least ``min_days`` days since their last success, if any."""
    daily_status = log.groupBy("recipient", "as_of").agg(
        F.bool_or(_was_sent()).alias("reached")
    )
    last_reached = F.max(F.when(F.col("reached"), F.col("as_of"))).over(
        Window.partitionBy("recipient")
    )
    failing = (
        daily_status.withColumn("last_reached", last_reached)
        .filter(
            F.col("last_reached").isNull() | (F.col("as_of") > F.col("last_reached"))
        )
        .groupBy("recipient", "last_reached")
        .agg(F.min("as_of").alias("failing_since"), F.count("*").alias("failed_days"))
        .filter(F.col("failed_days") >= min_days)
    )
    return failing.join(
        explode_recipients(owners)
        .groupBy("recipient")
        .agg(F.count("*").alias("owner_rows")),
        "recipient",
    )
