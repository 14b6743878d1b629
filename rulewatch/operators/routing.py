"""Alert routing: resolve recipients and report why an alert is not sent.

Owners are looked up by exact match on the alert key. The digest uses the uppercase domain, the rate
job uses the domain as it appears in the catalog, and the volume job uses the table name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.text import has_recipient, parse_threshold, split_recipients
from rulewatch.operators.joins import lookup_join


def explode_recipients(owners: DataFrame, *keys: str) -> DataFrame:
    """Explode each owner row into one row per ``recipient``, dropping rows with null ``keys``."""
    return owners.select(
        *keys, F.explode(split_recipients(F.col("tech_owner_email"))).alias("recipient")
    ).dropna()


def get_distinct_recipients(owners: DataFrame, *keys: str) -> DataFrame:
    """Return one row per non-null key and distinct ``recipient``. Null recipient lists are ignored."""
    return explode_recipients(owners, *keys).distinct()


def build_mailing_lists(owners: DataFrame, key: str) -> DataFrame:
    """Collect each key's distinct ``recipients`` in code-point order. Tasks deduplicate before the shuffle."""
    return (
        explode_recipients(owners, key)
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("recipient")).alias("recipients"))
    )


def get_domains_with_recipients(owners: DataFrame) -> DataFrame:
    """Return the domains that have at least one recipient."""
    return (
        owners.filter(has_recipient(F.col("tech_owner_email")))
        .select("domain")
        .distinct()
    )


def with_threshold(owners: DataFrame) -> DataFrame:
    return owners.withColumn("threshold", parse_threshold(F.col("table_threshold")))


def join_table_owners(report: DataFrame, owners: DataFrame) -> DataFrame:
    """Join a volume report to its owner rows on table name. The domain is not part of the join key."""
    return lookup_join(with_threshold(owners), report, "table_name")


def is_breached(threshold: Column) -> Column:
    """Check whether both rounded differences exceed the threshold. A volume decrease never breaches a positive threshold."""
    return (F.col("week_diff") > threshold) & (F.col("quarter_diff") > threshold)


def find_threshold_breaches(report: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the owner rows whose threshold is breached. An unparseable threshold excludes only its own row."""
    return join_table_owners(report, owners).filter(is_breached(F.col("threshold")))


def count_rows(report: DataFrame, key: str) -> DataFrame:
    return report.groupBy(key).agg(F.count("*").alias("row_count"))


def get_domain_routing_status(row_counts: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the routing status of each ``domain``. A null ``row_count`` is treated as zero."""
    recipient_counts = (
        get_distinct_recipients(owners, "domain")
        .groupBy("domain")
        .agg(F.count("*").alias("recipient_count"))
    )
    status = (
        F.when(F.col("domain").isNull(), "no_key")
        .when(F.col("row_count") == 0, "no_findings")
        .when(F.col("recipient_count") > 0, "ready")
        .otherwise("no_owner")
    )
    return (
        row_counts.join(recipient_counts, "domain", "left")
        .fillna(0, ["row_count", "recipient_count"])
        .select(
            F.col("domain").alias("alert_key"),
            status.alias("status"),
            "row_count",
            "recipient_count",
        )
    )


def get_table_routing_status(report: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the routing status of each table in a volume report, based on its minimum thresholds."""
    min_thresholds = (
        with_threshold(owners)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("owner_rows"),
            F.min("threshold").alias("lowest"),
            F.min(
                F.when(has_recipient(F.col("tech_owner_email")), F.col("threshold"))
            ).alias("lowest_reachable"),
        )
    )
    status = (
        F.when(F.col("table_name").isNull(), "no_key")
        .when(is_breached(F.col("lowest_reachable")), "ready")
        .when(F.col("owner_rows").isNull() | is_breached(F.col("lowest")), "no_owner")
        .when(F.col("lowest").isNull(), "bad_threshold")
        .otherwise("below_threshold")
    )
    joined = report.join(min_thresholds, "table_name", "left")
    return joined.select(F.col("table_name").alias("alert_key"), status.alias("status"))
