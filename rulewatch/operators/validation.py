"""Data quality checks for the three input tables that the alerts depend on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import percent_of
from rulewatch.functions.predicates import has_run_key
from rulewatch.functions.text import is_blank, is_email_address, split_recipients
from rulewatch.operators.catalog import (
    TABLE_DETAIL_COLUMNS,
    get_active_domains,
    get_active_rules,
)
from rulewatch.operators.joins import with_membership_flag
from rulewatch.operators.routing import with_threshold

REJECTION_REASONS = ["no_key", "bad_count", "empty_table", "bad_pct", "pct_mismatch"]


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def with_rejection_reason(results: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each result's first failed check, or null if the result is valid."""
    total_count = F.col("col_tot_cnt")
    invalid_count = F.col("col_invld_cnt")
    invalid_pct = F.col("col_invld_pct")
    reason = (
        F.when(~has_run_key(), "no_key")
        .when(_is_false_or_null(invalid_count.between(0, total_count)), "bad_count")
        .when(total_count == 0, "empty_table")
        .when(_is_false_or_null(invalid_pct.between(0, 100)), "bad_pct")
        .when(
            F.abs(invalid_pct - percent_of(invalid_count, total_count)) > 0.01,
            "pct_mismatch",
        )
    )
    return results.withColumn("reason", reason)


def count_daily_rejections(validated_results: DataFrame) -> DataFrame:
    reason = F.col("reason")
    return validated_results.groupBy("run_date").agg(
        F.count("*").alias("rows_read"),
        *[
            F.count_if(reason == reason_code).alias(reason_code)
            for reason_code in REJECTION_REASONS
        ],
        F.count_if(reason.isNull()).alias("clean_rows"),
    )


def find_catalog_problems(catalog: DataFrame) -> DataFrame:
    """Return one row per rule and catalog problem that would duplicate, misroute or suppress its alerts."""
    table_details = F.struct(*TABLE_DETAIL_COLUMNS)
    domain = F.col("data_dmn")
    checks = {
        "repeated": F.count("*") > 1,
        "conflicting_table": F.min(table_details) != F.max(table_details),
        "bad_flag": F.bool_or(_is_false_or_null(F.col("is_active_flg").isin("Y", "N"))),
        "no_table": F.bool_or(is_blank(F.col("src_tbl"))),
        "no_domain": F.bool_or(is_blank(domain)),
        "padded_domain": F.bool_or(~is_blank(domain) & (F.trim(domain) != domain)),
    }
    problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        catalog.groupBy("rule_id")
        .agg(
            F.when(F.col("rule_id").isNull(), F.lit(["null_id"]))
            .otherwise(problems)
            .alias("problems"),
            F.count("*").alias("catalog_rows"),
        )
        .select("rule_id", F.explode("problems").alias("problem"), "catalog_rows")
    )


def validate_owners(owners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct owner row with its parsed threshold, address counts and per-job reachability flags."""
    addresses = split_recipients(F.col("tech_owner_email"))
    validated = with_threshold(
        owners.groupBy(*owners.columns).agg(F.count("*").alias("copies"))
    ).withColumns(
        {
            "addresses": F.size(addresses).cast("long"),
            "bad_addresses": F.size(
                F.filter(addresses, lambda address: ~is_email_address(address))
            ).cast("long"),
        }
    )
    validated = with_membership_flag(
        validated, F.col("domain"), get_active_domains(catalog), "reaches_digest"
    )
    validated = with_membership_flag(
        validated, F.col("domain"), catalog.select("data_dmn"), "reaches_rate"
    )
    return with_membership_flag(
        validated,
        F.col("table_name"),
        get_active_rules(catalog).select("src_tbl"),
        "reaches_volume",
    )


def filter_invalid_owners(validated_owners: DataFrame) -> DataFrame:
    """Return the validated owner rows that lack a usable address or a parseable threshold, with the ``reason``."""
    reason = F.when(
        F.col("addresses") == F.col("bad_addresses"), "no_usable_address"
    ).when(F.col("threshold").isNull(), "bad_threshold")
    return validated_owners.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
