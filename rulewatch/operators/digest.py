"""Build the digest of partially failed rule runs, grouped by business domain."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.periods import format_iso_date
from rulewatch.functions.text import normalize_domain
from rulewatch.operators.catalog import get_active_domains
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.ordering import with_row_number
from rulewatch.operators.results import (
    RULE_DAY_KEYS,
    filter_to_run_day,
    filter_partial_failures,
)

# Digest columns in display order, mapped to their headings in messages.
DIGEST_HEADINGS = {
    "rule_id": "Rule ID",
    "rule_run_date": "Rule Run Date",
    "table_name": "Table Name",
    "column_name": "Column Name",
    "dq_pillar": "DQ Pillar",
    "rule_description": "Rule Description",
    "total_count": "Total Count",
    "invalid_count": "Invalid Count",
    "invalid_percent": "Invalid Percent",
}


def with_domain(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("domain", normalize_domain(F.col("data_dmn")))


def filter_active_domains(catalog: DataFrame) -> DataFrame:
    """Return catalog rows, including inactive ones, whose ``domain`` has at least one active rule."""
    return lookup_join(
        with_domain(catalog), get_active_domains(catalog), "domain", "left_semi"
    )


def join_catalog(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join results to the catalog on ``rule_id``. Duplicate keys fan out and unknown rules are dropped."""
    return lookup_join(results, catalog, "rule_id")


def get_findings(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return findings: partial failures joined to the catalog rows of active domains."""
    return join_catalog(
        filter_partial_failures(results), filter_active_domains(catalog)
    )


def select_digest_columns(findings: DataFrame, *keys: str) -> DataFrame:
    """Select the routing ``keys`` followed by the columns shown to owners. Metrics are as reported by the run."""
    return findings.select(
        *keys,
        "rule_id",
        format_iso_date(F.col("run_date")).alias("rule_run_date"),
        F.col("src_tbl").alias("table_name"),
        F.col("src_col").alias("column_name"),
        "dq_pillar",
        F.col("meas_rule_desc").alias("rule_description"),
        F.col("col_tot_cnt").alias("total_count"),
        F.col("col_invld_cnt").alias("invalid_count"),
        F.col("col_invld_pct").alias("invalid_percent"),
    )


def daily_digest(results: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return the run day's findings, unsorted."""
    return select_digest_columns(
        get_findings(filter_to_run_day(results, as_of), catalog), "domain"
    )


def rank_by_severity(report: DataFrame, *keys: str) -> DataFrame:
    """Add ``severity_rank`` and ``row_count``, both partitioned by ``keys``.

    Rows are ranked by descending ``invalid_percent``. The other columns break ties to keep the ranking deterministic.
    """
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in report.columns
        if name not in (*keys, "invalid_percent")
    ]
    return with_row_number(
        report,
        keys,
        [F.desc_nulls_last("invalid_percent"), *tiebreakers],
        "severity_rank",
    )


def build_ranked_digest(
    results: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    ranked = rank_by_severity(daily_digest(results, catalog, as_of), "domain")
    return ranked.select("domain", "severity_rank", *DIGEST_HEADINGS)


def compare_day_over_day(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count findings and new, continuing and cleared rule failures per domain and date."""
    rule_window = Window.partitionBy("rule_id").orderBy("run_date")
    run_date = F.col("run_date")
    failing_days = (
        filter_partial_failures(results)
        .groupBy(*RULE_DAY_KEYS)
        .agg(F.count("*").alias("runs"))
        .withColumn(
            "continues",
            F.lag(run_date).over(rule_window).eqNullSafe(F.date_sub(run_date, 1)),
        )
        .withColumn(
            "goes_on",
            F.lead(run_date).over(rule_window).eqNullSafe(F.date_add(run_date, 1)),
        )
    )
    catalog_counts = (
        filter_active_domains(catalog)
        .groupBy("rule_id", "domain")
        .agg(F.count("*").alias("entries"))
    )
    domain_counts = (
        failing_days.join(catalog_counts, "rule_id")
        .groupBy("domain", "run_date")
        .agg(
            F.sum(F.col("runs") * F.col("entries")).alias("findings"),
            F.count_if(~F.col("continues")).alias("new_rules"),
            F.count_if("continues").alias("continuing_rules"),
            F.count_if(~F.col("goes_on")).alias("cleared_rules"),
        )
    )
    # Rules that stop failing count as cleared on the next date, which may have no findings of its own.
    count_cols = ["findings", "new_rules", "continuing_rules", "cleared_rules"]
    zero = F.lit(0).cast("long")
    current_day_row = [run_date, "findings", "new_rules", "continuing_rules", zero]
    next_day_row = [F.date_add(run_date, 1), zero, zero, zero, "cleared_rules"]
    return (
        domain_counts.select(
            "domain",
            F.stack(F.lit(2), *current_day_row, *next_day_row).alias(
                "run_date", *count_cols
            ),
        )
        .filter(run_date <= results.select(F.max("run_date")).scalar())
        .groupBy("domain", "run_date")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
