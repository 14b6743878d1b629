"""Summaries for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.functions.numbers import percent_of
from rulewatch.functions.periods import month_start, previous_days
from rulewatch.functions.predicates import has_valid_counts
from rulewatch.functions.text import normalize_domain, split_recipients
from rulewatch.operators import digest, rate, volume
from rulewatch.operators.catalog import get_active_rules, rule_domains
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.results import filter_to_period


def summarize_table_health(
    results: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per table name in the digest, the rate spike report or the volume report."""
    signals = volume.trend_report(results, catalog, as_of)
    for report in (
        digest.daily_digest(results, catalog, as_of).select(
            "table_name", "invalid_percent"
        ),
        rate.spike_report(results, catalog, as_of).select(
            "table_name", F.lit(True).alias("spike")
        ),
    ):
        signals = signals.unionByName(report, allowMissingColumns=True)
    return (
        signals.filter(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(
            F.count("invalid_percent").alias("findings"),
            F.max("invalid_percent").alias("worst_percent"),
            (F.count("spike") > 0).alias("rate_spike"),
            *[
                F.max(name).alias(name)
                for name in ("today_total_count", "week_diff", "quarter_diff")
            ],
        )
    )


def rank_rules_by_invalid_rows(
    results: DataFrame, catalog: DataFrame, as_of: date, lookback_days: int, top_n: int
) -> DataFrame:
    """Return each domain's ``top_n`` active rules by invalid row count.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``top_n`` rows per domain.
    """
    rule_totals = (
        filter_to_period(results, previous_days(as_of, lookback_days))
        .filter(F.col("col_invld_cnt") > 0)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("failing_runs"),
            F.sum("col_invld_cnt").alias("rows_invalid"),
        )
    )
    severity_window = Window.partitionBy("domain").orderBy(
        F.desc("rows_invalid"), "rule_id"
    )
    return (
        rule_totals.join(rule_domains(get_active_rules(catalog)), "rule_id")
        .withColumn("severity_rank", F.row_number().over(severity_window))
        .filter(F.col("severity_rank") <= top_n)
        .select(
            "domain",
            F.col("severity_rank").cast("long"),
            "rule_id",
            "failing_runs",
            "rows_invalid",
        )
    )


def build_monthly_scorecard(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly totals at four grains. Each rule is assigned one domain and pillar, so it counts once per grain."""
    rule_dimensions = catalog.groupBy("rule_id").agg(
        F.min(normalize_domain(F.col("data_dmn"))).alias("domain"),
        F.min(F.upper("dq_pillar")).alias("pillar"),
    )
    metrics = {
        "runs": F.count("*"),
        "passed_runs": F.count_if(F.col("col_invld_cnt") == 0),
        "rows_checked": F.sum("col_tot_cnt"),
        "rows_invalid": F.sum("col_invld_cnt"),
    }
    rule_totals = (
        results.filter(F.col("run_date").isNotNull() & has_valid_counts())
        .groupBy("rule_id", month_start(F.col("run_date")).alias("month_start"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    # The order must match Spark's grouping ids, which are used to index the grain names.
    grains = {
        "domain_pillar": ["domain", "pillar"],
        "domain": ["domain"],
        "pillar": ["pillar"],
        "all": [],
    }
    return (
        rule_totals.join(rule_dimensions, "rule_id", "left")
        .groupingSets(
            [["month_start", *grain_cols] for grain_cols in grains.values()],
            "month_start",
            "domain",
            "pillar",
        )
        .agg(
            F.grouping_id().cast("int").alias("grain"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .select(
            "month_start",
            F.get(F.lit(list(grains)), "grain").alias("grain"),
            "domain",
            "pillar",
            *metrics,
            percent_of(F.col("rows_invalid"), F.col("rows_checked")).alias(
                "invalid_pct"
            ),
        )
    )


def build_watchlist(
    owners: DataFrame, rate_report: DataFrame, volume_report: DataFrame
) -> DataFrame:
    """Return each recipient's tables found in either report. Rates join on domain and table, volumes on table only."""
    domain = normalize_domain(F.col("domain")).alias("domain")
    recipient = F.explode(split_recipients(F.col("tech_owner_email"))).alias(
        "recipient"
    )
    subscriptions = (
        owners.dropna(subset="table_name")
        .select(recipient, domain, "table_name")
        .distinct()
    )
    rates = rate_report.groupBy(domain, "table_name").agg(
        F.count("*").alias("rate_rows"),
        F.max(F.greatest(*rate.TABLE_DIFFS)).alias("largest_rate_diff"),
    )
    volumes = volume_report.select("table_name", "week_diff", "quarter_diff")
    return (
        lookup_join(
            lookup_join(subscriptions, rates, ["domain", "table_name"], "left"),
            volumes,
            "table_name",
            "left",
        )
        .dropna(how="all", subset=["rate_rows", "week_diff"])
        .fillna(0, ["rate_rows"])
        .select(
            *subscriptions.columns,
            "rate_rows",
            "largest_rate_diff",
            "week_diff",
            "quarter_diff",
        )
    )
