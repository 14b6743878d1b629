"""Incremental aggregates that can merge new batches of results, including arbitrarily late data."""

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import finite_or_null
from rulewatch.functions.periods import value_in_period
from rulewatch.functions.predicates import has_valid_counts
from rulewatch.operators.joins import lookup_join
from rulewatch.operators.rate import BASELINES, Baseline
from rulewatch.sources.versioned import LoadId, VersionedTable


class AggregationSpec(NamedTuple):
    """A summary's grouping keys, and the aggregate function that merges partial values for each other column."""

    keys: list[str]
    combiners: Mapping[str, Callable[[str], Column]]

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(
            *[combiner(name).alias(name) for name, combiner in self.combiners.items()]
        )

    def fold(
        self, table: VersionedTable, partials: DataFrame, *load_ids: LoadId
    ) -> None:
        """Idempotently merge a batch into the stored summary. Only the affected days are read and rewritten."""
        if not all(map(table.has_applied, load_ids)):
            affected_days = table.days_of(partials)
            table.replace(
                self.combine(table.read(affected_days).unionByName(partials)),
                affected_days,
                *load_ids,
            )


RULE_DAY_TOTALS = AggregationSpec(
    ["rule_id", "run_date"],
    {
        "runs": F.sum,
        "pct_runs": F.sum,
        "pct_sum": F.sum,
        "max_total": F.max,
        "rows_invalid": F.sum,
    },
)

DOMAIN_PERIOD_TOTALS = AggregationSpec(
    ["domain", "window_start"],
    {"runs": F.sum, "rows_checked": F.sum, "rows_invalid": F.sum},
)


def compute_rule_day_partials(results: DataFrame) -> DataFrame:
    """Map each result with a non-null ``rule_id`` to a partial aggregate for ``RULE_DAY_TOTALS``."""
    invalid_pct = finite_or_null(F.col("col_invld_pct"))
    return results.filter(F.col("rule_id").isNotNull()).select(
        *RULE_DAY_TOTALS.keys,
        F.lit(1).cast("long").alias("runs"),
        invalid_pct.isNotNull().cast("long").alias("pct_runs"),
        invalid_pct.alias("pct_sum"),
        F.col("col_tot_cnt").alias("max_total"),
        F.col("col_invld_cnt").alias("rows_invalid"),
    )


def compute_baselines_from_totals(daily_totals: DataFrame, as_of: date) -> DataFrame:
    """Compute every known rule's four rate baselines for any ``as_of``, without reading the raw results."""

    def compute_mean(baseline: Baseline) -> Column:
        total, runs = (
            F.sum(value_in_period(F.col(name), baseline.period(as_of)))
            for name in ("pct_sum", "pct_runs")
        )
        return F.try_divide(total, runs).alias(baseline.rule_avg)

    return daily_totals.groupBy("rule_id").agg(*map(compute_mean, BASELINES))


def compute_domain_period_partials(
    results: DataFrame, domains: DataFrame, window_hours: int, slide_hours: int
) -> DataFrame:
    """Compute partial aggregates for ``DOMAIN_PERIOD_TOTALS`` over windows of ``window_hours`` sliding by ``slide_hours``.

    Results are pre-aggregated per rule and slide interval before the domain join, then per domain and
    slide interval before being expanded into the overlapping windows.
    """
    if window_hours % slide_hours:
        raise ValueError("a period must last a whole number of steps")
    slide_duration = f"{slide_hours} hours"
    partials = results.filter(has_valid_counts()).select(
        "rule_id",
        F.window("rule_run_dt", slide_duration)["start"].alias("window_start"),
        F.lit(1).cast("long").alias("runs"),
        F.col("col_tot_cnt").alias("rows_checked"),
        F.col("col_invld_cnt").alias("rows_invalid"),
    )
    rule_totals = AggregationSpec(
        ["rule_id", "window_start"], DOMAIN_PERIOD_TOTALS.combiners
    ).combine(partials)
    domain_totals = DOMAIN_PERIOD_TOTALS.combine(
        lookup_join(rule_totals, domains, "rule_id")
    )
    return domain_totals.withColumn(
        "window_start",
        F.window("window_start", f"{window_hours} hours", slide_duration)["start"],
    )
