"""Jobs upstream of alerting: profile a monitored table, recommend rules for it, and evaluate them."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.operators import profiling
from rulewatch.operators.changes import with_run_date
from rulewatch.operators.results import RULE_DAY_KEYS
from rulewatch.operators.retention import with_month_start
from rulewatch.operators.rules import (
    ParentRule,
    RowRule,
    RuleSet,
    UniqueRule,
    evaluate_rules_by_day,
    invalid_records,
)
from rulewatch.operators.sizing import tune_partitions_for
from rulewatch.sources.inputs import Source, read_stored
from rulewatch.sources.schemas import RUN_COLUMNS
from rulewatch.sources.scratch import output_folder
from rulewatch.sources.sinks import replace_table
from rulewatch.sources.versioned import VersionedTable

# Default rule set. The isnan guards are needed because Spark treats NaN as greater than any number.
ORDER_LINE_RULES = RuleSet(
    table="lineitem",
    date_column="l_shipdate",
    date_label="ship_date",
    key_columns=("l_orderkey", "l_linenumber"),
    rules=(
        RowRule(1, "l_quantity > 40 AND NOT isnan(l_quantity)"),
        RowRule(2, "l_discount > 0.075 AND NOT isnan(l_discount)"),
        RowRule(3, "l_returnflag = 'R'"),
        RowRule(4, "l_tax = 0"),
        UniqueRule(5, ("l_orderkey", "l_linenumber")),
        ParentRule(
            6,
            "l_orderkey",
            "orders",
            "o_orderkey",
            fails_when="l_shipdate < o_orderdate",
        ),
    ),
)


def _table_folder(
    spark: SparkSession, output: str | None, name: str, table: str
) -> str:
    return output_folder(spark, output, f"{name}/table={quote(table, safe='')}")


def run_quality_rules(
    spark: SparkSession,
    source: Source,
    *,
    rule_set: RuleSet = ORDER_LINE_RULES,
    output: str | None = None,
) -> DataFrame:
    """Evaluate a table's rules and write their daily counts to ``rule_results`` for the alert jobs.

    Each run writes only its own results, partitioned by month because a date has just one row per rule.
    They supersede stored results for the same rule and date; no other data is read or rewritten.
    """
    new_results = with_month_start(
        with_run_date(
            evaluate_rules_by_day(rule_set, partial(read_stored, spark, source))
        )
    )
    table = VersionedTable(
        spark,
        output_folder(spark, output, "rule_results"),
        new_results.schema,
        "month_start",
        RULE_DAY_KEYS,
    )
    with tune_partitions_for(read_stored(spark, source, rule_set.table)):
        table.append(new_results)
    return table.read().select(*RUN_COLUMNS)


def capture_invalid_records(
    spark: SparkSession,
    source: Source,
    *,
    rule_set: RuleSet = ORDER_LINE_RULES,
    output: str | None = None,
) -> DataFrame:
    """Write each failing record in full to ``invalid_records``, along with the rules it failed.

    Returns each record's key, date and failed rules. A rerun overwrites the previous output.
    """
    records = invalid_records(rule_set, partial(read_stored, spark, source))
    with tune_partitions_for(read_stored(spark, source, rule_set.table)):
        stored_records = replace_table(
            records, _table_folder(spark, output, "invalid_records", rule_set.table)
        )
    date_col = F.to_date(rule_set.date_column).alias(rule_set.date_label)
    return stored_records.select(*rule_set.key_columns, date_col, "failed_rules")


def approx_source_profile(
    spark: SparkSession, source: Source, *, table: str = ORDER_LINE_RULES.table
) -> DataFrame:
    """Profile a monitored table's numeric columns as a basis for writing rules.

    Returns one row per numeric column, with exact counts, minimum and maximum, an approximate distinct
    count, and approximate 1st, 50th and 99th percentiles.
    """
    return profiling.profile_numeric_columns(read_stored(spark, source, table))


def rule_recommendation_sheet(
    spark: SparkSession,
    source: Source,
    *,
    table: str = ORDER_LINE_RULES.table,
    key: Sequence[str] = ORDER_LINE_RULES.key_columns,
    links: Sequence[str] = ("l_orderkey=orders.o_orderkey",),
    output: str | None = None,
) -> DataFrame:
    """Recommend rules from a table's data profile and write them to ``recommendations`` for business approval.

    ``key`` lists the columns expected to uniquely identify a record. Each entry in ``links`` is a foreign
    key reference in the form ``column=parent.parent_key``.
    """
    parent_rules = []
    for foreign_key in links:
        column, target = foreign_key.split("=")
        parent_rules.append(ParentRule(0, column, *target.rsplit(".", 1)))
    parent_tables = {
        rule.parent: read_stored(spark, source, rule.parent) for rule in parent_rules
    }
    records = read_stored(spark, source, table)
    output_path = _table_folder(spark, output, "recommendations", table)
    # Sketches need no partition tuning, and a different task count would reorder the profiles and renumber the rules.
    profiles = profiling.collect_column_profiles(records)
    with tune_partitions_for(records):
        recommendations = profiling.recommend_rules(
            records, profiles, key, parent_rules, parent_tables
        )
        return replace_table(
            recommendations.select(F.lit(table).alias("src_tbl"), "*"), output_path
        )
