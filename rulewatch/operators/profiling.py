"""Profile a newly monitored table and recommend data quality rules for it."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from decimal import ROUND_CEILING, ROUND_FLOOR, Context
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rulewatch.functions.numbers import finite_or_null
from rulewatch.operators.rules import (
    ParentRule,
    RowRule,
    Rule,
    UniqueRule,
    count_failures,
    flag_failures,
    rule_to_json,
)
from rulewatch.operators.sketches import SKETCH_BITS

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# A KLL sketch of this size takes under 100 kB and has a rank error below 0.1% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4_000
MERGE_BUCKETS = 1_024

# A string column is a code list (categorical) if the values with a frequency of at least
# COMMON_VALUE_SHARE together cover at least CODE_LIST_COVERAGE of its non-null rows.
COMMON_VALUE_SHARE = 0.01
CODE_LIST_COVERAGE = 0.95

# A column is a candidate key if its approximate distinct ratio exceeds this value.
KEY_DISTINCT_SHARE = 0.97

# Maximum failure percentage on current data at which a proposed rule can be adopted as is.
MAX_ADOPTABLE_PERCENT = 1


class RuleProposal(NamedTuple):
    """A proposed rule and its description. The rule ID is a placeholder until ``recommend_rules`` assigns one."""

    column: str
    pillar: str
    description: str
    rule: Rule


def columns_of_type(table: DataFrame, data_types: type | tuple[type, ...]) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, data_types)
    ]


def profile_numeric_columns(table: DataFrame) -> DataFrame:
    """Compute one row of statistics per numeric column in a single pass.

    Null, NaN and infinite values count as missing. Row counts, min and max are exact. Distinct counts
    and quantiles are estimated from sketches, which are merged in two stages so that no single task
    receives a sketch from every input split.
    """
    numeric_cols = columns_of_type(table, NumericType)
    integer_cols = columns_of_type(table, IntegralType)
    select_exprs = [(F.spark_partition_id() % MERGE_BUCKETS).alias("lane")]
    for index, name in enumerate(numeric_cols):
        value = finite_or_null(F.col(name).cast("double"))
        hll_input = (
            F.col(name).cast("long")
            if name in integer_cols
            else F.when(value.isNotNull(), F.xxhash64(value))
        )
        select_exprs += [
            value.alias(f"value_{index}"),
            hll_input.alias(f"identity_{index}"),
        ]

    def build_column_stats(index: int, name: str) -> Column:
        value_col = f"value_{index}"
        hll_input_col = f"identity_{index}"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count(value_col).alias("present"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            F.hll_sketch_agg(hll_input_col, SKETCH_BITS).alias("distinct"),
            F.kll_sketch_agg_double(value_col, QUANTILE_SKETCH_SIZE).alias("ranks"),
        )

    present_count = F.coalesce(F.sum("present"), F.lit(0))
    quantile_sketch = F.when(
        present_count > 0, F.kll_merge_agg_double("ranks", QUANTILE_SKETCH_SIZE)
    )
    # An empty table produces no merge buckets, so add placeholders to get one output row per column.
    placeholder_rows = table.sparkSession.range(1).select(
        F.explode(F.lit(numeric_cols)).alias("column_name")
    )
    return (
        table.select(*select_exprs)
        .groupBy("lane")
        .agg(F.inline(F.array(*starmap(build_column_stats, enumerate(numeric_cols)))))
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            (F.coalesce(F.sum("rows"), F.lit(0)) - present_count).alias(
                "missing_count"
            ),
            present_count.alias("present_count"),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_count"),
            *[
                F.kll_sketch_get_quantile_double(quantile_sketch, F.lit(rank)).alias(
                    name
                )
                for name, rank in QUANTILES.items()
            ],
        )
    )


def detect_code_lists(table: DataFrame) -> dict[str, list[str]]:
    """Return the frequent values of each categorical string column. The minimum frequency caps each list at 100."""
    string_cols = columns_of_type(table, StringType)
    if not string_cols:
        return {}
    value_counts = (
        table.unpivot([], string_cols, "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    # Safe to broadcast: one row per column, regardless of table size.
    totals = F.broadcast(
        value_counts.groupBy("name").agg(F.sum("count").alias("total"))
    )
    code_lists = (
        value_counts.join(totals, "name")
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= COMMON_VALUE_SHARE)
        .groupBy("name")
        .agg(
            F.sort_array(F.collect_list("value")).alias("values"),
            F.sum("share").alias("coverage"),
        )
        .filter(F.col("coverage") >= CODE_LIST_COVERAGE)
    )
    return dict(sorted(code_lists.select("name", "values").collect()))


def _propose_completeness_rules(table: DataFrame) -> Iterator[RuleProposal]:
    string_cols = columns_of_type(table, StringType)
    numeric_cols = columns_of_type(table, NumericType)
    for name in table.columns:
        extra_check = (
            f" OR trim(`{name}`) = ''"
            if name in string_cols
            else f" OR isnan(`{name}`)" if name in numeric_cols else ""
        )
        yield RuleProposal(
            name,
            "Completeness",
            f"{name} is filled in",
            RowRule(0, f"`{name}` IS NULL{extra_check}"),
        )


def _round_bound(bound: float, rounding_mode: str) -> str:
    """Round a bound outward to two significant digits, since it is only an estimate."""
    rounded = Context(prec=2, rounding=rounding_mode).create_decimal(f"{bound:.12g}")
    return f"{max(-1e308, min(float(rounded), 1e308)):.12g}"


def _propose_range_rules(
    profiles: Sequence[Row], id_cols: Sequence[str]
) -> Iterator[RuleProposal]:
    """Propose range checks that extend each measure's p01-p99 range by half its width on both sides.

    Identifiers grow over time, so they only get a non-negative check.
    """
    for profile in profiles:
        name = profile.column_name
        if profile.present_count == 0:
            continue
        if name in id_cols or name.lower().endswith(("key", "_id")):
            if profile.p01 >= 0:
                yield RuleProposal(
                    name,
                    "Validity",
                    f"{name} is not negative",
                    RowRule(0, f"`{name}` < 0"),
                )
            continue
        margin = (profile.p99 - profile.p01) / 2
        floor = 0 if profile.p01 >= 0 else float("-inf")
        low = _round_bound(max(profile.p01 - margin, floor), ROUND_FLOOR)
        high = _round_bound(profile.p99 + margin, ROUND_CEILING)
        rule = RowRule(
            0, f"NOT isnan(`{name}`) AND `{name}` NOT BETWEEN {low} AND {high}"
        )
        yield RuleProposal(
            name, "Accuracy", f"{name} lies between {low} and {high}", rule
        )


def _codes(table: DataFrame) -> Iterator[RuleProposal]:
    for name, values in detect_code_lists(table).items():
        quoted = ", ".join(
            "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
            for value in values
        )
        yield RuleProposal(
            name,
            "Validity",
            f"{name} is one of {quoted}",
            RowRule(0, f"`{name}` NOT IN ({quoted})"),
        )


def _propose_uniqueness_rules(
    table: DataFrame, profiles: Sequence[Row], declared_key: Sequence[str]
) -> Iterator[RuleProposal]:
    """Propose uniqueness checks for the declared key and for any nearly unique integer column."""
    integer_cols = columns_of_type(table, IntegralType)
    candidate_keys = [tuple(declared_key)] if declared_key else []
    for profile in profiles:
        if (
            profile.column_name in integer_cols
            and profile.distinct_count > KEY_DISTINCT_SHARE * profile.present_count
        ):
            candidate_keys.append((profile.column_name,))
    for key in dict.fromkeys(candidate_keys):
        yield RuleProposal(
            ", ".join(key),
            "Uniqueness",
            f"no two records share {' and '.join(key)}",
            UniqueRule(0, key),
        )


def _propose_referential_rules(
    table: DataFrame,
    foreign_keys: Sequence[ParentRule],
    parents: Mapping[str, DataFrame],
) -> Iterator[RuleProposal]:
    """Propose checks that each record has a parent row and that none of its dates or timestamps precede the parent's."""
    for fk in foreign_keys:
        yield RuleProposal(
            fk.column, "Consistency", f"{fk.column} is found in {fk.parent}", fk
        )
        parent_time_cols = columns_of_type(parents[fk.parent], TIME_TYPES)
        for child_col, parent_col in product(
            columns_of_type(table, TIME_TYPES), parent_time_cols
        ):
            rule = replace(
                fk, fails_when=f"record.`{child_col}` < parent.`{parent_col}`"
            )
            yield RuleProposal(
                child_col,
                "Timeliness",
                f"{child_col} is not before {parent_col} of its row in {fk.parent}",
                rule,
            )


def collect_column_profiles(table: DataFrame) -> list[Row]:
    """Collect the output of ``profile_numeric_columns``, or return an empty list if there are no numeric columns."""
    return (
        profile_numeric_columns(table).collect()
        if columns_of_type(table, NumericType)
        else []
    )


def recommend_rules(
    table: DataFrame,
    profiles: Sequence[Row],
    key: Sequence[str],
    foreign_keys: Sequence[ParentRule],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Propose rules from a table's ``profiles``, declared ``key`` and ``foreign_keys``, and evaluate them.

    Each row holds a rule's description, its ``definition`` in rule file format, and the number of
    current records that fail it. ``advice`` says whether to adopt the rule or investigate the failures first.
    """
    proposals = [
        *_propose_completeness_rules(table),
        *_propose_range_rules(profiles, [*key, *(fk.column for fk in foreign_keys)]),
        *_codes(table),
    ]
    proposals += [
        *_propose_uniqueness_rules(table, profiles, key),
        *_propose_referential_rules(table, foreign_keys, parents),
    ]

    rules = [
        replace(proposal.rule, rule_id=rule_id)
        for rule_id, proposal in enumerate(proposals, 1)
    ]
    rule_metadata = {
        "src_col": [proposal.column for proposal in proposals],
        "dq_pillar": [proposal.pillar for proposal in proposals],
        "meas_rule_desc": [proposal.description for proposal in proposals],
        "definition": list(map(rule_to_json, rules)),
    }
    return count_failures(
        flag_failures(table, rules, parents.__getitem__), rules
    ).select(
        "rule_id",
        *[
            F.element_at(F.lit(values), F.col("rule_id").cast("int")).alias(name)
            for name, values in rule_metadata.items()
        ],
        F.col("col_tot_cnt").alias("rows_checked"),
        F.col("col_invld_cnt").alias("rows_failing"),
        F.col("col_invld_pct").alias("failing_pct"),
        F.when(F.col("col_invld_pct") <= MAX_ADOPTABLE_PERCENT, "adopt")
        .otherwise("investigate")
        .alias("advice"),
    )
