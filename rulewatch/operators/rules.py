"""Data quality rules and their evaluation against a monitored table.

Conditions are Spark SQL expressions that are true when a record *fails*. A null result is not a failure.
Rule sets are approved and stored as JSON, where each rule has a ``kind`` and the fields of its class::

    {"table": "payments", "date_column": "paid_at",
     "rules": [{"kind": "row", "rule_id": 1, "fails_when": "amount < 0"}]}
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import percent_of
from rulewatch.functions.periods import at_hour
from rulewatch.operators.joins import lookup_join

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowRule:
    """Row-level check: a record fails if a condition on its own columns is true."""

    rule_id: int
    fails_when: str

    def flag(
        self, records: DataFrame, table: DataFrame, read: TableReader
    ) -> DataFrame:
        return records.withColumn(flag_column_name(self), F.expr(self.fails_when))


@dataclass(frozen=True)
class UniqueRule:
    """Uniqueness check: a record fails if another has the same values in ``columns``. Nulls compare as equal."""

    rule_id: int
    columns: Sequence[str]

    def flag(
        self, records: DataFrame, table: DataFrame, read: TableReader
    ) -> DataFrame:
        # Aggregate first, since a window would send every row of a hot key to a single task.
        key_aliases = {f"_key_{index}": name for index, name in enumerate(self.columns)}
        duplicate_keys = (
            table.groupBy(
                *[F.col(name).alias(alias) for alias, name in key_aliases.items()]
            )
            .agg((F.count("*") > 1).alias(flag_column_name(self)))
            .filter(F.col(flag_column_name(self)))
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for alias, name in key_aliases.items()
        ]
        return records.join(duplicate_keys, join_condition, "left").drop(*key_aliases)


@dataclass(frozen=True)
class ParentRule:
    """Foreign key check: a record fails if ``column`` matches no ``parent_key`` in ``parent``, or ``fails_when`` is true.

    The condition can qualify ambiguous column names as ``record.x`` and ``parent.x``. A record that matches
    multiple parent rows is counted once, unless the rule has a condition, in which case the job fails.
    """

    rule_id: int
    column: str
    parent: str
    parent_key: str
    fails_when: str = "false"

    def flag(
        self, records: DataFrame, table: DataFrame, read: TableReader
    ) -> DataFrame:
        join_key = F.col(f"parent.`{self.parent_key}`")
        parent_df = read(self.parent)
        non_key_aggs = [
            F.any_value(F.col(f"`{name}`")).alias(name)
            for name in parent_df.columns
            if name != self.parent_key
        ]
        unique_parents = parent_df.groupBy(F.col(f"`{self.parent_key}`")).agg(
            F.count("*").alias("_parents"), *non_key_aggs
        )
        is_failure = F.expr(self.fails_when)
        if self.fails_when != ParentRule.fails_when:
            error_message = F.concat(
                F.lit(f"rule {self.rule_id}: {self.parent} repeats the key "),
                join_key.cast("string"),
            )
            is_failure = F.when(
                F.col("_parents") > 1, F.raise_error(error_message)
            ).otherwise(is_failure)
        joined = records.alias("record").join(
            unique_parents.alias("parent"),
            F.col(f"record.`{self.column}`") == join_key,
            "left",
        )
        return joined.select(
            "record.*", (join_key.isNull() | is_failure).alias(flag_column_name(self))
        )


Rule = RowRule | UniqueRule | ParentRule
RULE_KINDS = {"row": RowRule, "unique": UniqueRule, "parent": ParentRule}


@dataclass(frozen=True)
class RuleSet:
    """The rules for one monitored table. Results are grouped by the date of ``date_column`` and timestamped at ``run_hour``."""

    table: str
    date_column: str
    rules: Sequence[Rule]
    key_columns: Sequence[str] = ()
    date_label: str = "run_date"
    run_hour: int = 6

    def __post_init__(self) -> None:
        if not self.rules or len({rule.rule_id for rule in self.rules}) < len(
            self.rules
        ):
            raise ValueError(
                "a rule set needs at least one rule, and each rule its own id"
            )


def rule_to_json(rule: Rule) -> str:
    kind = next(
        name for name, rule_class in RULE_KINDS.items() if isinstance(rule, rule_class)
    )
    return json.dumps({"kind": kind, **asdict(rule)}, ensure_ascii=False)


def rule_set_from_json(text: str) -> RuleSet:
    fields = json.loads(text)
    rules = [RULE_KINDS[rule.pop("kind")](**rule) for rule in fields.pop("rules")]
    return RuleSet(rules=rules, **fields)


def flag_column_name(rule: Rule) -> str:
    return f"_fails_{rule.rule_id}"


def flag_failures(
    table: DataFrame, rules: Sequence[Rule], read: TableReader
) -> DataFrame:
    """Add one boolean column per rule that is true for the records that fail it."""
    records = table
    for rule in rules:
        records = rule.flag(records, table, read)
    return records


def count_failures(flagged: DataFrame, rules: Sequence[Rule], *keys: str) -> DataFrame:
    """Count total and invalid records per rule and ``keys``. All rules are aggregated in a single pass."""
    failure_counts = [
        F.struct(
            F.lit(rule.rule_id).cast("long").alias("rule_id"),
            F.count_if(flag_column_name(rule)).alias("col_invld_cnt"),
        )
        for rule in rules
    ]
    invalid_pct = percent_of(F.col("col_invld_cnt"), F.col("col_tot_cnt"))
    return (
        flagged.groupBy(*keys)
        .agg(F.count("*").alias("col_tot_cnt"), F.array(*failure_counts).alias("rules"))
        .select("*", F.inline("rules"))
        .select(
            "rule_id",
            *keys,
            "col_tot_cnt",
            "col_invld_cnt",
            invalid_pct.alias("col_invld_pct"),
        )
    )


def evaluate_rules_by_day(rule_set: RuleSet, read: TableReader) -> DataFrame:
    """Return one result per rule and date in the monitored table. Records with a null date form their own group."""
    flagged = flag_failures(read(rule_set.table), rule_set.rules, read)
    run_time = at_hour(F.to_date(rule_set.date_column), rule_set.run_hour)
    return count_failures(
        flagged.withColumn("rule_run_dt", run_time), rule_set.rules, "rule_run_dt"
    )


def invalid_records(rule_set: RuleSet, read: TableReader) -> DataFrame:
    """Return every failing record with all its columns, plus the ids of its ``failed_rules`` in ascending order."""
    table = read(rule_set.table)
    sorted_rules = sorted(rule_set.rules, key=lambda rule: rule.rule_id)
    failed_rule_ids = F.concat_ws(
        ",",
        *[
            F.when(F.col(flag_column_name(rule)), str(rule.rule_id))
            for rule in sorted_rules
        ],
    )
    if sum(not isinstance(rule, RowRule) for rule in sorted_rules) < 2:
        flagged = flag_failures(table, sorted_rules, read)
        return flagged.select(
            *table.columns, failed_rule_ids.alias("failed_rules")
        ).filter(F.col("failed_rules") != "")
    # Each key-based rule adds a join. Only a record hash and the columns the rules reference pass through those
    # joins, so full records are shuffled just once, to join the outcomes. Identical records have the same outcome.
    hashed = table.withColumn("_record", _record_hash(table))
    outcomes = flag_failures(hashed, sorted_rules, read).select(
        "_record", failed_rule_ids.alias("failed_rules")
    )
    return lookup_join(
        hashed, outcomes.filter(F.col("failed_rules") != "").distinct(), "_record"
    ).drop("_record")


def _record_hash(table: DataFrame) -> Column:
    """Return a 128-bit content hash. Nulls and maps are encoded first, as ``xxhash64`` skips nulls and rejects maps."""
    hash_inputs = []
    for name, dtype in table.dtypes:
        value = F.col(f"`{name}`")
        hash_inputs += [value.isNull(), F.to_json(value) if "map<" in dtype else value]
    return F.struct(
        *[F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")]
    )
