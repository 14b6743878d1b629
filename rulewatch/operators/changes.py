"""Change data capture (CDC) for result corrections and catalog edits. ``U`` upserts a full row; ``D`` deletes it."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.operators.joins import lookup_join
from rulewatch.sources.schemas import RUN_KEY


def is_valid_change(*keys: str) -> Column:
    """Check that a change has non-null keys and a known change type. The result is never null."""
    condition = F.coalesce(F.col("change_type").isin("U", "D"), F.lit(False))
    for key in keys:
        condition &= F.col(key).isNotNull()
    return condition


def get_latest_changes(
    changes: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Return each key's latest valid change by ``order_cols``. Each task keeps one row per key before the shuffle."""
    value_cols = [name for name in changes.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        changes.filter(is_valid_change(*keys))
        .groupBy(*keys)
        .agg(latest.alias("last"))
        .select(*keys, "last.*")
    )


class ChangeLogSpec(NamedTuple):
    """A target ``table``, its change ``log``, their join ``keys``, and the ``order`` columns that sequence changes."""

    table: str
    log: str
    keys: list[str]
    order: list[str]
    stored_as: Mapping[str, str]

    def latest(self, changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes, self.keys, self.order)

    def remember(
        self, state: DataFrame, incoming: DataFrame, loaded_rows: DataFrame
    ) -> DataFrame:
        """Merge incoming changes into the state, keeping the latest per key and flagging loaded keys as ``was_stored``.

        Deletes are kept as tombstones so that an older change or late-arriving row cannot restore a key.
        """
        changes = state.unionByName(
            incoming.filter(is_valid_change(*self.keys)), allowMissingColumns=True
        )
        latest = F.max_by(
            F.struct(*[name for name in incoming.columns if name not in self.keys]),
            F.struct(*self.order),
        )
        latest_changes = changes.groupBy(*self.keys).agg(
            latest.alias("last"), F.bool_or("was_stored").alias("was_stored")
        )
        loaded_keys = (
            loaded_rows.select(*self.keys)
            .distinct()
            .withColumn("is_stored", F.lit(True))
        )
        was_stored = F.coalesce("is_stored", "was_stored", F.lit(False)).alias(
            "was_stored"
        )
        return latest_changes.join(loaded_keys, self.keys, "left").select(
            *self.keys, "last.*", was_stored
        )

    def apply(self, target: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Apply upserts and deletes to ``target``, given one change per key. The operation is idempotent."""
        upserts = latest_changes.filter(F.col("change_type") == "U").withColumnsRenamed(
            dict(self.stored_as)
        )
        unchanged = lookup_join(
            target, latest_changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(upserts.select(*target.columns))


CORRECTIONS = ChangeLogSpec(
    "rule_results",
    "result_corrections",
    [*RUN_KEY],
    ["corrected_at", "correction_id"],
    {"corrected_at": "loaded_at"},
)
CATALOG_EDITS = ChangeLogSpec(
    "rule_catalog", "catalog_changes", ["rule_id"], ["changed_at", "change_id"], {}
)


def with_run_date(corrections: DataFrame) -> DataFrame:
    return corrections.withColumn("run_date", F.to_date("rule_run_dt"))
