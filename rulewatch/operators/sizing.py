"""Partition sizing that keeps task size stable as the input grows.

Spark sizes tasks by compressed bytes. A result row takes about ten bytes in a shuffle, but ten times
as much in each hash table and sort it passes through. Stages that hold a row for nearly every
input row therefore derive their task count from the row count.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.session import session_options

ROWS_PER_TASK = 250_000
# Approximate size of a narrow row in a compressed shuffle. Wider rows just mean fewer rows per task.
SHUFFLED_ROW_BYTES = 16

# A busy rule (hot key) exceeds both ROWS_PER_TASK and 1/MAX_BUSY_RULES of all results, which caps their number.
MAX_BUSY_RULES = 10_000


def _task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the task count, or None if the input would not fill two tasks and is safe under any partitioning."""
    num_tasks = rows // ROWS_PER_TASK
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def tune_partitions_for(table: DataFrame) -> AbstractContextManager[None]:
    """Size scan and shuffle partitions from the row count of ``table`` for actions run inside the context.

    The query plan is unchanged, so hot keys still benefit from partial aggregation and skew join splitting.
    """
    spark = table.sparkSession
    if not (num_tasks := _task_count(spark, table.count())):
        return nullcontext()
    options = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": max(
            num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": ROWS_PER_TASK
        * SHUFFLED_ROW_BYTES,
    }
    return session_options(spark, options)


class Sizing(NamedTuple):
    """The number of ``tasks`` a result history needs, and the ``busy_rules`` (hot keys) too large for a single task."""

    tasks: int | None = None
    busy_rules: Sequence[int | str] = ()

    @classmethod
    def of(cls, results: DataFrame) -> "Sizing":
        row_count = results.count()
        if not (num_tasks := _task_count(results.sparkSession, row_count)):
            return cls()
        run_counts = results.select("rule_id").dropna().groupBy("rule_id").count()
        hot_keys = run_counts.filter(
            F.col("count") > max(ROWS_PER_TASK, row_count // MAX_BUSY_RULES)
        )
        return cls(num_tasks, [row.rule_id for row in hot_keys.collect()])

    def spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` if ``tasks`` is set. Later aggregations and windows that include ``keys`` avoid a shuffle."""
        return rows.repartition(self.tasks, *keys) if self.tasks else rows

    def spread_dimension(self, dimension: DataFrame, *keys: str) -> DataFrame:
        """Co-partition the small side for a shuffle hash join. Each task holds only its partition and sorts neither side."""
        return (
            self.spread(dimension, *keys).hint("shuffle_hash")
            if self.tasks
            else dimension
        )
