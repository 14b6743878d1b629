"""Row numbers, lag/lead values and running totals for groups that are too large for one task.

A window function processes each group in a single task. These operators split a group into ordered *slices*
that are processed independently, so the group-level window only handles one summary row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewatch.sources.scratch import materialize

# Maximum number of rows from one group to process in a single task.
MAX_ROWS_PER_TASK = 100_000


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range partition and sort ``df`` into balanced slices, adding ``_slice`` and a consecutive per-slice ``_position``.

    The input partition ID breaks ties, so duplicate rows are also distributed. Range boundaries are
    sampled, so the result is materialized: every later read and retry must see the same partitioning.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    return materialize(
        partitioned.sortWithinPartitions(*order_by).select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )


def find_oversized_groups(
    df: DataFrame, group_cols: Sequence[str], task_rows: int
) -> DataFrame:
    """Return the keys of groups with more than ``task_rows`` rows."""
    return (
        df.groupBy(*group_cols).count().filter(F.col("count") > task_rows).drop("count")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col`` and the group size as ``row_count``. Null keys form a group.

    Group sizes are checked first. A plain window is used only if no group exceeds ``task_rows``.
    """
    df = materialize(df)
    if not group_cols or not find_oversized_groups(df, group_cols, task_rows).isEmpty():
        return _row_number_by_slice(df, group_cols, order_by, output_col)
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    group_size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {output_col: F.row_number().over(window).cast("long"), "row_count": group_size}
    )


def _row_number_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    sliced = range_partition(df, [*group_cols, *order_by]).withColumn(
        "_group", F.struct(*group_cols)
    )
    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_start"))
        .select(
            "_group",
            "_slice",
            (preceding_rows + 1 - F.col("_start")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("row_count"),
        )
    )
    row_number = F.col("_position") + F.col("_shift")
    return sliced.join(offsets, ["_group", "_slice"]).select(
        *df.columns, row_number.alias(output_col), "row_count"
    )


def with_window_columns(
    df: DataFrame,
    key: str,
    order_by: str,
    slice_by: Column,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named lag (``previous``), lead (``following``) and running total (``running``) columns per ``key``.

    ``key`` must not be null, ``order_by`` must be unique within a key, and ``slice_by`` must be non-decreasing
    in ``order_by``, such as the date of a timestamp. Running totals include the current row.
    """
    within_slice = Window.partitionBy(key, "_slice").orderBy(order_by)
    across_slices = Window.partitionBy(key).orderBy("_slice")
    slice_aggs = []
    carryover_cols = {}
    output_cols = {}
    for exprs, boundary_agg, offset_fn in (
        (previous, F.max_by, F.lag),
        (following, F.min_by, F.lead),
    ):
        for name, value in (exprs or {}).items():
            # Wrap in a struct to distinguish a null value in the adjacent row from a missing row.
            wrapped = F.struct(value.alias("value"))
            slice_aggs.append(boundary_agg(wrapped, order_by).alias(name))
            carryover_cols[name] = offset_fn(name).over(across_slices)
            output_cols[name] = F.coalesce(offset_fn(wrapped).over(within_slice), name)[
                "value"
            ]
    for name, value in (running or {}).items():
        slice_aggs.append(F.sum(value).alias(name))
        carryover_cols[name] = F.sum(name).over(across_slices) - F.col(name)
        output_cols[name] = F.sum(value).over(within_slice) + F.col(name)
    sliced = df.withColumn("_slice", slice_by)
    carryovers = (
        sliced.groupBy(key, "_slice").agg(*slice_aggs).withColumns(carryover_cols)
    )
    return (
        sliced.join(carryovers, [key, "_slice"])
        .withColumns(output_cols)
        .select(*df.columns, *output_cols)
    )
