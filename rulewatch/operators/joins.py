"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.periods import epoch_seconds

# Maximum number of time buckets in one key's grid. A coarser grid is slower but gives the same result.
MAX_GRID_CELLS = 1_000_000

# Maximum 64-bit words in ``split_by_bloom_filter``. A more saturated filter prunes fewer rows but stays correct.
FILTER_WORDS = 2**19


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    Spark broadcasts the dimension if its measured size is small. Otherwise AQE can split a skewed
    partition across tasks, but only when both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Aggregating the dimension by the join key, or grouping
    by it afterwards, silently disables this. Adding a hash of the key to the join keys gives the
    join its own partitioning without changing the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    return (
        facts.withColumn("_tag", key_hash)
        .join(dimension.withColumn("_tag", key_hash), ["_tag", *join_keys], how)
        .drop("_tag")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into definite non-matches and possible matches against ``keys``.

    Each key sets two bits in one word of a Bloom filter, whose size is bounded regardless of the number of keys.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (52, 58)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(~may_match).select(*df.columns), probed.filter(
        may_match
    ).select(*df.columns)


def with_membership_flag(
    df: DataFrame, value: Column, lookup: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column for whether ``value`` is in the single-column ``lookup``. Nulls never match."""
    flagged_values = lookup.toDF("_value").distinct().withColumn(flag, F.lit(True))
    return (
        lookup_join(df.withColumn("_value", value), flagged_values, "_value", "left")
        .drop("_value")
        .fillna(False, [flag])
    )


def point_in_time_join(
    facts: DataFrame, spans: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each fact to the span with the same ``key`` that is valid at ``time_col``.

    Spans are non-overlapping, half-open intervals ``[valid_from, valid_to)``, with a null ``valid_to`` if
    open-ended. Each key's history is split into as many equal-width time buckets as it has spans, and facts
    are only compared with spans in the same bucket. The cost stays linear when a key is skewed on both sides.
    """
    start = epoch_seconds(F.col("valid_from"))
    num_buckets = F.least(F.count("*"), F.lit(MAX_GRID_CELLS))
    grids = spans.groupBy(key).agg(
        F.min(start).alias("_first"),
        F.max(start).alias("_last"),
        (F.floor((F.max(start) - F.min(start)) / num_buckets) + 1).alias("_width"),
    )

    def to_bucket(column: str) -> Column:
        # ``least`` skips nulls, so a null ``valid_to`` maps to the last bucket.
        return F.floor(
            (F.least(epoch_seconds(F.col(column)), "_last") - F.col("_first"))
            / F.col("_width")
        )

    span_cols = [name for name in spans.columns if name != key]
    bucketed_spans = lookup_join(spans, grids, key).select(
        F.col(key).alias("_span_key"),
        F.explode(F.sequence(to_bucket("valid_from"), to_bucket("valid_to"))).alias(
            "_span_cell"
        ),
        *span_cols,
    )
    join_condition = (
        (F.col(key) == F.col("_span_key"))
        & (F.col("_cell") == F.col("_span_cell"))
        & (F.col(time_col) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to")))
    )
    bucketed_facts = lookup_join(facts, grids, key, "left").withColumn(
        "_cell", to_bucket(time_col)
    )
    return bucketed_facts.join(bucketed_spans, join_condition, "left").select(
        *facts.columns, *span_cols
    )
