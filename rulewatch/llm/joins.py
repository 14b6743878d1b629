"""Join helpers that avoid shuffling document text and mitigate key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from rulewatch.llm.batches import sanitize_text
from rulewatch.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 100_000


def hash_key(*columns: Column | str) -> Column:
    """Hash the columns into a 64-bit composite key. Nulls and their positions affect the hash."""
    return F.xxhash64(
        *[part for column in columns for part in (F.isnull(column), column)]
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(field.name), F.lit(0)).cast("long")
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.coalesce(F.array_size(field.name), F.lit(0)).cast("long")
    return F.lit(8)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a join's narrow side and add a broadcast hint if its estimated size is at most ``limit`` bytes.

    Larger inputs fall back to a shuffle join. Columns may be scalars or numeric arrays.
    """
    df = materialize(df)
    estimated_bytes = (
        df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema), F.lit(16)))).first()[0]
        or 0
    )
    return F.broadcast(df) if estimated_bytes <= limit else df


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``rejected``, preserving all columns."""
    return documents.filter(F.col("doc_id").isNotNull()).join(
        broadcast_if_small(rejected.select("doc_id")), "doc_id", "left_anti"
    )


def deduplicate_by_id(documents: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate each ``doc_id`` listed in ``duplicate_ids``, keeping the row whose text sorts first.

    Only rows with these ids are grouped, and they are partially aggregated before the shuffle.
    """
    duplicate_ids = broadcast_if_small(duplicate_ids.select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    rows = documents.select(
        "doc_id", sanitize_text().alias("text"), F.struct("*").alias("row")
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", "text").alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    count_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join ``df`` to a materialized lookup table, broadcasting the hot keys to avoid skew.

    ``lookup`` must have one narrow row per key, with that key's row count in ``count_col``. A key is
    hot if it accounts for more than ``1 / hot_keys`` of the rows, so fewer than ``hot_keys`` keys are
    broadcast. Only rows with the remaining keys are shuffled.
    """
    is_hot = (
        F.col(count_col) > (lookup.agg(F.sum(count_col)).first()[0] or 0) / hot_keys
    )
    hot_lookup = lookup.filter(is_hot)
    cold_joined = df.join(
        F.broadcast(hot_lookup.select(join_key)), join_key, "left_anti"
    ).join(lookup.filter(~is_hot), join_key)
    return df.join(F.broadcast(hot_lookup), join_key).unionByName(cold_joined)
