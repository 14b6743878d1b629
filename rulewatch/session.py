"""Spark session helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Adaptive query execution sizes shuffle partitions, chooses broadcast joins from runtime statistics,
# and splits skewed join partitions. RocksDB keeps streaming state off the heap.
RECOMMENDED_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "rulewatch", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options, overridden by ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_OPTIONS, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``options`` to the session and restore the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
