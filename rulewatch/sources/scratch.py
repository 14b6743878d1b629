"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rulewatch.sources.files import Files
from rulewatch.sources.sinks import STRICT_READ_OPTIONS


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _application_folder(context: SparkContext, shared: str) -> str:
    folder = f"{shared}/rulewatch-{context.applicationId}-{uuid4().hex[:8]}"
    Files(context, shared).create_temporary_folder(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application exits."""
    parent = _application_folder(spark.sparkContext, shared_folder(spark))
    return f"{parent}/{prefix}-{uuid4().hex[:12]}"


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a table's path under ``output``, or under a scratch folder for a dry run.

    Each table has a unique subfolder, so jobs can share ``output`` without writing to its root.
    """
    root = str(output).rstrip("/") if output else scratch_folder(spark, "output")
    return f"{root}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate lineage and get accurate size statistics."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "stage")
    df.write.parquet(folder)
    return spark.read.options(**STRICT_READ_OPTIONS).schema(df.schema).parquet(folder)
