"""Shared infrastructure for streaming jobs: output folders, checkpoints and exactly-once sinks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rulewatch.sources.files import Files
from rulewatch.sources.inputs import Source
from rulewatch.sources.landing import read_stream
from rulewatch.sources.scratch import output_folder
from rulewatch.sources.sinks import read_folders, read_or_empty, replace_table
from rulewatch.sources.versioned import LoadId, VersionedTable


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that a micro-batch reuses, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob:
    """One run of a streaming job. All state needed to resume is stored under ``streams/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name: str,
        output: str | None,
        poll_seconds: int | None,
    ) -> None:
        self.spark = spark
        self.source = source
        self.poll_seconds = poll_seconds
        self.folder = output_folder(spark, output, f"streams/{name}")

    def read(self, table_name: str) -> DataFrame:
        return read_stream(self.spark, self.source, table_name, self.folder)

    def table(
        self,
        name: str,
        schema: StructType,
        dated_by: str | None = None,
        key: Sequence[str] = (),
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, dated_by, key
        )

    def frozen(self, name: str, rows: DataFrame) -> DataFrame:
        """Return a snapshot of ``rows`` written on the first run, so that resumed runs use the same values."""
        folder = f"{self.folder}/{name}"
        if Files(self.spark, folder).exists(f"{folder}/_SUCCESS"):
            return read_folders(self.spark, rows.schema, folder)
        return replace_table(rows, folder)

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append a stream to a Parquet sink. Spark's metadata log excludes files from uncommitted batches."""
        folder = f"{self.folder}/{name}"
        self._run(stream.writeStream.format("parquet").option("path", folder))
        return read_or_empty(self.spark, stream.schema, folder)

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, LoadId], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` on each micro-batch. An interrupted batch is replayed with the same ``LoadId``."""
        writer = stream.writeStream.outputMode(mode)
        self._run(
            writer.foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, LoadId("stream", batch_id)
                )
            )
        )

    def _run(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
