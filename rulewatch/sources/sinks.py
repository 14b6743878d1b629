"""Plain Parquet sinks that reruns overwrite in full or by date partition."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewatch.session import session_options
from rulewatch.sources.files import Files

# Always fail on corrupt or missing files, even if the session is configured to ignore them.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def read_folders(
    spark: SparkSession, schema: StructType, *folders: str, **options: str
) -> DataFrame:
    """Read Parquet folders written by this library, with columns in ``schema`` order."""
    if not folders:
        return create_empty_df(spark, schema)
    # Cap listing parallelism; Spark would otherwise start one task per date partition regardless of core count.
    listing_options = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with session_options(spark, listing_options):
        return (
            spark.read.options(**STRICT_READ_OPTIONS, **options)
            .schema(schema)
            .parquet(*folders)
            .select(*schema.names)
        )


def read_or_empty(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read an output table, or return an empty DataFrame if it does not exist yet."""
    return (
        read_folders(spark, schema, folder)
        if Files(spark, folder).exists(folder)
        else create_empty_df(spark, schema)
    )


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows``, even if empty, and read the result back."""
    rows.write.mode("overwrite").parquet(folder)
    return read_folders(rows.sparkSession, rows.schema, folder)


def write_by_date(
    rows: DataFrame,
    folder: str,
    date_column: str,
    mode: str,
    grouped: DataFrame | None = None,
) -> None:
    """Write ``rows`` partitioned by date. Overwrite mode replaces only the partitions being written.

    ``grouped`` holds additional rows that are already clustered by date and are written without a shuffle.
    """
    # Rebalancing writes one file for a small date partition and splits a large one across tasks. Opening
    # a file has a fixed cost, so avoid coalescing tiny partitions into a single task.
    rows = rows.hint("rebalance", date_column)
    if grouped is not None:
        rows = rows.unionByName(grouped)
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    with session_options(
        rows.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        writer.partitionBy(date_column).parquet(folder)


def run_folder(root: str, job: str, as_of: date) -> str:
    """Return the partition path for a job run."""
    return f"{root}/job={job}/as_of={as_of.isoformat()}"


class DatePartitionedTable:
    """A Parquet table with Hive-style date partitions that readers can prune."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        date_column: str = "run_date",
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.date_column = date_column
        self._files = Files(spark, root)

    def dates(self) -> list[date]:
        prefix = f"{self.date_column}="
        folders = [
            name for name in self._files.names(self.root) if name.startswith(prefix)
        ]
        return [date.fromisoformat(name.removeprefix(prefix)) for name in folders]

    def dates_of(self, rows: DataFrame) -> list[date]:
        """Collect the distinct non-null dates in ``rows``. The result grows with the date range, not the row count."""
        return [
            row[0]
            for row in rows.select(self.date_column).dropna().distinct().collect()
        ]

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.schema, self.root)

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def replace_dates(self, rows: DataFrame, covered: Iterable[date] = ()) -> None:
        """Overwrite the date partitions in ``rows`` and truncate existing ``covered`` partitions absent from it."""
        existing_dates = set(covered) & set(self.dates())
        stale_dates = (
            existing_dates - set(self.dates_of(rows)) if existing_dates else set()
        )
        self._write(rows, "overwrite")
        for day in sorted(stale_dates):
            empty_df = create_empty_df(self.spark, self.schema).drop(self.date_column)
            empty_df.write.mode("overwrite").parquet(
                f"{self.root}/{self.date_column}={day.isoformat()}"
            )

    def _write(self, rows: DataFrame, mode: str) -> None:
        write_by_date(
            rows.select(*self.schema.names), self.root, self.date_column, mode
        )
