"""Outbox of ready-to-send messages, partitioned as ``job=<job>/as_of=<date>`` and consumed by a mail relay."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rulewatch.sources.files import Files
from rulewatch.sources.schemas import DATE, DOUBLE, LONG, TEXT, columns
from rulewatch.sources.sinks import (
    DatePartitionedTable,
    read_folders,
    replace_table,
    run_folder,
)

# Only the volume job populates ``week_diff`` and ``quarter_diff``.
MESSAGE_COLUMNS = {
    "alert_key": TEXT,
    "row_count": LONG,
    "week_diff": DOUBLE,
    "quarter_diff": DOUBLE,
    "sender": TEXT,
    "recipients": ArrayType(TEXT),
    "to_header": TEXT,
    "subject": TEXT,
    "body_html": TEXT,
}

# Completion marker. Written last, inside the run's partition, so it is deleted as soon as an overwrite begins.
RECEIPT_FILE = "_finished.json"


def _align_to_schema(messages: DataFrame, schema: StructType) -> DataFrame:
    return messages.select(
        *[
            (
                field.name
                if field.name in messages.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


class Outbox:
    """Stores each run's messages and a completion marker containing the message count."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._files = Files(spark, root)

    def write(self, messages: DataFrame, job: str, as_of: date) -> DataFrame:
        """Overwrite one run's partition, even if ``messages`` is empty, and return the stored messages."""
        folder = run_folder(self.root, job, as_of)
        stored = replace_table(
            _align_to_schema(messages, columns(**MESSAGE_COLUMNS)), folder
        )
        self._files.publish_json(
            f"{folder}/{RECEIPT_FILE}", {"messages": stored.count()}
        )
        return self.read(job, as_of)

    def write_days(
        self, messages: DataFrame, job: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Overwrite all runs in the inclusive date range in one pass and return the stored messages."""
        days = [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        schema = columns(as_of=DATE, **MESSAGE_COLUMNS)
        table = DatePartitionedTable(
            self.spark, f"{self.root}/job={job}", schema, "as_of"
        )
        table.replace_dates(_align_to_schema(messages, schema), covered=days)
        stored = table.read().filter(F.col("as_of").between(start_date, end_date))
        counts = dict(stored.groupBy("as_of").count().collect())
        for day in days:
            self._files.publish_json(
                f"{run_folder(self.root, job, day)}/{RECEIPT_FILE}",
                {"messages": counts.get(day, 0)},
            )
        return stored.select(F.lit(job).alias("job"), "*")

    def message_count(self, job: str, as_of: date) -> int | None:
        """Return a run's message count, or ``None`` if it never ran or did not complete."""
        marker_path = f"{run_folder(self.root, job, as_of)}/{RECEIPT_FILE}"
        return (
            self._files.read_json(marker_path)["messages"]
            if self._files.exists(marker_path)
            else None
        )

    def read(self, job: str, as_of: date) -> DataFrame:
        stored = read_folders(
            self.spark, columns(**MESSAGE_COLUMNS), run_folder(self.root, job, as_of)
        )
        return stored.select(F.lit(job).alias("job"), F.lit(as_of).alias("as_of"), "*")
