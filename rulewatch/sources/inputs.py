"""Input table locations and readers.

An unreadable input or a schema mismatch fails the job, so that it is never mistaken for a day
with no findings.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, TimestampType

from rulewatch.sources.schemas import (
    DATE,
    SCHEMAS,
    TEXT,
    TIME,
    SchemaError,
    check_schema,
)
from rulewatch.sources.sinks import STRICT_READ_OPTIONS
from rulewatch.sources.versioned import is_versioned, read_versioned

CATALOG_PREFIX = "table:"


@dataclass(frozen=True)
class Inputs:
    """The locations of the input tables.

    ``locations`` maps table names to Parquet paths or catalog names such as
    ``table:warehouse.quality.results``. Unlisted tables default to ``<folder>/<name>.parquet``. A path
    may also point to a table maintained by another job in this library.

    ``coerce`` casts columns to their declared types, for example percentages stored as strings. Values
    that fail to cast become null. Rule IDs are never nulled: integer IDs are cast to long and all
    others to string. All tables must then use the same rule ID type.
    """

    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    coerce: bool = False

    @classmethod
    def of(cls, source: "Source") -> "Inputs":
        return source if isinstance(source, cls) else cls(str(source))

    def location(self, table: str) -> str:
        if table in self.locations:
            return self.locations[table]
        if self.folder is None:
            raise ValueError(f"no location is given for {table}")
        return f"{self.folder.rstrip('/')}/{table}.parquet"


Source = str | Inputs


def read_stored(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read any table, such as a monitored table, without schema validation."""
    location = Inputs.of(source).location(table)
    if location.startswith(CATALOG_PREFIX):
        return spark.read.table(location.removeprefix(CATALOG_PREFIX))
    if is_versioned(spark, location):
        return read_versioned(spark, location)
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(location)


def conform_to_schema(df: DataFrame, table: str, coerce: bool = False) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and select the declared columns in order.

    Rule results also include ``run_date``. If the table is partitioned by run date, the existing
    column is reused so that date filters benefit from partition pruning.
    """
    expected_schema = SCHEMAS[table]
    if "loaded_at" in expected_schema.names and "loaded_at" not in df.columns:
        df = df.withColumn("loaded_at", F.lit(None).cast(TIME))
    if coerce:
        columns_to_cast = [
            column for column in df.schema if column.name in expected_schema.names
        ]
        df = df.withColumns(
            {
                column.name: _cast_column(column, expected_schema[column.name].dataType)
                for column in columns_to_cast
            }
        )
    check_schema(table, df.schema)
    if table != "rule_results":
        return df.select(*expected_schema.names)
    has_run_date = any(
        column.name == "run_date" and column.dataType == DATE for column in df.schema
    )
    return df.select(
        *expected_schema.names,
        "run_date" if has_run_date else F.to_date("rule_run_dt").alias("run_date"),
    )


def _cast_column(column: StructField, target_type: DataType) -> Column:
    value = F.col(column.name)
    if column.name == "rule_id":
        return value.cast(
            target_type if isinstance(column.dataType, IntegralType) else TEXT
        )
    if isinstance(column.dataType, TimestampType) and target_type == TIME:
        return F.convert_timezone(None, F.lit("UTC"), value)
    return value.try_cast(target_type)


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return conform_to_schema(
        read_stored(spark, source, table), table, Inputs.of(source).coerce
    )


def read_results(spark: SparkSession, source: Source) -> DataFrame:
    """Read the rule results: one row per rule run, including its ``run_date``."""
    return read_table(spark, source, "rule_results")


def read_results_with_load_times(spark: SparkSession, source: Source) -> DataFrame:
    """Read the rule results and require ``loaded_at``, without which late data would appear on time."""
    if "loaded_at" not in read_stored(spark, source, "rule_results").columns:
        raise SchemaError("rule_results: loaded_at is missing")
    return read_results(spark, source)


def read_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Read the catalog of rule definitions. A rule may have multiple rows."""
    return read_table(spark, source, "rule_catalog")


def read_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Read the alert recipients and growth thresholds for each domain and table."""
    return read_table(spark, source, "data_owners")
