"""Landing folders: streaming reads of input tables whose files arrive incrementally."""

from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rulewatch.sources.arrivals import Arrivals, SourceChangedError
from rulewatch.sources.files import Files
from rulewatch.sources.inputs import (
    CATALOG_PREFIX,
    Inputs,
    Source,
    conform_to_schema,
    read_stored,
)
from rulewatch.sources.schemas import SCHEMAS
from rulewatch.sources.sinks import STRICT_READ_OPTIONS
from rulewatch.sources.versioned import VersionedTable, is_versioned, open_versioned

# Split a backlog into at least this many micro-batches to limit the work lost on interruption.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_FILE = 500_000

# By default, Spark ignores files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def resolve_landing_path(
    spark: SparkSession,
    source: Source,
    table: str,
    workspace: str,
    target_files: int = 1,
) -> str:
    """Return the folder or glob pattern for a table's landing files.

    Plain folders and a versioned table's currently committed folders are read in place. Other sources,
    such as a single file, are exported to ``workspace`` once, as roughly ``target_files`` files or more.
    The job fails if rows provided to an earlier run have since been rewritten.
    """
    location = Inputs.of(source).location(table)
    is_folder = not location.startswith(CATALOG_PREFIX) and Files(
        spark, location
    ).is_folder(location)
    if is_folder and not is_versioned(spark, location):
        return location
    ledger = open_file_ledger(spark, f"{workspace}/taken/{table}")
    arrivals = Arrivals(spark, source, table, ledger.loads()).require_only_additions()
    if (
        is_folder
        and (versioned := open_versioned(spark, location)).folders()
        and not versioned.hides_rows()
    ):
        if arrivals.loads:
            ledger.note(*arrivals.loads)
        return f"{location}/{{{','.join(versioned.folders())}}}"
    folder = f"{workspace}/landing/{table}"
    if not ledger.exists():
        source_df = read_stored(spark, source, table)
        # Subtracting 0.5 adds headroom so that a slightly oversized input split still fits in one file.
        rows_per_file = (
            ceil(source_df.count() / (target_files - 0.5))
            if target_files > 1
            else MAX_ROWS_PER_FILE
        )
        source_df.write.mode("overwrite").option(
            "maxRecordsPerFile", min(rows_per_file, MAX_ROWS_PER_FILE)
        ).parquet(folder)
        ledger.note(*arrivals.loads)
    elif arrivals.loads:
        raise SourceChangedError(location)
    return folder


def open_file_ledger(spark: SparkSession, root: str) -> VersionedTable:
    """Open a metadata-only table that tracks the files a job has ingested."""
    return VersionedTable(spark, root, StructType())


def _inspect_landing_files(
    spark: SparkSession, folder: str, options: dict
) -> tuple[StructType, int] | None:
    """Return a folder's inferred schema and file count, or ``None`` if it has no files yet."""
    try:
        df = spark.read.options(**options).parquet(folder)
        return df.schema, len(df.inputFiles())
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_stream(
    spark: SparkSession, source: Source, table: str, workspace: str
) -> DataFrame:
    """Stream a table's landing files with its declared schema. Existing files must conform to it."""
    folder = resolve_landing_path(spark, source, table, workspace, MIN_BATCHES)
    coerce = Inputs.of(source).coerce
    # Disable partition discovery for versioned tables: their folder names identify batches, not table columns.
    options = {**STRICT_READ_OPTIONS, "recursiveFileLookup": folder.endswith("}")}
    schema, n_files = _inspect_landing_files(spark, folder, options) or (
        SCHEMAS[table],
        0,
    )
    files_per_batch = min(max(n_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
    reader = spark.readStream.options(
        **options, maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return conform_to_schema(reader.schema(schema).parquet(folder), table, coerce)
