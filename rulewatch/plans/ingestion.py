"""Jobs that ingest the rule runners' files and validate the stored tables before alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.operators import parsing, validation
from rulewatch.sources.arrivals import Arrivals
from rulewatch.sources.inputs import (
    Inputs,
    Source,
    read_catalog,
    read_owners,
    read_results,
    read_table,
)
from rulewatch.sources.landing import resolve_landing_path, open_file_ledger
from rulewatch.sources.schemas import RUN_COLUMNS
from rulewatch.sources.scratch import materialize, output_folder, scratch_folder
from rulewatch.sources.sinks import DatePartitionedTable, read_or_empty, replace_table


def _ingest_feed(
    spark: SparkSession, source: Source, line_format: str, output: str | None
) -> DataFrame:
    """Append new lines and return the status and parsed values of every feed line in ``line_format``.

    Files processed by a completed run are not parsed again, and deduplication reads only the date
    partitions present in the new files.
    """
    locations = {
        "result_feed": resolve_landing_path(
            spark, source, "result_feed", scratch_folder(spark, "feed")
        )
    }
    feed = Inputs(locations=locations, coerce=Inputs.of(source).coerce)
    ledger = open_file_ledger(
        spark, output_folder(spark, output, f"ingested_files/{line_format}")
    )
    arrivals = Arrivals(spark, feed, "result_feed", ledger.loads())
    parsed = materialize(parsing.parse_feed(arrivals.new_rows(), line_format))

    runs = parsing.get_accepted_records(parsed)
    results_table = DatePartitionedTable(
        spark, output_folder(spark, output, "ingested_results"), runs.schema
    )
    if results_table.dates():
        existing_runs = results_table.read().filter(
            F.col("run_date").isin(results_table.dates_of(runs))
        )
        runs = runs.join(existing_runs, "line_id", "left_anti")
    results_table.append(runs)

    rejects = parsing.get_rejected_records(parsed)
    quarantine_path = output_folder(spark, output, "quarantine/feed_lines")
    existing_rejects = read_or_empty(spark, rejects.schema, quarantine_path)
    rejects.join(existing_rejects, "line_id", "left_anti").write.mode("append").parquet(
        quarantine_path
    )
    ledger.note(*arrivals.loads)

    valid_lines = results_table.read().select(
        "line_id", F.lit("ok").alias("status"), *RUN_COLUMNS
    )
    invalid_lines = read_or_empty(spark, rejects.schema, quarantine_path).select(
        "line_id", F.col("reason").alias("status")
    )
    feed_lines = read_table(spark, feed, "result_feed").filter(
        F.col("line_format") == line_format
    )
    return valid_lines.unionByName(invalid_lines, allowMissingColumns=True).join(
        feed_lines, "line_id", "left_semi"
    )


def ingest_result_csv(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load the feed's CSV lines into ``ingested_results``, partitioned by run date, and quarantine invalid lines.

    Lines already stored are skipped by ``line_id``, so reruns and retries after an interruption are idempotent.
    """
    return _ingest_feed(spark, source, "csv", output)


def ingest_result_json(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load the feed's JSON lines into ``ingested_results``, partitioned by run date, and quarantine invalid lines.

    Lines already stored are skipped by ``line_id``, so reruns and retries after an interruption are idempotent.
    """
    return _ingest_feed(spark, source, "json", output)


def validate_rule_results(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Validate the rule results and return daily rejection counts.

    Returns one row per run date, counting each result under its first failed check: missing key, invalid
    counts, empty table, invalid percentage, or percentage inconsistent with the counts. Invalid rows are
    copied to ``quarantine/faulty_results`` with their rejection reason.
    """
    validated = validation.with_rejection_reason(read_results(spark, source))
    rejects = validated.filter(F.col("reason").isNotNull()).drop("run_date")
    replace_table(rejects, output_folder(spark, output, "quarantine/faulty_results"))
    return validation.count_daily_rejections(validated)


def validate_rule_catalog(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Check the catalog for entries that would duplicate, misroute or suppress alerts.

    Writes one row per rule and problem to ``catalog_problems``: a null id, duplicate rows, conflicting
    tables, an unknown flag, a missing table or domain, or a whitespace-padded domain.
    """
    problems = validation.find_catalog_problems(read_catalog(spark, source))
    return replace_table(problems, output_folder(spark, output, "catalog_problems"))


def validate_data_owners(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Validate the thresholds, email addresses and alert routing of the owner list.

    Writes one row per distinct owner row to ``owner_checks``: its parsed threshold, its valid and invalid
    addresses, and the jobs that can match it. Rows without a threshold or a valid address are also written to
    ``quarantine/owners``.
    """
    checks = validation.validate_owners(
        read_owners(spark, source), read_catalog(spark, source)
    )
    stored_checks = replace_table(checks, output_folder(spark, output, "owner_checks"))
    replace_table(
        validation.filter_invalid_owners(stored_checks),
        output_folder(spark, output, "quarantine/owners"),
    )
    return stored_checks
