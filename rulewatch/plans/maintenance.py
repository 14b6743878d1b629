"""Table maintenance jobs. Each is idempotent and safe to retry after an interruption.

Jobs that update a table in place work on their own copy under ``output``. Each run ingests the
unprocessed files in ``source``, which can be an append-only directory or a new batch, and fails
if previously processed files were rewritten. No job writes to ``source``.
"""

from collections.abc import Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.functions.periods import week_start_date
from rulewatch.functions.predicates import has_run_key
from rulewatch.operators import changes, retention, totals
from rulewatch.operators.joins import split_by_bloom_filter
from rulewatch.operators.rate import BASELINES
from rulewatch.operators.results import with_finite_percent
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.arrivals import Arrivals
from rulewatch.sources.inputs import Source, read_results, read_table
from rulewatch.sources.scratch import materialize, output_folder
from rulewatch.sources.sinks import DatePartitionedTable, replace_table
from rulewatch.sources.versioned import NULL_PARTITION, LoadId, VersionedTable

LONGEST_BASELINE_MONTHS = max(baseline.months for baseline in BASELINES)

# Backfill loads are numbered by the exclusive upper bound of their rows' arrival dates.
HISTORY_LOAD = "history by arrival"


def _merge_changes(
    spark: SparkSession,
    source: Source,
    output: str | None,
    name: str,
    kind: changes.ChangeLogSpec,
    copy_first: bool = True,
) -> DataFrame:
    """Merge new rows and changes into the table ``name``, rewriting only affected partitions, and return it.

    The state table ``<name>_changes`` holds the latest change per key, partitioned by month because
    daily partitions would produce small files. The state and quarantine are written first, and the
    target table's commit marks the batch as processed, so an interrupted run can be retried. With
    ``copy_first``, a new table's first version holds the unmodified source rows; otherwise the table
    starts empty and the rows are written only once.
    """
    table_path = output_folder(spark, output, name)
    kept_origin = F.lit("kept")
    partition_col = "run_date" if kind is changes.CORRECTIONS else None
    table = VersionedTable(
        spark,
        table_path,
        read_table(spark, source, kind.table).withColumn("origin", kept_origin).schema,
        partition_col,
    )
    row_arrivals, change_arrivals = (
        Arrivals(spark, source, input_name, table.loads()).require_only_additions()
        for input_name in (kind.table, kind.log)
    )
    if not row_arrivals.loads and not change_arrivals.loads:
        return table.read()
    new_rows, change_log = (
        row_arrivals.new_rows().withColumn("origin", kept_origin),
        change_arrivals.new_rows(),
    )
    if copy_first and not table.exists():
        table.append(new_rows, *row_arrivals.loads)
        new_rows = new_rows.limit(0)
    if change_arrivals.loads:
        batch_id = sha256(repr(sorted(change_arrivals.loads)).encode()).hexdigest()[:16]
        _quarantine(
            change_log.filter(~changes.is_valid_change(*kind.keys)),
            output,
            f"{kind.log}/delivery={batch_id}",
        )

    incoming = new_rows.unionByName(
        change_log.filter(changes.is_valid_change(*kind.keys)), allowMissingColumns=True
    )
    if partition_col:
        change_log, incoming = (
            retention.with_month_start(changes.with_run_date(df))
            for df in (change_log, incoming)
        )
    state_schema = change_log.withColumn("was_stored", F.lit(False)).schema
    state_table = VersionedTable(
        spark,
        f"{table_path}_changes",
        state_schema,
        "month_start" if partition_col else None,
    )
    affected_days = table.days_of(incoming)
    affected_months = state_table.days_of(incoming)
    unaffected_days = table.days() - affected_days
    unaffected_months = state_table.days() - affected_months
    prior_changes = state_table.read(affected_months)
    changed_keys = prior_changes.select(*kind.keys).unionByName(
        change_log.select(*kind.keys)
    )
    (old_unchanged, old_candidates), (new_unchanged, new_candidates) = (
        split_by_bloom_filter(df, changed_keys)
        for df in (table.read(affected_days), new_rows)
    )
    # Materialize the candidates, or Spark pushes their join below the Bloom filter and shuffles every row.
    candidates = materialize(old_candidates.unionByName(new_candidates))
    state_table.replace(
        kind.remember(
            prior_changes, change_log, candidates.filter(F.col("origin") == kept_origin)
        ),
        affected_months,
    )
    latest_changes = state_table.read(state_table.days() - unaffected_months)
    if unaffected_days:
        latest_changes = latest_changes.filter(
            ~F.col(partition_col).cast("string").isin(sorted(unaffected_days))
        )
    origin = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    merged = new_unchanged.unionByName(
        kind.apply(candidates, latest_changes.withColumn("origin", origin))
    )
    table.replace(
        merged,
        affected_days,
        *row_arrivals.loads,
        *change_arrivals.loads,
        carried=old_unchanged,
    )
    return table.read()


def _quarantine(df: DataFrame, output: str | None, name: str) -> None:
    replace_table(df, output_folder(df.sparkSession, output, f"quarantine/{name}"))


def maintain_result_store(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge a batch of results and corrections into ``result_store`` and return per-date statistics.

    Use this table as ``rule_results`` for the daily jobs: it retains duplicate runs, so their output
    is unchanged, and it allows partition pruning by date. Regardless of arrival order, an older
    correction never overwrites a newer one and a late-arriving result never reverts a correction.
    """
    merged = _merge_changes(
        spark, source, output, "result_store", changes.CORRECTIONS, copy_first=False
    )
    return retention.compute_correction_stats(merged)


def publish_results_by_day(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write deduplicated runs to ``published_results`` by run date and return statistics for every stored date.

    Only date partitions present in ``source`` are overwritten. Rows without a rule id or timestamp are quarantined.
    The daily jobs count duplicate runs, so their output on this table differs from that on its source.
    Use ``maintain_result_store`` for a date-partitioned table that preserves their output.
    """
    results = read_results(spark, source)
    _quarantine(
        results.filter(~has_run_key()).drop("run_date"), output, "unkeyed_results"
    )
    table = DatePartitionedTable(
        spark, output_folder(spark, output, "published_results"), results.schema
    )
    table.replace_dates(
        retention.deduplicate_runs(with_finite_percent(results.filter(has_run_key())))
    )
    return retention.compute_daily_stats(table.read())


def merge_result_corrections(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert restated runs into ``corrected_results``, delete withdrawn ones, and return the merged table.

    The latest correction per rule run takes precedence, regardless of arrival order. Only date partitions
    with corrections or new results are rewritten, in a single commit. Corrections with a missing key or
    an unknown type are quarantined.
    """
    return _merge_changes(
        spark, source, output, "corrected_results", changes.CORRECTIONS
    ).drop("run_date")


def merge_catalog_changes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge approved edits into ``current_catalog`` and return the merged table.

    A rule's latest edit replaces or deletes all of its rows, regardless of arrival order. Edits
    with a missing rule id or an unknown type are quarantined.
    """
    return _merge_changes(
        spark, source, output, "current_catalog", changes.CATALOG_EDITS
    )


def _load_history_incrementally(
    table: VersionedTable,
    results: DataFrame,
    cutoffs: Sequence[date],
    *file_load_ids: LoadId,
) -> None:
    """Backfill totals for rows that arrived before each cutoff, then the rest, resuming from the committed watermark."""
    arrival_date = F.to_date("loaded_at")
    for cutoff in (*cutoffs, None):
        batch = results.filter(arrival_date < cutoff) if cutoff else results
        watermark = table.loads().get(HISTORY_LOAD)
        if watermark is not None:
            batch = batch.filter(
                (arrival_date >= date.fromordinal(watermark)) | arrival_date.isNull()
            )
        load_id = LoadId(HISTORY_LOAD, (cutoff or date.max).toordinal())
        totals.RULE_DAY_TOTALS.fold(
            table, totals.compute_rule_day_partials(batch), load_id, *file_load_ids
        )


def incremental_rate_baselines(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Merge new results into ``rule_day_totals`` and compute each rule's baselines from those aggregates alone.

    The first run backfills history in three loads by arrival date: before the month of ``as_of``, before its
    week, and the rest. Later runs read only new files. Late-arriving rows update the totals for their run dates.
    """
    schema = totals.compute_rule_day_partials(read_results(spark, source)).schema
    table = VersionedTable(
        spark, output_folder(spark, output, "rule_day_totals"), schema, "run_date"
    )
    arrivals = Arrivals(
        spark, source, "rule_results", table.loads()
    ).require_only_additions()
    cutoffs = [as_of.replace(day=1), week_start_date(as_of)]
    if table.exists():
        # Resume an interrupted backfill. This reads nothing if the backfill has completed.
        _load_history_incrementally(table, arrivals.known_rows(), cutoffs)
        totals.RULE_DAY_TOTALS.fold(
            table,
            totals.compute_rule_day_partials(arrivals.new_rows()),
            *arrivals.loads,
        )
    else:
        _load_history_incrementally(
            table, arrivals.new_rows(), cutoffs, *arrivals.loads
        )
    return totals.compute_baselines_from_totals(table.read(), as_of)


def archive_expired_results(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Move months older than the longest baseline window from ``live_results`` to ``archived_results``.

    The archive records the directories it has ingested before the live table drops them, so an interruption
    between the two steps neither loses nor duplicates rows. Results with a null date stay in the live table.
    Writes and returns ``archive_summary``, with one row per rule and month.
    """
    schema = read_results(spark, source).drop("run_date").schema
    live = VersionedTable(
        spark, output_folder(spark, output, "live_results"), schema, "rule_run_dt"
    )
    arrivals = Arrivals(
        spark, source, "rule_results", live.loads()
    ).require_only_additions()
    if arrivals.loads:
        live.append(arrivals.new_rows(), *arrivals.loads)
    archive_schema = retention.with_month_start(live.read(())).schema
    archive = VersionedTable(
        spark,
        output_folder(spark, output, "archived_results"),
        archive_schema,
        "month_start",
    )
    year, month_index = divmod(
        as_of.year * 12 + as_of.month - 1 - LONGEST_BASELINE_MONTHS, 12
    )
    expired_days = {
        day
        for day in live.days() - {NULL_PARTITION}
        if day < date(year, month_index + 1, 1).isoformat()
    }
    pending_folders = [
        folder
        for folder in live.folders(expired_days)
        if not archive.has_applied(LoadId(folder))
    ]
    if pending_folders:
        archive.append(
            retention.with_month_start(live.read_folders(pending_folders)),
            *map(LoadId, pending_folders),
        )
    if expired_days:
        live.drop(expired_days)
    return replace_table(
        retention.compute_monthly_stats(archive.read()),
        output_folder(spark, output, "archive_summary"),
    )
