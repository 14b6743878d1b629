"""Entry points for the streaming jobs."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.functions.numbers import percent_of
from rulewatch.functions.periods import current_week, week_start_date
from rulewatch.operators import digest, parsing, rate, totals
from rulewatch.operators.catalog import get_active_rules, rule_domains, get_rule_tables
from rulewatch.operators.results import (
    filter_to_period,
    drop_null_keys,
    filter_partial_failures,
)
from rulewatch.operators.retention import deduplicate_runs
from rulewatch.settings import DEFAULT_AS_OF
from rulewatch.sources.inputs import Source, read_catalog, read_owners, read_results
from rulewatch.sources.schemas import DATE, RUN_COLUMNS, TEXT, columns
from rulewatch.sources.scratch import materialize
from rulewatch.sources.versioned import LoadId, VersionedTable
from rulewatch.streaming import steps
from rulewatch.streaming.runner import StreamJob, cached

# Only changed rules are upserted into the status table, which is fully compacted at this batch interval.
BATCHES_PER_COMPACTION = 50


def _append_new_rows(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    load_id: LoadId,
    days: Collection[str] | None = None,
) -> None:
    """Append the rows whose ``keys`` are not already in the ``days`` partitions, using a null-safe anti join."""
    if not table.has_applied(load_id):
        join_condition = [
            F.col(f"new.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in keys
        ]
        table.append(
            df.alias("new").join(
                table.read(days).alias("stored"), join_condition, "left_anti"
            ),
            load_id,
        )


def _weekly_job_name(name: str, as_of: date) -> str:
    """Scope a job name to its week, since an earlier week's checkpoint may already be past this week's results."""
    return f"{name}/week={week_start_date(as_of).isoformat()}"


def stream_ingest_feed(
    spark: SparkSession,
    source: Source,
    *,
    line_format: str = "csv",
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest feed lines as they arrive: deduplicated runs into ``results``, and invalid lines into ``quarantine``."""
    job = StreamJob(spark, source, f"{line_format}_feed", output, poll_seconds)
    lines = parsing.parse_feed(job.read("result_feed"), line_format)
    results = job.table(
        "results",
        parsing.get_accepted_records(lines).drop("line_id").schema,
        "run_date",
    )
    quarantine = job.table("quarantine", parsing.get_rejected_records(lines).schema)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            runs = parsing.get_accepted_records(batch_df).drop("line_id")
            _append_new_rows(
                results,
                deduplicate_runs(runs),
                list(RUN_COLUMNS),
                load_id,
                results.days_of(runs),
            )
            if not quarantine.has_applied(load_id):
                quarantine.append(parsing.get_rejected_records(batch_df), load_id)

    job.for_each_batch(lines, write_batch)
    return results.read().select(*RUN_COLUMNS)


def stream_digest_findings(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each finding to ``findings`` as soon as its result arrives, however late.

    The rows match those that the digest would list for their date. The catalog is read when the job starts.
    """
    job = StreamJob(spark, source, "digest_findings", output, poll_seconds)
    catalog = digest.filter_active_domains(read_catalog(spark, source)).select(
        "rule_id",
        "domain",
        F.col("src_tbl").alias("table_name"),
        F.col("src_col").alias("column_name"),
    )
    findings = digest.join_catalog(
        filter_partial_failures(job.read("rule_results")), materialize(catalog)
    )
    return job.append(
        findings.select("domain", "table_name", "column_name", *RUN_COLUMNS), "findings"
    )


def stream_daily_rule_totals(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``totals``, one row per rule and date, so that consumers need not re-aggregate the results.

    Each row holds the day's run count, mean percentage, maximum row count and invalid rows. A late-arriving
    result updates the row for its run date.
    """
    job = StreamJob(spark, source, "daily_rule_totals", output, poll_seconds)
    partials = totals.compute_rule_day_partials(
        drop_null_keys(job.read("rule_results"))
    )
    table = job.table("totals", partials.schema, "run_date")
    job.for_each_batch(
        partials,
        lambda batch_df, load_id: totals.RULE_DAY_TOTALS.fold(table, batch_df, load_id),
    )
    mean_pct = F.try_divide("pct_sum", "pct_runs").alias("mean_pct")
    return table.read().select(
        "rule_id", "run_date", "runs", "pct_runs", mean_pct, "max_total", "rows_invalid"
    )


def stream_rate_spikes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    threshold: float = rate.SPIKE_THRESHOLD_POINTS,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append to ``spikes`` each result in the week of ``as_of`` that is more than ``threshold`` points from a baseline.

    The baselines are computed from the stored results on the week's first run, and stay fixed after that.
    """
    job = StreamJob(
        spark, source, _weekly_job_name("rate_spikes", as_of), output, poll_seconds
    )
    baselines = job.frozen(
        "baselines", rate.compute_rule_baselines(read_results(spark, source), as_of)
    )
    return job.append(
        steps.detect_rate_spikes(job.read("rule_results"), baselines, as_of, threshold),
        "spikes",
    )


def stream_volume_breaches(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append to ``notices``, once per table, day and owner, when a count in the week of ``as_of`` breaches a threshold.

    The baselines are computed from the stored results on the week's first run, and stay fixed after that.
    """
    job = StreamJob(
        spark, source, _weekly_job_name("volume_breaches", as_of), output, poll_seconds
    )
    rule_tables = materialize(
        get_rule_tables(get_active_rules(read_catalog(spark, source)))
    )
    owners = read_owners(spark, source)
    baselines = job.frozen(
        "baselines",
        steps.compute_unweighted_volume_baselines(
            read_results(spark, source), rule_tables, as_of
        ),
    )
    table = job.table(
        "notices", columns(table_name=TEXT, run_date=DATE, recipient=TEXT)
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        notices = steps.build_volume_notices(batch_df, rule_tables, baselines, owners)
        _append_new_rows(table, notices, notices.columns, load_id)

    week_results = filter_to_period(job.read("rule_results"), current_week(as_of))
    job.for_each_batch(
        week_results.select("rule_id", "run_date", "col_tot_cnt"), write_batch
    )
    return table.read()


def stream_rule_status(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``status``, one row per rule, for a dashboard of currently failing rules.

    A rule is failing if its latest run found invalid rows. The row also records when it last failed and last
    passed. An older result that arrives late never overrides a newer one.
    """
    job = StreamJob(spark, source, "rule_status", output, poll_seconds)
    statuses = steps.compute_rule_status(job.read("rule_results"))
    table = job.table("status", statuses.schema, key=["rule_id"])

    def upsert_batch(updates_df: DataFrame, load_id: LoadId) -> None:
        # Don't skip a replayed batch: Spark saves its state only if the batch is consumed, and the upsert is idempotent.
        table.append(updates_df, load_id)
        table.compact(BATCHES_PER_COMPACTION)

    job.for_each_batch(statuses, upsert_batch, mode="update")
    return table.read()


def stream_failure_bursts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``bursts``, which sessionizes a table's severe failures so that each series is a single incident.

    One row per series of a table's runs above 50% invalid with gaps of at most two hours. A late-arriving run
    can extend a burst or merge two.
    """
    job = StreamJob(spark, source, "failure_bursts", output, poll_seconds)
    run_bursts = steps.build_single_run_bursts(job.read("rule_results"))
    rule_tables = materialize(get_rule_tables(read_catalog(spark, source)))
    table = job.table(
        "bursts",
        steps.join_bursts_to_tables(run_bursts, rule_tables).schema,
        "first_run_at",
    )
    # Bursts are partitioned by start date but can span many days. This index maps each day to their partitions.
    day_index = job.table(
        "reach", columns(reached=DATE, table_name=TEXT, first_run_at=DATE), "reached"
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if table.has_applied(load_id):
            return
        with cached(steps.join_bursts_to_tables(batch_df, rule_tables)) as new_bursts:
            burst_days = steps.explode_burst_days(new_bursts)
            overlaps = day_index.read(day_index.days_of(burst_days)).join(
                burst_days, ["reached", "table_name"], "left_semi"
            )
            days = table.days_of(
                overlaps.select("first_run_at").union(burst_days.select("reached"))
            )
            with cached(
                steps.merge_bursts(table.read(days).unionByName(new_bursts))
            ) as merged:
                day_index.append(
                    steps.explode_burst_days(merged).filter(
                        F.col("reached") > F.col("first_run_at")
                    )
                )
                table.replace(merged, days, load_id)

    job.for_each_batch(run_bursts, write_batch)
    return table.read()


def stream_sliding_domain_rate(
    spark: SparkSession,
    source: Source,
    *,
    hours: int = 24,
    step_hours: int = 6,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``periods``, which tracks each domain's invalid rate over sliding windows.

    One row per domain and window of ``hours``, with counts of checked and invalid rows. Windows slide
    by ``step_hours``, so they overlap.
    """
    job = StreamJob(spark, source, "sliding_domain_rate", output, poll_seconds)
    domains = materialize(rule_domains(read_catalog(spark, source)))
    results = job.read("rule_results").drop("col_invld_pct", "loaded_at", "run_date")
    table = job.table(
        "periods",
        totals.compute_domain_period_partials(
            results, domains, hours, step_hours
        ).schema,
        "window_start",
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            totals.compute_domain_period_partials(batch_df, domains, hours, step_hours)
        ) as partials:
            totals.DOMAIN_PERIOD_TOTALS.fold(table, partials, load_id)

    job.for_each_batch(results, write_batch)
    return table.read().withColumn(
        "invalid_pct", percent_of(F.col("rows_invalid"), F.col("rows_checked"))
    )


def stream_finding_retractions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append to ``retractions`` the findings that were withdrawn or corrected to zero within three days.

    Either stream may lag by any amount, so both sides of the join are stored, in ``findings`` and ``corrections``.
    """
    job = StreamJob(spark, source, "finding_retractions", output, poll_seconds)
    findings_stream = steps.select_reported_findings(job.read("rule_results"))
    corrections_stream = steps.filter_retracting_corrections(
        job.read("result_corrections")
    )
    findings = job.table("findings", findings_stream.schema, "rule_run_dt")
    corrections = job.table("corrections", corrections_stream.schema, "rule_run_dt")
    table = job.table(
        "retractions",
        steps.match_retractions(findings_stream, corrections_stream).schema,
        "rule_run_dt",
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        for state_table in (findings, corrections):
            if not state_table.has_applied(load_id):
                # Drop the other stream's rows, which have nulls in some of this table's columns.
                state_table.append(
                    batch_df.select(*state_table.schema.names).dropna(), load_id
                )
        days = corrections.days_of(batch_df)
        matches = steps.match_retractions(findings.read(days), corrections.read(days))
        _append_new_rows(
            table, matches, ["correction_id", "reported_pct"], load_id, days
        )

    job.for_each_batch(
        findings_stream.unionByName(corrections_stream, allowMissingColumns=True),
        write_batch,
    )
    return table.read()
