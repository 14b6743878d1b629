"""Tests for input readers, scratch storage, and partitioned and versioned tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rulewatch import Inputs
from rulewatch.plans import reports
from rulewatch.session import session_options
from rulewatch.sources.files import Files
from rulewatch.sources.inputs import read_catalog, read_results
from rulewatch.sources.schemas import SchemaError
from rulewatch.sources.scratch import materialize, shared_folder
from rulewatch.sources.sinks import DatePartitionedTable
from rulewatch.sources.versioned import (
    NULL_PARTITION,
    LoadId,
    VersionedTable,
    open_versioned,
)
from tests import tables
from tests.compare import assert_rows


def make_dated_df(spark, *days):
    return spark.range(1).select(
        F.explode(F.lit(list(days)).cast("array<date>")).alias("run_date"), "id"
    )


def test_missing_input_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        reports.invalid_digest(spark, str(tmp_path))


def test_corrupt_file_fails_even_with_ignore_corrupt_files_enabled(spark, tmp_path):
    tables.write_file(
        tmp_path / "rule_results.parquet/a.parquet",
        "rule_results",
        tables.EDGE_CASE_TABLES["rule_results"],
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "rule_results.parquet/b.parquet").write_bytes(b"not Parquet")
    with session_options(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="b.parquet"):
            read_results(spark, str(tmp_path)).count()


def test_type_mismatch_is_rejected_unless_coercion_is_enabled(spark, tmp_path):
    spark.sql(
        """SELECT 7 AS rule_id, TIMESTAMP '2000-03-13 23:00:00Z' AS rule_run_dt, 10 AS col_tot_cnt,
                  1 AS col_invld_cnt, explode(array('10.0', 'NA')) AS col_invld_pct"""
    ).write.parquet(str(tmp_path / "rule_results.parquet"))
    with pytest.raises(SchemaError, match="col_invld_pct is string, not double"):
        read_results(spark, str(tmp_path))
    expected = [
        (7, datetime(2000, 3, 13, 23), 10, 1, percent, None, date(2000, 3, 13))
        for percent in (10, None)
    ]
    assert_rows(read_results(spark, Inputs(str(tmp_path), coerce=True)), expected)


def test_reads_input_from_catalog_table(spark, edge_data):
    read_catalog(spark, edge_data).filter("rule_id = 901").createOrReplaceTempView(
        "one_rule"
    )
    assert (
        reports.invalid_digest(
            spark, Inputs(edge_data, {"rule_catalog": "table:one_rule"})
        ).count()
        == 1
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_options_are_restored_after_exception(spark):
    options = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_values = [spark.conf.get(key) for key in options]
    with pytest.raises(InterruptedError), session_options(spark, options):
        raise InterruptedError
    assert [spark.conf.get(key) for key in options] == original_values


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    path = f"{tmp_path}/commit.json"
    files.publish_json(path, {"first": "é"})
    with pytest.raises(FileExistsError):
        files.publish_json(path, "second")
    assert (files.read_json(path), files.names(str(tmp_path))) == (
        {"first": "é"},
        ["commit.json"],
    )


def test_replace_dates_overwrites_only_written_and_covered_partitions(spark, tmp_path):
    initial_df = make_dated_df(
        spark, "2000-01-01", "2000-01-02", "2000-01-02", "2000-01-03"
    )
    table = DatePartitionedTable(spark, str(tmp_path), initial_df.schema)
    table.replace_dates(initial_df)
    table.replace_dates(
        make_dated_df(spark, "2000-01-02"),
        covered=[date(2000, 1, day) for day in (2, 3, 4)],
    )
    assert_rows(table.read(), [(date(2000, 1, 1), 0), (date(2000, 1, 2), 0)])


def test_versioned_table_rewrites_only_specified_partitions(spark, tmp_path):
    initial_df = make_dated_df(spark, "1999-12-31", "2000-01-01", None)
    table = VersionedTable(spark, str(tmp_path), initial_df.schema, "run_date")
    assert table.read().isEmpty() and not table.exists()
    table.append(initial_df, LoadId("feed", 3))
    unchanged_folders = table.folders({"1999-12-31", NULL_PARTITION})
    snapshot_df = table.read()
    (replaced_folder,) = table.folders({"2000-01-01"})

    updates_df = make_dated_df(spark, "2000-01-01", "2000-01-01", "2000-02-01")
    table.replace(updates_df, table.days_of(updates_df))
    assert_rows(
        table.read(),
        make_dated_df(
            spark, "1999-12-31", "2000-01-01", "2000-01-01", "2000-02-01", None
        ).collect(),
    )
    assert_rows(snapshot_df, initial_df.collect())
    assert table.folders({"1999-12-31", NULL_PARTITION}) == unchanged_folders
    assert open_versioned(spark, str(tmp_path)).obsolete_folders() == [
        f"{tmp_path}/{replaced_folder}"
    ]
    assert table.has_applied(LoadId("feed", 3))
    assert not table.has_applied(LoadId("feed", 4)) and not table.has_applied(
        LoadId("other")
    )


def test_compaction_preserves_rows_and_stale_writer_is_rejected(spark, tmp_path):
    df = make_dated_df(spark, "2000-01-01", "2000-02-01")
    table, stale_writer = (
        VersionedTable(spark, str(tmp_path), df.schema, "run_date") for _ in range(2)
    )
    table.append(df)
    table.append(df)
    with pytest.raises(FileExistsError):
        stale_writer.append(df)
    reopened_table = open_versioned(spark, str(tmp_path))
    reopened_table.compact()
    assert len(reopened_table.folders()) == 2
    assert_rows(reopened_table.read(), df.collect() * 2)
