"""Tests that approximations stay within error bounds and models beat naive baselines on held-out days."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulewatch import Inputs
from rulewatch.models import clusters
from rulewatch.plain_sql import load_statement
from rulewatch.plans import insights, learning, monitoring
from tests import tables
from tests.compare import assert_rows, connect


@pytest.fixture(params=["larger_sample_data", "messy_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_is_quantile(estimate, probability, values):
    values = np.array(values)
    assert (values < estimate).mean() <= probability + 0.005 and (
        values <= estimate
    ).mean() >= probability - 0.005


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def with_altered_future_results(spark, data_dir, tmp_path, cutoff):
    """Return the same inputs with dummy total counts and invalid percentages on or after ``cutoff``."""
    results_df = spark.read.parquet(f"{data_dir}/rule_results.parquet")
    is_future = F.expr(f"rule_run_dt >= '{cutoff}'")
    overrides = {
        name: F.when(is_future, 77).otherwise(F.col(name))
        for name in ("col_tot_cnt", "col_invld_pct")
    }
    results_df.withColumns(overrides).write.parquet(str(tmp_path / "other"))
    return Inputs(data_dir, {"rule_results": str(tmp_path / "other")})


def test_approx_rate_quantiles_are_within_tolerance(spark, any_data):
    groups = run_query(
        any_data,
        f"""SELECT (domain, date_trunc('month', run_date)::DATE), list(pct)
            FROM ({load_statement("measured_results")}) JOIN ({load_statement("rule_domains")}) USING (rule_id) GROUP BY 1""",
    )
    actual = {
        (row.domain, row.month_start): row
        for row in insights.approx_rate_quantiles(spark, any_data).collect()
    }
    assert {key: row.runs for key, row in actual.items()} == {
        key: len(values) for key, values in groups
    }
    for key, values in groups:
        for name, probability in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_is_quantile(actual[key][name], probability, values)


def test_approx_failing_rule_counts_are_within_tolerance(spark, any_data):
    exact_counts = run_query(
        any_data,
        f"""SELECT (domain, name), count(*), count(DISTINCT rule_id)
            FROM ({load_statement("partly_failed_results")}) JOIN ({load_statement("rule_domains")}) USING (rule_id)
            JOIN (VALUES ('week', '2000-03-05', '2000-03-11'), ('month', '2000-02-01', '2000-02-29'),
                         ('quarter', '1999-12-01', '2000-02-29'), ('biannual', '1999-09-01', '2000-02-29')
                 ) AS periods (name, first_day, last_day) ON run_date BETWEEN first_day::DATE AND last_day::DATE
            GROUP BY 1""",
    )
    actual = {
        row[:2]: row
        for row in insights.approx_failing_rule_counts(spark, any_data).collect()
    }
    assert {key: row.failing_runs for key, row in actual.items()} == {
        key: n_runs for key, n_runs, _ in exact_counts
    }
    for key, _, n_rules in exact_counts:
        assert_approx_count(actual[key].failing_rules, n_rules)


def test_approx_source_profile_is_within_tolerance(spark, any_data):
    for row in monitoring.approx_source_profile(spark, any_data).collect():
        values = np.array(
            run_query(any_data, f"SELECT {row.column_name} FROM lineitem"), dtype=float
        )
        finite = values[np.isfinite(values)]
        assert row[1:5] == (
            len(values) - len(finite),
            len(finite),
            finite.min(),
            finite.max(),
        )
        assert_approx_count(row.distinct_count, len(set(finite)))
        for name, probability in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert_is_quantile(row[name], probability, finite)


def test_column_without_finite_values_has_empty_profile(spark, tmp_path):
    source = tables.write(
        tmp_path, lineitem=[(1, 1, tables.NAN, None, tables.INFINITY, None, None)]
    )
    profile_df = monitoring.approx_source_profile(spark, source).where(
        "present_count = 0"
    )
    empty_stats = (1, 0, None, None, 0, None, None, None)
    assert_rows(
        profile_df,
        [(name, *empty_stats) for name in ("l_quantity", "l_discount", "l_tax")],
    )


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, larger_sample_data, tmp_path
):
    counts_sql = load_statement("daily_table_counts")
    sql = f"""SELECT table_name, avg(daily_count) FROM ({counts_sql})
              WHERE run_date < '2000-03-01' GROUP BY 1 HAVING count(*) >= 28"""
    means = dict(run_query(larger_sample_data, sql))
    forecasts = learning.volume_forecast(spark, larger_sample_data).collect()
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 14 * len(means)
    errors = [
        [
            abs(prediction / row.actual_count - 1)
            for prediction in (row.forecast_count, means[row.table_name])
        ]
        for row in forecasts
        if row.actual_count
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error < baseline_error / 5

    altered_df = learning.volume_forecast(
        spark,
        with_altered_future_results(spark, larger_sample_data, tmp_path, "2000-03-01"),
    )
    assert_rows(
        altered_df.drop("actual_count"),
        [(*row[:2], row.forecast_count) for row in forecasts],
    )


def test_failure_risk_beats_persistence_baseline_without_data_leakage(
    spark, larger_sample_data, tmp_path
):
    outcomes = run_query(
        larger_sample_data,
        f"""SELECT (rule_id, run_date), pct > 0, lag(pct > 0, 1, false) OVER (PARTITION BY rule_id ORDER BY run_date)
            FROM ({load_statement("daily_peaks")}) QUALIFY run_date >= '2000-03-01'""",
    )
    predictions = {
        row[:2]: row
        for row in learning.next_day_failure_risk(spark, larger_sample_data).collect()
    }
    assert {key: row.failed for key, row in predictions.items()} == {
        key: failed for key, failed, _ in outcomes
    }
    model_error = sum((row.risk - row.failed) ** 2 for row in predictions.values())
    assert model_error < 0.8 * sum(
        failed != prev_failed for _, failed, prev_failed in outcomes
    )

    altered_df = learning.next_day_failure_risk(
        spark,
        with_altered_future_results(spark, larger_sample_data, tmp_path, "2000-03-01"),
    )
    altered_risks = {row[:2]: row.risk for row in altered_df.collect()}
    assert all(
        altered_risks[key] == row.risk
        for key, row in predictions.items()
        if row.run_date.day == 1
    )


def test_triage_ranks_incidents_first_and_saved_model_scores_new_days(
    spark, larger_sample_data, tmp_path
):
    model_path = str(tmp_path / "model")
    scored = learning.incident_triage_scores(
        spark, larger_sample_data, output=model_path
    ).collect()
    incidents, benign = (
        np.array([row.score for row in scored if row.is_incident == label])
        for label in (True, False)
    )
    assert (np.sign(incidents[:, None] - benign).mean() + 1) / 2 > 0.85

    top_row = max(scored, key=lambda row: row.score)
    next_day = top_row.run_date + timedelta(days=1)
    altered_inputs = with_altered_future_results(
        spark, larger_sample_data, tmp_path, next_day
    )
    daily_df = learning.triage_failing_rules(
        spark, altered_inputs, as_of=next_day, refit=False, output=model_path
    )
    assert_rows(
        daily_df.where(F.col("rule_id") == top_row.rule_id),
        [(top_row.rule_id, top_row.run_date, top_row.score)],
    )


def test_clusters_are_compact_and_centroids_are_saved(
    spark, larger_sample_data, tmp_path
):
    rules_pdf = learning.rule_behaviour_clusters(
        spark, larger_sample_data, output=str(tmp_path)
    ).toPandas()
    centroids_pdf = (
        spark.read.parquet(f"{tmp_path}/models/rule_clusters")
        .orderBy("cluster_no")
        .toPandas()
    )
    assert (
        centroids_pdf.rules.tolist() == np.bincount(rules_pdf.cluster_no).tolist()
        and len(centroids_pdf) <= 6
    )
    points = rules_pdf[clusters.FEATURES].to_numpy()
    sq_distances = (
        (points[:, None] - centroids_pdf[clusters.FEATURES].to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), rules_pdf.cluster_no]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() < ((points - points.mean(axis=0)) ** 2).sum() / 8


@pytest.mark.parametrize(
    ("job", "is_sound"),
    [
        (learning.volume_forecast, "forecast_count BETWEEN 0 AND 1e19"),
        (learning.next_day_failure_risk, "risk BETWEEN 0 AND 1"),
        (learning.incident_triage_scores, "score BETWEEN 0 AND 1"),
        (learning.triage_failing_rules, "score BETWEEN 0 AND 1"),
        (learning.rule_behaviour_clusters, "cluster_no BETWEEN 0 AND 5"),
    ],
)
def test_model_outputs_are_in_range_on_messy_or_sparse_data(
    spark, messy_data, tmp_path, job, is_sound
):
    single_rule_data = tables.write(
        tmp_path,
        rule_results=[
            tables.make_result(1, f"2000-0{month}-{day:02}")
            for month in (2, 3)
            for day in range(1, 29)
        ],
        rule_catalog=[tables.entry(1)],
        run_reviews=[(1, 2, date(2000, 3, 1), "benign", tables.at("2000-03-02"))],
    )
    for source in (messy_data, single_rule_data):
        assert (
            job(spark, source).selectExpr(f"bool_and(({is_sound}) IS TRUE)").first()[0]
        )
