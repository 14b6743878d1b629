"""Check the jobs against brute-force reference SQL on the sample tables, whose IDs are unique."""

import pytest

from rulewatch.llm import jobs
from rulewatch.plain_sql import load_statement
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "name", "unstated"),
    [
        (jobs.text_duplicates, "text_duplicates", ()),
        (jobs.embedding_duplicates, "embedding_duplicates", ()),
        (jobs.quality_verdicts, "base_text_counts", ("kept", "broken_rules")),
        (jobs.url_verdicts, "longest_url_rules", ("verdict", "alias_rule")),
    ],
)
def test_job_matches_reference_sql(spark, larger_sample_data, job, name, unstated):
    assert_matches_sql(
        job(spark, larger_sample_data).drop(*unstated),
        larger_sample_data,
        load_statement(name),
    )
