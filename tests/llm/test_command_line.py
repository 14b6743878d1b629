"""Tests for the corpus jobs' command-line interface."""

import pytest

from rulewatch.llm.__main__ import main
from tests.compare import assert_rows


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "toxicity_scores" in help_text and "export_token_files" in help_text
    assert "train_toxicity_model" not in help_text


def test_options_are_passed_to_job(spark, tmp_path):
    pages = [
        (1, "https://a.example.org/x", None),
        (2, "https://example.org/open/y", None),
        (3, None, None),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rule_args = ["--rules", "block example.org/", "allow example.org/open/"]
    main(
        [
            "url_verdicts",
            "--source",
            str(tmp_path),
            *rule_args,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    verdicts = spark.read.parquet(f"{tmp_path}/out").select("page_id", "verdict")
    assert_rows(verdicts, [(1, "block"), (2, "allow"), (3, "allow")])
