"""Command-line interface for the corpus jobs: ``python -m rulewatch.llm JOB --source FOLDER [options]``."""

from collections.abc import Sequence

from rulewatch import cli
from rulewatch.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.discover_jobs(jobs), "rulewatch.llm")


if __name__ == "__main__":
    main()
