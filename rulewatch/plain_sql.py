"""Load the DuckDB reference queries that define the jobs' output for their default arguments.

The queries are deliberately naive, using full pairwise joins and per-day computation, so they verify the
Spark jobs independently. Each is named after its job and stored in the ``sql`` folder next to it.
A ``$name`` placeholder expands to the named statement as a subquery.
"""

import re
from collections.abc import Callable
from pathlib import Path


def _path(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/sql/**/{name}.sql"), None)


def load_statement(name: str) -> str:
    path = _path(name)
    if path is None:
        raise KeyError(f"there is no statement called {name}")
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )


def load_job_statement(job: Callable) -> str | None:
    """Load the SQL for a job's full output, or return ``None`` for jobs with estimates, predictions or free text."""
    return load_statement(job.__name__) if _path(job.__name__) else None
