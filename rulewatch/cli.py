"""Command-line interface: ``python -m rulewatch JOB --source FOLDER [options]``.

A job's options are its keyword arguments. ``@file`` reads options from a file, one per line. Later
options take precedence, so an environment-specific file can override a shared one.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from rulewatch.operators.rules import RuleSet, rule_set_from_json
from rulewatch.plans import (
    alerts,
    audits,
    history,
    ingestion,
    insights,
    learning,
    maintenance,
    monitoring,
    reports,
    tracing,
)
from rulewatch.session import build_session
from rulewatch.settings import MailSettings
from rulewatch.sources.inputs import Inputs
from rulewatch.streaming import jobs as streams

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the public functions defined in ``modules`` that take ``spark`` and ``source`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = discover_jobs(
    alerts,
    reports,
    audits,
    history,
    insights,
    ingestion,
    maintenance,
    monitoring,
    learning,
    streams,
    tracing,
)

_CONVERTERS = {
    date: date.fromisoformat,
    RuleSet: lambda path: rule_set_from_json(Path(path).read_text("utf-8")),
}


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    value_type = next(iter(typing.get_args(annotation)), annotation)
    kwargs = {"default": default, "type": _CONVERTERS.get(value_type, value_type)}
    if value_type is bool:
        kwargs = {"default": default, "action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "*"
    elif name == "as_of":
        kwargs["default"] = datetime.now(UTC).date()
    elif isinstance(default, date):
        kwargs["required"] = True
    help_text = (
        "a JSON file"
        if value_type is RuleSet
        else None if "required" in kwargs else "default: %(default)s"
    )
    parser.add_argument(f"--{name.replace('_', '-')}", help=help_text, **kwargs)


def build_parser(
    jobs: Jobs = JOBS, program: str = "rulewatch"
) -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--source",
        metavar="FOLDER",
        help="the folder that holds NAME.parquet for each input table",
    )
    shared.add_argument(
        "--input",
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a table kept elsewhere",
    )
    shared.add_argument(
        "--coerce",
        action="store_true",
        help="convert input columns that have other types",
    )
    shared.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the job's result to this new folder as Parquet",
    )
    shared.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print otherwise",
    )

    parser = argparse.ArgumentParser(
        prog=program, description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[shared], help=summary, description=description
        )
        for parameter in _get_keyword_parameters(job):
            if parameter.annotation is MailSettings:
                for field in fields(MailSettings):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "rulewatch"
) -> None:
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rulewatch").setLevel(logging.INFO)

    job = jobs[options["job"]]
    names = [parameter.name for parameter in _get_keyword_parameters(job)]
    if "mail" in names:
        options["mail"] = MailSettings(
            **{field.name: options[field.name] for field in fields(MailSettings)}
        )
    if "output" in names and not options["output"]:
        logging.getLogger(__name__).warning(
            "without --output this is a trial run, and what it writes is not kept"
        )
    source = Inputs(
        options["source"],
        dict(item.split("=", 1) for item in options["input"]),
        options["coerce"],
    )

    result = job(
        build_session(f"{program} {options['job']}"),
        source,
        **{name: options[name] for name in names},
    )
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=60)
