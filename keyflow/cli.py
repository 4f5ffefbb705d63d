"""Command-line interface: ``python -m keyflow <job> --data <folder> [--output <folder>] [job options]``."""

from __future__ import annotations

import inspect
import json
import re
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import NoneType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from keyflow.plans import (
    browse,
    demand,
    edits,
    graph,
    logins,
    prices,
    requests,
    resolution,
    rules,
    streams,
)
from keyflow.session import build_session
from keyflow.sources.publish import write_table
from keyflow.sources.schemas import SCHEMAS
from keyflow.sources.scratch import scratch_scope
from keyflow.sources.tables import Source, resolve_table_location

Job = Callable[..., DataFrame]

JOB_MODULES = (
    resolution,
    graph,
    rules,
    prices,
    demand,
    edits,
    requests,
    browse,
    logins,
    streams,
)
DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``10m``, ``1.5h`` or ``2d``."""
    if not (match := re.fullmatch(r"([0-9.]+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: float(match[1])})


def boolean(text: str) -> bool:
    """Parse ``true`` or ``false``, ignoring case."""
    return bool(("false", "true").index(text.lower()))


def json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file, which keeps passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def named_table(text: str) -> tuple[str, str]:
    """Parse ``<input table>=<path or catalog name>``."""
    table, location = text.split("=", 1)
    if table not in SCHEMAS:
        raise ValueError(text)
    return table, location


PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    bool: boolean,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Mapping[str, str]: json_file,
}


def _argument_settings(hint: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type hint, or ``None`` if the option can only be set from Python."""
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if NoneType not in get_args(hint):
        return {"type": PARSERS[hint]} if hint in PARSERS else None

    def optional(text: str) -> Any:
        return None if text == "none" else PARSERS[get_args(hint)[0]](text)

    return {"type": optional}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported keyword-only parameter."""
    parser = ArgumentParser(
        prog="keyflow", description="Run one of the ready-made jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", help="folder that holds <table>.parquet for each input"
        )
        subparser.add_argument(
            "--table",
            type=named_table,
            action="append",
            default=[],
            help="one input, as <table>=<path or name>",
        )
        subparser.add_argument(
            "--output", help="folder in which to publish the results"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        hints = get_type_hints(job)
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and param.name != "output":
                if settings := _argument_settings(hints[param.name]):
                    flag = f"--{param.name.replace('_', '-')}"
                    default = str(param.default).replace("%", "%%")
                    subparser.add_argument(
                        flag, default=SUPPRESS, help=f"default: {default}", **settings
                    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name, data_dir, tables, output, show = (
        options.pop(key) for key in ("job", "data", "table", "output", "show")
    )
    if not data_dir and not tables:
        parser.error("name the inputs with --data or --table")
    if not output and _has_output_param(discover_jobs()[name]):
        parser.error(f"{name} publishes tables; name their folder with --output")
    source = {
        table: resolve_table_location(data_dir, table) for table in SCHEMAS if data_dir
    } | dict(tables)

    try:
        with scratch_scope():
            result_df = _run(discover_jobs()[name], source, output, options)
            if show:
                result_df.show(show, truncate=False)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{name}: {error}\n")


def _has_output_param(job: Job) -> bool:
    return "output" in inspect.signature(job).parameters


def _run(
    job: Job, source: Source, output: str | None, options: Mapping[str, Any]
) -> DataFrame:
    """Run a job. Unless it publishes its own tables, write its result to ``output`` (if set) under the job's name."""
    if _has_output_param(job):
        return job(build_session(), source, output=output, **options)
    result_df = job(build_session(), source, **options)
    return write_table(result_df, output, job.__name__) if output else result_df
