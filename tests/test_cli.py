from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from keyflow.cli import discover_jobs, build_parser, main
from keyflow.sources.tables import read_table


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr("keyflow.cli.build_session", lambda: spark)


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("flip_resolve_time_budget", "budget", "1.5h", timedelta(minutes=90)),
        ("flip_resolve_time_budget", "budget", "none", None),
        ("login_lockouts", "count_service_errors", "false", False),
    ],
)
def test_options_are_parsed_as_job_parameter_types(job, option, text, value):
    assert (
        vars(build_parser().parse_args([job, f"--{option.replace('_', '-')}", text]))[
            option
        ]
        == value
    )


@pytest.mark.parametrize(
    "arguments", [[], ["--data", "x", "--lock-time", "soon"], ["--table", "unknown=x"]]
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["login_lockouts", *arguments])


def test_every_job_has_readme_entry_and_help():
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in discover_jobs():
        assert f"| `{name}` |" in readme
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
