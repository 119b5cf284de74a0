"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from plantledger.cli import build_parser, main
from plantledger.jobs import discover_jobs


def test_option_types_match_job_signature():
    command = "publish_reports --source in --target out --day 2017-05-01"
    args = build_parser().parse_args(command.split())
    assert (args.source, args.day, args.more_than) == ("in", date(2017, 5, 1), 50)


@pytest.mark.parametrize(
    "line", ["shift_cost --source in", "shift_labour_cost --source in --wage x"]
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(line.split())
    assert exc_info.value.code == 2


def test_main_propagates_job_exception(spark, tmp_path, target):
    with pytest.raises(AnalysisException):
        main(["department_change_cycle", "--source", str(tmp_path), "--target", target])


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
