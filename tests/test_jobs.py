"""Test requirements common to all jobs: empty input handling, documentation and CLI support."""

import re
from pathlib import Path

import pytest

from tests.support import parse_utc, write_tables
from tickertone import cli
from tickertone.operators.events import EventThresholds
from tickertone.plans import monitoring

JOBS = cli.jobs()
JOB_GUIDE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def get_documented_columns(job_name):
    """Return a job's (column, type) pairs from the guide, which groups them as `a, b` (type)."""
    section = JOB_GUIDE.split(f"### {job_name}\n")[1].split("\n#")[0]
    column_groups = re.findall(r"`([^`]+)`\s+\((\S+)\)", section.split("- Columns:")[1])
    return [
        (column, data_type)
        for columns, data_type in column_groups
        for column in re.findall(r"\w+", columns)
    ]


def test_options_are_converted_to_parameter_types():
    options = cli.parse_options(
        monitoring.recent_events, ["as_of=2022-01-03T09:00", "hours=2", "symbol=7203"]
    )
    assert options == {
        "as_of": parse_utc("2022-01-03T09:00"),
        "hours": 2,
        "symbol": "7203",
    }
    options = cli.parse_options(
        monitoring.monitor_market_events, ['thresholds={"shift": 0.5}']
    )
    assert options == {"thresholds": EventThresholds(shift=0.5)}
    with pytest.raises(ValueError, match="no option 'days'"):
        cli.parse_options(monitoring.recent_events, ["days=2"])
