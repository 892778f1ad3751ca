"""Check that the docs cover every command and list exactly the registered reports."""

import re
from pathlib import Path

from editpulse.cli import COMMANDS
from editpulse.reports import REPORTS

ROOT = Path(__file__).parents[1]


def test_every_report_is_documented_once():
    text = (ROOT / "docs/reports.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE)) == sorted(REPORTS)


def test_every_command_is_documented_in_readme():
    documented_names = re.findall(
        r"`([\w-]+)", (ROOT / "README.md").read_text(encoding="utf-8")
    )
    assert {command.name for command in COMMANDS} <= set(documented_names)
