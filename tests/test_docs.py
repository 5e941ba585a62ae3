"""The documentation mentions every command, query and table."""

from pathlib import Path

import pytest

from groundstop.cli import JOBS, STREAMS
from groundstop.jobs.upkeep import TABLES
from groundstop.registry import QUERIES

ROOT = Path(__file__).parents[1]
SUBJECTS_BY_DOC = {
    "README.md": JOBS | STREAMS,
    "docs/queries.md": QUERIES,
    "docs/tables.md": TABLES,
}


@pytest.mark.parametrize("document", SUBJECTS_BY_DOC)
def test_all_commands_queries_and_tables_are_documented(document):
    text = (ROOT / document).read_text(encoding="utf-8")
    assert [name for name in SUBJECTS_BY_DOC[document] if f"`{name}`" not in text] == []
