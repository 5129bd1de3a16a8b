"""Analyses: functions from panel DataFrames to result DataFrames.

Beside the modules lie ``<analysis>.sql`` files: the same analyses written
as plain SQL over tables named outcomes, vaccinations, outcome_feed and
vaccination_feed (DuckDB dialect).  They state each result independently of
the Spark plan and give the expected results in the tests.  A statement may
build on another one: ``{name}`` stands for the text of that statement.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_statement(name: str) -> str | None:
    """The plain-SQL statement of analysis ``name``, or None if it has none."""
    path = resources.files(__package__) / f"{name}.sql"
    if not path.is_file():
        return None
    return re.sub(r"\{([a-z]\w*)\}", lambda used: sql_statement(used[1]), path.read_text())


def sql_statement_names() -> list[str]:
    """Names of all analyses that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
