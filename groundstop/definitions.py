"""Reference DuckDB SQL for the queries, used to cross-check their results on small datasets.

Each package keeps these statements in its ``sql`` folder; they read the raw and line tables as
views. A statement declares its dependencies in a ``-- uses:`` line. It can also inline another
statement as ``{name}``, in which case the outer statement's CTEs shadow the views.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_sql_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def get_sql_definition(name: str) -> str:
    """Return the full SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _resolve_sql_parts(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_parts(name: str) -> dict[str, str]:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_sql_parts(dependency)
    return ctes | {
        name: re.sub(r"\{([a-z_]+)\}", lambda match: get_sql_definition(match[1]), sql)
    }
