"""Reference implementations of the queries in plain DuckDB SQL.

The SQL favours readability over speed, and the tests validate the Spark jobs against it:

* ``sql/`` contains the queries with fully deterministic results;
* ``sql/partial/`` covers the deterministic columns of queries that also generate keys or estimates;
* ``sql/shared/`` contains shared subqueries and the exact results used to evaluate estimates.

A ``$name`` placeholder references another SQL file.
"""

import re
from importlib.resources import files

_SQL_ROOT = files(__package__) / "sql"
_SQL_DIRS = [_SQL_ROOT, _SQL_ROOT / "partial", _SQL_ROOT / "shared"]


def list_defined_queries() -> list[str]:
    """List the queries that have reference SQL for their full result."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_ROOT.iterdir()
        if entry.is_file()
    )


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL as one self-contained statement over the standard tables."""
    for sql_dir in _SQL_DIRS:
        if (sql_file := sql_dir / f"{name}.sql").is_file():
            return expand_placeholders(sql_file.read_text(encoding="utf-8"))
    raise KeyError(f"{name} has no definition in SQL")


def expand_placeholders(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the referenced SQL, in parentheses."""
    return re.sub(r"\$([a-z]\w*)", lambda match: f"(\n{load_query_sql(match[1])})", sql)
