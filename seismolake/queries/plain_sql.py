"""Load the reference DuckDB statements in ``sql/`` that define each query's expected result."""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"

# These shared views enumerate all row pairs and are too large to materialize in memory.
PAIR_VIEWS = ("event_pairs", "town_distances")


def list_statement_names() -> list[str]:
    """List the names of the query functions that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    )


def read_raw_statement(name: str) -> str:
    """Return the unmodified contents of a query's SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").read_text()


def resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the ``sql/shared`` views that a statement depends on, in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        file = _SQL_FOLDER / "shared" / f"{name}.sql"
        if file.is_file():
            definition = file.read_text()
            views |= resolve_view_dependencies(definition) | {name: definition}
    return views


def build_statement(name: str) -> str:
    """Return a query's SQL with shared views inlined as CTEs, so it only needs the input tables."""
    body = read_raw_statement(name)
    ctes = ",\n".join(
        f"{view} AS {'NOT MATERIALIZED ' if view in PAIR_VIEWS else ''}(\n{sql})"
        for view, sql in resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body
