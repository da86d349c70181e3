"""Reference SQL for the queries, used to cross-check their results in DuckDB.

Each package keeps its statements in ``sql/NAME.sql``. A statement declares its dependencies in
a line such as ``-- needs: staged_orders, staged_events``.
"""

from pathlib import Path

DEPENDENCY_PREFIX = "-- needs:"


def load_sql(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies inlined as CTEs."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}.")
    sql = paths[0].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(DEPENDENCY_PREFIX).split(","):
                _collect_dependencies(dependency.strip(), statements)
    statements[name] = sql
