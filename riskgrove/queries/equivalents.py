"""Reference DuckDB SQL for the queries, written independently of their Spark implementations.

Each statement starts with a comment describing what it computes. A `-- uses: a, b` line declares
its dependencies: other statements in `sql/` that it reads as tables.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_equivalent_sql(name: str) -> str:
    """Load `sql/<name>.sql` with its dependencies included."""
    return prepend_dependency_ctes(_read_sql_file(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                resolve_dependencies(_read_sql_file(name))
                dependencies.setdefault(name, _read_sql_file(name))

    resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
