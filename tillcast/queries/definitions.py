"""Reference SQL definitions that tests run on DuckDB to cross-check the queries' results.

Each ``sql/<name>.sql`` is a single SELECT over the dataset's tables. It can reference other files
as tables by declaring them as dependencies in a ``-- uses: a, b`` line. Columns whose values come
from a fitted model or are implementation-defined are omitted.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_read_sql(name)), name]
        )
    )


def inline_dependencies(query: str) -> str:
    """Return the query as a single statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def has_sql_definition(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` as a complete DuckDB statement, including its dependencies."""
    return inline_dependencies(_read_sql(name))
