"""Reference SQL queries that define the expected output of the jobs.

Most jobs have an adjacent ``<job>.sql`` file with a simple, unoptimized implementation in DuckDB's dialect. The
tests compare each job's output against it. A first line of ``-- uses: a, b`` declares dependencies, letting the
query read the results of ``a.sql`` and ``b.sql`` as tables.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and its dependencies as a single query over the raw tables."""
    return prepend_dependency_ctes(_read_sql(name))


def prepend_dependency_ctes(sql: str) -> str:
    """Prefix ``sql`` with its direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        first_line = query.lstrip().partition("\n")[0]
        if not first_line.startswith(_USES_PREFIX):
            return
        for name in first_line.removeprefix(_USES_PREFIX).replace(",", " ").split():
            if name not in dependencies:
                dependency_sql = _read_sql(name)
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parents[1].rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
