"""Reference implementations of each query in single-node SQL (DuckDB dialect).

The statements live in a ``sql`` directory next to the corresponding code. They read the source tables as views
and are not designed to scale, which makes them an independent check on the Spark jobs. A first line such as
``-- uses: dim_film, dim_staff`` declares dependencies, which are included as common table expressions (CTEs).
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load the named SQL file as a self-contained statement, including its dependencies."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_read_sql_file(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    header = sql.partition("\n")[0]
    direct_deps = (
        [name.strip() for name in header.removeprefix(_USES_DIRECTIVE).split(",")]
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql_file(name)), name)
        )
    )
