"""DuckDB versions of the queries expressible in SQL, used to verify their results independently.

`<name>.sql` implements the query of that name. A `-- uses: a, b` directive includes other files
as common table expressions (CTEs); files that are not standalone queries live in `shared`. A
`-- continues: a` directive inlines that file as a subquery, which can reference the preceding CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"-- continues: (\w+)",
        lambda match: f"SELECT * FROM (\n{_read_sql_file(match[1])})",
        sql,
    )


def _read_with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies by name, dependencies first."""
    sql, sql_by_name = _read_sql_file(name), {}
    for dependencies in re.findall(r"(?m)^-- uses: (.*)$", sql):
        for dependency in dependencies.split(", "):
            sql_by_name |= _read_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def load_sql(name: str) -> str:
    """Build a self-contained SQL statement over the standard tables."""
    *dependencies, (_, main_sql) = _read_with_dependencies(name).items()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_sql})" if dependencies else main_sql
