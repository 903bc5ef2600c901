"""Reference SQL definitions of the queries, in the DuckDB dialect.

The files in ``sql/`` favour readability over performance, and the tests validate the Spark queries against
them. A file may select from the raw tables and reference other files by name.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL file paths keyed by query name."""
    return {
        path.stem: path
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }


def sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement over the raw tables, with the named query and its dependencies as CTEs."""
    files = sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
