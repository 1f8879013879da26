"""SQL definitions of the queries, used to validate their results with DuckDB.

A definition is a `sql/<name>.sql` file next to the code it describes. It may depend
on other definitions, which it declares in a line of the form `-- uses: first, second`.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def statement(name: str, *extra_roots: Path) -> str:
    """Build a self-contained SELECT that computes `name` from the raw feeds, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for root in (PACKAGE_DIR, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(USES_DIRECTIVE):
                for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
