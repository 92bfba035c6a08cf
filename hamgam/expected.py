"""Reference DuckDB SQL queries that define each job's expected output.

Each query is named after its job and stored in a `sql` directory next to it. The queries favor
clarity, using windows and subqueries, and share no logic with the Spark code, so tests can
compare the two implementations. A first line of `-- uses: a, b` includes the common table
expressions (CTEs) defined in `hamgam/sql/a.sql` and `b.sql`.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_SQL_DIR = PACKAGE_DIR / "sql"


def find_sql_files() -> dict[str, Path]:
    """Return the path of each reference query, keyed by job name."""
    return {path.stem: path for path in sorted(PACKAGE_DIR.glob("*/**/sql/*.sql"))}


def expected_sql(job_name: str) -> str:
    """Return the job's reference query as a single statement over views named after the tables."""
    return prepend_shared_ctes(find_sql_files()[job_name].read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs a query uses, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = re.match(r"-- uses: (.*)", sql)
        for name in uses_match[1].split(", ") if uses_match else []:
            if name not in ctes:
                definition = (SHARED_SQL_DIR / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
